"""Read CSV records along with their file header, row number and file checksum.

All three depend on the whole file, but a large file is read by many tasks, so the lines are scanned
twice. The first scan aggregates each block (a file split) into one index row. The second joins that
index back to the lines. Lines are shuffled only if the index is too large to broadcast, and even
then the join key is the block, so large files do not cause skew. Batches of many small files are
opened only once: their lines are compacted into a few large scratch files that both scans read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from siltline.functions.csv_fields import (
    CsvDialect,
    has_content,
    has_text_after_quote,
    is_null_token,
    split_tokens,
    token_text,
    token_value,
    strip_carriage_return,
)
from siltline.functions.sql_text import literal, quoted, upper_case
from siltline.operators.conversion import MALFORMED_COLUMN
from siltline.operators.lookup import fits_broadcast
from siltline.sources.bucket import FileBatch
from siltline.sources.multiline import join_quoted_lines
from siltline.storage.folders import SCANNED_PATH_EXPR
from siltline.storage.scratch import materialize

# Checksum sums are computed modulo this prime to prevent 64-bit overflow in products and totals.
CHECKSUM_PRIME = 2**31 - 1

# Spark takes milliseconds to open a file, which is longer than it takes to copy a small one.
SMALL_FILE_BYTES = 128 * 2**10
MANY_FILES_THRESHOLD = 500


def _build_block_index(lines_df: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Return one row per block with its line offset and its file's header, record count and checksum.

    The checksum is built from sums of line hashes, one of them weighted by row number. It depends
    on content and order, but not on how the file was split or compressed.
    """
    blocks_df = (
        lines_df.selectExpr("*", "xxhash64(text) AS hash")
        .groupBy("source", "block")
        .agg(
            expr("count(*) AS line_count"),
            expr("min(position) AS first_position"),
            expr("min_by(text, position) AS first_line"),
            expr(f"sum(hash & {CHECKSUM_PRIME}) % {CHECKSUM_PRIME} AS low"),
            expr(f"sum(shiftrightunsigned(hash, 33)) % {CHECKSUM_PRIME} AS high"),
            expr(
                f"sum((hash & {CHECKSUM_PRIME}) * (position % {CHECKSUM_PRIME}) % {CHECKSUM_PRIME}) AS weighted"
            ),
        )
    )
    file_window = "PARTITION BY source ORDER BY block"
    full_window = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    weighted_expr = f"(weighted + pmod(lines_before - first_position, {CHECKSUM_PRIME}) * low) % {CHECKSUM_PRIME}"
    sum_exprs = ", ".join(
        f"sum({term}) {full_window} % {CHECKSUM_PRIME}"
        for term in ("low", "high", weighted_expr)
    )
    header_expr = f"transform({split_tokens('header_line', dialect)}, token -> {token_value('token', dialect)})"
    block_columns = ("source", "block", "line_count", "first_position", "lines_before")
    return (
        blocks_df.selectExpr(
            "*", f"sum(line_count) OVER ({file_window}) - line_count AS lines_before"
        )
        .selectExpr(
            *block_columns,
            f"first(first_line) {full_window} AS header_line",
            f"sum(line_count) {full_window} - 1 AS records",
            f"string(array({sum_exprs})) AS sums",
        )
        .selectExpr(
            *block_columns,
            f"transform({header_expr}, name -> {upper_case('name')}) AS header",
            "records",
            "md5(concat_ws(' ', header_line, string(records), sums)) AS file_checksum",
        )
    )


class CsvScan:
    """A scan over the records in a set of CSV files.

    ``files_df`` has one row per ``source``; ``file_name`` and its other columns are propagated to the records.
    ``lines_df`` has ``source``, ``block``, ``position`` and ``text`` for every non-blank line.
    Block numbers increase within a file, and positions are consecutive within a block.
    """

    def __init__(self, files_df: DataFrame, lines_df: DataFrame, dialect: CsvDialect):
        self.dialect = dialect
        self._lines = lines_df
        self._file_columns = files_df.drop("source").columns
        self._blocks = materialize(
            files_df.hint("merge").join(
                _build_block_index(lines_df, dialect), "source", "left"
            ),
            "blocks",
        )

    @property
    def files(self) -> DataFrame:
        """One row per file, with its uppercased ``header`` (null if missing), ``records`` and ``file_checksum``."""
        return self._blocks.filter("coalesce(lines_before, 0) = 0").selectExpr(
            *self._file_columns,
            "header",
            "coalesce(records, 0) AS records",
            "file_checksum",
        )

    def records(self, *header_exprs: str) -> DataFrame:
        """One row per record, with ``file_row_number`` and ``tokens``.

        ``per_file`` adds aliased expressions over the header, worked out once per block.
        """
        offset_expr = "position - first_position"
        row_number_expr = (
            f"if({offset_expr} >= 0 AND {offset_expr} < line_count, lines_before + {offset_expr},"
            " raise_error(concat(file_name, ' changed while it was being read')))"
        )
        index_df = self._blocks.selectExpr("*", *header_exprs)
        if fits_broadcast(self._blocks):
            index_df = broadcast(index_df)
        return (
            self._lines.join(index_df, ["source", "block"], "left")
            .selectExpr(
                "*",
                f"{row_number_expr} AS file_row_number",
                f"{split_tokens('text', self.dialect)} AS tokens",
            )
            .filter("file_row_number > 0")
        )

    def bind(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per record, mapping the field named ``columns[i]`` to the string column ``value_<i>``.

        Header matching is case-insensitive and uses the first of any duplicate names. A column missing
        from the header or from a short record is null. ``_malformed`` holds the raw record if text
        follows a closing quote, which makes its parsed fields unreliable.
        """
        index_exprs = [
            f"int(array_position(header, {literal(name.upper())})) - 1 AS slot_{i}"
            for i, name in enumerate(columns)
        ]
        metadata_columns = [*self._file_columns, "file_row_number", "file_checksum"]
        indices = range(len(columns))
        malformed_expr = f"if({has_text_after_quote('text', self.dialect)}, text, NULL) AS {MALFORMED_COLUMN}"
        return (
            self.records(*index_exprs)
            .selectExpr(
                *metadata_columns,
                malformed_expr,
                *(f"get(tokens, slot_{i}) AS token_{i}" for i in indices),
            )
            .selectExpr(
                *metadata_columns,
                MALFORMED_COLUMN,
                *(
                    f"{token_value(f'token_{i}', self.dialect)} AS value_{i}"
                    for i in indices
                ),
            )
        )

    def by_name(self, columns: Sequence[str]) -> DataFrame:
        """``file_name``, ``file_row_number`` and the named columns as text."""
        alias_exprs = (f"value_{i} AS {quoted(name)}" for i, name in enumerate(columns))
        return self.bind(columns).selectExpr(
            "file_name", "file_row_number", *alias_exprs
        )

    def fields(self) -> DataFrame:
        """Return one row per field by position, excluding the header, with 1-based ``field_no`` and ``field_value``."""
        return (
            self.records()
            .selectExpr(
                "file_name", "file_row_number", "posexplode(tokens) AS (place, token)"
            )
            .selectExpr(
                "file_name",
                "file_row_number",
                "place + 1 AS field_no",
                f"{token_value('token', self.dialect)} AS field_value",
            )
        )

    def cells(self) -> DataFrame:
        """Return one row per non-null value in a named column, with file metadata, ``column_name`` and ``value``."""
        binding_expr = "transform(header, (name, i) -> if(array_position(header, name) = i + 1, name, NULL)) AS binding"
        return (
            self.records(binding_expr)
            .selectExpr(
                *self._file_columns,
                "inline(arrays_zip(binding, tokens)) AS (column_name, token)",
            )
            .filter(
                f"column_name IS NOT NULL AND NOT {is_null_token('token', self.dialect)}"
            )
            .selectExpr(
                *self._file_columns,
                "column_name",
                f"{token_text('token', self.dialect)} AS value",
            )
        )


def read_csv(batch: FileBatch, dialect: CsvDialect) -> CsvScan:
    """Scan a batch of CSV files regardless of file name or compression. Raise an error if any is unreadable."""
    batch = batch.opened("csv")
    lines_df = batch.bucket.spark.read.text(
        batch.paths, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"{SCANNED_PATH_EXPR} AS source",
        "_metadata.file_block_start AS block",
        f"{strip_carriage_return('value')} AS text",
    )
    # Directly after a file scan, these IDs follow line order and are deterministic across task retries.
    position_expr = "monotonically_increasing_id() AS position"
    if dialect.multiline:
        lines_df = join_quoted_lines(lines_df.selectExpr("*", position_expr), dialect)
    else:
        lines_df = lines_df.filter(has_content("text")).selectExpr("*", position_expr)
    file_sizes = [file.source_bytes for file in batch.files]
    if (
        len(file_sizes) >= MANY_FILES_THRESHOLD
        and sum(file_sizes) < len(file_sizes) * SMALL_FILE_BYTES
    ):
        lines_df = materialize(lines_df, "lines")
    return CsvScan(batch.as_table(), lines_df, dialect)
