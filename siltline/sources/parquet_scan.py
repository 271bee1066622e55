"""Read Parquet files by column name, as with CSV, while preserving their source types."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from siltline.functions.sql_text import literal_list, quoted
from siltline.operators.conversion import MALFORMED_COLUMN
from siltline.operators.lookup import lookup_join
from siltline.sources.bucket import FileBatch
from siltline.storage.folders import SCANNED_PATH_EXPR
from siltline.storage.scratch import materialize

# Serialize a record for the checksum. JSON omits nulls, so columns found only in other files don't affect it.
RECORD_JSON_EXPR = """to_json(record, map(
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"""


class ParquetScan:
    """A scan over Parquet files whose columns may differ, provided their types are compatible."""

    def __init__(self, batch: FileBatch, df: DataFrame):
        self.batch = batch
        self.columns = [
            StructField(field.name.upper(), field.dataType) for field in df.schema
        ]
        field_exprs = ", ".join(
            f"{name} AS {name}" for name in map(quoted, sorted(self._names))
        )
        self._rows = df.selectExpr(
            f"{SCANNED_PATH_EXPR} AS source",
            "_metadata.row_index + 1 AS file_row_number",
            f"struct({field_exprs}) AS record",
        )
        hash_expr = f"xxhash64(file_row_number, {RECORD_JSON_EXPR})"
        file_stats_df = self._rows.groupBy("source").agg(
            expr("count(*) AS records"),
            expr(
                f"md5(string(array(count(*), bit_xor({hash_expr})))) AS file_checksum"
            ),
        )
        self._files = materialize(
            batch.as_table().join(file_stats_df, "source", "left"), "files"
        )

    @property
    def _names(self) -> list[str]:
        return [field.name for field in self.columns]

    @property
    def files(self) -> DataFrame:
        """One row per file, with ``header`` (the scan's column names), ``records`` and ``file_checksum``."""
        return self._files.selectExpr(
            "file_name",
            "file_last_modified",
            f"array({literal_list(self._names)}) AS header",
            "coalesce(records, 0) AS records",
            "file_checksum",
        )

    def bind(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per record, mapping ``columns[i]`` to ``value_<i>``. Missing columns are null."""
        value_exprs = (
            f"{f'record.{quoted(name)}' if name.upper() in self._names else 'string(NULL)'} AS value_{i}"
            for i, name in enumerate(columns)
        )
        df = self._rows.selectExpr(
            "source",
            "file_row_number",
            f"string(NULL) AS {MALFORMED_COLUMN}",
            *value_exprs,
        )
        return lookup_join(df, self._files.drop("records"), ["source"], is_stored=True)


def read_parquet(batch: FileBatch) -> list[ParquetScan]:
    """Scan a batch of Parquet files. On a column type conflict, recursively bisect it until the schemas merge."""
    batch = batch.opened("parquet")
    try:
        df = batch.bucket.spark.read.parquet(
            *batch.paths, mergeSchema=True, recursiveFileLookup=True
        )
    except (Py4JJavaError, PySparkException) as exc:
        file_names = batch.names
        if "CANNOT_MERGE" not in str(exc) or len(file_names) == 1:
            raise
        midpoint = len(file_names) // 2
        return read_parquet(batch.only(file_names[:midpoint])) + read_parquet(
            batch.only(file_names[midpoint:])
        )
    return [ParquetScan(batch, df)]
