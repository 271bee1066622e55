"""Exact substring deduplication: find and remove long repeated byte strings in a corpus using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so it is built in partitions that no repeat crosses:

1. Split texts into overlapping pieces so that identical windows fall in pieces with the same anchor.
2. Fetch only pieces whose anchor occurs more than once, keeping at most two copies of identical pieces.
3. Sort each anchor's suffixes and scan their longest common prefix (LCP) intervals with a stack to
   find the maximal repeats and all their occurrences (``kernels.suffixes``).

Hashes are only used to partition the pieces; repeats are detected by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
)

from siltline.llm.kernels.pieces import locate_pieces
from siltline.llm.kernels.suffixes import cover_repeats, list_repeats
from siltline.llm.steps import repartition_if_small, store, store_result
from siltline.llm.text import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_text,
    unique_column_names,
    text_or_empty,
    with_span_groups,
)
from siltline.session import settings

MIN_BYTES = 100
HOT_ANCHOR_THRESHOLD = 2000
# To reduce skew, the pieces of a hot anchor are split into bands with progressively fewer windows.
BAND_WINDOWS = (16, 4, 1)
# Pieces overlap, so their tables dominate disk usage but compress very well.
COMPRESSION_CONFIG = {"spark.sql.parquet.compression.codec": "zstd"}

PIECE_LOCATION_SCHEMA = "doc_id bigint, text_hash bigint, anchor bigint, start int, length int, lead int, tally int"
MATCH_SCHEMA = (
    "anchor bigint, piece bigint, for_copies boolean,"
    " doc_id bigint, text_hash bigint, start int, offset int, length int"
)
ORIGIN_FIELD = "origin struct<doc_id: bigint, text_hash: bigint, start: int>"
PIECE_HASH_EXPR = "xxhash64(lead, content) AS piece"


def _find_shared_pieces(docs: DataFrame, window: int) -> DataFrame:
    """Return the pieces that share an anchor with another piece, including their ``content``."""

    def locate_shared_pieces() -> DataFrame:
        locations_df = store(
            select_keyed_text(repartition_if_small(docs)).mapInArrow(
                partial(locate_pieces, window=window), PIECE_LOCATION_SCHEMA
            ),
            "located",
        )
        counted_df = locations_df.filter("tally > 0").withColumn(
            "tally", expr("sum(tally) OVER (PARTITION BY anchor)")
        )
        shared_df = counted_df.filter("tally > 1").unionByName(
            locations_df.filter("tally = 0")
        )
        pieces_by_doc_df = shared_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            expr("collect_list(struct(anchor, start, length, lead)) AS pieces")
        )
        return pieces_by_doc_df.select(
            struct(*DOCUMENT_KEY_COLUMNS).alias("document"), "pieces"
        )

    candidates_df = store_result(docs.sparkSession, "wanted", locate_shared_pieces)
    texts_df = docs.select(
        document_key().alias("document"), col("text").cast("binary")
    ).join(candidates_df, "document")
    pieces_df = texts_df.selectExpr("document.*", "text", "inline(pieces)")
    return pieces_df.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "anchor",
        "start",
        "lead",
        "substring(text, start + 1, length) AS content",
    )


def _split_into_bands(pieces_df: DataFrame, window: int, band_size: int) -> DataFrame:
    """Bucket each piece's windows by distance from the anchor, and re-anchor each band on the bytes they share."""
    min_lead_expr = f"lead - length(content) + {window}"
    bands_df = pieces_df.selectExpr(
        "*",
        f"explode(sequence(int(({min_lead_expr}) div {band_size} * {band_size}), lead, {band_size})) AS near",
    )
    bands_df = bands_df.selectExpr("*", f"least(lead, near + {band_size - 1}) AS far")
    return bands_df.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        f"xxhash64(anchor, near, substring(content, lead - near + 1, {window - band_size + 1})) AS anchor",
        "start + lead - far AS start",
        "far - near AS lead",
        f"substring(content, lead - far + 1, far - greatest(near, {min_lead_expr}) + {window}) AS content",
    )


def _split_hot_anchors(
    pieces_df: DataFrame, window: int, crowded_anchor: int
) -> DataFrame:
    """Split pieces until no anchor has more than ``crowded_anchor`` distinct pieces.

    Once a band is down to a single window, its anchor has exactly one distinct piece.
    """
    unskewed_dfs = []
    for band_size in (band_size for band_size in BAND_WINDOWS if band_size <= window):
        distinct_counts_df = (
            pieces_df.selectExpr("anchor", PIECE_HASH_EXPR)
            .distinct()
            .groupBy("anchor")
            .count()
        )
        hot_anchors_df = store(
            distinct_counts_df.filter(col("count") > crowded_anchor).select("anchor"),
            "crowded",
        )
        if hot_anchors_df.isEmpty():
            break
        unskewed_dfs.append(pieces_df.join(hot_anchors_df, "anchor", "anti"))
        pieces_df = store(
            _split_into_bands(
                pieces_df.join(hot_anchors_df, "anchor", "semi"), window, band_size
            ),
            "bands",
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces_df)


def _scan(
    docs: DataFrame, window: int, crowded_anchor: int, kernel: Callable, schema: str
) -> DataFrame:
    """Run a suffix array kernel and return its matches as (``start``, ``end``) spans for every copy of each piece."""
    if window < 1:
        raise ValueError("a repeat must have at least one byte")
    with settings(docs.sparkSession, COMPRESSION_CONFIG):
        pieces_df = store_result(
            docs.sparkSession, "pieces", lambda: _find_shared_pieces(docs, window)
        )
        pieces_df = _split_hot_anchors(pieces_df, window, crowded_anchor).withColumn(
            "place", struct(*DOCUMENT_KEY_COLUMNS, "start")
        )
        position_aggs = F.min("place").alias("first"), F.max("place").alias("last")
        distinct_pieces_df = store(
            pieces_df.groupBy("anchor", "lead", "content").agg(*position_aggs), "kinds"
        )
    # Emit a duplicated piece twice: once for its first occurrence, then once for all remaining copies.
    entries_df = distinct_pieces_df.selectExpr(
        "anchor",
        PIECE_HASH_EXPR,
        "explode(array_distinct(array(false, first != last))) AS for_copies",
        "first.*",
        "lead",
        "content",
    )
    sorted_entries_df = entries_df.repartition("anchor").sortWithinPartitions(
        "anchor", "for_copies"
    )
    matches_df = store(
        sorted_entries_df.mapInArrow(partial(kernel, window=window), schema), "found"
    )

    copy_matches_df = (
        matches_df.filter("for_copies")
        .withColumn("first", struct(*DOCUMENT_KEY_COLUMNS, "start"))
        .drop(*DOCUMENT_KEY_COLUMNS, "start")
    )
    copies_df = pieces_df.selectExpr(
        "anchor", PIECE_HASH_EXPR, "place", "place.*"
    ).join(copy_matches_df, ["anchor", "piece"])
    all_matches_df = matches_df.filter("NOT for_copies").unionByName(
        copies_df.filter("place != first").select(matches_df.columns)
    )
    return all_matches_df.withColumns(
        {"start": expr("start + offset"), "end": expr("start + offset + length")}
    )


def repeat_groups(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return one row per repeat occurrence: ``group_id``, ``occurrences``, ``length``, ``doc_id`` and ``start``.

    A group is a substring of at least ``min_bytes`` UTF-8 bytes together with all its start positions.
    Every repeated window is contained in a group. The scan finds repeats that are maximal within a piece,
    and overlapping repeats with the same occurrences are merged. A long repeat is therefore one group,
    unless an inner passage also occurs elsewhere, which gives three: the passage and the text on each side.
    Nulls and duplicate rows are handled as in ``remove_repeats``.
    """

    def build_groups() -> DataFrame:
        matches_df = store(
            _scan(
                docs,
                min_bytes,
                crowded_anchor,
                list_repeats,
                f"{MATCH_SCHEMA}, {ORIGIN_FIELD}",
            ),
            "parts",
        )
        matches_df = matches_df.selectExpr(
            "origin", "length", *DOCUMENT_KEY_COLUMNS, "start - origin.start AS shift"
        ).distinct()
        # Two repeats have the same occurrences if their offsets relative to the first occurrence match.
        pattern_expr = "struct(count(*) AS occurrences, bit_xor(xxhash64(doc_id, text_hash, shift))) AS pattern"
        repeats_df = matches_df.groupBy("origin", "length").agg(expr(pattern_expr))
        repeats_df = with_span_groups(
            repeats_df.selectExpr("*", "origin.*", "origin.start + length AS end"),
            [*DOCUMENT_KEY_COLUMNS, "pattern"],
        )
        merged_df = repeats_df.groupBy(*DOCUMENT_KEY_COLUMNS, "pattern", "run").agg(
            expr("min(struct(origin, length)) AS head"),
            expr("max(end) - min(start) AS whole"),
        )
        return matches_df.join(
            merged_df.select("head.*", "whole", "pattern.occurrences"),
            ["origin", "length"],
        ).selectExpr(
            "xxhash64(origin, whole) AS group_id",
            "occurrences",
            "whole AS length",
            "doc_id",
            "origin.start + shift AS start",
        )

    return store_result(docs.sparkSession, "repeat-groups", build_groups)


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Adds or replaces ``removed``, the merged spans as byte offsets (``start``, ``end``), and ``kept``,
    the remaining bytes. Span boundaries may split a multi-byte character. Occurrences are ordered by
    ``doc_id``, then by offset within the document. Matches may overlap but never cross documents.
    ``crowded_anchor`` limits how many pieces are sorted together and does not affect the result.

    Null text is treated as empty, and null IDs sort first. Rows with the same ID and text count as one
    document and get the same result; different texts with the same ID are ordered by hash. Long texts
    are searched in full. Other columns are preserved, and empty input returns an empty DataFrame.
    """
    (key_col,) = unique_column_names(docs, "key")

    def build_removed_spans() -> DataFrame:
        spans_df = _scan(
            docs, min_bytes, crowded_anchor, cover_repeats, MATCH_SCHEMA
        ).select(*DOCUMENT_KEY_COLUMNS, "start", "end")
        merged_df = with_span_groups(spans_df, DOCUMENT_KEY_COLUMNS).groupBy(
            *DOCUMENT_KEY_COLUMNS, "run"
        )
        merged_df = merged_df.agg(
            expr("struct(min(start) AS start, max(end) AS end) AS span")
        )
        spans_by_doc_df = merged_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            sort_array(collect_list("span")).alias("removed")
        )
        return spans_by_doc_df.select(
            struct(*DOCUMENT_KEY_COLUMNS).alias(key_col), "removed"
        )

    removed_spans_df = store_result(docs.sparkSession, "removed", build_removed_spans)
    result_df = (
        docs.drop("removed")
        .join(removed_spans_df, document_key() == col(key_col), "left")
        .drop(key_col)
    )
    result_df = result_df.withColumns(
        {
            "removed": coalesce("removed", array()),
            "kept": text_or_empty().cast("binary"),
        }
    )
    gap_lambda = "(after, before) -> string(substring(kept, after + 1, before - after))"
    gaps_expr = f"zip_with(array_prepend(removed.end, 0), array_append(removed.start, length(kept)), {gap_lambda})"
    return result_df.withColumn("kept", expr(f"binary(array_join({gaps_expr}, ''))"))
