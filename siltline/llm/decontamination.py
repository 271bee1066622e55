"""Detect and remove benchmark contamination in training documents, using only DataFrame functions.

The benchmark's word n-grams are broadcast as a hash set. Each document n-gram is looked up in the
task that reads the document, and only matches verified by comparing the words leave that task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    exists,
    explode_outer,
    expr,
    get,
    lit,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from siltline.llm.steps import repartition_if_small, store, store_result
from siltline.llm.text import (
    DOCUMENT_KEY_COLUMNS,
    ascii_lower,
    document_key,
    select_keyed_text,
    unique_column_names,
    text_or_empty,
    with_span_groups,
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_CHARACTER = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]"

WINDOW_WORDS = 13
MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_HASH_ENTRY = 96


def _words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(f"{WORD_CHARACTER}+"), 0
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark n-gram (``phrase``) and the IDs of the ``items`` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), _words().alias("words")
    ).filter("size(words) > 0")
    starts_expr = f"sequence(1, greatest(1, size(words) - {window_words - 1}))"
    phrase_expr = f"explode(transform({starts_expr}, at -> slice(words, at, {window_words}))) AS phrase"
    phrases = items.selectExpr("item_id", phrase_expr)
    return store(
        phrases.groupBy("phrase").agg(collect_set("item_id").alias("items")),
        "benchmark-windows",
    )


def _find_hits(docs: DataFrame, windows: DataFrame, min_width: int) -> DataFrame:
    """Return one row per n-gram match, plus placeholder rows with a null ``end`` so every document appears.

    N-grams can differ in width, so the first join uses a hash of the first ``min_width`` words to
    find candidate widths. The second join verifies candidates by comparing the words themselves.
    """

    def hash_prefix(words_col: str, start: Column) -> Column:
        return xxhash64(
            *(get(words_col, start + offset) for offset in range(min_width))
        ).alias("opening")

    widths = windows.select(
        hash_prefix("phrase", lit(0)), size("phrase").alias("width")
    ).distinct()
    tokenized = select_keyed_text(docs).select(
        *DOCUMENT_KEY_COLUMNS, _words().alias("words")
    )
    positions = tokenized.withColumn(
        "start",
        explode_outer(expr(f"sequence(0, greatest(0, size(words) - {min_width}))")),
    )
    probed = positions.select("*", hash_prefix("words", col("start"))).join(
        broadcast(widths), "opening", "left"
    )
    candidates = probed.filter("width IS NOT NULL OR start = 0").selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "size(words) AS n_words",
        "start",
        "slice(words, start + 1, width) AS phrase",
    )
    verified = candidates.join(broadcast(windows), "phrase", "left").filter(
        "items IS NOT NULL OR start = 0"
    )
    return verified.withColumn(
        "end", expr("if(items IS NULL, NULL, start + size(phrase))")
    ).drop("phrase")


def _find_hits_in_chunks(
    docs: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Split the benchmark into chunks small enough to broadcast and scan the documents once per chunk."""
    entry_bytes_expr = f"{BYTES_PER_HASH_ENTRY} + octet_length(concat_ws('', phrase, items)) + 16 * size(phrase || items)"
    min_width, total_bytes = windows.selectExpr(
        "coalesce(min(size(phrase)), 1)", f"coalesce(sum({entry_bytes_expr}), 0)"
    ).first()
    num_chunks = total_bytes // max_broadcast_bytes + 1
    chunks = (
        windows.filter(pmod(xxhash64("phrase"), lit(num_chunks)) == chunk_id)
        for chunk_id in range(num_chunks)
    )
    return reduce(
        DataFrame.unionByName,
        [store(_find_hits(docs, chunk, min_width), "hits") for chunk in chunks],
    )


def _aggregate_by_document(hits: DataFrame) -> DataFrame:
    group_cols = [*DOCUMENT_KEY_COLUMNS, "n_words"]
    spans = (
        with_span_groups(hits, group_cols)
        .groupBy(*group_cols, "run")
        .agg(
            expr("min(start) FILTER (WHERE end IS NOT NULL) AS start"),
            expr("max(end) AS end"),
            expr("array_distinct(flatten(collect_set(items))) AS items"),
        )
    )
    return spans.groupBy(*group_cols).agg(
        expr(
            "array_sort(collect_list(struct(start, end)) FILTER (WHERE end IS NOT NULL)) AS spans"
        ),
        expr("array_sort(array_distinct(flatten(collect_list(items)))) AS items"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_percent: float = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Report each document's word n-gram overlap with the benchmark items (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words, or the whole item if it is shorter. Matching is
    case-insensitive for ASCII letters. The report contains ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit``, ``spans`` (zero-based word offsets, end exclusive), ``items`` (IDs sorted as strings)
    and ``contaminated``, which is true if at least one word and at least ``min_percent`` percent of
    the words match. Other input columns are ignored.

    Null and empty texts have no words and are clean. Long texts are scanned in full. Rows with the
    same ID (including null) and text share one report row. Duplicate items count once, and items
    with a null ID match but are omitted from ``items``. If the benchmark is empty, all documents
    are clean. If ``docs`` is empty, so is the report.
    """

    def build() -> DataFrame:
        windows = _benchmark_windows(benchmark, window_words)
        return _aggregate_by_document(
            _find_hits_in_chunks(
                repartition_if_small(docs), windows, max_broadcast_bytes
            )
        )

    report = store_result(docs.sparkSession, "contamination", build).withColumns(
        {
            "n_words": col("n_words").cast("long"),
            "n_hit": expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        }
    )
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * 100 >= col("n_words") * min_percent
    )
    return report.withColumn("contaminated", is_contaminated)


def _join_report(
    docs: DataFrame, report: DataFrame, spans_col: str, how: str
) -> DataFrame:
    (join_key,) = unique_column_names(docs, "key")
    report_spans = report.select(
        struct(*DOCUMENT_KEY_COLUMNS).alias(join_key), col("spans").alias(spans_col)
    )
    return docs.join(report_spans, document_key() == col(join_key), how).drop(join_key)


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the rows that the report flags as contaminated, leaving the rest unchanged."""
    return _join_report(
        docs, report.filter("contaminated"), *unique_column_names(docs, "spans"), "anti"
    )


def remove_hit_spans(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Remove each matched word and its preceding separators from ``text``, keeping all rows."""
    (spans_col,) = unique_column_names(docs, "spans")

    def is_clean(_: Column, position: Column) -> Column:
        return ~exists(
            spans_col,
            lambda span: (span["start"] <= position) & (position < span["end"]),
        )

    segments = split("text", f"(?<={WORD_CHARACTER})(?!{WORD_CHARACTER})")
    cleaned_text = when(col(spans_col).isNull(), col("text")).otherwise(
        array_join(F.filter(segments, is_clean), "")
    )
    return (
        _join_report(docs, report.filter("n_hit > 0"), spans_col, "left")
        .withColumn("text", cleaned_text)
        .drop(spans_col)
    )
