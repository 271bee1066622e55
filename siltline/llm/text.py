"""Shared column expressions for documents, words and spans."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    lit,
    regexp_count,
    split,
    struct,
    translate,
    xxhash64,
)

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def document_key() -> Column:
    """Build the ``DOCUMENT_KEY_COLUMNS`` struct from ``doc_id`` and ``text``. It is non-null even if a field is null."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY_COLUMNS`` and ``text``."""
    return docs.select(document_key().alias("document"), "text").select(
        "document.*", "text"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"{NON_WHITESPACE}+")).cast("long")


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate ``text`` after its first ``max_words`` words."""
    return array_join(
        F.slice(
            split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})"),
            1,
            max_words.cast("int"),
        ),
        "",
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def with_span_groups(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run``, a group id shared by overlapping or adjacent (``start``, ``end``) spans within each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("run", col("start") > prev_max_end).withColumn(
        "run", count_if("run").over(window)
    )


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in ``df``."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]
