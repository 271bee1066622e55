"""Joins that handle skewed or null join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from siltline.functions.sql_text import all_of, quoted
from siltline.storage.scratch import materialize

MAX_HOT_KEYS = 10_000

# Spark estimates a source of unknown size at 2^63 bytes, and scales that down as columns are pruned.
UNKNOWN_SIZE = 2**55


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the optimizer's size estimate (the file size for stored data), or None if it is unknown."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < UNKNOWN_SIZE else None


def fits_broadcast(df: DataFrame) -> bool:
    """Check Spark's size for the rows against ``spark.sql.autoBroadcastJoinThreshold``."""
    size = estimate_size_bytes(df)
    return (
        size is not None and size <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    is_stored: bool = False,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner- or left-join a possibly skewed fact table to a dimension with one row per key.

    A dimension within the broadcast threshold is broadcast. If its estimate fails that check, it is
    materialized to measure its actual size, unless ``is_stored`` is set. For a larger dimension, only
    the rows for the ``hot_keys`` most frequent keys are broadcast. The remaining facts are shuffled,
    and none of their keys can account for more than ``1 / hot_keys`` of all fact rows.
    """
    on = list(on)
    if not is_stored and not fits_broadcast(dim_df):
        dim_df = materialize(dim_df, "dimension")
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), on, how)
    top_keys_df = (
        fact_df.groupBy(*on).count().orderBy(desc("count")).limit(hot_keys).select(*on)
    )
    hot_keys_df = broadcast(materialize(top_keys_df, "hot-keys"))
    hot_rows_df = null_safe_join(fact_df, hot_keys_df, on, "semi").join(
        broadcast(dim_df.join(hot_keys_df, on, "semi")), on, how
    )
    return hot_rows_df.unionByName(
        null_safe_join(fact_df, hot_keys_df, on, "anti").join(dim_df, on, how)
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join (inner, left, semi or anti) using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())
