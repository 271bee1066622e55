"""Order-dependent operations for groups too large to sort in a single task.

Each operation splits a group into range buckets on its ordering column. Rows are processed within
their bucket, and only one summary row per bucket is combined across the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from siltline.functions.sql_text import quoted_list
from siltline.functions.times import time_bucket
from siltline.operators.lookup import null_safe_join

NUMBERS_PER_BUCKET = 4096


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], seq_column: str
) -> DataFrame:
    """Return the missing ranges (``gap_start``, ``gap_end``) between 1 and each group's maximum sequence number."""
    buckets = df.filter(f"{seq_column} >= 1").groupBy(
        *keys, expr(f"{seq_column} div {NUMBERS_PER_BUCKET} AS stretch")
    )
    adjacent_pairs = (
        "transform(present, (this, i) -> struct(get(present, i - 1) AS previous, this))"
    )
    within_bucket_df = buckets.agg(
        expr(f"sort_array(collect_set({seq_column})) AS present")
    ).selectExpr(
        *keys,
        f"inline(filter({adjacent_pairs}, pair -> pair.this - pair.previous > 1)) AS (previous, this)",
    )
    cross_bucket_df = buckets.agg(
        F.min(seq_column).alias("this"), F.max(seq_column).alias("greatest")
    ).selectExpr(
        *keys,
        f"lag(greatest, 1, 0) OVER (PARTITION BY {quoted_list(keys)} ORDER BY stretch) AS previous",
        "this",
    )
    return (
        within_bucket_df.unionByName(cross_bucket_df)
        .filter("this - previous > 1")
        .selectExpr(*keys, "previous + 1 AS gap_start", "this - 1 AS gap_end")
    )


def build_validity_periods(
    versions_df: DataFrame,
    key: str,
    time_column: str,
    value_column: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Merge each key's consecutive versions with equal values (null-safe) into SCD Type 2 validity periods.

    ``versions_df`` must have at most one row per key and time, neither null. The result has the key, the
    value, a 1-based ``version_no``, ``valid_from``, and ``valid_to``, which is null for the last period.
    """
    versions_df = versions_df.selectExpr(
        key,
        time_column,
        value_column,
        f"{time_bucket(time_column, bucket_seconds)} AS stretch",
    )
    bucket_window = f"OVER (PARTITION BY {key}, stretch ORDER BY {time_column})"
    period_starts_df = (
        versions_df.selectExpr(
            "*",
            f"lag({time_column}) {bucket_window} IS NULL OR NOT lag({value_column}) {bucket_window} <=> {value_column} AS starts",
        )
        .filter("starts")
        .selectExpr(
            "*",
            f"row_number() {bucket_window} AS local_no",
            f"lead({time_column}) {bucket_window} AS local_end",
        )
    )
    key_window = f"PARTITION BY {key} ORDER BY stretch"
    later_buckets_window = (
        f"OVER ({key_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    buckets_df = (
        period_starts_df.groupBy(key, "stretch")
        .agg(
            expr("count(*) AS periods"),
            expr(
                f"min_by(struct({time_column} AS start, local_end AS end, {value_column} AS value), local_no) AS opening"
            ),
            expr(f"max_by(struct({value_column} AS value), local_no) AS closing"),
        )
        .withColumn("before", expr(f"lag(closing) OVER ({key_window})"))
        .withColumn(
            "continues",
            expr("int(before IS NOT NULL AND before.value <=> opening.value)"),
        )
        .selectExpr(
            key,
            "stretch",
            "continues",
            f"sum(periods - continues) OVER ({key_window}) - periods AS earlier_periods",
            f"min(if(continues = 1, opening.end, opening.start)) {later_buckets_window} AS next_start",
        )
    )
    return (
        period_starts_df.join(buckets_df, [key, "stretch"])
        .filter("local_no > continues")
        .selectExpr(
            key,
            "int(earlier_periods + local_no) AS version_no",
            value_column,
            f"{time_column} AS valid_from",
            "coalesce(local_end, next_start) AS valid_to",
        )
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's ``row_count`` and the exact ``median`` of its finite non-null values, as a double.

    Values are first counted in narrow logarithmic buckets. Only buckets containing a middle value are then sorted.
    """
    bucket_expr = (
        f"floor(sign({value_column}) * log1p(abs({value_column})) * 256) AS band"
    )
    counts_df = df.groupBy(
        *keys, expr(bucket_expr), col(value_column).alias("value")
    ).agg(expr("count(*) AS copies"))
    partition_by = f"PARTITION BY {quoted_list(keys)}"
    median_buckets_df = (
        counts_df.groupBy(*keys, "band")
        .agg(
            expr("sum(copies) AS band_rows"),
            expr("sum(if(value IS NULL, 0, copies)) AS band_values"),
        )
        .selectExpr(
            "*",
            f"sum(band_rows) OVER ({partition_by}) AS row_count",
            f"sum(band_values) OVER ({partition_by}) AS total",
            f"sum(band_values) OVER ({partition_by} ORDER BY band) - band_values AS below",
        )
        .filter("2 * below <= total AND total <= 2 * (below + band_values)")
    )
    return (
        null_safe_join(counts_df, median_buckets_df, [*keys, "band"], "inner")
        .selectExpr(
            "*",
            f"below + sum(copies) OVER ({partition_by}, band ORDER BY value) AS up_to",
        )
        .filter(
            "value IS NULL OR (2 * (up_to - copies) <= total AND total <= 2 * up_to)"
        )
        .groupBy(*keys, "row_count")
        .agg(expr("avg(double(value)) AS median"))
    )


def sessionize(
    events_df: DataFrame,
    key: str,
    time_column: str,
    gap_seconds: int,
    count_conditions: dict[str, str],
) -> DataFrame:
    """Split each key's events into sessions at every inactivity gap longer than ``gap_seconds``.

    The result has the key, ``session_start``, ``session_end`` and a count of matching events for each
    entry in ``count_conditions``. Events in the same ``gap_seconds``-wide time bucket always belong to
    the same session, so they are pre-aggregated before the shuffle.
    """
    buckets_df = events_df.groupBy(
        key, expr(f"{time_bucket(time_column, gap_seconds)} AS stretch")
    ).agg(
        F.min(time_column).alias("session_start"),
        F.max(time_column).alias("session_end"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
    )
    key_window = f"OVER (PARTITION BY {key} ORDER BY stretch)"
    exceeds_gap = f"session_start - lag(session_end) {key_window} > INTERVAL {gap_seconds} SECONDS"
    return (
        buckets_df.selectExpr("*", f"{exceeds_gap} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) {key_window} AS session")
        .groupBy(key, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        .drop("session")
    )
