"""Approximate reports from fixed-size sketches, using a single scan and a shuffle independent of cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.datasets import USER_EVENTS
from siltline.functions.sql_text import literal, quoted
from siltline.functions.times import day_of, month_label, month_of, seconds_between
from siltline.sources.tables import read_table
from siltline.storage.lake import Lake

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14

# Tracking 2,000 items bounds the count error at 0.2% of all rows, so this threshold includes every
# value with at least 1% of the rows and none with under 0.5%. At most 200 values can meet it.
MAX_TRACKED_ITEMS = 2000
HOT_KEY_MIN_RATIO = 0.0075
MAX_HOT_VALUES = 200
SKETCH_MERGE_PARALLELISM = 256

PERCENTILES = (50, 90, 99)
ACTIVITY_WINDOWS = (1, 7, 28)


def _distinct_sketch_expr(value_expr: str) -> str:
    """Build an HLL sketch aggregate. Values are hashed as the sketch supports few types and ignores empty strings."""
    return f"hll_sketch_agg(if({value_expr} IS NULL, NULL, xxhash64({value_expr})), {HLL_BITS})"


def build_column_summaries(df: DataFrame, period_expr: str) -> DataFrame:
    """Build a mergeable summary per column and period. Summaries from later loads can be appended."""
    summary_exprs = ", ".join(
        f"struct({literal(name.lower())} AS column_name, count({quoted(name)}) AS non_null_rows,"
        f" {_distinct_sketch_expr(quoted(name))} AS sketch)"
        for name in df.columns
    )
    periods_df = df.groupBy(expr(f"{period_expr} AS period")).agg(
        expr(f"array({summary_exprs}) AS summaries")
    )
    return periods_df.selectExpr("period", "inline(summaries)")


def estimate_cardinalities(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries into approximate distinct counts per column, for each period and overall ('all')."""
    return (
        summaries_df.selectExpr(
            "column_name",
            "explode(array(period, 'all')) AS period",
            "non_null_rows",
            "sketch",
        )
        .groupBy("column_name", "period")
        .agg(
            expr("sum(non_null_rows) AS non_null_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct"),
        )
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every RAW column per load month and overall, using stored summaries."""
    summary_table = Lake.scratch(spark).table(
        USER_EVENTS.databases.raw, USER_EVENTS.schema, "user_events_summaries"
    )
    summary_table.append(
        build_column_summaries(
            read_table(spark, data_dir, "raw_user_events"),
            month_label("ingested_timestamp"),
        )
    )
    return estimate_cardinalities(summary_table.read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in RAW key and filter columns that occur in about 1% or more of rows and so skew merges."""
    columns = ("id", "country", "event_type", "file_name")
    stack_args = ", ".join(f"{literal(name)}, string({name})" for name in columns)
    return (
        read_table(spark, data_dir, "raw_user_events")
        .selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, key_value)")
        # Merge in two stages so that no single task receives a sketch from every partition.
        .groupBy(
            "column_name",
            expr(f"spark_partition_id() % {SKETCH_MERGE_PARALLELISM} AS merger"),
        )
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {MAX_TRACKED_ITEMS}) AS sketch"),
            expr("count(*) AS total_rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
            expr("sum(total_rows) AS total_rows"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {MAX_HOT_VALUES})) AS (key_value, approx_rows)",
            "total_rows",
        )
        .filter(f"approx_rows >= {HOT_KEY_MIN_RATIO} * total_rows")
    )


def approx_ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of event-to-ingestion lag in seconds, per load month and platform."""
    lag_expr = f"bigint(floor({seconds_between('event_date', 'ingested_timestamp')}))"
    quantiles = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    return (
        read_table(spark, data_dir, "raw_user_events")
        .filter("event_date IS NOT NULL")
        .groupBy(
            expr(f"{month_of('ingested_timestamp')} AS load_month"), "source_platform"
        )
        .agg(
            expr("count(*) AS row_count"),
            expr(f"approx_percentile({lag_expr}, array({quantiles}), 10000) AS lags"),
        )
        .selectExpr(
            "*", f"inline(arrays_zip(array{PERCENTILES}, lags)) AS (pct, lag_seconds)"
        )
        .select("load_month", "source_platform", "pct", "row_count", "lag_seconds")
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active accounts over rolling 1-, 7- and 28-day windows, using one sketch per day."""
    active_count_exprs = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, accounts, NULL))) AS active_{days}d"
        )
        for days in ACTIVITY_WINDOWS
    )
    return (
        read_table(spark, data_dir, "staged_user_events")
        .filter("id IS NOT NULL AND event_date IS NOT NULL")
        .groupBy(expr(f"{day_of('event_date')} AS day"))
        .agg(
            expr("count(*) AS events"),
            expr(f"{_distinct_sketch_expr('id')} AS accounts"),
        )
        .selectExpr("*", f"explode(sequence(0, {max(ACTIVITY_WINDOWS) - 1})) AS age")
        .groupBy(expr("date_add(day, age) AS event_day"))
        .agg(expr("sum(if(age = 0, events, 0)) AS event_count"), *active_count_exprs)
        .filter("event_count > 0")
    )
