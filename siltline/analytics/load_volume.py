"""Anomaly detection on daily load volume to identify outages and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.functions.times import day_of
from siltline.sources.tables import read_table

ANOMALY_DEVIATIONS = 3


def learned_load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily row counts with per-weekday intercepts and a shared linear trend, and flag outlier days.

    RAW is aggregated to one row per day first, so the date range bounds the window sizes. Centring
    time and row count within each weekday gives the least-squares fit in closed form.
    """
    raw_events = read_table(spark, data_dir, "raw_user_events")
    daily_counts = raw_events.groupBy(
        expr(f"{day_of('ingested_timestamp')} AS day")
    ).count()
    weekday_window = "OVER (PARTITION BY weekday(load_day))"
    return (
        daily_counts.selectExpr(
            "*", "coalesce(lead(day) OVER (ORDER BY day) - 1, day) AS quiet_until"
        )
        .selectExpr(
            "*", "explode(sequence(unix_date(day), unix_date(quiet_until))) AS day_no"
        )
        .selectExpr(
            "date_from_unix_date(day_no) AS load_day",
            "day_no",
            "if(day_no = unix_date(day), count, 0) AS row_count",
        )
        .selectExpr(
            "*",
            f"avg(row_count) {weekday_window} AS level",
            f"day_no - avg(day_no) {weekday_window} AS time",
        )
        .selectExpr(
            "*",
            "try_divide(sum(time * (row_count - level)) OVER (), sum(time * time) OVER ()) AS trend",
        )
        .selectExpr(
            "load_day",
            "row_count",
            "level + coalesce(trend, 0) * time AS expected_rows",
        )
        .selectExpr("*", "abs(row_count - expected_rows) AS miss")
        .selectExpr(
            "*",
            f"miss > greatest(1, {ANOMALY_DEVIATIONS} * sqrt(avg(miss * miss) OVER ())) AS is_anomaly",
        )
        .drop("miss")
    )
