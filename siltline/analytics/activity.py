"""Revenue, signup and overall activity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.datasets import USER_EVENTS
from siltline.functions.times import day_of, month_of, week_of
from siltline.layers.staging import staged_rows
from siltline.operators.dedup import top_n_per_key
from siltline.operators.lookup import lookup_join
from siltline.operators.ordered import compute_exact_medians
from siltline.sources.tables import read_table

BUYERS_PER_COUNTRY = 10


def purchases_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by day, country, currency and payment method.

    Non-finite amounts are treated as null.
    """
    return (
        read_table(spark, data_dir, "staged_user_events")
        .filter("event_type = 'purchase'")
        .withColumn("amount", expr("if(abs(amount) < double('inf'), amount, NULL)"))
        .groupBy(
            expr(f"{day_of('event_date')} AS event_day"),
            "country",
            "currency",
            "payment_method",
        )
        .agg(
            expr("count(*) AS purchases"),
            expr("count(DISTINCT id) AS buyers"),
            expr("sum(amount) AS revenue"),
            expr("avg(amount) AS mean_amount"),
        )
    )


def de_signups_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count German signups by week and referrer, with share of the weekly total and median session duration."""
    signups = (
        read_table(spark, data_dir, "staged_user_events")
        .filter("country = 'DE' AND event_type = 'signup' AND event_date IS NOT NULL")
        .selectExpr(
            f"{week_of('event_date')} AS week_start", "referrer", "session_duration"
        )
    )
    weekly_totals = signups.groupBy("week_start").agg(expr("count(*) AS week_total"))
    referrer_stats = compute_exact_medians(
        signups, ["week_start", "referrer"], "session_duration"
    )
    return lookup_join(referrer_stats, weekly_totals, ["week_start"]).selectExpr(
        "week_start",
        "referrer",
        "row_count AS signups",
        "row_count / week_total AS share",
        "median AS median_duration",
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts, distinct accounts and mean session duration by month, country and event type.

    Events are pre-aggregated per account to avoid replicating every event for each rollup level.
    """
    dimensions = ("event_month", "country", "event_type")
    return (
        read_table(spark, data_dir, "staged_user_events")
        .withColumn("event_month", expr(month_of("event_date")))
        .groupBy(*dimensions, "id")
        .agg(
            expr("count(*) AS events"),
            expr("sum(double(session_duration)) AS duration"),
            expr("count(session_duration) AS timed_events"),
        )
        .rollup(*dimensions)
        .agg(
            expr(f"{len(dimensions)} - bit_count(grouping_id()) AS rollup_level"),
            expr("sum(events) AS event_count"),
            expr("count(DISTINCT id) AS accounts"),
            expr("try_divide(sum(duration), sum(timed_events)) AS mean_duration"),
        )
        .select("rollup_level", *dimensions, "event_count", "accounts", "mean_duration")
    )


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by purchase count in each country, computed from deduplicated RAW events."""
    purchases = read_table(spark, data_dir, "raw_user_events").filter(
        "event_type = 'purchase' AND id IS NOT NULL"
    )
    buyers = (
        staged_rows(purchases, USER_EVENTS)
        .groupBy("country", "id")
        .agg(expr("count(*) AS purchases"), expr("max(event_date) AS last_purchase"))
    )
    ranked = top_n_per_key(
        buyers, ["country"], ["purchases DESC", "id"], BUYERS_PER_COUNTRY, "buyer_rank"
    )
    return ranked.select("country", "buyer_rank", "id", "purchases", "last_purchase")
