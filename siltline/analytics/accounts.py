"""Account analytics: sessionization, cohort retention, conversion funnels and identity resolution.

The data is heavily skewed by a shared guest account, so no job here sorts all of an account's events
in one partition. Events are pre-aggregated by time bucket, so the date range bounds the rows per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.functions.times import seconds_between, time_bucket, week_of
from siltline.operators.components import connected_components, relabel
from siltline.operators.lookup import lookup_join
from siltline.operators.ordered import sessionize
from siltline.sources.tables import read_table
from siltline.storage.scratch import materialize

SESSION_TIMEOUT_SECONDS = 1800
FUNNEL_WINDOW_HOURS = 720


def _read_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_user_events").filter(
        "id IS NOT NULL AND event_date IS NOT NULL"
    )


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events with a 30-minute inactivity timeout."""
    count_conditions = {
        "event_count": "true",
        "purchases": "event_type = 'purchase'",
        "logouts": "event_type = 'logout'",
    }
    return sessionize(
        _read_account_events(spark, data_dir),
        "id",
        "event_date",
        SESSION_TIMEOUT_SECONDS,
        count_conditions,
    ).selectExpr(
        "id",
        "session_start",
        "session_end",
        "event_count",
        "purchases",
        "logouts > 0 AS has_logout",
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly signup cohort that was active in each week from signup onwards."""
    weekly_active = (
        _read_account_events(spark, data_dir)
        .groupBy("id", expr(f"{week_of('event_date')} AS week"))
        .agg(
            expr("min(if(event_type = 'signup', event_date, NULL)) AS signup"),
            expr("max(event_date) AS latest"),
        )
        .selectExpr("*", "min(signup) OVER (PARTITION BY id) AS start")
        .filter("latest >= start")
        .selectExpr(f"{week_of('start')} AS cohort_week", "week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_offset")
        )
        .agg(expr("count(*) AS active_accounts"))
    )
    # Every account is active in its signup week, so that week's count is the cohort size.
    with_cohort_size = weekly_active.selectExpr(
        "*", "max(active_accounts) OVER (PARTITION BY cohort_week) AS cohort_size"
    )
    return with_cohort_size.selectExpr(
        "*", "active_accounts / cohort_size AS retention"
    )


def _min_if(value: str, condition: str, window: str = "") -> str:
    return f"min(if({condition}, {value}, NULL)) {window}"


def signup_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day conversion funnel from signup to login to purchase, by signup country.

    Events are pre-aggregated per account and hour, recording the funnel steps reached in that hour
    for each stage the account could be in when the hour starts.
    """
    is_signup, is_login, is_purchase = (
        f"event_type = '{name}'" for name in ("signup", "login", "purchase")
    )
    hour_window = "OVER (PARTITION BY id, hour)"
    account_window = "OVER (PARTITION BY id)"
    hourly_steps = (
        _read_account_events(spark, data_dir)
        .filter(f"{is_signup} OR {is_login} OR {is_purchase}")
        .selectExpr(
            "id",
            "country",
            "event_type",
            "event_date AS at",
            f"{time_bucket('event_date', 3600)} AS hour",
        )
        .selectExpr(
            "*",
            f"{_min_if('at', is_signup, hour_window)} AS signup",
            f"{_min_if('at', is_login, hour_window)} AS login",
        )
        .selectExpr(
            "*",
            f"{_min_if('at', f'{is_login} AND at > signup', hour_window)} AS login_after_signup",
        )
        .groupBy("id", "hour", "login", "login_after_signup")
        .agg(
            expr(f"{_min_if('struct(at, hour, country)', is_signup)} AS signup"),
            expr(f"{_min_if('at', is_purchase)} AS purchase"),
            expr(
                f"{_min_if('at', f'{is_purchase} AND at > login')} AS purchase_after_login"
            ),
            expr(
                f"{_min_if('at', f'{is_purchase} AND at > login_after_signup')} AS purchase_after_both"
            ),
        )
    )
    next_steps_sql = """CASE
        WHEN hour = start.hour THEN struct(login_after_signup AS at, hour, purchase_after_both AS purchase)
        WHEN hour > start.hour THEN struct(login AS at, hour, purchase_after_login AS purchase)
    END"""
    conversion_times = (
        hourly_steps.selectExpr("*", f"min(signup) {account_window} AS start")
        .filter("start IS NOT NULL")
        .selectExpr("*", f"{next_steps_sql} AS steps")
        .selectExpr(
            "*",
            f"{_min_if('steps', 'steps.at IS NOT NULL', account_window)} AS comeback",
        )
        .groupBy("id", "start", "comeback")
        .agg(expr(f"{_min_if('purchase', 'hour > comeback.hour')} AS later_purchase"))
        .selectExpr(
            "start.country",
            f"{seconds_between('start.at', 'comeback.at')} AS to_return",
            f"{seconds_between('start.at', 'coalesce(comeback.purchase, later_purchase)')} AS to_purchase",
        )
    )
    max_seconds = FUNNEL_WINDOW_HOURS * 3600
    return conversion_times.groupBy("country").agg(
        expr("count(*) AS signed_up"),
        expr(f"count_if(to_return <= {max_seconds}) AS returned"),
        expr(f"count_if(to_purchase <= {max_seconds}) AS purchased"),
        expr(
            f"avg(if(to_purchase <= {max_seconds}, double(to_purchase), NULL)) / 3600 AS mean_hours_to_purchase"
        ),
    )


def account_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared payload ``user_id``.

    Each user's accounts are linked to that user's lowest account id rather than pairwise.
    """
    events = read_table(spark, data_dir, "staged_user_events")
    account_users = materialize(
        events.filter("id IS NOT NULL").select("id", "user_id").distinct(), "uses"
    )
    canonical_accounts = (
        account_users.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(expr("min(id) AS home"))
    )
    edges = lookup_join(
        account_users.filter("user_id IS NOT NULL"), canonical_accounts, ["user_id"]
    ).selectExpr("id AS node", "home AS other")
    accounts = (
        account_users.selectExpr("id", "0 AS users")
        .union(canonical_accounts.selectExpr("home", "1"))
        .groupBy("id")
        .agg(expr("sum(users) AS users"))
        .selectExpr("*", "id AS component")
    )
    accounts = relabel(accounts, "component", connected_components(edges))
    groups = accounts.groupBy("component").agg(
        expr("min(id) AS group_id"),
        expr("count(*) AS group_accounts"),
        expr("sum(users) AS group_users"),
    )
    return lookup_join(accounts, groups, ["component"]).select(
        "id", "group_id", "group_accounts", "group_users"
    )
