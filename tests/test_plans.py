"""Physical plan tests for predicate pushdown, column pruning and shuffle counts."""

from __future__ import annotations

import pytest

from siltline.job_list import discover_jobs
from siltline.session import settings
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, small_data):
    def get_plan(job_name: str) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            return physical_plan(discover_jobs()[job_name](spark, small_data))

    return get_plan


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("first_purchase_per_day", "EqualTo(event_type,purchase)"),
        ("top_buyers", "EqualTo(event_type,purchase)"),
        ("purchases_daily_revenue", "EqualTo(event_type,purchase)"),
        ("de_signups_by_referrer", "EqualTo(country,DE)"),
        ("row_number_gaps", "GreaterThanOrEqual(file_row_number,1)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name, unread",
    [
        ("dedup_by_key", "event_metadata"),
        ("late_arrival_report", "event_metadata"),
        ("staging_as_of", "basket"),
        ("account_sessions", "referrer"),
        ("top_buyers", "session_duration"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    assert unread not in plan_of(name)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("json_extract_fields", 0),
        ("json_flatten_entries", 0),
        ("json_flatten_two_columns", 0),
        ("dedup_by_key", 1),
        ("first_purchase_per_day", 1),
        ("ignored_corrections", 1),
        ("account_sessions", 2),
        ("signup_purchase_funnel", 3),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles
