"""Tests for approximate aggregates against exact results, and for lineage that SQL cannot express."""

from __future__ import annotations

import pytest

from siltline.jobs.loads import raw_load_user_events
from siltline.plain_sql import with_ctes
from siltline.reports import sketches
from tests.support import run_sql, write_tables


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, with_ctes(query))[1]


def close_to(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_cardinality(spark, data):
    exact_rows = run_exact_query(
        data,
        """SELECT column_name, coalesce(month, 'all'), count(value), count(DISTINCT value)
           FROM (SELECT strftime(ingested_timestamp, '%Y-%m') AS month, COLUMNS(*)::VARCHAR FROM raw_user_events)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE month)))
           GROUP BY column_name, ROLLUP (month)""",
    )
    estimates = {
        row[:3]: row.approx_distinct
        for row in sketches.approx_column_cardinality(spark, data).collect()
    }
    assert estimates == {row[:3]: close_to(row[3]) for row in exact_rows}


def test_column_summaries_merge_across_loads(spark):
    summaries = [
        sketches.build_column_summaries(spark.range(start, start + 30_000), "'may'")
        for start in (0, 20_000)
    ]
    merged = (
        sketches.estimate_cardinalities(summaries[0].union(summaries[1]))
        .filter("period = 'all'")
        .first()
    )
    assert (merged.non_null_rows, merged.approx_distinct) == (60_000, close_to(50_000))


def assert_hot_keys(spark, data_dir):
    counts = run_exact_query(
        data_dir,
        """SELECT column_name, value, count(*)
           FROM (SELECT id::VARCHAR AS id, country, event_type, file_name FROM raw_user_events)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL""",
    )
    total = sum(count for *_, count in counts) // 4
    hot_keys = {
        row[:2]: row for row in sketches.approx_hot_keys(spark, data_dir).collect()
    }
    for column, value, count in counts:
        if (column, value) in hot_keys:
            assert count >= 0.005 * total
            assert hot_keys[column, value][2:] == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.01 * total


def test_hot_keys(spark, data):
    assert_hot_keys(spark, data)


def test_hot_keys_in_high_cardinality_column(spark, tmp_path):
    rows = [
        {"id": -1 if n % 100 == 0 else -2 if n % 201 == 0 else n, "file_name": ""}
        for n in range(60_000)
    ]
    assert_hot_keys(spark, write_tables(tmp_path, raw_user_events=rows))


def test_lag_percentiles(spark, data):
    exact_rows = run_exact_query(
        data,
        """SELECT date_trunc('month', ingested_timestamp)::DATE, source_platform,
                  list_sort(list(floor(
                      (epoch_us(ingested_timestamp) - epoch_us(event_date))::DECIMAL(30,0) * 0.000001)))
           FROM raw_user_events WHERE event_date IS NOT NULL GROUP BY ALL""",
    )
    lags = {row[:2]: row[2] for row in exact_rows}
    rows = sketches.approx_ingest_lag_percentiles(spark, data).collect()
    assert len(rows) == 3 * len(lags)
    for month, platform, percentile, count, lag in rows:
        assert count == len(lags[month, platform])
        ranks = [
            rank
            for rank, value in enumerate(lags[month, platform], start=1)
            if value == lag
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def test_active_accounts(spark, data):
    exact_rows = run_exact_query(
        data,
        """SELECT day, count(*) FILTER (age = 0), count(DISTINCT id) FILTER (age < 1),
                  count(DISTINCT id) FILTER (age < 7), count(DISTINCT id)
           FROM (SELECT id, age, event_date::DATE + age::INT AS day FROM account_events, range(28) ages(age))
           GROUP BY day HAVING min(age) = 0""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in sketches.approx_active_accounts(spark, data).collect()
    }
    assert estimates == {row[:2]: tuple(map(close_to, row[2:])) for row in exact_rows}
