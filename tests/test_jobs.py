"""Tests for built-in jobs against their reference SQL, on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
import yaml
from pyspark.sql import DataFrame, DataFrameWriter

from siltline.job_list import discover_jobs
from siltline.jobs.loads import quarantine_repair
from siltline.plain_sql import get_job_sql, with_ctes
from tests.support import assert_rows_equal, physical_plan, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_job_sql(job))
RESULT_COLUMNS = yaml.safe_load(
    Path(__file__).with_name("result_columns.yaml").read_text()
)

# These jobs report on a fixed list of columns or keys, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "primary_key_candidates": 15,
    "staging_column_profile": 19,
    "staging_schema_evolution": 21,
}


def assert_efficient_plan(df: DataFrame) -> None:
    plan = physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def assert_expected_schema(job_name: str, df: DataFrame) -> None:
    if job_name in RESULT_COLUMNS:
        assert ", ".join(map(" ".join, df.dtypes)) == RESULT_COLUMNS[job_name]


@pytest.fixture(scope="module")
def outcomes(request, spark, small_data, odd_data, empty_data):
    """Run the selected cases in a thread pool, since query planning dominates the runtime of small jobs.

    Also check the physical plan of every Parquet write.
    """
    data_dirs = {"small": small_data, "odd": odd_data, "empty": empty_data}

    def run_job(name: str, data: str):
        result_df = JOBS[name](spark, data_dirs[data])
        return result_df, result_df.collect(), data_dirs[data]

    def checked_write(
        writer: DataFrameWriter, path: str, original_write=DataFrameWriter.parquet
    ) -> None:
        assert_efficient_plan(writer._df)
        original_write(writer, path)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        pool = ThreadPoolExecutor(4)
        yield {
            (case["name"], case["data"]): pool.submit(run_job, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", ["custom_lineage_columns"])
def test_configured_lineage_is_computed_for_every_record(outcomes, name, data):
    result_df, rows, data_dir = outcomes[name, data].result()
    query = """
        SELECT id, event_type, event_date, TIMESTAMP '2026-12-01', file_name, file_row_number::DECIMAL(38,0),
               modified_at::DATE, parse_dirpath(file_name), file_name || '#' || file_row_number
        FROM landed_events"""
    assert_rows_equal(
        [row[:-1] for row in rows], run_sql(data_dir, with_ctes(query))[1]
    )
    keys = {(row.source_path, row.content_key) for row in rows if row.content_key}
    assert len(keys) == len({row.source_path for row in rows})
    assert_expected_schema(name, result_df)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_tables(outcomes, name, data):
    result_df, rows, _ = outcomes[name, data].result()
    assert result_df.columns
    assert_expected_schema(name, result_df)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_quarantine_repair_recovers_records_from_typical_data(spark, medium_data):
    _, expected = run_sql(medium_data, get_job_sql(quarantine_repair))
    assert expected
    assert_rows_equal(quarantine_repair(spark, medium_data), expected)
