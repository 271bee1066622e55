"""Tests for shuffles, broadcasts and writes in merges, repairs and reports. All events are synthetic."""

from __future__ import annotations

import re
from urllib.parse import unquote

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from siltline.config import JsonField
from siltline.datasets import LOAD_ORDER, PAYLOAD, USER_EVENTS
from siltline.layers.columns import select_inference_files
from siltline.layers.staging import StagingLayer
from siltline.operators.profile import compare_candidate_keys
from siltline.session import settings
from siltline.sources.csv_scan import read_csv
from tests.support import assert_rows_equal, physical_plan


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str]]:
    """Capture the output path and physical plan of each Parquet write."""
    captured = []

    def record_write(
        writer: DataFrameWriter, path: str, original_write=DataFrameWriter.parquet
    ) -> None:
        captured.append((path, physical_plan(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return captured


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower size thresholds and disable auto-broadcast so small inputs use the large-table code paths."""
    monkeypatch.setattr("siltline.layers.keyed.WELL_SIZED_FILE", 1)
    monkeypatch.setattr("siltline.operators.placement.MOST_ROWS_PER_TASK", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def events(spark, start: int, end: int, day: int = 1) -> DataFrame:
    return spark.range(start, end).selectExpr(
        "id",
        "'login' AS event_type",
        "make_timestamp_ntz(2026, 1, 5 + 7 * (id % 3), 0, 0, 0) AS event_date",
        f"to_json(named_struct('amount', {day}, 'campaign', string(id))) AS event_metadata",
        f"make_timestamp_ntz(2026, 2, {day}, 0, 0, 0) AS ingested_timestamp",
        f"concat({day}, '-', id % 5, '.csv') AS file_name",
        "id AS file_row_number",
    )


def test_backfill_does_not_broadcast_raw_table(spark, lake, writes):
    raw_df = events(spark, 0, 30)
    StagingLayer(lake, USER_EVENTS).merge(raw_df)
    staging = StagingLayer(
        lake, USER_EVENTS.with_fields(PAYLOAD, JsonField("campaign", "campaign"))
    )
    staging.backfill(raw_df)
    assert "Broadcast" not in writes[-1][1]
    assert_rows_equal(
        staging.table.read().select("id", "campaign"), [(i, str(i)) for i in range(30)]
    )


@pytest.mark.parametrize("count, tasks", [(400, 13), (800, 25)])
def test_key_comparison_parallelism_scales_with_row_count(
    spark, monkeypatch, writes, count, tasks
):
    monkeypatch.setattr("siltline.operators.profile.GROUPS_PER_TASK", 100)
    df = spark.range(count).selectExpr("id div 2 AS a", "nullif(id div 2 % 2, 0) AS b")
    half = count // 2
    expected = [
        ("a", half, half, 2, 0),
        ("b", 2, count - 2, half, half),
        ("a,b", half, half, 2, half),
    ]
    assert_rows_equal(compare_candidate_keys(df, ["a", "b"]), expected)
    for pattern in (
        r"rangepartitioning\(.*, (\d+)\)",
        r"hashpartitioning\(.*spark_grouping_id.*, (\d+)\)",
    ):
        assert int(re.search(pattern, writes[-1][1])[1]) >= tasks


def test_merge_shuffles_each_side_once_and_bounds_task_size_and_file_count(
    spark, lake, writes, as_if_large
):
    staging = StagingLayer(lake, USER_EVENTS)
    staging.merge(events(spark, 0, 650))
    rows_per_file = [
        row[1]
        for row in staging.table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert len(rows_per_file) <= 7 + 2 and max(rows_per_file) < 130
    staging.merge(events(spark, 600, 900, day=2))
    assert [count_shuffles(plan) for _, plan in writes] == [1, 2, 2]
    assert_rows_equal(
        staging.table.read().groupBy("amount").count(), [(1.0, 600), (2.0, 300)]
    )


def test_skewed_key_is_partially_deduplicated_before_shuffle(
    spark, lake, writes, as_if_large
):
    staging = StagingLayer(lake, USER_EVENTS)
    staging.merge(
        events(spark, 0, 900).selectExpr("* EXCEPT (id)", "bigint(NULL) AS id")
    )
    assert re.search(
        "WindowGroupLimit.*Partial", writes[-1][1].rpartition(" Exchange ")[2]
    )
    assert_rows_equal(
        staging.table.read().select("id", "file_row_number"),
        [(None, 0), (None, 5), (None, 10)],
    )


def test_replayed_merge_writes_no_intermediate_values(spark, lake, writes):
    staging = StagingLayer(lake, USER_EVENTS)
    staging.merge(events(spark, 0, 30))
    actions_df = staging.merge(events(spark, 0, 30))
    assert_rows_equal(
        spark.read.parquet(writes[-1][0]).selectExpr(
            "count(file_name)", "count(amount)"
        ),
        [(0, 0)],
    )
    assert_rows_equal(
        actions_df.select("id", "_action"), [(i, "updated") for i in range(30)]
    )


def test_withdraw_does_not_shuffle_retained_rows(spark, lake, writes, as_if_large):
    staging = StagingLayer(lake, USER_EVENTS)
    raw_table = lake.table("raw", "shop", "events")
    raw_table.append(events(spark, 50, 300, day=2))
    staging.merge(events(spark, 0, 100).union(raw_table.read()))
    staging.withdraw("day(ingested_timestamp) = 1", raw_table)
    plan_above_scan = writes[-1][1].partition("FileScan")[0]
    assert "Union" in plan_above_scan and count_shuffles(plan_above_scan) == 0
    assert_rows_equal(
        staging.table.read().select("id", "amount"), [(i, 2.0) for i in range(50, 300)]
    )


def test_batch_merges_keep_files_sorted_by_load_order(spark, lake):
    staging = StagingLayer(lake, USER_EVENTS)
    for start, day in [(0, 2), (40, 1)]:
        staging.merge_batch(events(spark, start, start + 60, day))
    assert staging.table.read().count() == 100
    for file in staging.table.read().inputFiles():
        load_order_keys = (
            spark.read.parquet(unquote(file)).select(*LOAD_ORDER).collect()
        )
        assert load_order_keys == sorted(load_order_keys)


def test_actions_are_joined_by_partition_without_broadcast(spark, lake):
    staging = StagingLayer(lake, USER_EVENTS)
    staging.merge(events(spark, 0, 30))
    df = staging.with_actions(staging.merge(events(spark, 20, 35, day=2)))
    plan = physical_plan(df)
    assert (
        "SortMergeJoin" in plan
        and "hashpartitioning" not in plan
        and count_shuffles(plan) == 2
    )
    assert_rows_equal(
        df.groupBy("_action").count(), [("kept", 20), ("updated", 10), ("inserted", 5)]
    )


def test_many_small_files_are_scanned_once(bucket, upload):
    for i in range(500):
        upload(f"in/{i}.csv", "id", f"{i}a", "", f"{i}b")
    batch = bucket.first_files(bucket.files("in/", [".csv"]), 500)
    df = read_csv(batch, USER_EVENTS.dialect).by_name(["id"])
    assert "FileScan text" not in physical_plan(df)
    assert_rows_equal(
        df,
        [
            (f"in/{n}.csv", row, f"{n}{suffix}")
            for n in range(500)
            for row, suffix in [(1, "a"), (2, "b")]
        ],
    )


def test_batch_ranking_does_not_decode_payload_columns(spark, lake, writes):
    staging = StagingLayer(lake, USER_EVENTS)
    staging.merge_batch(events(spark, 0, 30, day=2))
    staging.merge_batch(events(spark, 20, 40))
    (plan,) = (plan for path, plan in writes if "/matches-" in path)
    ranking_plan = plan.partition(" Window ")[2].partition(" Exchange ")[0]
    assert (
        "Join" in ranking_plan
        and "amount" not in ranking_plan
        and "user_id" not in ranking_plan
    )
    assert_rows_equal(
        staging.table.read().groupBy("amount").count(), [(2.0, 20), (1.0, 20)]
    )


def test_backlog_schema_inference_skips_duplicate_headers(bucket, upload, monkeypatch):
    scanned_files = []

    def record_scan(batch, dialect):
        scanned_files.extend(batch.names)
        return read_csv(batch, dialect)

    monkeypatch.setattr("siltline.layers.columns.read_csv", record_scan)
    contents = (
        [("id", "1")] * 8
        + [(" ", "id", "1")] * 6
        + [(" ", "id,hidden", "1,2"), ("id,late", "1,2")]
    )
    names = [f"in/{i:02d}.csv" for i in range(len(contents))]
    for name, lines in zip(names, contents):
        upload(name, *lines)
    inference_files = select_inference_files(
        bucket, bucket.batches(bucket.files("in/", [".csv"]), 100), USER_EVENTS
    )
    assert inference_files.names == names[:5] + names[-2:]
    assert scanned_files == names[:5] + names[8:]
