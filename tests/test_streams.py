"""Streaming tests for restarts, micro-batch replay and late-arriving data."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from siltline import Dataset, Layers
from siltline.config import Staging, Subset
from siltline.plain_sql import get_job_sql
from siltline.sources.tables import read_table
from siltline.streaming import checkouts, events
from siltline.streaming.files import create_refresh_stream
from siltline.streaming.replay import TableReplay
from siltline.streaming.runner import Stream
from tests.support import assert_rows_equal, run_sql, write_tables

ITEMS_DATASET = Dataset(
    "items",
    "shop",
    "items",
    Staging(("id",)),
    subsets=(Subset("all_items"),),
    files_per_load=2,
)


def fail_after_first_write(stream: Stream) -> None:
    """Fail the stream after the sink writes but before Spark commits the batch, forcing a replay on restart."""

    def failing_sink(batch_df, batch_id):
        stream.sink(batch_df, batch_id)
        raise InterruptedError("stopped for the test")

    with pytest.raises(Exception, match="stopped for the test"):
        replace(stream, sink=failing_sink).start().awaitTermination()


def test_files_load_exactly_once_across_restarts_and_header_changes(
    lake, bucket, upload
):
    create_refresh_stream(Layers(lake, ITEMS_DATASET), bucket).catch_up()
    for i in range(3):
        upload(f"items/{i}.csv", "id", str(i))
    fail_after_first_write(create_refresh_stream(Layers(lake, ITEMS_DATASET), bucket))
    create_refresh_stream(Layers(lake, ITEMS_DATASET), bucket).catch_up()
    upload("items/day=1/_years late.csv", "colour,ID", "red,3")
    os.utime(upload.root / "items/day=1/_years late.csv", (0, 10**9))
    create_refresh_stream(Layers(lake, ITEMS_DATASET), bucket).catch_up()
    layers = Layers(lake, ITEMS_DATASET)
    for df in (layers.raw.table.read(), layers.curated.read("all_items")):
        assert_rows_equal(
            df.select("id", "colour"), [(0, None), (1, None), (2, None), (3, "red")]
        )


@pytest.mark.parametrize(
    "job",
    [
        events.stream_staging_upsert,
        events.stream_curated_revenue,
        events.stream_load_monitor,
        events.stream_new_payload_keys,
        events.stream_bounded_dedup,
        checkouts.stream_latest_checkouts,
    ],
)
def test_batch_replay_is_idempotent(spark, odd_data, monkeypatch, job):
    call_counter = iter(range(100))
    original_catch_up = Stream.catch_up

    def catch_up_with_injected_failure(stream: Stream) -> None:
        if next(call_counter) == 1:
            fail_after_first_write(stream)
        original_catch_up(stream)

    monkeypatch.setattr(Stream, "catch_up", catch_up_with_injected_failure)
    assert_rows_equal(job(spark, odd_data), run_sql(odd_data, get_job_sql(job))[1])


def run_dedup_stream(
    spark, lake, folder, input_events: list[tuple], batch_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate (day, account) events and return the emitted events and the account IDs in the final state."""
    rows = [
        {
            "id": account_id,
            "ingested_timestamp": datetime(2026, 3, 2) + timedelta(day),
            "file_row_number": day,
        }
        for day, account_id in input_events
    ]
    replay = TableReplay(
        read_table(
            spark, write_tables(folder, raw_user_events=rows), "raw_user_events"
        ),
        batch_expr,
    )
    output_table, state_table = (
        lake.table("curated", "shop", name) for name in ("firsts", "memory")
    )
    replay.run(
        events.maintain_deduplicated_events(
            replay.rows, output_table, state_table, lake.checkpoint("firsts")
        )
    )
    return output_table.read().select(
        "file_row_number", "id"
    ), state_table.read().select("id")


@pytest.mark.parametrize(
    "delivery",
    ["date(ingested_timestamp)", "if(file_row_number < 30, 10, file_row_number)"],
)
def test_dedup_state_expires_after_seven_days(spark, lake, tmp_path, delivery):
    input_events = [
        (0, 1),
        (0, 1),
        (0, None),
        (6, 1),
        (6, None),
        (6, 2),
        (13, 2),
        (14, None),
        (30, 3),
        (31, 1),
        (31, 3),
    ]
    output_df, state_df = run_dedup_stream(
        spark, lake, tmp_path, input_events, delivery
    )
    assert_rows_equal(
        output_df, [(0, 1), (0, None), (6, 2), (14, None), (30, 3), (31, 1)]
    )
    assert_rows_equal(state_df.distinct(), [(1,), (3,)])


def test_future_timestamp_does_not_evict_or_rewrite_state(spark, lake, tmp_path):
    input_events = [(0, 1), (9000, 2), (1, 1), (1, 3), (2, 3)]
    output_df, _ = run_dedup_stream(
        spark,
        lake,
        tmp_path,
        input_events,
        "if(id = 2, '0 later', string(file_row_number))",
    )
    assert_rows_equal(output_df, [(0, 1), (9000, 2), (1, 3)])
    assert not lake.table("curated", "shop", "memory").rewritten_since(1)


def test_very_late_event_is_not_dropped(spark, lake, tmp_path):
    output_df, _ = run_dedup_stream(
        spark, lake, tmp_path, [(0, 1), (90, 2)], "if(id = 1, 'second', 'first')"
    )
    assert_rows_equal(output_df, [(0, 1), (90, 2)])


def test_bounded_dedup_emits_every_key_without_duplicates_within_window(
    spark, odd_data
):
    output_rows = sorted(
        events.stream_bounded_dedup(spark, odd_data).collect(),
        key=lambda row: row.ingested_timestamp,
    )
    source_rows = read_table(spark, odd_data, "raw_user_events").collect()
    assert set(output_rows) <= set(source_rows)
    last_emitted_at = {}
    for row in output_rows:
        key = (row.id, row.event_type, row.event_date)
        assert row.ingested_timestamp - last_emitted_at.get(
            key, datetime.min
        ) > timedelta(days=7)
        last_emitted_at[key] = row.ingested_timestamp
    assert set(last_emitted_at) == {
        (row.id, row.event_type, row.event_date) for row in source_rows
    }
