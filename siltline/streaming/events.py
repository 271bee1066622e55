"""Incrementally update tables from a stream of RAW events.

Rows may arrive in any order. Each ``maintain_*`` function takes any streaming DataFrame; each
``stream_*`` job runs it on a replay of the stored RAW table and returns the final table.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window

from siltline.config import Flatten
from siltline.datasets import (
    EVENT_COLUMNS,
    EVENT_KEY,
    LOAD_ORDER,
    LINEAGE_COLUMNS,
    PAYLOAD,
    PAYLOAD_COLUMNS,
    PAYLOAD_FIELDS,
    PAYLOAD_NAMES,
    USER_EVENTS,
)
from siltline.functions.json_values import is_non_empty_text
from siltline.functions.sql_text import any_of, literal_list, quoted_list
from siltline.functions.times import day_of, month_label, time_bucket, week_of
from siltline.layers.keyed import KeyedTable
from siltline.layers.staging import StagingLayer
from siltline.operators.flatten import explode_object_entries
from siltline.sources.tables import read_table, align_to_schema
from siltline.storage.lake import Lake
from siltline.storage.table import Table, partition_of
from siltline.streaming.replay import TableReplay
from siltline.streaming.runner import LARGE_STATE_CONF, Stream, small_state_conf

DEDUP_WINDOW_DAYS = 7
DEDUP_WINDOW_SECONDS = DEDUP_WINDOW_DAYS * 24 * 3600
DEDUP_WINDOW_INTERVAL = f"INTERVAL {DEDUP_WINDOW_SECONDS} SECONDS"

# One narrow row per purchase, with just enough columns to tell whether a late row supersedes a counted one.
COUNTED_PURCHASES = replace(USER_EVENTS, name="counted_purchases").with_staging(
    exclude_columns=(
        PAYLOAD,
        "name",
        "country",
        "source_platform",
        "file_checksum",
        "file_last_modified",
    ),
    flatten=(
        Flatten(
            PAYLOAD,
            tuple(
                field
                for field in PAYLOAD_FIELDS
                if field.alias in ("amount", "currency")
            ),
        ),
    ),
    partition_by=week_of("event_date"),
)


def _curated_table(lake: Lake, name: str) -> Table:
    return lake.table(USER_EVENTS.databases.curated, USER_EVENTS.schema, name)


def maintain_staging(
    events_df: DataFrame, staging: StagingLayer, checkpoint_dir: str
) -> Stream:
    """Merge each micro-batch into STAGING. An incoming row replaces a stored row only if it sorts before it."""
    return Stream(
        events_df, lambda batch_df, _: staging.merge_batch(batch_df), checkpoint_dir
    )


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into STAGING, keeping the earliest-ingested row per key even if it arrives last."""
    replay = TableReplay(read_table(spark, data_dir, "raw_user_events"))
    lake = Lake.scratch(spark)
    staging = StagingLayer(lake, USER_EVENTS)
    replay.run(maintain_staging(replay.rows, staging, lake.checkpoint("staging")))
    output_schema = f"{EVENT_COLUMNS}, {PAYLOAD_COLUMNS}, ingested_timestamp timestamp_ntz, {LINEAGE_COLUMNS}"
    return align_to_schema(staging.table.read(), output_schema)


def maintain_revenue(
    events_df: DataFrame,
    purchase_staging: StagingLayer,
    revenue_table: Table,
    checkpoint_dir: str,
) -> Stream:
    """Maintain revenue per day and currency, counting each purchase once using its earliest row.

    A late-arriving row can supersede one that was already counted, which a running sum cannot retract.
    The deduplicated purchases are therefore stored, and the weeks affected by each batch are recomputed.
    """

    def update_revenue(batch_df: DataFrame, _: int) -> None:
        purchase_staging.merge_batch(batch_df)
        changed_weeks = set(
            map(
                partition_of,
                purchase_staging.table.changed_since(
                    revenue_table.current.notes.get("counted_version", 0)
                ),
            )
        )
        revenue_df = (
            purchase_staging.table.read(changed_weeks)
            .groupBy(expr(f"{day_of('event_date')} AS event_day"), "currency")
            .agg(expr("count(*) AS purchases"), expr("sum(amount) AS revenue"))
        )
        folders = revenue_table.write(revenue_df, week_of("event_day"))
        revenue_table.commit(
            folders,
            replacing=changed_weeks,
            schema=revenue_df.schema,
            counted_version=purchase_staging.table.current.number,
        )

    return Stream(
        events_df.filter("event_type = 'purchase' AND event_date IS NOT NULL"),
        update_revenue,
        checkpoint_dir,
    )


def stream_curated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return daily purchase revenue per currency, counting redelivered purchases once."""
    replay = TableReplay(read_table(spark, data_dir, "raw_user_events"))
    lake = Lake.scratch(spark)
    revenue_table = _curated_table(lake, "daily_revenue")
    replay.run(
        maintain_revenue(
            replay.rows,
            StagingLayer(lake, COUNTED_PURCHASES),
            revenue_table,
            lake.checkpoint("revenue"),
        )
    )
    return align_to_schema(
        revenue_table.read(),
        "event_day date, currency string, purchases bigint, revenue double",
    )


def maintain_load_monitor(
    events_df: DataFrame, table: Table, checkpoint_dir: str
) -> Stream:
    """Count rows and data quality issues in 24-hour ingestion-time windows that slide every 6 hours.

    There is no watermark, so late rows are never dropped; the state grows by just four rows per day.
    """
    metrics_df = (
        events_df.selectExpr(
            "ingested_timestamp",
            f"{any_of(f'{name} IS NULL' for name in EVENT_KEY)} AS null_key",
            f"NOT {is_non_empty_text(PAYLOAD)} AS no_payload",
            "ingested_timestamp - event_date > INTERVAL 168 HOURS AS late",
        )
        .groupBy(window("ingested_timestamp", "24 hours", "6 hours"))
        .agg(
            expr("count(*) AS row_count"),
            *(
                expr(f"count_if({issue}) AS {issue}_rows")
                for issue in ("null_key", "no_payload", "late")
            ),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    target_table = KeyedTable(table, ["window_start"])
    return Stream(
        metrics_df,
        lambda updates_df, _: target_table.upsert(updates_df),
        checkpoint_dir,
        "update",
        small_state_conf(table.spark),
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return load volume and data quality metrics over sliding 24-hour windows."""
    replay = TableReplay(read_table(spark, data_dir, "raw_user_events"))
    lake = Lake.scratch(spark)
    table = _curated_table(lake, "load_monitor")
    replay.run(
        maintain_load_monitor(replay.rows, table, lake.checkpoint("load_monitor"))
    )
    return align_to_schema(
        table.read(),
        "window_start timestamp_ntz, row_count bigint, null_key_rows bigint, no_payload_rows bigint, late_rows bigint",
    )


def maintain_unknown_keys(
    events_df: DataFrame, table: Table, checkpoint_dir: str
) -> Stream:
    """Track the first occurrence and row count of each payload key that no configured field extracts."""
    unknown_keys_df = (
        explode_object_entries(events_df, PAYLOAD)
        .filter(f"entry_key NOT IN ({literal_list(PAYLOAD_NAMES)})")
        .groupBy("entry_key")
        .agg(
            expr(f"min(struct({quoted_list(LOAD_ORDER)})) AS first_row"),
            expr("count(*) AS row_count"),
        )
        .select("entry_key", "first_row.*", "row_count")
    )
    target_table = KeyedTable(table, ["entry_key"], "pmod(xxhash64(entry_key), 256)")
    return Stream(
        unknown_keys_df,
        lambda updates_df, _: target_table.upsert(updates_df),
        checkpoint_dir,
        "update",
        LARGE_STATE_CONF,
    )


def stream_new_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in a stream, returning the JSON payload keys that the configuration does not extract."""
    replay = TableReplay(read_table(spark, data_dir, "raw_user_events"))
    lake = Lake.scratch(spark)
    table = _curated_table(lake, "unknown_payload_keys")
    replay.run(
        maintain_unknown_keys(replay.rows, table, lake.checkpoint("unknown_keys"))
    )
    return align_to_schema(
        table.read(),
        f"entry_key string, ingested_timestamp timestamp_ntz, {LINEAGE_COLUMNS}, row_count bigint",
    )


def _deduplicate_batch(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Drop rows whose key was seen within the deduplication window, in ``state_df`` or earlier in the batch.

    Only a key's first row in each window-sized time bucket can be kept, so each task pre-aggregates
    to one row per key and bucket before the shuffle.
    """
    row_struct = f"struct({quoted_list(LOAD_ORDER)}, struct({quoted_list(batch_df.columns)}) AS event)"
    time_buckets_df = batch_df.groupBy(
        *EVENT_KEY,
        expr(f"{time_bucket('ingested_timestamp', DEDUP_WINDOW_SECONDS)} AS stretch"),
    ).agg(
        expr(f"min({row_struct}).event AS event"),
        expr("max(ingested_timestamp) AS last_seen"),
    )
    previous_seen_expr = f"""max(last_seen) OVER (
        PARTITION BY {quoted_list(EVENT_KEY)} ORDER BY stretch NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        time_buckets_df.unionByName(state_df, allowMissingColumns=True)
        .selectExpr(
            "event",
            f"event.ingested_timestamp - {previous_seen_expr} <= {DEDUP_WINDOW_INTERVAL} AS is_repeat",
        )
        .filter("event IS NOT NULL AND is_repeat IS NOT TRUE")
        .select("event.*")
    )


def maintain_deduplicated_events(
    events_df: DataFrame, table: Table, state_table: Table, checkpoint_dir: str
) -> Stream:
    """Append each event in the micro-batch it arrives in, unless its key was seen in the previous seven days.

    ``state_table`` stores keys partitioned by ingestion day, because event dates are unreliable.
    Each batch reads the partitions it needs, adds its own keys, and evicts partitions more than a week
    older than the median ingestion day of both this batch and the previous one. A bad timestamp or a
    single outlier batch therefore cannot evict state early. ``dropDuplicatesWithinWatermark`` would keep
    an arbitrary duplicate and drop late rows; this keeps the first occurrence and late rows with unseen keys.
    """
    day_expr = f"unix_date({day_of('last_seen')})"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.current.notes.get("batch", -1) >= batch_id:
            return
        keys_df = batch_df.selectExpr(*EVENT_KEY, "ingested_timestamp AS last_seen")
        batch_days, median_day = keys_df.selectExpr(
            f"collect_set({day_expr})", f"percentile({day_expr}, 0.5)"
        ).first()
        if table.current.notes.get("batch", -1) < batch_id:
            state_partitions = {
                str(day - offset)
                for day in batch_days
                for offset in range(-DEDUP_WINDOW_DAYS, DEDUP_WINDOW_DAYS + 1)
            }
            deduplicated_df = _deduplicate_batch(
                batch_df,
                align_to_schema(
                    state_table.read(state_partitions), keys_df.schema.toDDL()
                ),
            )
            table.gather()
            table.extend(
                table.write(deduplicated_df), schema=batch_df.schema, batch=batch_id
            )
        median_days = [median_day, state_table.current.notes.get("middle")]
        cutoff_day = (
            -math.inf
            if None in median_days
            else math.floor(min(median_days)) - DEDUP_WINDOW_DAYS
        )
        grouped_keys = keys_df.filter(expr(day_expr) >= cutoff_day).groupBy(
            *EVENT_KEY, expr(f"{day_expr} AS day")
        )
        state_table.gather()
        state_table.extend(
            state_table.write(
                grouped_keys.agg(F.max("last_seen").alias("last_seen")).drop("day"),
                day_expr,
            ),
            replacing=[
                partition
                for partition in state_table.partitions
                if int(partition) < cutoff_day
            ],
            schema=keys_df.schema,
            batch=batch_id,
            middle=median_day,
        )

    return Stream(events_df, process_batch, checkpoint_dir)


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events as they are loaded, dropping those whose key was seen within the last seven days.

    As long as batches follow load order, the result does not depend on the batch boundaries.
    """
    events_df = read_table(spark, data_dir, "raw_user_events")
    lake = Lake.scratch(spark)
    replay = TableReplay(events_df, month_label("ingested_timestamp"))
    table = _curated_table(lake, "first_sightings")
    state_table = _curated_table(lake, "recent_keys")
    replay.run(
        maintain_deduplicated_events(
            replay.rows, table, state_table, lake.checkpoint("first_sightings")
        )
    )
    return align_to_schema(table.read(), events_df.schema.toDDL())
