"""Maintain the latest state of each checkout from a stream of out-of-order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.datasets import CHECKOUTS
from siltline.functions.times import EPOCH
from siltline.layers.keyed import KeyedTable
from siltline.sources.tables import read_table, align_to_schema
from siltline.storage.lake import Lake
from siltline.storage.table import Table
from siltline.streaming.replay import TableReplay
from siltline.streaming.runner import LARGE_STATE_CONF, Stream

# Sort key whose minimum is the latest version: timestamps are negated, and a null updated_at sorts last.
LATEST_FIRST_ORDER = f"updated_at IS NULL, {EPOCH} - updated_at, {EPOCH} - ingested_timestamp, file_name, file_row_number"


def maintain_checkouts(
    versions_df: DataFrame, table: Table, checkpoint_dir: str
) -> Stream:
    """Aggregate the versions per checkout, and upsert the checkouts changed by each micro-batch."""
    states_df = (
        versions_df.groupBy("checkout_id")
        .agg(
            expr(
                f"min(struct({LATEST_FIRST_ORDER}, id, status, updated_at)) AS newest"
            ),
            expr("count(*) AS rows_seen"),
            expr("min(if(status = 'paid', updated_at, NULL)) AS first_paid_at"),
        )
        .select(
            "checkout_id",
            "newest.id",
            "newest.status",
            "newest.updated_at",
            "rows_seen",
            "first_paid_at",
        )
    )
    target_table = KeyedTable(table, ["checkout_id"], CHECKOUTS.staging.partition_by)
    return Stream(
        states_df,
        lambda updates_df, _: target_table.upsert(updates_df),
        checkpoint_dir,
        "update",
        LARGE_STATE_CONF,
    )


def stream_latest_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the RAW checkouts and return each checkout's latest state, row count and first payment time."""
    replay = TableReplay(read_table(spark, data_dir, "raw_checkouts"))
    lake = Lake.scratch(spark)
    table = lake.table(CHECKOUTS.databases.staging, CHECKOUTS.schema, "checkout_states")
    replay.run(
        maintain_checkouts(replay.rows, table, lake.checkpoint("checkout_states"))
    )
    return align_to_schema(
        table.read(),
        "checkout_id bigint, id bigint, status string, updated_at timestamp_ntz, rows_seen bigint,"
        " first_paid_at timestamp_ntz",
    )
