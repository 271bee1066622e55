"""Ingest files as they arrive in a bucket.

A stream's schema is fixed, but file headers change. The stream therefore carries only file names, and
each micro-batch goes through the regular batch loader. The load log identifies new files, so the stream
is stateless and a replayed batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltline.datasets import (
    EVENT_COLUMNS,
    LINEAGE_COLUMNS,
    PAYLOAD_COLUMNS,
    USER_EVENTS,
)
from siltline.plans.refresh import Layers
from siltline.plans.trial import Sandbox
from siltline.sources.bucket import Bucket
from siltline.sources.tables import align_to_schema
from siltline.streaming.runner import Stream


def create_refresh_stream(
    layers: Layers, bucket: Bucket, *, raw_only: bool = False
) -> Stream:
    """Create a stream that refreshes a dataset's layers, or just its RAW table, with each batch of new files."""
    dataset, has_propagated = layers.dataset, False

    def process_batch(entries_df: DataFrame, _: int) -> None:
        nonlocal has_propagated
        loads = layers.raw.load(
            bucket, bucket.completed(entries_df, dataset.prefix, dataset.endings)
        )
        # Skip propagation on empty polls, except the first: a previous run may have stopped after loading RAW.
        if not raw_only and (loads or not has_propagated):
            layers.propagate()
            has_propagated = True

    stream_name = (
        f"{dataset.databases.raw}_{dataset.schema}.{dataset.name}.polls".lower()
    )
    return Stream(
        bucket.polls(dataset.prefix), process_batch, layers.lake.checkpoint(stream_name)
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event files into RAW, each exactly once, restarting after every upload wave."""
    sandbox = Sandbox(spark, data_dir, USER_EVENTS)
    for _ in sandbox.upload_waves():
        create_refresh_stream(
            Layers(sandbox.lake, USER_EVENTS), sandbox.bucket, raw_only=True
        ).catch_up()
    raw_df = Layers(sandbox.lake, USER_EVENTS).raw.table.read()
    return align_to_schema(
        raw_df, f"{LINEAGE_COLUMNS}, {EVENT_COLUMNS}, app_build string"
    )


def stream_files_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event files through all layers, and return the purchases.

    Rows are ranked by file modification time, so the result does not depend on arrival order.
    """
    dataset = USER_EVENTS.with_staging(sort_key=("file_last_modified",))
    sandbox = Sandbox(spark, data_dir, dataset)
    for _ in sandbox.upload_waves():
        create_refresh_stream(Layers(sandbox.lake, dataset), sandbox.bucket).catch_up()
    purchases_df = Layers(sandbox.lake, dataset).curated.read("purchases")
    return align_to_schema(
        purchases_df, f"{EVENT_COLUMNS}, {PAYLOAD_COLUMNS}, {LINEAGE_COLUMNS}"
    )
