"""Jobs that publish curated subsets of the staged events."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from siltline.datasets import EVENT_KEY, EVENT_SEGMENTS, USER_EVENTS
from siltline.functions.sql_text import literal
from siltline.layers.curated import CuratedLayer
from siltline.layers.staging import StagingLayer
from siltline.operators.lookup import null_safe_join
from siltline.sources.tables import read_table, table_path
from siltline.storage.catalog import register
from siltline.storage.lake import Lake

FIRST_QUARTER = "ingested_timestamp < TIMESTAMP_NTZ '2026-04-01'"


def _publish_at_quarter_end(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[StagingLayer, CuratedLayer]:
    """Publish one subset from the first quarter's loads, then append the later loads to STAGING."""
    events_df = read_table(spark, data_dir, "staged_user_events")
    dataset = replace(
        USER_EVENTS,
        subsets=tuple(subset for subset in USER_EVENTS.subsets if subset.name == name),
    )
    lake = Lake.scratch(spark)
    staging = StagingLayer(lake, dataset)
    curated = CuratedLayer(lake, dataset)
    staging.table.append(events_df.filter(FIRST_QUARTER))
    curated.publish(staging.table)
    staging.table.append(events_df.filter(f"NOT ({FIRST_QUARTER})"))
    register(staging.table)
    return staging, curated


def curated_de_signups_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return German signups from a view, including rows appended to STAGING after the view was published."""
    _, curated = _publish_at_quarter_end(spark, data_dir, "de_signups")
    return curated.read("de_signups")


def curated_purchases_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the purchases snapshot table after an append to STAGING, flagging rows in the previous snapshot."""
    staging, curated = _publish_at_quarter_end(spark, data_dir, "purchases")
    prev_df = curated.snapshots(staging.table)["purchases"].selectExpr(
        *EVENT_KEY, "true AS in_earlier_snapshot"
    )
    curated.publish(staging.table)
    return null_safe_join(curated.read("purchases"), prev_df, EVENT_KEY, "left").fillna(
        {"in_earlier_snapshot": False}
    )


def curated_subset_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the configured event segments as views or tables and return their rows, labeled by subset name."""
    lake = Lake.scratch(spark)
    staging = StagingLayer(lake, EVENT_SEGMENTS)
    curated = CuratedLayer(lake, EVENT_SEGMENTS)
    staging.adopt(table_path(data_dir, "staged_user_events"))
    curated.publish(staging.table)
    output_columns = (
        *EVENT_KEY,
        "country",
        "device",
        "session_duration",
        "payment_method",
    )
    subset_dfs = (
        curated.read(subset.name).selectExpr(
            f"{literal(subset.name)} AS subset_name", *output_columns
        )
        for subset in EVENT_SEGMENTS.subsets
    )
    return reduce(DataFrame.unionByName, subset_dfs)
