"""Jobs that build, upsert into, evolve and repair STAGING tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.config import Dataset, Flatten, JsonField, SqlField, Staging, Subset
from siltline.datasets import (
    CHECKOUT_DETAILS,
    CHECKOUT_LINES,
    CHECKOUTS,
    EVENT_KEY,
    LOAD_ORDER,
    PAYLOAD,
    PAYLOAD_NAMES,
    USER_EVENTS,
)
from siltline.functions.sql_text import literal, literal_list
from siltline.functions.times import day_of, month_of
from siltline.layers.curated import filter_subset
from siltline.layers.raw import RawLayer
from siltline.layers.staging import StagingLayer, staged_rows
from siltline.operators.dedup import first_per_key
from siltline.operators.lookup import null_safe_join
from siltline.operators.merge import ACTION_COLUMN
from siltline.operators.ordered import build_validity_periods
from siltline.operators.profile import describe_columns
from siltline.plans.refresh import Layers
from siltline.plans.upkeep import compact, retract
from siltline.sources.tables import read_table, table_path, union_all
from siltline.storage.lake import Lake

MONTH_START_DATES = tuple(datetime(2026, month, 1) for month in (6, 7, 8, 9))

BAD_LOADS_FILTER = "ingested_timestamp >= TIMESTAMP_NTZ '2026-06-01' AND ingested_timestamp < TIMESTAMP_NTZ '2026-07-01'"

DAILY_FIRST_EVENTS = Dataset(
    name="daily_first_events",
    schema="site",
    folder="site/events",
    lineage=(),
    staging=Staging(
        primary_keys=("user_id", "event_type", "event_day"),
        sort_key=("ts", "event_id", "value", "props"),
        exclude_columns=("props",),
        flatten=(
            Flatten(
                "props",
                (JsonField("k", "k", "number"), SqlField("event_day", day_of("ts"))),
            ),
        ),
    ),
    subsets=(Subset("first_purchases", ("event_type = 'purchase'",)),),
)


def _build_staging(
    spark: SparkSession, dataset: Dataset, raw_df: DataFrame
) -> StagingLayer:
    staging = StagingLayer(Lake.scratch(spark), dataset)
    staging.merge(raw_df)
    return staging


def _adopt_staged_events(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> StagingLayer:
    staging = StagingLayer(Lake.scratch(spark), dataset)
    staging.adopt(table_path(data_dir, "staged_user_events"))
    return staging


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build STAGING from each key's earliest RAW event with a payload, extracting the JSON into typed columns.

    The merge runs twice to simulate a retry; the second run is a no-op.
    """
    raw_df = read_table(spark, data_dir, "raw_user_events")
    staging = _build_staging(spark, USER_EVENTS, raw_df)
    staging.merge(raw_df)
    return staging.table.read()


def staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all RAW events into the existing STAGING table, adding its missing column.

    The merge runs twice to simulate a retry; the second run is a no-op.
    """
    raw_df = read_table(spark, data_dir, "raw_user_events")
    staging = _adopt_staged_events(spark, data_dir, USER_EVENTS)
    staging.merge(raw_df)
    staging.merge(raw_df)
    return staging.table.read()


def staging_merge_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest ingested row per key so that corrections apply, and report each key's merge action."""
    staging = _adopt_staged_events(
        spark, data_dir, USER_EVENTS.with_staging(sort_key=("ingested_timestamp DESC",))
    )
    merged_df = staging.with_actions(
        staging.merge(read_table(spark, data_dir, "raw_user_events"))
    )
    event_columns = ("id", "name", "country", "event_type", "event_date")
    return merged_df.selectExpr(
        *event_columns,
        *LOAD_ORDER,
        *PAYLOAD_NAMES,
        "review_note",
        "source_platform",
        f"{ACTION_COLUMN} AS action",
    )


def staging_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the existing STAGING schema with a new RAW column and a newly configured field, and list its columns."""
    dataset = USER_EVENTS.with_staging(exclude_columns=("Event_Metadata",))
    staging = _adopt_staged_events(
        spark, data_dir, dataset.with_fields(PAYLOAD, JsonField("campaign", "campaign"))
    )
    initial_column_count = len(staging.table.schema)
    staging.merge(read_table(spark, data_dir, "raw_user_events"))
    return describe_columns(staging.table.read()).selectExpr(
        "column_name",
        "ordinal",
        "data_type",
        f"ordinal > {initial_column_count} AS added",
        "non_null_rows",
    )


def staging_new_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three JSON fields to a populated STAGING table, backfilling each row from its source RAW row."""
    raw_df = read_table(spark, data_dir, "raw_user_events")
    lake = Lake.scratch(spark)
    StagingLayer(lake, USER_EVENTS).merge(raw_df)
    extended_dataset = USER_EVENTS.with_fields(
        PAYLOAD,
        JsonField("campaign", "campaign"),
        JsonField("geo_town", "geo.town"),
        JsonField("first_test_arm", "experiments[0].arm", "number"),
    )
    staging = StagingLayer(lake, extended_dataset)
    added_columns = staging.backfill(raw_df)
    return staging.table.read().select(
        *EVENT_KEY, "file_name", "file_row_number", *added_columns
    )


def staging_build_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest complete version of each checkout, with nested fields from both of its JSON columns."""
    staging = _build_staging(
        spark, CHECKOUT_DETAILS, read_table(spark, data_dir, "raw_checkouts")
    )
    fields = CHECKOUT_DETAILS.staging.field_names
    return staging.table.read().select(
        "checkout_id",
        "id",
        "status",
        "updated_at",
        *fields,
        "file_name",
        "file_row_number",
    )


def json_flatten_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one row per basket position, from the latest version of the checkout that has that position."""
    staging = _build_staging(
        spark, CHECKOUT_LINES, read_table(spark, data_dir, "raw_checkouts")
    )
    return staging.table.read().select(
        "checkout_id", "line_index", "status", "updated_at", "sku", "qty", "price"
    )


def staging_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the checkouts one load month at a time, without rereading history, and return metrics for each merge."""
    raw_df = read_table(spark, data_dir, "raw_checkouts")
    staging = StagingLayer(Lake.scratch(spark), CHECKOUTS)
    metrics_dfs = []
    for month, rows_read in sorted(
        raw_df.groupBy(expr(month_of("ingested_timestamp"))).count().collect()
    ):
        start = f"TIMESTAMP_NTZ '{month}'"
        batch_df = raw_df.filter(
            f"ingested_timestamp >= {start} AND ingested_timestamp < {start} + INTERVAL 1 MONTH"
        )
        actions_df = staging.merge_batch(batch_df).select(ACTION_COLUMN)
        metrics_df = actions_df.unionByName(
            staging.table.read().select("status"), allowMissingColumns=True
        ).selectExpr(
            f"DATE '{month}' AS batch_month",
            f"{rows_read}L AS rows_read",
            *(
                f"count_if({ACTION_COLUMN} = '{action}') AS {action}"
                for action in ("inserted", "updated", "stale")
            ),
            f"count_if({ACTION_COLUMN} IS NULL) AS staging_rows",
            "count_if(status = 'paid') AS paid_rows",
        )
        metrics_dfs.append(metrics_df)
    return union_all(
        spark,
        metrics_dfs,
        "batch_month date, rows_read bigint, inserted bigint, updated bigint, stale bigint,"
        " staging_rows bigint, paid_rows bigint",
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest RAW row per event key. Flattening is disabled, so rows qualify regardless of payload."""
    excluded_columns = ("EVENT_METADATA", "Ingested_Timestamp", "no_such_column")
    dataset = USER_EVENTS.with_staging(flatten=(), exclude_columns=excluded_columns)
    return staged_rows(read_table(spark, data_dir, "raw_user_events"), dataset)


def first_purchase_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first purchase per day by applying the STAGING and subset rules to the site events table."""
    staged_df = staged_rows(read_table(spark, data_dir, "events"), DAILY_FIRST_EVENTS)
    purchases_df = filter_subset(
        staged_df, DAILY_FIRST_EVENTS.subsets[0], DAILY_FIRST_EVENTS
    )
    return purchases_df.select("user_id", "event_day", "event_id", "ts", "value", "k")


def staging_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the checkouts' STAGING table from RAW as of the start of each month.

    RAW is shuffled once to select the top-ranked row per checkout between consecutive cutoffs.
    Only those rows are candidates for the snapshots that follow.
    """
    cutoff_cases = " ".join(
        f"WHEN ingested_timestamp < {cutoff} THEN {cutoff}"
        for cutoff in map(literal, MONTH_START_DATES)
    )
    versions_df = read_table(spark, data_dir, "raw_checkouts").selectExpr(
        "*", f"CASE {cutoff_cases} END AS visible_from"
    )
    candidates_df = (
        first_per_key(
            versions_df.filter("visible_from IS NOT NULL"),
            ["checkout_id", "visible_from"],
            CHECKOUTS.order,
        )
        .selectExpr("*", f"explode(array({literal_list(MONTH_START_DATES)})) AS as_of")
        .filter("as_of >= visible_from")
    )
    return first_per_key(
        candidates_df, ["checkout_id", "as_of"], CHECKOUTS.order
    ).select(
        "as_of",
        "checkout_id",
        "id",
        "status",
        "updated_at",
        "file_name",
        "file_row_number",
    )


def checkout_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each checkout's status history, which upserts overwrite, as contiguous validity periods (SCD Type 2)."""
    versions_df = read_table(spark, data_dir, "raw_checkouts").filter(
        "checkout_id IS NOT NULL AND updated_at IS NOT NULL"
    )
    versions_df = first_per_key(
        versions_df, ["checkout_id", "updated_at"], CHECKOUTS.order
    )
    periods_df = build_validity_periods(
        versions_df, "checkout_id", "updated_at", "status"
    )
    history_table = Lake.scratch(spark).table(
        CHECKOUTS.databases.staging, CHECKOUTS.schema, "checkout_history"
    )
    history_table.replace(periods_df.selectExpr("*", "valid_to IS NULL AS is_current"))
    return history_table.read()


def retract_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract June's loads from RAW and STAGING, and report whether each affected staged row was removed or replaced."""
    layers = Layers(Lake.scratch(spark), replace(USER_EVENTS, subsets=()))
    layers.raw.table.adopt(table_path(data_dir, "raw_user_events"))
    layers.staging.catch_up(layers.raw.table)
    retracted_df = layers.staging.table.read().filter(BAD_LOADS_FILTER)
    retract(layers, BAD_LOADS_FILTER)
    before_df = retracted_df.selectExpr(
        *EVENT_KEY, "file_name AS old_file", "file_row_number AS old_row_number"
    )
    after_df = layers.staging.table.read().selectExpr(
        *EVENT_KEY,
        "file_name AS new_file",
        "file_row_number AS new_row_number",
        "amount AS new_amount",
    )
    return null_safe_join(before_df, after_df, EVENT_KEY, "left").selectExpr(
        *EVENT_KEY,
        "if(new_file IS NULL, 'removed', 'replaced') AS action",
        "old_file",
        "old_row_number",
        "new_file",
        "new_row_number",
        "new_amount",
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the RAW events into monthly partitions, and compare each month's row count before and after."""
    raw_df = read_table(spark, data_dir, "raw_user_events")
    raw = RawLayer(Lake.scratch(spark), USER_EVENTS)
    compact(raw, raw_df)
    month_expr = f"{month_of('ingested_timestamp')} AS load_month"
    before_df = raw_df.groupBy(expr(month_expr)).agg(expr("count(*) AS rows_before"))
    after_df = (
        raw.table.read()
        .groupBy(expr(month_expr))
        .agg(
            expr("count(*) AS rows_after"),
            expr("count(DISTINCT file_name) AS source_files"),
            expr("min(ingested_timestamp) AS first_ingested"),
            expr("max(ingested_timestamp) AS last_ingested"),
        )
    )
    return before_df.join(after_df, "load_month")
