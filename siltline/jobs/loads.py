"""Jobs that load the archived bucket into RAW, or through STAGING to the curated subsets."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.config import STANDARD_LINEAGE, Dataset, LineageColumn, spark_type
from siltline.datasets import (
    CHECKOUTS,
    EVENT_COLUMNS,
    INFERRED_USER_ACTIVITY,
    MIGRATED_EVENTS,
    MIGRATED_PROFILES,
    LINEAGE_COLUMNS,
    PAYLOAD,
    PAYLOAD_COLUMNS,
    USER_ACTIVITY,
    USER_EVENTS,
    USER_PROFILES,
)
from siltline.functions.json_values import entry_count_or_zero
from siltline.functions.sql_text import literal
from siltline.layers.raw import RawLayer
from siltline.operators.conversion import REJECTION_COLUMN
from siltline.plans.refresh import TABLE_SIZES_SCHEMA, Layers, refresh
from siltline.plans.status import get_load_history
from siltline.plans.trial import Sandbox
from siltline.session import run_concurrently
from siltline.sources.archive import filter_dataset_files
from siltline.sources.tables import (
    read_table,
    align_to_schema,
    table_path,
    union_all,
    with_missing_columns,
)
from siltline.storage.table import Table

STAGED_EVENT_COLUMNS = f"{EVENT_COLUMNS}, {PAYLOAD_COLUMNS}, {LINEAGE_COLUMNS}"

# The archive ends in November, so this is when a full load would have run.
ARCHIVE_CUTOFF = datetime(2026, 12, 1)

# Amounts with a decimal comma are valid. Null out invalid birth dates and consent flags rather than reject the profile.
PROFILE_FIXES = {
    "balance": "regexp_replace(value, ',([0-9]{2})$', '.$1')",
    "born_on": "NULL",
    "newsletter": "NULL",
}


def with_payload_entries(raw_table: Table) -> DataFrame:
    """Return RAW events with ``payload_entries``, the number of top-level entries in the JSON payload."""
    events_df = with_missing_columns(raw_table.read(), [PAYLOAD])
    return events_df.selectExpr(
        "*", f"{entry_count_or_zero(f'CAST({PAYLOAD} AS variant)')} AS payload_entries"
    )


def raw_load_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event files into RAW by column name, casting types, adding lineage and rejecting invalid records."""
    sandbox = Sandbox(spark, data_dir, USER_EVENTS)
    raw = RawLayer(sandbox.lake, USER_EVENTS)
    raw.load(sandbox.bucket.receive(), clock=ARCHIVE_CUTOFF)
    return align_to_schema(
        with_payload_entries(raw.table),
        f"{EVENT_COLUMNS}, payload_entries int, ingested_timestamp timestamp_ntz, {LINEAGE_COLUMNS},"
        " file_checksum string, file_last_modified timestamp_ntz",
    )


def custom_lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events with lineage columns whose names, types and expressions come from the configuration.

    The load runs twice; the second run is a no-op.
    """
    sandbox = Sandbox(spark, data_dir, MIGRATED_EVENTS)
    raw = RawLayer(sandbox.lake, MIGRATED_EVENTS)
    raw.load(sandbox.bucket.receive(), clock=ARCHIVE_CUTOFF)
    raw.load(sandbox.bucket)
    lineage_schema = ", ".join(
        f"{column.name} {spark_type(column.type)}" for column in MIGRATED_EVENTS.lineage
    )
    return align_to_schema(
        raw.table.read(),
        f"id bigint, event_type string, event_date timestamp_ntz, {lineage_schema}",
    )


def warehouse_type_names_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profiles using SQL warehouse type names, rejecting values that exceed a length or precision."""
    sandbox = Sandbox(spark, data_dir, MIGRATED_PROFILES)
    raw = RawLayer(sandbox.lake, replace(MIGRATED_PROFILES, lineage=STANDARD_LINEAGE))
    raw.load(sandbox.bucket.receive())
    return align_to_schema(
        raw.table.read(),
        f"{LINEAGE_COLUMNS}, id decimal(38,0), email string, tier string, postcode string, balance decimal(5,2),"
        " risk_score double, newsletter boolean, born_on date, updated_at timestamp_ntz, points decimal(38,0)",
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a previous loader's log, ingesting only the event files it has not loaded.

    The load runs twice; the second run is a no-op. Returns the appended rows.
    """
    sandbox = Sandbox(spark, data_dir, USER_EVENTS)
    raw = RawLayer(sandbox.lake, USER_EVENTS)
    listing_df = filter_dataset_files(
        sandbox.archive.listing, [USER_EVENTS]
    ).selectExpr(
        "file_id", "file_path AS file_name", "modified_at AS file_last_modified"
    )
    successes_df = read_table(spark, data_dir, "load_attempts").filter(
        "status = 'loaded'"
    )
    loaded_df = listing_df.join(
        successes_df.groupBy("file_id").agg(F.max("finished_at").alias("loaded_at")),
        "file_id",
    )
    run_concurrently(
        spark, [sandbox.bucket.receive, partial(raw.mark_loaded, loaded_df)]
    )
    raw.load(sandbox.bucket, listing_df)
    raw.load(sandbox.bucket, listing_df)
    return align_to_schema(raw.table.read(), f"{LINEAGE_COLUMNS}, {EVENT_COLUMNS}")


def load_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all datasets and return each quarantined record with its rejection reason."""
    sandbox = Sandbox(spark, data_dir, *USER_ACTIVITY)
    raw_layers = [RawLayer(sandbox.lake, dataset) for dataset in USER_ACTIVITY]
    sandbox.bucket.receive()
    run_concurrently(spark, (partial(raw.load, sandbox.bucket) for raw in raw_layers))
    quarantine_dfs = (
        raw.quarantine.read().selectExpr(
            "file_name",
            "file_row_number",
            f"{literal(raw.dataset.name)} AS dataset",
            f"{REJECTION_COLUMN}.bad_columns",
            f"{REJECTION_COLUMN}.bad_value",
        )
        for raw in raw_layers
        if raw.quarantine.exists
    )
    return union_all(
        spark,
        quarantine_dfs,
        f"{LINEAGE_COLUMNS}, dataset string, bad_columns string, bad_value string",
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profiles, apply safe fixes to the quarantined records, and return those that were repaired."""
    sandbox = Sandbox(spark, data_dir, USER_PROFILES)
    raw = RawLayer(sandbox.lake, USER_PROFILES)
    raw.load(sandbox.bucket.receive())
    repaired_df = raw.repair(PROFILE_FIXES)
    return align_to_schema(
        repaired_df,
        f"{LINEAGE_COLUMNS}, id bigint, balance decimal(38,2), born_on date, updated_at timestamp_ntz",
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the checkouts after each upload wave, then summarize each load from the load log, RAW and quarantine."""
    sandbox = Sandbox(spark, data_dir, CHECKOUTS)
    raw = RawLayer(sandbox.lake, CHECKOUTS)
    for _ in sandbox.upload_waves():
        raw.load(sandbox.bucket)
    return get_load_history(raw).drop("loaded_at")


def first_load_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event files through RAW and STAGING to the curated subsets, and return STAGING."""
    sandbox = Sandbox(spark, data_dir, USER_EVENTS)
    (layers,) = refresh(sandbox.lake, sandbox.bucket.receive(), [USER_EVENTS])
    return align_to_schema(layers.staging.table.read(), STAGED_EVENT_COLUMNS)


def first_load_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers of every dataset with inferred types, and return the row count of each table."""
    sandbox = Sandbox(spark, data_dir, *INFERRED_USER_ACTIVITY)
    dataset_layers = refresh(
        sandbox.lake, sandbox.bucket.receive(), INFERRED_USER_ACTIVITY
    )
    return union_all(
        spark, (layers.sizes() for layers in dataset_layers), TABLE_SIZES_SCHEMA
    )


def _with_wave_lineage(dataset: Dataset, wave: int) -> Dataset:
    return replace(
        dataset, lineage=(*dataset.lineage, LineageColumn("wave", "int32", str(wave)))
    )


def refresh_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the events after each upload wave, run a final no-op refresh, and return STAGING.

    Every run starts from persisted state. The ``wave`` lineage column identifies the run that loaded the row.
    """
    sandbox = Sandbox(spark, data_dir, USER_EVENTS)
    for wave in sandbox.upload_waves():
        refresh(sandbox.lake, sandbox.bucket, [_with_wave_lineage(USER_EVENTS, wave)])
    (layers,) = refresh(sandbox.lake, sandbox.bucket, [USER_EVENTS])
    return align_to_schema(
        layers.staging.table.read(),
        f"{EVENT_COLUMNS}, app_build string, {PAYLOAD_COLUMNS}, {LINEAGE_COLUMNS}, wave int",
    )


def refresh_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the profiles after each upload wave, and return the latest version of each profile."""
    sandbox = Sandbox(spark, data_dir, USER_PROFILES)
    layers = Layers(sandbox.lake, USER_PROFILES)
    for _ in sandbox.upload_waves():
        layers.refresh(sandbox.bucket)
    return align_to_schema(
        layers.staging.table.read(),
        "id bigint, email string, tier string, postcode string, balance decimal(38,2), risk_score double,"
        f" newsletter boolean, born_on date, updated_at timestamp_ntz, points string, {LINEAGE_COLUMNS}",
    )


def refresh_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dataset after each upload wave, and return the row count of each table after each run."""
    sandbox = Sandbox(spark, data_dir, *INFERRED_USER_ACTIVITY)
    row_count_dfs = [
        layers.sizes().selectExpr(f"{wave} AS wave", "*")
        for wave in sandbox.upload_waves()
        for layers in refresh(sandbox.lake, sandbox.bucket, INFERRED_USER_ACTIVITY)
    ]
    return union_all(spark, row_count_dfs, f"wave int, {TABLE_SIZES_SCHEMA}")


def refresh_existing_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopt the existing RAW and STAGING event tables, refresh them with the new files, and return the purchases.

    Manually entered notes and staged rows whose RAW rows have expired are preserved.
    """
    sandbox = Sandbox(spark, data_dir, USER_EVENTS)
    layers = Layers(sandbox.lake, USER_EVENTS)
    adopt_raw = partial(layers.raw.adopt, table_path(data_dir, "raw_user_events"))
    adopt_staging = partial(
        layers.staging.adopt, table_path(data_dir, "staged_user_events")
    )
    run_concurrently(spark, [sandbox.bucket.receive, adopt_raw, adopt_staging])
    layers.refresh(sandbox.bucket)
    return align_to_schema(
        layers.curated.read("purchases"), f"{STAGED_EVENT_COLUMNS}, review_note string"
    )
