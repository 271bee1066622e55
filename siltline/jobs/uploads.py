"""Jobs that load events from a bucket with overwritten paths and corrupt uploads."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.datasets import EVENT_COLUMNS, EVENT_KEY, USER_EVENTS
from siltline.functions.sql_text import literal
from siltline.jobs.loads import ARCHIVE_CUTOFF, STAGED_EVENT_COLUMNS
from siltline.layers.raw import RawLayer
from siltline.operators.lookup import null_safe_join
from siltline.plans.refresh import Layers
from siltline.plans.status import (
    PROGRESS_SCHEMA,
    summarize_bucket_progress,
    count_rows_per_file,
)
from siltline.plans.trial import Sandbox
from siltline.sources.tables import align_to_schema, union_all


def _wave_to_timestamp(wave: int) -> datetime:
    """Return the run timestamp for a wave: ``wave`` hours after the archive cutoff."""
    return ARCHIVE_CUTOFF + timedelta(hours=wave)


def _timestamp_to_wave(clock: str) -> str:
    return f"int(({clock} - {literal(ARCHIVE_CUTOFF)}) div INTERVAL 1 HOUR)"


def refresh_past_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh after each wave, skipping unreadable files, and report each path's status from the load log.

    Files are loaded regardless of name or compression. A corrupt upload is logged as failed and loaded once replaced.
    """
    sandbox = Sandbox(spark, data_dir, USER_EVENTS, overwritten=True)
    layers = Layers(sandbox.lake, USER_EVENTS)
    for wave in sandbox.upload_waves():
        layers.refresh(sandbox.bucket, clock=_wave_to_timestamp(wave))
    raw = layers.raw
    tables = {
        "raw_rows": raw.table,
        "rejected_rows": raw.quarantine,
        "staged_rows": layers.staging.table,
    }
    row_counts_df = count_rows_per_file(
        raw, {name: table.read() for name, table in tables.items()}
    )
    failed_at = expr("min(loaded_at) FILTER (WHERE status = 'failed') AS failed_at")
    files_df = (
        raw.logged_files()
        .groupBy("file_name")
        .agg(failed_at)
        .join(row_counts_df, "file_name", "left")
    )
    return files_df.fillna(0, list(tables)).selectExpr(
        "file_name",
        "coalesce(status, 'failed') AS status",
        f"{_timestamp_to_wave('loaded_at')} AS loaded_wave",
        "nvl2(status, compression IS NOT NULL, NULL) AS compressed",
        f"{_timestamp_to_wave('failed_at')} AS first_failed_wave",
        *tables,
    )


def loader_status_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded, failed and pending files and the most recent load, before and after each run."""
    sandbox = Sandbox(spark, data_dir, USER_EVENTS, overwritten=True)
    raw = RawLayer(sandbox.lake, USER_EVENTS)
    status_dfs = []

    def record_status(wave: int, phase: str) -> None:
        status_dfs.append(
            summarize_bucket_progress(raw, sandbox.bucket).selectExpr(
                f"{wave} AS wave", f"'{phase}' AS moment", "*"
            )
        )

    for wave in sandbox.upload_waves():
        record_status(wave, "before")
        raw.load(sandbox.bucket, clock=_wave_to_timestamp(wave))
        record_status(wave, "after")
    return union_all(
        spark, status_dfs, f"wave int, moment string, {PROGRESS_SCHEMA}"
    ).drop("dataset")


def changed_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload files whose content has changed so that corrections reach STAGING, and return STAGING.

    The latest run takes precedence. RAW keeps every version, and ``raw_rows`` is the RAW row count
    per key. A final run without new uploads loads nothing.
    """
    dataset = replace(USER_EVENTS, reload_changed=True).with_staging(
        sort_key=("ingested_timestamp DESC",)
    )
    sandbox = Sandbox(spark, data_dir, dataset, overwritten=True)
    layers = Layers(sandbox.lake, dataset)
    for wave in sandbox.upload_waves():
        layers.refresh(sandbox.bucket, clock=_wave_to_timestamp(wave))
    layers.refresh(sandbox.bucket)
    timestamp_schema = (
        "file_last_modified timestamp_ntz, ingested_timestamp timestamp_ntz"
    )
    staged_df = align_to_schema(
        layers.staging.table.read(), f"{STAGED_EVENT_COLUMNS}, {timestamp_schema}"
    )
    raw_counts_df = (
        align_to_schema(layers.raw.table.read(), EVENT_COLUMNS)
        .groupBy(*EVENT_KEY)
        .count()
    )
    return null_safe_join(staged_df, raw_counts_df, EVENT_KEY, "left").selectExpr(
        "* EXCEPT (ingested_timestamp, count)",
        f"{_timestamp_to_wave('ingested_timestamp')} AS wave",
        "count AS raw_rows",
    )
