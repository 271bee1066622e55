"""Load progress and history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from siltline.functions.sql_text import literal, quoted
from siltline.functions.times import utc_time
from siltline.layers.raw import RawLayer
from siltline.operators.dedup import first_per_key
from siltline.sources.bucket import Bucket
from siltline.sources.tables import with_missing_columns

PROGRESS_SCHEMA = (
    "dataset string, state string, loaded_files bigint, failed_files bigint, pending_files bigint,"
    " oldest_pending timestamp_ntz, last_loaded_path string, last_loaded_at timestamp_ntz"
)


def summarize_load_progress(files_df: DataFrame) -> DataFrame:
    """Aggregate file load states into one row per dataset.

    ``files_df`` has ``dataset``, ``file_name``, ``file_last_modified``, ``loaded_at`` and a ``state``:
    loaded, failed, pending, or running, which also counts as pending.
    """
    is_pending = "state IN ('pending', 'running')"
    overall_state_expr = """CASE
        WHEN running_files > 0 THEN 'running'
        WHEN pending_files > 0 THEN 'waiting'
        WHEN failed_files > 0 THEN 'incomplete'
        ELSE 'finished'
    END"""
    return (
        files_df.groupBy("dataset")
        .agg(
            *(
                expr(f"count_if(state = '{state}') AS {state}_files")
                for state in ("loaded", "failed", "running")
            ),
            expr(f"count_if({is_pending}) AS pending_files"),
            expr(f"min(if({is_pending}, file_last_modified, NULL)) AS oldest_pending"),
            expr(
                "max(if(state = 'loaded' OR loaded_at IS NOT NULL, struct(loaded_at, file_name), NULL)) AS latest"
            ),
        )
        .selectExpr(
            "dataset",
            f"{overall_state_expr} AS state",
            "loaded_files",
            "failed_files",
            "pending_files",
            "running_files",
            "oldest_pending",
            "latest.file_name AS last_loaded_path",
            "latest.loaded_at AS last_loaded_at",
        )
    )


def summarize_bucket_progress(raw: RawLayer, bucket: Bucket) -> DataFrame:
    """Summarize a live bucket's progress from the RAW load log. Returns one row even if there are no files."""
    files_df = raw.file_states(raw.listing(bucket))
    files_df = files_df.unionByName(
        raw.spark.range(1).select(), allowMissingColumns=True
    )
    return summarize_load_progress(
        files_df.selectExpr("*", f"{literal(raw.dataset.name)} AS dataset")
    ).drop("running_files")


def failed_files(raw: RawLayer) -> DataFrame:
    """Return the files whose latest load attempt failed, with the failure time and error."""
    latest_attempts_df = first_per_key(
        raw.logged_files(), ["file_name"], ["load_number DESC"]
    )
    return latest_attempts_df.filter("status = 'failed'").selectExpr(
        "file_name", "loaded_at AS failed_at", "error"
    )


def count_rows_per_file(raw: RawLayer, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the log of loaded files, with a column per table counting its rows from each file load."""
    files_df = raw.logged_files().filter("status = 'loaded'")
    dataset = raw.dataset
    required_lineage = (
        ["file_name", "ingested_timestamp"] if dataset.reload_changed else ["file_name"]
    )
    lineage_columns = dataset.lineage_names(*required_lineage)
    if len(lineage_columns) < len(required_lineage):
        raise ValueError(
            f"counting rows per file needs {' and '.join(required_lineage)} as lineage"
        )
    join_keys = ["file_name", "loaded_at"][: len(required_lineage)]
    for count_column, df in tables.items():
        lineage_df = with_missing_columns(df, lineage_columns).selectExpr(
            *map(quoted, lineage_columns)
        )
        key_exprs = (
            utc_time(quoted(name)) if data_type == "timestamp" else quoted(name)
            for name, data_type in lineage_df.dtypes
        )
        counts_df = (
            lineage_df.selectExpr(*key_exprs)
            .toDF(*join_keys)
            .groupBy(*join_keys)
            .count()
        )
        files_df = files_df.join(
            counts_df.withColumnRenamed("count", count_column), join_keys, "left"
        )
    return files_df.fillna(0, list(tables))


def get_load_history(raw: RawLayer) -> DataFrame:
    """Return file and record counts per logged load, with its current row counts in RAW and the quarantine."""
    return (
        count_rows_per_file(
            raw,
            {"rows_loaded": raw.table.read(), "rows_rejected": raw.quarantine.read()},
        )
        .groupBy(lit(raw.dataset.name).alias("dataset"), "load_number")
        .agg(
            expr("max(loaded_at) AS loaded_at"),
            expr("count(*) AS files"),
            expr("count_if(rows_rejected > 0) AS files_with_rejects"),
            expr("sum(records) AS rows_parsed"),
            expr("sum(rows_loaded) AS rows_loaded"),
            expr("sum(rows_rejected) AS rows_rejected"),
        )
    )
