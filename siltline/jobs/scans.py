"""Jobs that list the archived bucket's files and read them as strings, without casting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from siltline.config import Dataset, Staging
from siltline.datasets import LINEAGE_COLUMNS, USER_ACTIVITY, USER_EVENTS, USER_PROFILES
from siltline.functions.csv_fields import CsvDialect
from siltline.functions.sql_text import literal
from siltline.plans.trial import Sandbox
from siltline.sources.bucket import LISTING_SCHEMA
from siltline.sources.csv_scan import CsvScan, read_csv
from siltline.sources.tables import union_all
from siltline.storage.scratch import materialize

FEEDBACK = Dataset(
    "feedback",
    "support",
    "support/feedback",
    Staging(("feedback_id",)),
    dialect=CsvDialect(multiline=True),
)


def _restore_and_scan(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    read: Callable[[CsvScan], DataFrame],
    schema: str,
) -> DataFrame:
    """Restore the files of datasets that share a dialect, apply ``read`` to each batch's scan, and union the results."""
    bucket = Sandbox(spark, data_dir, *datasets).bucket.receive()
    listing_df = union_all(
        spark,
        (bucket.files(dataset.prefix, dataset.endings) for dataset in datasets),
        LISTING_SCHEMA,
    )
    batch_dfs = []
    for batch in bucket.batches(listing_df, datasets[0].files_per_load):
        # A scan retains its file paths, so materialize the previous batch before scanning the next.
        batch_dfs[-1:] = [materialize(df, "scanned") for df in batch_dfs[-1:]]
        batch_dfs.append(read(read_csv(batch, datasets[0].dialect)))
    return union_all(spark, batch_dfs, schema)


def _read_text_columns(
    spark: SparkSession, data_dir: str, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    schema = ", ".join([LINEAGE_COLUMNS, *(f"{name} string" for name in columns)])
    return _restore_and_scan(
        spark, data_dir, [dataset], lambda scan: scan.by_name(columns), schema
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list every dataset's non-empty CSV files, with size and modification time."""
    bucket = Sandbox(spark, data_dir, *USER_ACTIVITY).bucket.receive()
    listing_dfs = (
        bucket.files(dataset.prefix, dataset.endings)
        .filter("size_bytes > 0")
        .selectExpr(
            "file_name AS file_path",
            f"{literal(dataset.name)} AS dataset",
            "size_bytes",
            "file_last_modified AS modified_at",
        )
        for dataset in USER_ACTIVITY
    )
    return union_all(
        spark,
        listing_dfs,
        "file_path string, dataset string, size_bytes bigint, modified_at timestamp_ntz",
    )


def csv_scan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record's fields by position, applying the dialect's trimming, quoting and null token rules."""
    schema = f"{LINEAGE_COLUMNS}, field_no int, field_value string"
    return _restore_and_scan(spark, data_dir, USER_ACTIVITY, CsvScan.fields, schema)


def csv_compressed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncompressed and gzipped event files together."""
    columns = ["id", "name", "country", "event_type", "event_date", "event_metadata"]
    events_df = _read_text_columns(
        spark, data_dir, replace(USER_EVENTS, file_endings=(".csv", ".csv.gz")), columns
    )
    return events_df.selectExpr(
        "file_name",
        "file_row_number",
        "endswith(file_name, '.gz') AS compressed",
        *columns,
    )


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the support feedback, which has multiline messages. Row numbers count records, not lines."""
    return _read_text_columns(
        spark, data_dir, FEEDBACK, ["feedback_id", "id", "message"]
    )


def load_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the profile files by column name, as strings. Their headers differ in order, case and columns."""
    columns = "id email tier postcode balance risk_score newsletter born_on updated_at fax points preferences"
    return _read_text_columns(spark, data_dir, USER_PROFILES, columns.split())
