"""Validate archived CSV files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from siltline.config import Dataset
from siltline.datasets import USER_ACTIVITY
from siltline.functions.csv_fields import token_text, token_value
from siltline.functions.sql_text import any_of, literal
from siltline.functions.typed_text import from_text, matches_pattern
from siltline.operators.conversion import MALFORMED_COLUMN
from siltline.operators.dedup import first_per_key, top_n_per_key
from siltline.operators.inference import (
    inferred_type_expr,
    header_columns,
    compute_type_stats,
)
from siltline.operators.lookup import lookup_join
from siltline.sources.archive import BucketArchive
from siltline.sources.csv_scan import CsvScan
from siltline.sources.tables import create_small_df

# Common placeholders for missing values.
NULL_TOKEN_PATTERN = (
    r"(?i: *+(?:null|none|nil|nan|n/?a|unknown|undefined|\\N|-++|\?++)? *+)"
)


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records with fewer or more fields than their header, and what a load pads or silently drops."""
    scan = BucketArchive.open(spark, data_dir).scan(USER_ACTIVITY)
    extra_tokens = "slice(tokens, size(header) + 1, size(tokens))"
    return (
        scan.records()
        .filter("size(tokens) != size(header)")
        .selectExpr(
            "file_name",
            "file_row_number",
            "size(header) AS header_fields",
            "size(tokens) AS record_fields",
            "array_join(slice(header, size(tokens) + 1, size(header)), ',') AS padded_columns",
            f"size(filter({extra_tokens}, token -> {token_value('token', scan.dialect)} IS NOT NULL)) AS dropped_values",
        )
    )


def load_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the declared types, reporting how many rows would load and the first rejected row."""
    scan = BucketArchive.open(spark, data_dir).scan(USER_ACTIVITY)
    typed_columns = sorted(
        {name for dataset in USER_ACTIVITY for name in dataset.declared_types}
    )
    value_columns = {name: f"value_{index}" for index, name in enumerate(typed_columns)}

    def build_reject_condition(dataset: Dataset) -> str:
        return any_of(
            f"{value_columns[name]} IS NOT NULL AND {from_text(value_columns[name], data_type)} IS NULL"
            for name, data_type in dataset.declared_types.items()
        )

    when_clauses = " ".join(
        f"WHEN {literal(dataset.name)} THEN {build_reject_condition(dataset)}"
        for dataset in USER_ACTIVITY
    )
    is_error = f"{MALFORMED_COLUMN} IS NOT NULL OR CASE dataset {when_clauses} END"
    errors_df = (
        scan.bind(typed_columns)
        .selectExpr("file_name", f"if({is_error}, file_row_number, NULL) AS error_row")
        .groupBy("file_name")
        .agg(
            expr("count(error_row) AS rows_rejected"),
            expr("min(error_row) AS first_error_row"),
        )
    )
    status_expr = """CASE
        WHEN records = 0 THEN 'empty'
        WHEN rows_rejected = 0 THEN 'loaded'
        WHEN rows_rejected = records THEN 'failed'
        ELSE 'partially_loaded'
    END"""
    return (
        scan.files.join(errors_df, "file_name", "left")
        .fillna({"rows_rejected": 0})
        .selectExpr(
            "file_name",
            "dataset",
            "records AS rows_parsed",
            "records - rows_rejected AS rows_loaded",
            "rows_rejected",
            "first_error_row",
            f"{status_expr} AS status",
        )
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's header layouts and how they differ from the header of its first file."""
    files_df = (
        BucketArchive.open(spark, data_dir)
        .scan(USER_ACTIVITY)
        .files.filter("header IS NOT NULL")
    )
    layouts_df = files_df.groupBy(
        "dataset", expr("array_join(header, ',') AS layout")
    ).agg(
        expr("count(*) AS files"),
        expr("sum(records) AS records"),
        expr("min(modified_at) AS first_modified"),
        expr("max(modified_at) AS last_modified"),
        expr("min(struct(file_name, array_compact(header) AS names)) AS first_file"),
    )
    return (
        layouts_df.selectExpr(
            "*", "min(first_file) OVER (PARTITION BY dataset) AS baseline"
        )
        .selectExpr(
            "*",
            "array_join(sort_array(array_except(first_file.names, baseline.names)), ',') AS added_columns",
            "array_join(sort_array(array_except(baseline.names, first_file.names)), ',') AS missing_columns",
        )
        .drop("first_file", "baseline")
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with records that duplicate an earlier upload. Loads track files by path and would ingest both."""
    files_df = (
        BucketArchive.open(spark, data_dir)
        .scan(USER_ACTIVITY)
        .files.filter("records > 0")
    )
    content_key = ["dataset", "file_checksum"]
    originals_df = first_per_key(
        files_df, content_key, ["modified_at", "file_name"]
    ).selectExpr(*content_key, "file_name AS original_file")
    return (
        lookup_join(files_df, originals_df, content_key)
        .filter("file_name != original_file")
        .select("file_name", "dataset", "modified_at", "original_file", "records")
    )


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null-like tokens in each column, and which of them load as text instead of null."""
    scan = BucketArchive.open(spark, data_dir).scan(USER_ACTIVITY)
    token_expr = token_text("token", scan.dialect)
    return (
        scan.records()
        .selectExpr(
            "dataset",
            "file_name",
            "inline(arrays_zip(header, tokens)) AS (column_name, token)",
        )
        .filter(
            f"column_name IS NOT NULL AND {matches_pattern(token_expr, NULL_TOKEN_PATTERN)}"
        )
        .groupBy("dataset", "column_name", expr(f"{token_expr} AS spelling"))
        .agg(expr("count(*) AS fields"), expr("count(DISTINCT file_name) AS files"))
        .withColumn("loads_as_null", col("spelling").isin(*scan.dialect.null_tokens))
    )


def infer_sample_types(
    scan: CsvScan, sample_files: int = Dataset.sample_files
) -> list[tuple[str, str, str]]:
    """Return the dataset, name and type of each column that an initial load would infer from its sample."""
    sample_df = top_n_per_key(
        scan.files.filter("header IS NOT NULL"),
        ["dataset"],
        ["file_name"],
        sample_files,
        "rank",
    )
    named_columns = (
        header_columns(sample_df, "dataset").filter("column_name IS NOT NULL").collect()
    )
    cells_df = scan.cells().filter(
        col("file_name").isin(sorted({row.file_name for row in named_columns}))
    )
    types_df = compute_type_stats(cells_df, ["dataset", "column_name"]).selectExpr(
        "dataset", "column_name", inferred_type_expr()
    )
    inferred_types = {
        (dataset, name): data_type for dataset, name, data_type in types_df.collect()
    }
    return [
        (*column_key, inferred_types.get(column_key, "string"))
        for column_key in sorted(
            {(row.dataset, row.column_name) for row in named_columns}
        )
    ]


def schema_sample_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate types inferred from five files against all files to find those that reject rows unless overridden."""
    scan = BucketArchive.open(spark, data_dir).scan(USER_ACTIVITY)
    sampled_types = infer_sample_types(scan)
    key_columns = ["dataset", "column_name"]
    sampled_types_df = create_small_df(
        spark, sampled_types, "dataset string, column_name string, sampled_type string"
    )
    is_type_mismatch = any_of(
        f"sampled_type = {literal(data_type)} AND {from_text('value', data_type)} IS NULL"
        for data_type in sorted({data_type for _, _, data_type in sampled_types})
    )
    cells_df = (
        scan.cells()
        .join(sampled_types_df, key_columns)
        .selectExpr("*", f"if({is_type_mismatch}, value, NULL) AS misfit")
    )
    stats_df = compute_type_stats(
        cells_df,
        key_columns,
        traits=["misfit", "if(misfit IS NULL, NULL, file_name) AS misfit_file"],
        figures=[
            "sum(if(misfit IS NULL, 0, count)) AS misfit_values",
            "count(DISTINCT misfit_file) AS misfit_files",
            "min(misfit) AS least_misfit",
        ],
    )
    return (
        sampled_types_df.join(stats_df, key_columns, "left")
        .selectExpr(
            *sampled_types_df.columns,
            f"{inferred_type_expr()} AS full_type",
            "non_null_values",
            "misfit_values",
            "misfit_files",
            "least_misfit",
        )
        .fillna(0)
    )
