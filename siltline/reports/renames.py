"""Detect renamed columns by comparing their value distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.datasets import USER_ACTIVITY
from siltline.operators.dedup import first_per_key
from siltline.sources.archive import BucketArchive
from siltline.sources.csv_scan import CsvScan
from siltline.storage.scratch import materialize

RENAME_SCORE_THRESHOLD = 0.7

# A value's shape: runs of uppercase letters, other letters and digits become A, a and 9, prefixed by a length bucket.
VALUE_SHAPE_EXPR = r"""concat(
    int(log2(length(value) + 1)),
    regexp_replace(regexp_replace(regexp_replace(value, r'[\p{L}&&\P{Lu}]+', 'a'), r'\p{Lu}+', 'A'), '[0-9]+', '9'))"""

COLUMN_PAIR_KEYS = ["dataset", "new_column", "old_column"]


def _find_candidate_pairs(files_df: DataFrame) -> DataFrame:
    """Pair each column with every earlier column in its dataset and count the files that contain both."""
    headers_df = files_df.groupBy(
        "dataset", expr("array_distinct(array_compact(header)) AS names")
    ).agg(expr("count(*) AS files"), expr("min(modified_at) AS first_seen"))
    new_df = headers_df.selectExpr("*", "explode(names) AS new_column")
    old_df = new_df.groupBy("dataset", expr("new_column AS old_column")).agg(
        expr("min(first_seen) AS known_since")
    )
    return (
        new_df.join(old_df, "dataset")
        .groupBy(*COLUMN_PAIR_KEYS, "known_since")
        .agg(
            expr("min(first_seen) AS first_seen"),
            expr("sum(files) AS files"),
            expr(
                "sum(if(array_contains(names, old_column), files, 0)) AS files_with_both"
            ),
        )
        .filter("known_since < first_seen")
    )


def _score_column_similarity(cells_df: DataFrame) -> DataFrame:
    """Compute shape and value overlap for each pair of columns that share at least one value shape."""
    counts_df = cells_df.groupBy("dataset", "column_name", "value").count()
    counts_df = counts_df.selectExpr(
        "dataset",
        "column_name",
        "xxhash64(value) AS value",
        f"xxhash64({VALUE_SHAPE_EXPR}) AS shape",
        "count",
    )
    counts_df = materialize(counts_df, "value-counts")
    column_window = "OVER (PARTITION BY dataset, column_name)"
    shapes_df = (
        counts_df.groupBy("dataset", "column_name", "shape")
        .agg(expr("sum(count) AS count"), expr("count_if(count = 1) AS seen_once"))
        .selectExpr(
            "*",
            f"sum(count) {column_window} AS total",
            f"sum(seen_once) {column_window} AS singles",
        )
    )
    new_shapes_df = shapes_df.selectExpr(
        "dataset",
        "column_name AS new_column",
        "shape",
        "count / total AS new_share",
        "total",
    )
    # Good-Turing estimate: the probability that the next value was already seen is about 1 - singletons / total.
    old_shapes_df = shapes_df.selectExpr(
        "dataset",
        "column_name AS old_column",
        "shape",
        "count / total AS old_share",
        "1 - singles / total AS expected_known",
    )
    shape_overlap_df = (
        new_shapes_df.join(old_shapes_df, ["dataset", "shape"])
        .groupBy(*COLUMN_PAIR_KEYS, "total", "expected_known")
        .agg(expr("least(1, sum(least(new_share, old_share))) AS shape_overlap"))
    )
    value_overlap_df = (
        counts_df.selectExpr("dataset", "column_name AS new_column", "value", "count")
        .join(
            counts_df.selectExpr("dataset", "column_name AS old_column", "value"),
            ["dataset", "value"],
        )
        .groupBy(*COLUMN_PAIR_KEYS)
        .agg(expr("sum(count) AS known"))
    )
    return shape_overlap_df.join(value_overlap_df, COLUMN_PAIR_KEYS, "left").selectExpr(
        *COLUMN_PAIR_KEYS,
        "shape_overlap",
        "coalesce(known, 0) / total AS known_values",
        "expected_known",
    )


def detect_renamed_columns(scan: CsvScan) -> DataFrame:
    """Return the most similar earlier column for each column added after a dataset's first file.

    Each column is profiled by its distribution of value shapes and its rate of repeated values.
    ``score`` is the overlap of the two shape distributions, penalized by the difference between the
    fraction of new values found in the old column and the fraction expected if they were the same column.
    A producer may send both names temporarily, but a pair is not a rename if most files with the new
    column also contain the old one.
    """
    scored_df = (
        _find_candidate_pairs(scan.files)
        .join(_score_column_similarity(scan.cells()), COLUMN_PAIR_KEYS, "left")
        .selectExpr(
            "*",
            "coalesce(round(shape_overlap * (1 - abs(known_values - expected_known)), 6), 0) AS score",
        )
        .selectExpr(
            "*",
            f"score >= {RENAME_SCORE_THRESHOLD} AND 2 * files_with_both <= files AS is_rename",
        )
    )
    return first_per_key(
        scored_df, COLUMN_PAIR_KEYS[:2], ["is_rename DESC", "score DESC", "old_column"]
    ).selectExpr(
        "dataset",
        "new_column",
        "first_seen",
        "files",
        *(
            f"if(score > 0, {name}, NULL) AS {name}"
            for name in (
                "old_column",
                "shape_overlap",
                "known_values",
                "expected_known",
                "files_with_both",
            )
        ),
        "score",
        "is_rename",
    )


def learned_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed columns in the archived files before schema evolution adds them as duplicates."""
    return detect_renamed_columns(
        BucketArchive.open(spark, data_dir).scan(USER_ACTIVITY)
    )
