"""Jobs for RAW schema inference, type overrides and schema evolution."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siltline.datasets import INFERRED_USER_ACTIVITY, LINEAGE_COLUMNS, USER_PROFILES
from siltline.functions.sql_text import literal
from siltline.layers.raw import RawLayer
from siltline.operators.profile import describe_columns
from siltline.plans.trial import Sandbox
from siltline.session import run_concurrently
from siltline.sources.tables import align_to_schema, create_small_df, union_all

# IDs may exceed 64 bits, postcodes can have leading zeros and letters, and birth dates are kept as entered.
PROFILE_OVERRIDES = {
    "Id": "decimal(38,0)",
    "PostCode": "string",
    "BALANCE": "decimal(12,1)",
    "born_on": "string",
    "no_such_column": "bigint",
}


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each dataset's empty RAW table from five sample files, without overrides, and list the inferred columns."""
    datasets = [replace(dataset, overrides={}) for dataset in INFERRED_USER_ACTIVITY]
    sandbox = Sandbox(spark, data_dir, *datasets)
    sandbox.bucket.receive()
    schemas = run_concurrently(
        spark,
        [
            partial(RawLayer(sandbox.lake, dataset).create, sandbox.bucket)
            for dataset in datasets
        ],
    )
    rows = (
        (dataset.name, column.name, ordinal, column.type, column.sampled_values)
        for dataset, columns in zip(datasets, schemas)
        for ordinal, column in enumerate(columns, start=1)
    )
    return create_small_df(
        spark,
        rows,
        "dataset string, column_name string, ordinal int, data_type string, sampled_values bigint",
    )


def type_overrides_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profiles, overriding some inferred types with configured ones.

    RAW is created from the sample and the overrides. Columns found only in unsampled files remain strings.
    """
    profiles = replace(USER_PROFILES, overrides=PROFILE_OVERRIDES)
    sandbox = Sandbox(spark, data_dir, profiles)
    RawLayer(sandbox.lake, replace(profiles, infer_types=True)).create(
        sandbox.bucket.receive()
    )
    raw = RawLayer(sandbox.lake, replace(profiles, infer_types=False))
    raw.load(sandbox.bucket)
    return align_to_schema(
        raw.table.read(),
        f"{LINEAGE_COLUMNS}, id decimal(38,0), postcode string, balance decimal(12,1), born_on string",
    )


def raw_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dataset wave by wave, and report when each RAW column was added, its type and its non-null count."""
    sandbox = Sandbox(spark, data_dir, *INFERRED_USER_ACTIVITY)
    raw_layers = [RawLayer(sandbox.lake, dataset) for dataset in INFERRED_USER_ACTIVITY]
    added_columns = [
        (raw.dataset.name, column.name, wave, not column.initial)
        for wave in sandbox.upload_waves()
        for raw, loads in zip(
            raw_layers,
            run_concurrently(
                spark, [partial(raw.load, sandbox.bucket) for raw in raw_layers]
            ),
        )
        for load in loads
        for column in load.added_columns
    ]
    stats_dfs = (
        describe_columns(raw.file_values()).selectExpr(
            f"{literal(raw.dataset.name)} AS dataset",
            "column_name",
            "data_type",
            "non_null_rows",
        )
        for raw in raw_layers
        if raw.table.exists
    )
    return (
        union_all(
            spark,
            stats_dfs,
            "dataset string, column_name string, data_type string, non_null_rows bigint",
        )
        .join(
            create_small_df(
                spark,
                added_columns,
                "dataset string, column_name string, added_in_wave int, evolved boolean",
            ),
            ["dataset", "column_name"],
        )
        .select(
            "dataset",
            "column_name",
            "data_type",
            "added_in_wave",
            "evolved",
            "non_null_rows",
        )
    )
