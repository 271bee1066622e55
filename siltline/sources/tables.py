"""Helpers for reading plain Parquet tables, creating small DataFrames and handling evolving schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltline.functions.sql_text import quoted
from siltline.session import configure_session


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a Parquet table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return configure_session(spark).read.parquet(table_path(data_dir, table_name))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a bounded list, such as column or file names."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union DataFrames by column name, or return an empty DataFrame with ``schema`` if there are none."""
    dfs = list(dfs)
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else create_small_df(spark, [], schema)
    )


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that are missing from ``df``, ignoring case."""
    existing_columns = {name.lower() for name in df.columns}
    return [name for name in columns if name.lower() not in existing_columns]


def with_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing ``columns`` as ``NullType`` columns, which are dropped when writing to a table."""
    missing = missing_columns(df, columns)
    return (
        df.selectExpr("*", *(f"NULL AS {quoted(name)}" for name in missing))
        if missing
        else df
    )


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name.lower() in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in StructType.fromDDL(schema)
        )
    )
