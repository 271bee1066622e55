"""Profile a table by computing exact statistics for all of its columns at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siltline.functions.sql_text import any_of, literal, quoted
from siltline.session import settings
from siltline.sources.tables import create_small_df
from siltline.storage.scratch import materialize

GROUPS_PER_TASK = 2_000_000


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: upper-cased ``column_name``, ``ordinal``, ``data_type`` and ``non_null_rows``."""
    column_structs = ", ".join(
        f"struct({literal(name.upper())} AS column_name, {ordinal} AS ordinal,"
        f" {literal(data_type)} AS data_type, count({quoted(name)}) AS non_null_rows)"
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({column_structs}) AS columns").selectExpr(
        "inline(columns)"
    )


def _canonical_string_expr(name: str, data_type: str) -> str:
    """Return a SQL expression that serializes a column so that strings are equal if and only if the values are."""
    if data_type in ("float", "double"):
        return f"if({quoted(name)} = 0, '0.0', string({quoted(name)}))"
    if data_type == "timestamp":
        return f"string(unix_micros({quoted(name)}))"
    return (
        f"to_json({quoted(name)})"
        if data_type == "variant" or "<" in data_type
        else f"string({quoted(name)})"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, distinct and top-value counts, plus the top value and maximum length for strings."""
    value_exprs = ", ".join(
        _canonical_string_expr(name, data_type) for name, data_type in df.dtypes
    )
    stats_df = (
        df.selectExpr(f"posexplode(array({value_exprs})) AS (place, value)")
        .groupBy("place", "value")
        .agg(expr("count(*) AS copies"))
        .groupBy("place")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(value IS NULL, copies, 0)) AS null_rows"),
            expr("count(value) AS distinct_values"),
            expr(
                "min(if(value IS NULL, NULL, struct(-copies AS fewest, value))) AS top"
            ),
            expr("max(length(value)) AS max_length"),
        )
    )
    columns = [
        (index, name.lower(), data_type == "string")
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return (
        create_small_df(
            df.sparkSession, columns, "place int, column_name string, is_text boolean"
        )
        .join(stats_df, "place", "left")
        .selectExpr(
            "column_name",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(null_rows, 0) AS null_rows",
            "coalesce(distinct_values, 0) AS distinct_values",
            "coalesce(-top.fewest, 0) AS top_value_rows",
            "if(is_text, top.value, NULL) AS top_value",
            "if(is_text, max_length, NULL) AS max_length",
        )
    )


def compare_candidate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Evaluate every non-empty subset of a few columns as a primary key, reporting duplicate and null counts.

    Each row contributes to one group per subset, and tasks hold their groups in memory. The task count
    therefore scales with the number of rows times the number of subsets, rather than with file size.
    """
    subsets = [
        subset
        for size in range(1, len(columns) + 1)
        for subset in combinations(columns, size)
    ]
    has_null_expr = any_of(
        f"grouping({name}) = 0 AND {name} IS NULL" for name in map(quoted, columns)
    )
    min_partitions = df.count() * len(subsets) // GROUPS_PER_TASK + 1
    spark = df.sparkSession
    stats_df = (
        df.groupBy(*columns)
        .agg(expr("count(*) AS _copies"))
        .repartitionByRange(
            max(min_partitions, spark.sparkContext.defaultParallelism), *columns
        )
        .groupingSets(subsets, *columns)
        .agg(
            expr("grouping_id() AS left_out"),
            expr("sum(_copies) AS copies"),
            expr(f"{has_null_expr} AS has_null"),
        )
        .groupBy("left_out")
        .agg(
            expr("count(*) AS distinct_keys"),
            expr("sum(copies - 1) AS rows_dropped"),
            expr("max(copies) AS largest_group"),
            expr("sum(if(has_null, copies, 0)) AS null_key_rows"),
        )
    )
    if min_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        with settings(spark, {"spark.sql.shuffle.partitions": min_partitions}):
            stats_df = materialize(stats_df, "key-statistics")
    column_bits = {name: 1 << index for index, name in enumerate(reversed(columns))}
    candidates = [
        (
            sum(bit for name, bit in column_bits.items() if name not in subset),
            ",".join(subset),
        )
        for subset in subsets
    ]
    candidates_df = create_small_df(
        spark, candidates, "left_out bigint, key_columns string"
    )
    return candidates_df.join(stats_df, "left_out", "left").drop("left_out").fillna(0)
