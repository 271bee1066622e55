"""Infer column types from the string values in source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siltline.config import MAX_PRECISION
from siltline.functions.sql_text import literal_list
from siltline.functions.typed_text import DECIMAL, NUMBER, from_text, matches_pattern


def narrowest_type_family_expr(value: str) -> str:
    """Return a SQL expression for the narrowest type family that can represent a non-null value.

    Cheap checks on the first character and the length let most values skip most of the regex matching.
    """
    length = f"octet_length({value})"
    return f"""CASE
        WHEN {value} < '-' OR {value} >= ':'
            THEN if({length} <= 5 AND {from_text(value, "boolean")} IS NOT NULL, 'boolean', 'string')
        WHEN {matches_pattern(value, DECIMAL)}
            THEN if(contains({value}, '.') OR try_cast({value} AS bigint) IS NULL, 'decimal', 'bigint')
        WHEN {length} = 19 AND {from_text(value, "timestamp_ntz")} IS NOT NULL THEN 'timestamp_ntz'
        WHEN {length} = 10 AND {from_text(value, "date")} IS NOT NULL THEN 'date'
        WHEN {matches_pattern(value, NUMBER)} THEN 'double'
        ELSE 'string'
    END"""


# Candidate type families in order of preference, each mapped to the narrowest families it can represent.
CANDIDATE_TYPE_FAMILIES = {
    "boolean": ("boolean",),
    "bigint": ("bigint",),
    "decimal": ("bigint", "decimal"),
    "double": ("bigint", "decimal", "double"),
    "date": ("date",),
    "timestamp_ntz": ("timestamp_ntz",),
}


def compute_type_stats(
    values_df: DataFrame,
    group_by: Sequence[str],
    traits: Sequence[str] = (),
    figures: Sequence[str] = (),
) -> DataFrame:
    """Count, per group, how many of the non-null strings in ``value`` fit each type family.

    Values are pre-aggregated into ``count`` by ``family``, digit counts and any extra aliased grouping
    expressions in ``traits``. ``figures`` lists extra aggregate expressions to compute over those counts.
    """
    fraction_digits = "if(family = 'decimal' AND contains(value, '.'), length(substring_index(value, '.', -1)), 0)"
    integer_part = "trim(LEADING '-0' FROM substring_index(value, '.', 1))"
    integer_digits = f"if(family IN ('bigint', 'decimal'), length({integer_part}), 0)"
    traits = (
        f"{fraction_digits} AS scale",
        f"{integer_digits} AS whole_digits",
        *traits,
    )
    figures = (
        "sum(count) AS non_null_values",
        "max(scale) AS scale",
        "max(whole_digits) AS whole_digits",
        *(
            f"sum(if(family IN ({literal_list(subtypes)}), count, 0)) AS fit_{family}"
            for family, subtypes in CANDIDATE_TYPE_FAMILIES.items()
        ),
        *figures,
    )
    return (
        values_df.selectExpr("*", f"{narrowest_type_family_expr('value')} AS family")
        .groupBy(*group_by, "family", *map(expr, traits))
        .count()
        .groupBy(*group_by)
        .agg(*map(expr, figures))
    )


def inferred_type_expr(min_fraction: float = 1.0) -> str:
    """Return a SQL expression over :func:`compute_type_stats` for the first type that fits ``min_fraction`` of values.

    Numeric values are less likely to be bad data than other strings, so their mismatch tolerance is five times lower.
    """
    cases = []
    for family in CANDIDATE_TYPE_FAMILIES:
        condition = f"fit_{family} >= {min_fraction} * non_null_values"
        data_type = f"'{family}'"
        if family in ("bigint", "decimal"):
            condition += (
                f" AND fit_{family} >= {1 - (1 - min_fraction) / 5} * fit_double"
            )
        if family == "decimal":
            condition += f" AND whole_digits + scale <= {MAX_PRECISION}"
            data_type = f"concat('decimal({MAX_PRECISION},', scale, ')')"
        cases.append(f"WHEN {condition} THEN {data_type}")
    return f"CASE {' '.join(cases)} ELSE 'string' END"


def header_columns(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per distinct name in each file's header: ``file_name``, ``place`` (position) and ``column_name``."""
    return files_df.selectExpr(
        *extra_columns,
        "file_name",
        "posexplode(array_distinct(header)) AS (place, column_name)",
    )
