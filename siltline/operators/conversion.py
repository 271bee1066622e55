"""Convert source values to their target column types and flag records that cannot be loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siltline.functions.sql_text import any_of, literal, names_where, quoted
from siltline.functions.times import utc_instant, utc_time
from siltline.functions.typed_text import from_json_text, from_text

REJECTION_COLUMN = "_rejection"
REJECTION_TYPE = "struct<bad_columns:string,bad_value:string,fields:map<string,string>>"
# The column holding the raw text of an unparseable record, and the label reported as its ``bad_columns``.
MALFORMED_COLUMN = "_malformed"
WHOLE_RECORD_LABEL = "(record)"


@dataclass(frozen=True)
class TargetColumn:
    """A column to load. If ``checked_as`` is set, values are validated against that type but stored as received."""

    name: str
    type: str
    checked_as: str | None = None


def _conversion_expr(value: str, source_type: str, target_type: str) -> str:
    """Build SQL to convert ``value``. Strings follow the parsing rules; typed values (e.g. Parquet) convert by value."""
    if source_type == "string":
        return from_text(value, target_type)
    if source_type == target_type:
        return value
    if source_type == "variant" or target_type == "variant" or "<" in source_type:
        # Casting through a variant matches struct fields by name rather than by position.
        return f"try_cast({f'to_variant_object({value})' if '<' in source_type else value} AS {target_type})"
    if source_type == "timestamp":
        return _conversion_expr(utc_time(value), "timestamp_ntz", target_type)
    if target_type == "timestamp":
        return utc_instant(_conversion_expr(value, source_type, "timestamp_ntz"))
    return from_json_text(f"string({value})", target_type)


def convert_records(
    df: DataFrame, targets: Sequence[TargetColumn], *passthrough_exprs: str
) -> DataFrame:
    """Convert each ``value_<i>`` to the column ``targets[i]``, then append ``passthrough_exprs`` and ``_rejection``.

    A record is rejected if any non-null value fails conversion. ``_rejection`` then holds the uppercased
    ``bad_columns``, the ``bad_value`` of the first such column and all ``fields`` as strings. It is null
    for valid records. A ``_malformed`` record is rejected as a whole.
    """
    source_types = dict(df.dtypes)
    typed_exprs = []
    output_exprs = []
    failure_conditions = {}
    text_exprs = {}
    for i, target in enumerate(targets):
        value, label = f"value_{i}", target.name.upper()
        validation_type = target.checked_as or target.type
        typed_exprs.append(
            f"{_conversion_expr(value, source_types[value], validation_type)} AS typed_{i}"
        )
        result = (
            _conversion_expr(value, source_types[value], target.type)
            if target.checked_as
            else f"typed_{i}"
        )
        output_exprs.append(f"{result} AS {quoted(target.name)}")
        text_exprs[label] = f"string({value})"
        if source_types[value] != validation_type:
            failure_conditions[label] = f"{value} IS NOT NULL AND typed_{i} IS NULL"
    bad_value_args = "".join(
        f"if({failure_conditions[label]}, {text_exprs[label]}, NULL), "
        for label in sorted(failure_conditions)
    )
    fields = ", ".join(
        f"{literal(label)}, {text}" for label, text in text_exprs.items()
    )
    bad_columns = f"if({MALFORMED_COLUMN} IS NULL, {names_where(failure_conditions)}, '{WHOLE_RECORD_LABEL}')"
    rejection = f"struct({bad_columns}, coalesce({MALFORMED_COLUMN}, {bad_value_args}NULL), map({fields}))"
    is_rejected = any_of(
        [f"{MALFORMED_COLUMN} IS NOT NULL", *failure_conditions.values()]
    )
    return df.selectExpr("*", *typed_exprs).selectExpr(
        *output_exprs,
        *passthrough_exprs,
        f"if({is_rejected}, CAST({rejection} AS {REJECTION_TYPE}), NULL) AS {REJECTION_COLUMN}",
    )
