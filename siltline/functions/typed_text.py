"""Strict casts from strings to typed values.

A plain cast is too lenient to validate a record: it accepts ``1`` as a boolean and
``2025`` as a date. Here a string must both match its type's format and cast successfully.
"""

from __future__ import annotations

from siltline.functions.json_values import parse_json
from siltline.functions.sql_text import literal

# Regex patterns for the accepted format of each type family.
INTEGER = "-?[0-9]++"
DECIMAL = INTEGER + r"(?:\.[0-9]++)?"
NUMBER = DECIMAL + "(?:[eE][+-]?[0-9]++)?"
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "tinyint": INTEGER,
    "smallint": INTEGER,
    "int": INTEGER,
    "bigint": INTEGER,
    "decimal": DECIMAL,
    "float": NUMBER,
    "double": NUMBER,
    "date": DATE,
    "timestamp_ntz": TIMESTAMP,
}


def matches_pattern(text: str, pattern: str) -> str:
    """True if the entire string matches the pattern."""
    anchored = rf"\A{pattern}\z"
    return f"({text} RLIKE {literal(anchored)})"


def _get_type_pattern(data_type: str) -> str | None:
    return TYPE_PATTERNS.get(data_type.partition("(")[0])


def from_text(text: str, data_type: str) -> str:
    """Cast a source file field to a type; null if it is invalid for that type. Decimals round half away from zero."""
    if data_type == "string":
        return text
    if data_type.startswith("varchar("):
        return (
            f"if(length({text}) <= {data_type.removeprefix('varchar')}, {text}, NULL)"
        )
    if data_type == "variant":
        return parse_json(text)
    if data_type.startswith(("array<", "map<", "struct<")):
        return f"try_cast({parse_json(text)} AS {data_type})"
    cast = f"try_cast({text} AS {data_type})"
    pattern = _get_type_pattern(data_type)
    return f"if({matches_pattern(text, pattern)}, {cast}, NULL)" if pattern else cast


def from_json_text(text: str, data_type: str) -> str:
    """Cast the text of a JSON value to a type; null if the cast fails.

    Unlike :func:`from_text`, this accepts any finite number for any numeric type that is wide enough.
    """
    pattern = _get_type_pattern(data_type)
    if pattern == NUMBER:
        number = f"try_cast({text} AS {data_type})"
        return f"if({matches_pattern(text, NUMBER)} AND abs({number}) < double('inf'), {number}, NULL)"
    if pattern in (INTEGER, DECIMAL):
        exact_type = data_type if pattern == DECIMAL else "decimal(38,0)"
        # Rescaling a value like 1e-9999999 exactly takes seconds, so extreme exponents are cast via double.
        return f"""try_cast(CASE
            WHEN {matches_pattern(text, DECIMAL + "(?:[eE][+-]?0*[0-9]{1,3})?")} THEN try_cast({text} AS {exact_type})
            WHEN {matches_pattern(text, NUMBER)} THEN try_cast(try_cast({text} AS double) AS {exact_type})
        END AS {data_type})"""
    if pattern in (DATE, TIMESTAMP):
        return f"if({matches_pattern(text, DATE + '(?:[ T].++)?')}, try_cast({text} AS {data_type}), NULL)"
    return from_text(text, data_type)
