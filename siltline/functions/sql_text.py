"""Helpers for safely embedding identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase


def quoted(name: str) -> str:
    """Quote a column or table name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Quote names and join them with commas."""
    return ", ".join(map(quoted, names))


def literal(value: str | datetime) -> str:
    """Format a string or naive datetime as a SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_list(values: Iterable[str | datetime]) -> str:
    """Format values as SQL literals and join them with commas."""
    return ", ".join(map(literal, values))


def all_of(predicates: Iterable[str]) -> str:
    """Parenthesize predicates and combine them with AND; true if there are none."""
    return " AND ".join(f"({predicate})" for predicate in predicates) or "true"


def any_of(predicates: Iterable[str]) -> str:
    """Parenthesize predicates and combine them with OR; false if there are none."""
    return " OR ".join(f"({predicate})" for predicate in predicates) or "false"


def names_where(conditions: dict[str, str]) -> str:
    """List the names whose condition is true, sorted and comma-separated; an empty string if there are none."""
    names = "".join(
        f", if({conditions[name]}, {literal(name)}, NULL)"
        for name in sorted(conditions)
    )
    return f"concat_ws(','{names})"


def upper_case(text: str) -> str:
    """Upper-case a string. ASCII input bypasses ``upper``, which takes seconds to initialize in each JVM."""
    return (
        f"if(length({text}) = octet_length({text}),"
        f" translate({text}, '{ascii_lowercase}', '{ascii_uppercase}'), upper({text}))"
    )


def contains_identifier(expression: str, name: str) -> bool:
    """Return whether a name occurs as a whole word in an expression, ignoring case."""
    return (
        re.search(rf"(?<!\w){re.escape(name)}(?!\w)", expression, re.IGNORECASE)
        is not None
    )
