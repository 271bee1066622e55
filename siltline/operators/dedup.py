"""Deduplication and top-N selection per key."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from siltline.functions.sql_text import quoted_list

_NULL_ORDERING_PATTERN = re.compile(r"\bNULLS\s+(FIRST|LAST)\s*$", re.IGNORECASE)
_SORT_ENTRY_PATTERN = re.compile(
    r"(.*?)(?:\s+(?:ASC|(DESC)))?(?:\s+NULLS\s+(?:(FIRST)|LAST))?\s*",
    re.IGNORECASE | re.DOTALL,
)


def window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a window spec partitioned by ``keys``. ``order_by`` entries are Spark SQL and default to NULLS LAST."""
    if not keys:
        raise ValueError("at least one key column is required")
    entries = (
        entry if _NULL_ORDERING_PATTERN.search(entry) else f"{entry} NULLS LAST"
        for entry in order_by
    )
    return f"(PARTITION BY {quoted_list(keys)} ORDER BY {', '.join(entries)})"


def sort_key_expr(order_by: Sequence[str]) -> str:
    """Build a SQL expression for a struct of the values that a row is sorted by."""
    return f"struct({', '.join(f'({_SORT_ENTRY_PATTERN.fullmatch(entry)[1]}) AS by_{i}' for i, entry in enumerate(order_by))})"


def sorts_before_expr(left: str, right: str, order_by: Sequence[str]) -> str:
    """Build a SQL predicate for ``left`` sorting strictly before ``right``. Both are :func:`sort_key_expr` structs."""
    predicate = "false"
    for i, entry in reversed(list(enumerate(order_by))):
        _, descending, nulls_first = _SORT_ENTRY_PATTERN.fullmatch(entry).groups()
        lhs, rhs = f"{left}.by_{i}", f"{right}.by_{i}"
        sorts_before = f"coalesce({lhs} {'>' if descending else '<'} {rhs}, {lhs if nulls_first else rhs} IS NULL)"
        predicate = f"if({lhs} <=> {rhs}, {predicate}, {sorts_before})"
    return predicate


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``. Null keys are treated as equal.

    Spark applies the limit in each task before the shuffle, so even a heavily skewed key
    shuffles at most ``n`` rows per task.
    """
    return df.selectExpr(
        "*", f"row_number() OVER {window_spec(keys, order_by)} AS {rank_col}"
    ).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
