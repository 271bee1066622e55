"""Upsert rows by key and preview the changes an upsert would make."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from siltline.functions.sql_text import (
    contains_identifier,
    names_where,
    quoted,
    quoted_list,
)
from siltline.operators.dedup import first_per_key, sort_key_expr, sorts_before_expr
from siltline.operators.lookup import null_safe_join
from siltline.operators.placement import PLACEMENT_COLUMNS, Placement
from siltline.sources.tables import with_missing_columns

ACTION_COLUMN = "_action"
HAS_CHANGES_COLUMN = "_changes"
WORKING_COLUMNS = (
    ACTION_COLUMN,
    HAS_CHANGES_COLUMN,
    *PLACEMENT_COLUMNS,
    "_stored",
    "_own",
    "_values",
    "_match",
)


def _row_hash_expr(df: DataFrame, columns: Collection[str]) -> str:
    """Return a SQL expression that hashes ``columns``. Spark's hashes skip nulls and reject maps and variants."""
    hash_args = ["0"]
    for name, data_type in (
        (quoted(name), data_type) for name, data_type in df.dtypes if name in columns
    ):
        is_nested = data_type == "variant" or "<" in data_type
        hash_args += f"{name} IS NULL", (
            f"to_json({name}), string({name})" if is_nested else name
        )
    return f"xxhash64({', '.join(hash_args)})"


def match_rows(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    stored_competes: bool = False,
    ignore: Collection[str] = (),
    placement: Placement | None = None,
) -> DataFrame:
    """Return the first incoming row per key by ``order``, with its upsert ``_action`` and ``_changes`` flag.

    The action is ``inserted`` for a new key and ``updated`` for an existing one, even if no value differs.
    With ``stored_competes``, a row that does not sort before the stored row is ``stale`` instead. Key
    matching is null-safe. The result has the stored columns that are in ``incoming_df`` and not in ``ignore``.

    ``placement`` controls partitioning. For stored rows, only the key and the sort key or row hash are shuffled.
    """
    incoming_df = cast_to_stored_types(stored_df, incoming_df)
    incoming_columns = {name.lower() for name in incoming_df.columns} - {
        name.lower() for name in ignore
    }
    columns = [name for name in stored_df.columns if name.lower() in incoming_columns]
    if stored_competes:
        comparison_expr = sort_key_expr(order)
        should_update = has_changes = sorts_before_expr("_own", "_stored", order)
    else:
        comparison_expr = _row_hash_expr(stored_df, columns)
        should_update = "true"
        has_changes = "_own != _stored"
    placement = placement or Placement(keys)
    join_keys = placement.on
    # Pack columns not used for ranking into one struct, which each operator can copy without decoding it.
    ranking_columns = [
        name
        for name in incoming_df.columns
        if _is_referenced_in([*map(quoted, keys), *order], name)
    ]
    payload_columns = [
        name for name in columns if name.lower() not in map(str.lower, ranking_columns)
    ]
    packed_df = incoming_df.selectExpr(
        *map(quoted, ranking_columns),
        f"struct({quoted_list(payload_columns)}) AS _values",
    )
    packed_columns = (*map(quoted, ranking_columns), "_values")
    deduped_df = placement.winners(packed_df, order or ["true"]).selectExpr(
        "*", "_values.*"
    )
    deduped_df = deduped_df.selectExpr(
        *join_keys, *packed_columns, f"{comparison_expr} AS _own"
    )
    stored_keys_df = with_missing_columns(stored_df, incoming_df.columns).selectExpr(
        *map(quoted, keys), f"{comparison_expr} AS _stored"
    )
    matches_df = placement.join(deduped_df, stored_keys_df, "left").selectExpr(
        *join_keys,
        *packed_columns,
        f"CASE WHEN _stored IS NULL THEN 'inserted' WHEN {should_update} THEN 'updated' ELSE 'stale' END AS {ACTION_COLUMN}",
        f"_stored IS NULL OR {has_changes} AS {HAS_CHANGES_COLUMN}",
    )
    matches_df = first_per_key(
        matches_df, join_keys, [f"{HAS_CHANGES_COLUMN} DESC"]
    ).selectExpr("*", "_values.*")
    return matches_df.selectExpr(
        *map(quoted, columns), ACTION_COLUMN, HAS_CHANGES_COLUMN
    )


def _is_referenced_in(expressions: Sequence[str], column: str) -> bool:
    return any(
        contains_identifier(expr, name)
        for expr in expressions
        for name in (column, quoted(column))
    )


def prune_unchanged_values(matches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null out the non-key data columns of unchanged rows, so that they are cheap to store."""
    required_columns = {ACTION_COLUMN, HAS_CHANGES_COLUMN, *map(str.lower, keys)}
    return matches_df.selectExpr(
        *(
            (
                name
                if column.lower() in required_columns
                else f"if({HAS_CHANGES_COLUMN}, {name}, NULL) AS {name}"
            )
            for column, name in zip(matches_df.columns, map(quoted, matches_df.columns))
        )
    )


def apply_matches(
    stored_df: DataFrame,
    matches_df: DataFrame,
    keys: Sequence[str],
    placement: Placement | None = None,
) -> DataFrame:
    """Upsert the output of :func:`match_rows` and return every row with its ``_action`` (``kept`` if unmatched).

    An update overwrites all the columns it supplies, even with nulls, and leaves the others unchanged. If
    the stored data has duplicate keys, as an externally written table might, every matching row is updated.
    """
    updates_df = matches_df.filter(f"{ACTION_COLUMN} != 'inserted'").selectExpr(
        *map(quoted, keys), "struct(*) AS _match"
    )
    incoming_columns = set(map(str.lower, matches_df.columns))
    value_exprs = (
        (
            f"if(_match.{HAS_CHANGES_COLUMN}, _match.{name}, {name}) AS {name}"
            if column.lower() in incoming_columns
            else name
        )
        for column, name in zip(stored_df.columns, map(quoted, stored_df.columns))
    )
    action_expr = f"coalesce(_match.{ACTION_COLUMN}, 'kept') AS {ACTION_COLUMN}"
    placement = placement or Placement(keys)
    merged_df = placement.join(
        placement.place(stored_df), updates_df, "left"
    ).selectExpr(*value_exprs, action_expr)
    return merged_df.unionByName(
        matches_df.filter(f"{ACTION_COLUMN} = 'inserted'").drop(HAS_CHANGES_COLUMN),
        allowMissingColumns=True,
    )


def insert_rows(
    empty_df: DataFrame,
    incoming_df: DataFrame,
    placement: Placement,
    order: Sequence[str],
    ignore: Collection[str] = (),
) -> DataFrame:
    """Return the result of an upsert into an empty table, skipping the join against stored rows."""
    deduped_df = placement.winners(
        cast_to_stored_types(empty_df, incoming_df), order or ["true"]
    ).drop(*ignore, *placement.on)
    return empty_df.unionByName(deduped_df, allowMissingColumns=True).selectExpr(
        *map(quoted, empty_df.columns)
    )


def cast_to_stored_types(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Cast incoming columns to their types in the stored schema. A value that cannot be cast raises an error."""
    stored_types = {field.name.lower(): field.dataType for field in stored_df.schema}
    mismatched_columns = [
        field.name
        for field in incoming_df.schema
        if stored_types.get(field.name.lower(), field.dataType) != field.dataType
    ]
    return incoming_df.withColumns(
        {
            name: incoming_df[quoted(name)].cast(stored_types[name.lower()])
            for name in mismatched_columns
        }
    )


def with_stored_row(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``stored`` struct with ``columns`` from the stored row with the same key, or null if there is none."""
    stored_values_df = stored_df.selectExpr(
        *map(quoted, keys), f"struct({quoted_list(columns)}) AS stored"
    )
    return null_safe_join(incoming_df, stored_values_df, keys, "left")


def differs_from_stored(column: str) -> str:
    """Return a SQL predicate for whether an upsert would change ``column``. Use after :func:`with_stored_row`."""
    return f"stored IS NOT NULL AND NOT {quoted(column)} <=> stored.{quoted(column)}"


def preview_changes(
    stored_df: DataFrame,
    deduped_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return each incoming key's upsert ``action``, its ``changed_columns`` and the ``nulled_columns`` among them."""
    changed_conditions = {
        name.lower(): differs_from_stored(name) for name in compare_columns
    }
    nulled_conditions = {
        name: f"{condition} AND {quoted(name)} IS NULL"
        for name, condition in changed_conditions.items()
    }
    action_expr = "CASE WHEN stored IS NULL THEN 'insert' WHEN changed_columns != '' THEN 'update' ELSE 'unchanged' END"
    return (
        with_stored_row(deduped_df, stored_df, keys, compare_columns)
        .selectExpr(
            "*",
            f"{names_where(changed_conditions)} AS changed_columns",
            f"{names_where(nulled_conditions)} AS nulled_columns",
        )
        .selectExpr(
            *map(quoted, keys),
            f"{action_expr} AS action",
            "changed_columns",
            "nulled_columns",
        )
    )
