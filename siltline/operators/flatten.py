"""Flatten JSON columns into typed columns and explode their entries into rows.

A JSON column may be a variant or a string. Strings are parsed once per row, however many fields use them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from siltline.config import Flatten, JsonField, SqlField, spark_type
from siltline.functions.json_values import (
    MAX_DEPTH,
    as_array,
    as_object,
    is_non_empty,
    is_too_deep,
    json_type,
    count_opening_brackets,
    parse_json,
    parse_with_sentinel,
    unwrap_parsed,
)
from siltline.functions.sql_text import literal, quoted
from siltline.functions.typed_text import from_json_text

_LEADING_KEY = re.compile(r"[^.\[]+")


def variant_expr(df: DataFrame, expression: str) -> str:
    """Return a SQL expression that converts a variant, JSON string or nested column to a variant."""
    data_type = df.selectExpr(expression).dtypes[0][1]
    if data_type == "string":
        return parse_json(expression)
    return (
        f"to_variant_object({expression})"
        if "<" in data_type
        else f"CAST({expression} AS variant)"
    )


def with_parsed_json(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Parse a JSON column into a new variant column ``alias``, which is null for invalid JSON."""
    # Use explode to avoid reparsing: Spark inlines aliased expressions into filters, but not generator output.
    name = quoted(column)
    if df.selectExpr(name).dtypes[0][1] != "string":
        return df.selectExpr(
            "*", f"explode(array({variant_expr(df, name)})) AS {alias}"
        )
    parsed_df = df.selectExpr(
        "*", f"explode(array({parse_with_sentinel(name)})) AS _sealed"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_sealed)",
        f"explode(array({unwrap_parsed('_sealed', name)})) AS {alias}",
    )


def explode_entries(
    df: DataFrame, variant_column: str, alias: str, *, keep_empty: bool = False
) -> DataFrame:
    """Explode a variant column's top-level entries into the struct ``alias`` (``index``, ``key``, ``value``).

    Null, scalar and empty values produce no rows or, with ``keep_empty``, one row of nulls.
    """
    tvf = df.sparkSession.tvf
    explode = tvf.variant_explode_outer if keep_empty else tvf.variant_explode
    entries_df = explode(col(variant_column).outer()).selectExpr(
        f"struct(if(key IS NULL, pos, NULL) AS index, key, value) AS {quoted(alias)}"
    )
    return df.lateralJoin(entries_df)


def explode_object_entries(df: DataFrame, column: str) -> DataFrame:
    """Explode the objects in a JSON column into one row per top-level ``entry_key`` and ``entry_value``."""
    entries_expr = f"explode({as_object('_json')}) AS (entry_key, entry_value)"
    return with_parsed_json(df, column, "_json").selectExpr(
        "* EXCEPT (_json)", entries_expr
    )


def _split_path(path: str) -> tuple[str | None, str]:
    """Split a JSON path into its leading unbracketed key, if any, and the remaining path rooted at ``$``."""
    path = path.removeprefix("$").removeprefix(".")
    key_match = _LEADING_KEY.match(path)
    return (
        (key_match[0], f"${path[key_match.end() :]}")
        if key_match
        else (None, f"${path}")
    )


def extract_fields(
    df: DataFrame, variant_column: str, fields: Sequence[JsonField | SqlField]
) -> DataFrame:
    """Extract fields as columns, by default from ``variant_column``, replacing any column of the same name.

    Keys are case-sensitive. A missing path, a JSON null or a failed conversion yields null.
    All leading keys of a source are extracted in a single cast to a struct, which is several times
    faster than a lookup per key when most keys are absent from most rows.
    """
    paths = {
        field: _split_path(field.path)
        for field in fields
        if isinstance(field, JsonField)
    }
    sources = {
        field: variant_expr(df, field.source) if field.source else variant_column
        for field in paths
    }
    key_types: dict[str, dict[str, str]] = {source: {} for source in sources.values()}
    for field, (key, subpath) in paths.items():
        if key is not None and key_types[sources[field]].get(key) != "variant":
            key_types[sources[field]][key] = (
                "string" if subpath == "$" and not _is_nested(field) else "variant"
            )
    struct_columns = {
        source: f"_keys_{index}"
        for index, source in enumerate(key_types)
        if key_types[source]
    }

    raw_exprs, typed_exprs = {}, {}
    for index, field in enumerate(fields):
        if isinstance(field, SqlField):
            typed_exprs[field.alias] = field.expression
            continue
        source, (key, subpath), name = sources[field], paths[field], f"_found_{index}"
        root = (
            source
            if key is None
            else f"{struct_columns[source]}.key_{list(key_types[source]).index(key)}"
        )
        raw_type = spark_type(field.type) if _is_nested(field) else "string"
        is_string = key_types[source].get(key) == "string"
        raw_exprs[name] = (
            root
            if is_string
            else f"try_variant_get({root}, {literal(subpath)}, {literal(raw_type)})"
        )
        typed_exprs[field.alias] = (
            name if _is_nested(field) else from_json_text(name, spark_type(field.type))
        )

    for exprs in (
        {
            name: _extract_keys_expr(source, key_types[source])
            for source, name in struct_columns.items()
        },
        raw_exprs,
        typed_exprs,
    ):
        df = df.withColumns(
            {name: expr(expression) for name, expression in exprs.items()}
        )
    return df.drop(*struct_columns.values(), *raw_exprs)


def _is_nested(field: JsonField) -> bool:
    return spark_type(field.type) == "variant" or "<" in field.type


def _extract_keys_expr(source: str, key_types: dict[str, str]) -> str:
    """Return SQL that extracts object keys into a struct. Fields are named by position, as keys may differ only in case."""
    named_schema = ", ".join(
        f"{quoted(key)}: {data_type}" for key, data_type in key_types.items()
    )
    positional_schema = ", ".join(
        f"key_{index}: {data_type}"
        for index, data_type in enumerate(key_types.values())
    )
    return f"CAST(try_variant_get({source}, '$', {literal(f'struct<{named_schema}>')}) AS struct<{positional_schema}>)"


def flatten(df: DataFrame, blocks: Iterable[Flatten]) -> DataFrame:
    """Apply the configured flatten blocks in order. Rows are exploded only if a field references the entries."""
    for block in blocks:
        df = with_parsed_json(df, block.column, "_json")
        if block.per_entry:
            if block.mode != "both":
                matches_mode = f"{json_type('_json')} = '{block.mode}'"
                df = df.withColumn("_json", expr(f"if({matches_mode}, _json, NULL)"))
            df = explode_entries(
                df, "_json", block.entry_column, keep_empty=block.keep_empty
            )
        elif not block.keep_empty:
            df = df.filter(is_non_empty("_json"))
        fields = [
            _normalize_field_source(field, block.column) for field in block.fields
        ]
        df = extract_fields(df, "_json", fields).drop("_json", block.entry_column)
    return df


def _normalize_field_source(
    field: JsonField | SqlField, column: str
) -> JsonField | SqlField:
    is_default_source = (
        isinstance(field, JsonField) and (field.source or "").lower() == column.lower()
    )
    return replace(field, source=None) if is_default_source else field


def with_json_nodes(
    df: DataFrame, column: str, key_suffix: str, element_suffix: str
) -> DataFrame:
    """Add ``nodes``, an array of all values at any depth of a JSON string column, or null for invalid JSON.

    Each node has a ``value``, ``depth`` and ``path``. Paths start at ``$`` and are extended by the SQL
    expressions ``key_suffix`` (which can reference ``entry.key``) and ``element_suffix``. A node is ``leading``
    if it is in the first element of every enclosing array. Documents are traversed breadth-first within
    their row, so there is no shuffle. A document nested too deeply to parse raises an error, since
    skipping it would silently omit its paths.
    """

    def node_expr(path: str, depth: str, leading: str, value: str) -> str:
        return f"named_struct('path', {path}, 'depth', {depth}, 'leading', {leading}, 'value', {value})"

    member_node = node_expr(
        f"parent.path || {key_suffix}", "level", "parent.leading", "entry.value"
    )
    element_node = node_expr(
        f"parent.path || {element_suffix}",
        "level",
        "parent.leading AND place = 0",
        "item",
    )
    children = f"""coalesce(
        transform(map_entries({as_object("parent.value")}), entry -> {member_node}),
        transform({as_array("parent.value")}, (item, place) -> {element_node}),
        array())"""
    json_text = quoted(column)
    last_level = "element_at(levels, -1)"
    expand_level = f"if(size({last_level}) = 0, levels, array_append(levels, flatten(transform({last_level}, parent -> {children}))))"
    depths = f"sequence(1, least({count_opening_brackets(json_text)} + 1, {MAX_DEPTH}))"
    root_node = node_expr("'$'", "0", "true", "_document")
    nodes_expr = f"""CASE
        WHEN _document IS NOT NULL THEN flatten(aggregate({depths}, array(array({root_node})), (levels, level) -> {expand_level}))
        WHEN {is_too_deep(json_text)} THEN raise_error('JSON nested more than {MAX_DEPTH} deep cannot be opened')
    END"""
    return with_parsed_json(df, column, "_document").selectExpr(
        "* EXCEPT (_document)", f"explode(array({nodes_expr})) AS nodes"
    )


def path_inventory(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of every path and value type, at any depth, in JSON string columns.

    Partial aggregation means each task shuffles one total per path. Each document emits one entry per
    value, plus one null-depth entry per distinct path and type, which is used to compute ``row_count``.
    """
    stack_args = ", ".join(f"{literal(name)}, {quoted(name)}" for name in columns)
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (source_column, text)"
    )
    label_expr = f"concat({json_type('node.value')}, node.path)"
    value_entries = (
        f"transform(nodes, node -> struct({label_expr} AS label, node.depth AS depth))"
    )
    distinct_entries = "transform(array_distinct(found.label), label -> struct(label AS label, int(NULL) AS depth))"
    return (
        with_json_nodes(unpivoted_df, "text", "'.' || entry.key", "'[]'")
        .selectExpr("source_column", f"{value_entries} AS found")
        .selectExpr("source_column", f"inline(concat(found, {distinct_entries}))")
        .groupBy("source_column", "label")
        .agg(
            F.min("depth").alias("depth"),
            count("depth").alias("occurrences"),
            count("*").alias("entries"),
        )
        .selectExpr(
            "source_column",
            "substr(label, instr(label, '$')) AS json_path",
            "substring_index(label, '$', 1) AS value_kind",
            "depth",
            "occurrences",
            "entries - occurrences AS row_count",
        )
    )
