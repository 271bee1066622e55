"""Jobs that parse RAW JSON columns into variants, typed columns and exploded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltline.datasets import (
    LOAD_ORDER,
    PAYLOAD,
    PAYLOAD_FIELDS,
    PAYLOAD_NAMES,
    USER_EVENTS,
)
from siltline.functions.json_values import as_text, entry_count, json_type
from siltline.operators.flatten import explode_entries, extract_fields, with_parsed_json
from siltline.sources.tables import read_table
from siltline.storage.lake import Lake


def json_to_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store event payloads as variants, keeping invalid JSON as text, and return each row's JSON type and entry count."""
    df = with_parsed_json(
        read_table(spark, data_dir, "raw_user_events"), PAYLOAD, "payload"
    )
    df = df.selectExpr(
        *LOAD_ORDER, "payload", f"if(payload IS NULL, {PAYLOAD}, NULL) AS invalid_text"
    )
    payload_table = Lake.scratch(spark).table(
        USER_EVENTS.databases.raw, USER_EVENTS.schema, "event_payloads"
    )
    folders = payload_table.write(
        df, "if(invalid_text IS NULL, 'valid', 'invalid')", gather=False
    )
    payload_table.commit(folders, schema=df.schema)
    return payload_table.read().selectExpr(
        *LOAD_ORDER,
        f"coalesce({json_type('payload')}, if(invalid_text IS NULL, 'missing', 'invalid')) AS json_kind",
        f"{entry_count('payload')} AS entries",
    )


def json_extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the configured payload fields of every RAW event as typed columns."""
    df = with_parsed_json(
        read_table(spark, data_dir, "raw_user_events"), PAYLOAD, "payload"
    )
    return extract_fields(df, "payload", PAYLOAD_FIELDS).select(
        *LOAD_ORDER, *PAYLOAD_NAMES
    )


def json_flatten_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event payload into one row per top-level key or array element."""
    df = with_parsed_json(
        read_table(spark, data_dir, "raw_user_events"), PAYLOAD, "payload"
    )
    return (
        explode_entries(df, "payload", "entry")
        .selectExpr("*", f"{json_type('entry.value')} AS value_kind")
        .selectExpr(
            *LOAD_ORDER,
            "entry.key AS entry_key",
            "entry.index AS entry_index",
            "value_kind",
            f"if(value_kind IN ('string', 'boolean'), {as_text('entry.value')}, NULL) AS text_value",
            "if(value_kind = 'number', try_cast(entry.value AS double), NULL) AS number_value",
        )
    )


def json_flatten_two_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each checkout row into the cross product of its basket and context entries."""
    df = read_table(spark, data_dir, "raw_checkouts")
    df = with_parsed_json(
        with_parsed_json(df, "basket", "basket_json"), "context", "context_json"
    )
    sku_expr = "try_variant_get(line.value, '$.sku', 'variant')"
    lines_df = explode_entries(df, "basket_json", "line").selectExpr(
        "*", f"if({json_type(sku_expr)} = 'string', {as_text(sku_expr)}, NULL) AS sku"
    )
    return explode_entries(lines_df, "context_json", "detail").selectExpr(
        "checkout_id",
        "file_name",
        "file_row_number",
        "line.index AS basket_index",
        "line.key AS basket_key",
        "sku",
        "detail.index AS context_index",
        "detail.key AS context_key",
    )
