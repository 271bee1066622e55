"""Reports that profile JSON columns and compare them with the configured fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.config import spark_type
from siltline.datasets import LOAD_ORDER, PAYLOAD, PAYLOAD_FIELDS, PAYLOAD_NAMES
from siltline.functions.json_values import as_text, json_type
from siltline.functions.sql_text import literal, literal_list
from siltline.operators.flatten import (
    extract_fields,
    explode_object_entries,
    path_inventory,
    with_parsed_json,
)
from siltline.sources.tables import read_table


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, ingestion time range and extraction status for each top-level payload key and JSON type."""
    return (
        explode_object_entries(read_table(spark, data_dir, "raw_user_events"), PAYLOAD)
        .groupBy("entry_key", expr(f"{json_type('entry_value')} AS value_kind"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT file_name) AS files"),
            expr("min(ingested_timestamp) AS first_ingested"),
            expr("max(ingested_timestamp) AS last_ingested"),
        )
        .selectExpr("*", f"entry_key IN ({literal_list(PAYLOAD_NAMES)}) AS configured")
    )


def payload_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null payload values that fail to cast to their numeric type and would become null in a merge."""
    numeric_fields = [
        field for field in PAYLOAD_FIELDS if spark_type(field.type) != "string"
    ]
    failed_value_exprs = ", ".join(
        f"{literal(field.alias)}, if({field.alias} IS NULL, try_variant_get(payload, '$.{field.path}', 'variant'), NULL)"
        for field in numeric_fields
    )
    events_df = with_parsed_json(
        read_table(spark, data_dir, "raw_user_events"), PAYLOAD, "payload"
    )
    return (
        extract_fields(events_df, "payload", numeric_fields)
        .selectExpr(
            *LOAD_ORDER,
            f"stack({len(numeric_fields)}, {failed_value_exprs}) AS (field_name, value)",
        )
        .filter("value IS NOT NULL AND NOT is_variant_null(value)")
        .selectExpr("*", f"{json_type('value')} AS value_kind")
        .selectExpr(
            *LOAD_ORDER,
            "field_name",
            "value_kind",
            f"if(value_kind = 'string', {as_text('value')}, NULL) AS text_value",
        )
        .distinct()
    )


def json_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all paths in the checkout JSON columns, at any depth, to help choose nested fields to extract."""
    return path_inventory(
        read_table(spark, data_dir, "raw_checkouts"), ["basket", "context"]
    )
