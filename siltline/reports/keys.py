"""Reports on how the primary key and sort order affect the data, before and after a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.datasets import EVENT_KEY, EVENT_VALUES, LOAD_ORDER, PAYLOAD, USER_EVENTS
from siltline.functions.sql_text import (
    all_of,
    any_of,
    literal,
    names_where,
    quoted_list,
)
from siltline.layers.staging import candidate_rows, staged_rows
from siltline.operators.merge import (
    differs_from_stored,
    preview_changes,
    with_stored_row,
)
from siltline.operators.profile import compare_candidate_keys, profile_columns
from siltline.sources.tables import read_table


def primary_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate primary keys for the events by how many RAW rows each would deduplicate."""
    return compare_candidate_keys(
        read_table(spark, data_dir, "raw_user_events"),
        ["id", "country", "event_type", "event_date"],
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and text length for every column of the staged events."""
    return profile_columns(read_table(spark, data_dir, "staged_user_events"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event keys that RAW holds more than once. More than one version means that the copies conflict."""
    # Compare versions by hash to keep the payloads out of the shuffle.
    version_hash = (
        f"unhex(sha2(to_json(array(name, country, source_platform, {PAYLOAD})), 256))"
    )
    return (
        read_table(spark, data_dir, "raw_user_events")
        .groupBy(*EVENT_KEY)
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT file_name) AS files"),
            expr(f"count(DISTINCT {version_hash}) AS versions"),
            expr("min(ingested_timestamp) AS first_ingested"),
            expr("max(ingested_timestamp) AS last_ingested"),
        )
        .filter("copies > 1")
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose latest delivery differs from the first, which is the one STAGING keeps."""
    delivery_struct = f"struct({quoted_list(LOAD_ORDER + EVENT_VALUES)})"
    changed_columns_expr = names_where(
        {name: f"NOT kept.{name} <=> latest.{name}" for name in EVENT_VALUES}
    )
    return (
        candidate_rows(read_table(spark, data_dir, "raw_user_events"), USER_EVENTS)
        .selectExpr(*EVENT_KEY, f"{delivery_struct} AS delivery")
        .groupBy(*EVENT_KEY)
        .agg(expr("min(delivery) AS kept"), expr("max(delivery) AS latest"))
        .selectExpr(
            *EVENT_KEY,
            f"{changed_columns_expr} AS changed_columns",
            "kept.file_name AS kept_file",
            "kept.amount AS kept_amount",
            "latest.file_name AS latest_file",
            "latest.amount AS latest_amount",
        )
        .filter("changed_columns != ''")
    )


def merge_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the STAGING merge, reporting the keys it would insert and the values it would update or set to null."""
    source_df = staged_rows(read_table(spark, data_dir, "raw_user_events"), USER_EVENTS)
    return preview_changes(
        read_table(spark, data_dir, "staged_user_events"),
        source_df,
        EVENT_KEY,
        EVENT_VALUES,
    )


def curated_subset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that would enter, leave or change in each curated subset if RAW were merged into STAGING."""
    subsets_by_flag = {f"in_{subset.name}": subset for subset in USER_EVENTS.subsets}
    membership_exprs = [
        f"({all_of(subset.filters)}) IS TRUE AS {flag}"
        for flag, subset in subsets_by_flag.items()
    ]
    source_df = staged_rows(
        read_table(spark, data_dir, "raw_user_events"), USER_EVENTS
    ).selectExpr("*", *membership_exprs)
    # A stored row that belongs to no subset is equivalent to a missing row, so filter it out before the join.
    target_df = (
        read_table(spark, data_dir, "staged_user_events")
        .selectExpr("*", *membership_exprs)
        .filter(any_of(subsets_by_flag))
    )
    subset_structs = ", ".join(
        f"struct({literal(subset.name)} AS subset_name, stored.{flag} IS TRUE AS was_in, {flag} AS is_in)"
        for flag, subset in subsets_by_flag.items()
    )
    return (
        with_stored_row(
            source_df, target_df, EVENT_KEY, [*EVENT_VALUES, *subsets_by_flag]
        )
        .selectExpr("*", f"inline(array({subset_structs}))")
        .filter(
            f"was_in != is_in OR (is_in AND ({any_of(map(differs_from_stored, EVENT_VALUES))}))"
        )
        .selectExpr(
            "subset_name",
            *EVENT_KEY,
            "CASE WHEN NOT was_in THEN 'entered' WHEN NOT is_in THEN 'left' ELSE 'changed' END AS change_type",
            "if(was_in, stored.amount, NULL) AS old_amount",
            "if(is_in, amount, NULL) AS new_amount",
        )
    )
