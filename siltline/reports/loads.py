"""Reports on past loads, based on the load log and lineage columns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.datasets import EVENT_KEY, LOAD_ORDER, PAYLOAD, USER_ACTIVITY, USER_EVENTS
from siltline.functions.json_values import is_non_empty_text
from siltline.functions.sql_text import all_of, quoted_list
from siltline.functions.times import day_of
from siltline.operators.dedup import first_per_key
from siltline.operators.lookup import lookup_join
from siltline.operators.ordered import find_sequence_gaps
from siltline.operators.set_overlap import SetCollection
from siltline.plans.status import summarize_load_progress
from siltline.sources.archive import filter_dataset_files
from siltline.sources.tables import read_table
from siltline.storage.scratch import materialize


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's loaded and pending file counts, last loaded file and overall load state."""
    files_df = filter_dataset_files(
        read_table(spark, data_dir, "landing_files"), USER_ACTIVITY
    )
    outcomes_df = (
        read_table(spark, data_dir, "load_attempts")
        .groupBy("file_id")
        .agg(
            expr("bool_or(status = 'loaded') AS loaded"),
            expr("bool_or(status = 'running') AS running"),
            expr("max(if(status = 'loaded', finished_at, NULL)) AS loaded_at"),
        )
    )
    files_df = files_df.withColumnsRenamed(
        {"file_path": "file_name", "modified_at": "file_last_modified"}
    )
    state_expr = "CASE WHEN loaded THEN 'loaded' WHEN running THEN 'running' ELSE 'pending' END AS state"
    return summarize_load_progress(
        files_df.join(outcomes_df, "file_id", "left").selectExpr("*", state_expr)
    ).drop("failed_files")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile RAW event counts per load day: missing a payload, superseded, or staged and published."""
    events_df = read_table(spark, data_dir, "raw_user_events").selectExpr(
        "*",
        f"{day_of('ingested_timestamp')} AS load_day",
        f"{is_non_empty_text(PAYLOAD)} AS has_payload",
    )
    raw_counts_df = events_df.groupBy("load_day").agg(
        expr("count(*) AS raw_rows"), expr("count_if(has_payload) AS competing")
    )
    subset_filters = {
        subset.name: all_of(subset.filters) for subset in USER_EVENTS.subsets
    }
    staged_counts_df = (
        first_per_key(events_df.filter("has_payload"), EVENT_KEY, LOAD_ORDER)
        .groupBy("load_day")
        .agg(
            expr("count(*) AS staged_rows"),
            expr(f"count_if({subset_filters['de_signups']}) AS de_signup_rows"),
            expr(f"count_if({subset_filters['purchases']}) AS purchase_rows"),
        )
    )
    return (
        raw_counts_df.join(staged_counts_df, "load_day", "left")
        .fillna(0)
        .selectExpr(
            "load_day",
            "raw_rows",
            "raw_rows - competing AS no_payload_rows",
            "competing - staged_rows AS superseded_rows",
            "staged_rows",
            "de_signup_rows",
            "purchase_rows",
        )
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file deliveries whose content was already loaded, under the same or a different name."""
    deliveries_df = (
        read_table(spark, data_dir, "raw_user_events")
        .groupBy(
            "file_checksum",
            "ingested_timestamp",
            "file_name",
            expr("shiftright(file_row_number, 6) AS word"),
        )
        # A bitmap of row numbers counts duplicate rows once and shrinks the shuffle 64-fold.
        .agg(expr("bit_or(shiftleft(1L, int(file_row_number & 63))) AS present"))
        .groupBy("file_checksum", "ingested_timestamp", "file_name")
        .agg(expr("sum(bit_count(present)) AS row_count"))
    )
    deliveries_df = materialize(deliveries_df, "deliveries")
    originals_df = first_per_key(
        deliveries_df, ["file_checksum"], ["ingested_timestamp", "file_name"]
    ).selectExpr(
        "file_checksum",
        "file_name AS original_file",
        "ingested_timestamp AS original_ingested",
    )
    return (
        lookup_join(deliveries_df, originals_df, ["file_checksum"])
        .filter("file_name != original_file OR ingested_timestamp != original_ingested")
        .selectExpr(
            "file_checksum",
            "ingested_timestamp",
            "file_name",
            "original_file",
            "original_ingested",
            "file_name = original_file AS same_name",
            "row_count",
        )
    )


def row_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records skipped during loading by detecting gaps in file row numbers."""
    events_df = read_table(spark, data_dir, "raw_user_events")
    gaps_df = find_sequence_gaps(
        events_df, ["file_name", "ingested_timestamp"], "file_row_number"
    )
    return gaps_df.selectExpr("*", "gap_end - gap_start + 1 AS missing_rows")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag until first ingestion into RAW per event day, to show when a day can be considered complete."""
    return (
        read_table(spark, data_dir, "raw_user_events")
        .filter("event_date IS NOT NULL")
        .groupBy(*EVENT_KEY)
        .agg(expr("min(ingested_timestamp) AS arrival"))
        .selectExpr(
            f"{day_of('event_date')} AS event_day",
            "arrival",
            "arrival - event_date AS lag",
        )
        .groupBy("event_day")
        .agg(
            expr("count(*) AS event_count"),
            expr("count_if(lag < INTERVAL 0 HOURS) AS ahead"),
            expr(
                "count_if(lag >= INTERVAL 0 HOURS AND lag < INTERVAL 24 HOURS) AS within_day"
            ),
            expr(
                "count_if(lag >= INTERVAL 24 HOURS AND lag < INTERVAL 168 HOURS) AS within_week"
            ),
            expr("count_if(lag >= INTERVAL 168 HOURS) AS later"),
            expr("max(arrival) AS last_arrival"),
        )
    )


def _build_file_key_sets(spark: SparkSession, data_dir: str) -> SetCollection:
    events_df = read_table(spark, data_dir, "raw_user_events")
    return SetCollection(
        events_df.selectExpr(
            "file_name AS set_id", f"struct({quoted_list(EVENT_KEY)}) AS element"
        )
    )


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of loaded files that share at least 80 percent of their event keys, regardless of checksum."""
    pairs_df = _build_file_key_sets(spark, data_dir).similar_pairs(Fraction(4, 5))
    return pairs_df.toDF("file_a", "file_b", "keys_a", "keys_b", "similarity")


def file_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of files linked by re-exports, which must be reloaded or retracted together.

    Two files are linked if they share at least two event keys and at least a quarter of the smaller file's keys.
    """
    files_df = _build_file_key_sets(spark, data_dir).overlap_groups(2, Fraction(1, 4))
    groups_df = files_df.groupBy("group_id").agg(
        expr("min(set_id) AS group_file"), expr("count(*) AS group_size")
    )
    return lookup_join(files_df, groups_df, ["group_id"]).selectExpr(
        "set_id AS file_name", "size AS key_count", "group_file", "group_size"
    )
