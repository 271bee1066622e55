"""Tests for deduplication and upserts."""

from __future__ import annotations

from datetime import datetime
from itertools import product
from random import Random

import pytest

from siltline.layers.keyed import KeyedTable
from siltline.operators.dedup import first_per_key
from siltline.operators.merge import apply_matches, match_rows
from siltline.session import settings
from siltline.sources.tables import create_small_df
from siltline.storage.catalog import register
from tests.support import assert_rows_equal, physical_plan


def merge_rows(target_df, source_df, keys, order, **options):
    return apply_matches(
        target_df, match_rows(target_df, source_df, keys, order, **options), keys
    )


@pytest.mark.parametrize(
    "entry, winner",
    [("v", 1), ("v DESC", 2), ("v desc nulls first", None), ("abs(v - 2)", 2)],
)
def test_sort_keys_accept_sql_and_default_to_nulls_last(spark, entry, winner):
    df = create_small_df(spark, [(None, None), (None, 2), (None, 1)], "k int, v int")
    assert_rows_equal(first_per_key(df, ["k"], [entry]), [(None, winner)])


def test_deduplication_requires_keys(spark):
    with pytest.raises(ValueError):
        first_per_key(spark.range(1), [], ["id"])


def test_upsert(spark):
    target_df = create_small_df(
        spark,
        [(1, "a", "note"), (None, "b", "kept too"), (3, "c", None)],
        "k int, v string, note string",
    )
    source_df = create_small_df(
        spark,
        [(1, None, 1), (1, "late", 2), (None, "x", 1), (4, "d", 1), (4, "e", 2)],
        "K int, V string, n int",
    )
    merged_df = merge_rows(target_df, source_df, ["k"], ["n"])
    expected = [
        (1, None, "note"),
        (None, "x", "kept too"),
        (3, "c", None),
        (4, "d", None),
    ]
    assert_rows_equal(
        merged_df,
        [
            (*row, action)
            for row, action in zip(expected, ["updated", "updated", "kept", "inserted"])
        ],
    )
    assert_rows_equal(
        merge_rows(merged_df.drop("_action"), source_df, ["k"], ["n"]).drop("_action"),
        expected,
    )


def test_stored_competes_skips_stale_updates(spark):
    target_df = create_small_df(
        spark,
        [(1, 5, "a"), (2, 5, "b"), (3, 5, "c")],
        "k int, version int, note string",
    )
    source_df = create_small_df(
        spark,
        [(1, 4, "x"), (2, 6, "x"), (3, 5, "x")],
        "k int, version int, note string",
    )
    merged_df = merge_rows(
        target_df,
        source_df,
        ["k"],
        ["version DESC"],
        stored_competes=True,
        ignore=["NOTE"],
    )
    assert_rows_equal(
        merged_df, [(1, 5, "a", "stale"), (2, 6, "b", "updated"), (3, 5, "c", "stale")]
    )


def test_updates_all_target_rows_with_duplicate_key(spark):
    target_df = create_small_df(
        spark,
        [(None, "old1", "first"), (None, "old2", "second")],
        "k int, v string, note string",
    )
    merged_df = merge_rows(
        target_df,
        create_small_df(spark, [(None, "new")], "k int, v string"),
        ["k"],
        ["v"],
    )
    assert_rows_equal(
        merged_df,
        [(None, "new", "first", "updated"), (None, "new", "second", "updated")],
    )


@pytest.mark.parametrize(
    "order",
    [["a", "b DESC"], ["a desc nulls first", "b ASC NULLS LAST"], ["-a NULLS FIRST"]],
)
def test_target_row_ranking_matches_sort_order(spark, order):
    combinations = list(product([None, 1, 2], repeat=4))
    schema = "k int, a int, b int, side int"
    target_df, source_df = (
        create_small_df(
            spark,
            [(key, *row[2 * side :][:2], side) for key, row in enumerate(combinations)],
            schema,
        )
        for side in (0, 1)
    )
    merged_df = merge_rows(
        target_df, source_df, ["k"], order, stored_competes=True
    ).drop("_action")
    assert_rows_equal(
        merged_df,
        first_per_key(target_df.union(source_df), ["k"], [*order, "side"]).collect(),
    )


def test_matching_shuffles_each_side_once_after_partial_deduplication(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id AS v")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(match_rows(df.filter("v < 3"), df, ["k"], ["v"]))
    after_shuffle, before_shuffle, _ = plan.split("Exchange")
    assert "Window" in after_shuffle
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_inserts_do_not_rewrite_existing_rows(spark, lake):
    table = lake.table("staging", "shop", "t")
    keyed_table = KeyedTable(table, ["k"], "k div 10")
    keyed_table.upsert(
        create_small_df(spark, [(1, "a"), (11, "b"), (None, "c")], "k int, v string")
    )
    initial_version = table.current.number
    result = keyed_table.upsert(
        create_small_df(
            spark, [(12, "d", 1.5), (21, "e", None)], "k bigint, v string, added double"
        )
    )
    assert not table.rewritten_since(initial_version)
    assert_rows_equal(
        table.read(table.changed_since(initial_version)).select("k"), [(12,), (21,)]
    )
    assert table.read().dtypes == [("k", "int"), ("v", "string"), ("added", "double")]
    assert dict(keyed_table.with_actions(result).select("k", "_action").collect()) == {
        1: "kept",
        11: "kept",
        None: "kept",
        12: "inserted",
        21: "inserted",
    }


@pytest.mark.parametrize("stored_competes", [False, True])
def test_replay_is_noop_and_update_rewrites_only_affected_partition(
    spark, lake, stored_competes
):
    table = lake.table("staging", "shop", "t")

    def upsert(newer_key: int) -> None:
        version_exprs = (
            f"if(id = {newer_key}, 2, NULL) AS a",
            f"if(id = {newer_key}, NULL, 2) AS b",
        )
        df = spark.range(30).selectExpr(
            "id", *version_exprs, "parse_json('[1]') AS json", "map(1, 2) AS pairs"
        )
        KeyedTable(table, ["id"], "id div 10").upsert(
            df, ["a DESC"], stored_competes=stored_competes
        )

    upsert(newer_key=-1)
    initial_version = table.current
    initial_folders = table.written_folders()
    upsert(newer_key=-1)
    assert (table.current, table.written_folders()) == (
        initial_version,
        initial_folders,
    )
    upsert(newer_key=15)
    assert table.changed_since(initial_version.number) == {"1"}
    assert_rows_equal(table.read().groupBy("a").count(), [(2, 1), (None, 29)])


def test_date_filter_prunes_partitions(spark, lake):
    table = lake.table("staging", "shop", "t")
    for row_ids, value in [(range(4), "a"), (range(4, 8), "a"), (range(3, 5), "b")]:
        rows = [
            (
                row_id,
                datetime(2026, 1, 1 + row_id % 4, 9) if row_id % 4 else None,
                value,
            )
            for row_id in row_ids
        ]
        batch_df = create_small_df(spark, rows, "id int, at timestamp_ntz, v string")
        KeyedTable(table, ["id", "at"], "date(at)", "day").upsert(batch_df)
        register(table)
    filtered_df = spark.table(table.name).filter("day = DATE '2026-01-03'")
    assert_rows_equal(filtered_df.select("id"), [(2,), (6,)])
    assert all("2026-01-03" in file for file in filtered_df.inputFiles())
    assert_rows_equal(
        spark.table(table.name).filter("day IS NULL").select("id", "v"),
        [(0, "a"), (4, "b")],
    )


@pytest.mark.parametrize("well_sized_file, gathered", [(2**30, True), (1, False)])
def test_only_small_merges_are_repartitioned_before_write(
    spark, lake, monkeypatch, well_sized_file, gathered
):
    monkeypatch.setattr("siltline.layers.keyed.WELL_SIZED_FILE", well_sized_file)
    table = lake.table("staging", "shop", "t")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for start in (0, 500):
            batch_df = spark.range(start, start + 1000).selectExpr("*", f"{start} AS v")
            KeyedTable(table, ["id"], "id % 2").upsert(batch_df)
    assert_rows_equal(table.read().select("id"), [(row_id,) for row_id in range(1500)])
    assert (len(table.read().inputFiles()) == 2) == gathered


def test_upsert_result_is_independent_of_batching_and_partitioning(spark, lake):
    rng = Random(1)
    table = lake.table("staging", "shop", "t")
    latest_versions = {}
    for partition_expr in (
        None,
        "k % 3",
        "k % 3",
        "concat('a/b: %', k div 8)",
        "concat('a/b: %', k div 8)",
        None,
    ):
        batch = [(rng.choice([None, *range(20)]), rng.random()) for _ in range(15)]
        for key, version in batch:
            latest_versions[key] = max(version, latest_versions.get(key, 0))
        batch_df = create_small_df(spark, batch, "k int, version double")
        KeyedTable(table, ["k"], partition_expr).upsert(
            batch_df, ["version DESC"], stored_competes=True
        )
        assert_rows_equal(table.read(), latest_versions.items())


def test_rejects_non_key_partitioning_and_key_changes(spark, lake):
    table = lake.table("staging", "shop", "t")
    df = create_small_df(spark, [(1, 2)], "k int, v int")
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        KeyedTable(table, ["k"], "v").upsert(df)
    KeyedTable(table, ["k"]).upsert(df)
    with pytest.raises(ValueError, match="is keyed by"):
        KeyedTable(table, ["v"])
