"""Tests for skew-handling operators against brute-force references, including with auto-broadcast disabled."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby
from random import Random
from statistics import median

import pytest

from siltline.operators.components import connected_components
from siltline.operators.lookup import lookup_join
from siltline.operators.ordered import (
    compute_exact_medians,
    find_sequence_gaps,
    sessionize,
    build_validity_periods,
)
from siltline.operators.set_overlap import SetCollection
from siltline.session import settings
from siltline.sources.tables import create_small_df
from tests.support import assert_rows_equal, physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
START = datetime(1969, 12, 31, 20)


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(labels) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_broadcasts_only_hot_keys_of_large_dimension(spark, how):
    fact_df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id"
    )
    dimension_df = spark.range(100).selectExpr("id AS k", "-id AS v")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(fact_df, dimension_df, ["k"], how, hot_keys=2)
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert_rows_equal(joined_df, fact_df.join(dimension_df, "k", how).collect())


def test_sequence_gaps(spark):
    sequence = [-1, 0, 3, 3, 4, 4095, 4096, 4098, 10**15]
    df = create_small_df(
        spark,
        [*(("a", number) for number in sequence), ("b", 1), ("b", 2)],
        "g string, n bigint",
    )
    assert_rows_equal(
        find_sequence_gaps(df, ["g"], "n"),
        [("a", 1, 2), ("a", 5, 4094), ("a", 4097, 4097), ("a", 4099, 10**15 - 1)],
    )


def test_validity_periods(spark):
    rng, versions, expected = Random(2), [], []
    for key, count in enumerate([1, 5, 40, 400]):
        timestamps = sorted(
            START + timedelta(minutes=minute)
            for minute in rng.sample(range(2000), count)
        )
        history = [
            (key, ts, rng.choice(["a"] * 8 + ["b", None, None])) for ts in timestamps
        ]
        starts = [
            next(run) for _, run in groupby(history, key=lambda version: version[2])
        ]
        ends = [*(ts for _, ts, _ in starts[1:]), None]
        versions += history
        expected += [
            (key, period, value, ts, end)
            for period, ((_, ts, value), end) in enumerate(zip(starts, ends), start=1)
        ]
    df = create_small_df(spark, versions, "k int, t timestamp_ntz, v string")
    assert_rows_equal(build_validity_periods(df, "k", "t", "v"), expected)


def test_exact_medians(spark):
    rng = Random(4)
    pools = [
        [None],
        [0, 1, None],
        range(-5, 5),
        range(10**6, 10**6 + 50),
        range(-(10**12), 10**12),
    ]
    groups = {
        key or None: rng.choices(pools[key % 5], k=rng.randint(1, 12))
        for key in range(200)
    }
    df = create_small_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k int, v bigint",
    )
    non_null = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = [
        (key, len(groups[key]), float(median(values)) if values else None)
        for key, values in non_null.items()
    ]
    assert_rows_equal(compute_exact_medians(df, ["k"], "v"), expected)


def test_sessionize(spark):
    rng = Random(5)
    timestamps = [START]
    expected = [[1, START, START, 1]]
    for _ in range(300):
        gap = rng.choice([0, 7, 900, 1799, 1800, 1800.000001, 1801, 5000])
        timestamps.append(timestamps[-1] + timedelta(seconds=gap))
        if gap > 1800:
            expected.append([1, timestamps[-1], timestamps[-1], 0])
        expected[-1][2:] = timestamps[-1], expected[-1][3] + 1
    events_df = create_small_df(
        spark, [(1, ts) for ts in timestamps], "k int, t timestamp_ntz"
    )
    assert_rows_equal(
        sessionize(events_df, "k", "t", 1800, {"events": "true"}), expected
    )


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF], ids=str)
def test_connected_components(spark, limits):
    rng = Random(6)
    chain = [(node, node + 1) for node in range(150)]
    star = [(200, node) for node in range(201, 300)]
    edges = (
        chain
        + star
        + [tuple(rng.sample(range(400, 500), 2)) for _ in range(50)]
        + [(1, 0), (999, 999)]
    )
    with settings(spark, limits):
        labels = connected_components(
            create_small_df(spark, edges, "node bigint, other bigint")
        ).collect()
    nodes = {node for edge in edges[:-1] for node in edge}
    assert len(labels) == len(nodes)
    assert group_by_label(labels) == reference_components(nodes, edges[:-1])


@pytest.fixture(scope="module")
def sets() -> dict[str, set[int]]:
    """Build random sets, near-duplicate sets, and large sets of which only two meet the overlap threshold."""
    rng = Random(8)
    sets_by_id = {
        f"scattered {n}": set(rng.sample(range(400), rng.randint(1, 12)))
        for n in range(50)
    }
    sets_by_id |= {
        f"copy {n}": set(range(1000, 1020)) - set(rng.sample(range(1000, 1020), n % 4))
        for n in range(30)
    }
    sets_by_id |= {
        f"crowd {n}": {2000, 2001, 2002, *range(3000 + 100 * n, 3020 + 101 * n)}
        for n in range(20)
    }
    for start, end in ((0, 18), (17, 20)):
        for n in range(start, end):
            sets_by_id[f"crowd {n}"] |= set(range(9000 + start, 9002 + start))
    sets_by_id["crowd 19"] |= set(range(4800, 4806))
    return {name: elements | {-1} for name, elements in sets_by_id.items()} | {
        "single": {-5},
        "single again": {-5},
    }


@pytest.fixture(scope="module")
def family(spark, sets) -> SetCollection:
    members = [
        (name, element) for name, elements in sets.items() for element in elements
    ]
    return SetCollection(
        create_small_df(spark, members * 2, "set_id string, element int")
    )


def test_similar_pairs(sets, family):
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared / union)
        for a, b, shared, union in overlaps
        if 5 * shared >= 4 * union
    ]
    assert_rows_equal(family.similar_pairs(Fraction(4, 5)), expected)


def reference_overlap_groups(sets: dict[str, set[int]]) -> set[frozenset]:
    pairs = combinations(sets, 2)
    return reference_components(
        sets,
        [
            (a, b)
            for a, b in pairs
            if len(sets[a] & sets[b]) >= max(2, min(len(sets[a]), len(sets[b])) / 4)
        ],
    )


def test_overlap_groups(sets, family):
    labels = (
        family.overlap_groups(2, Fraction(1, 4)).select("set_id", "group_id").collect()
    )
    assert group_by_label(labels) == reference_overlap_groups(sets)


def test_groups_sets_sharing_only_high_frequency_elements(spark):
    sets = {
        f"a{n}": {1, 3, 100 + n, *range(1000 * n + 1000, 1000 * n + 1020)}
        for n in range(20)
    }
    sets |= {
        f"b{n}": {2, 4, 200 + n, *range(1000 * n + 50_000, 1000 * n + 50_020)}
        for n in range(20)
    }
    sets |= {
        f"c{n}": {5, *range(1000 * n + 90_000, 1000 * n + 90_020)} for n in range(30)
    }
    sets |= {
        "decoy 1": {1, 5},
        "decoy 2": {2, 5},
        "left": {1, 2, -1},
        "right": {1, 2, -2},
    }
    members = [
        (name, element) for name, elements in sets.items() for element in elements
    ]
    groups_df = SetCollection(
        create_small_df(spark, members, "set_id string, element int")
    ).overlap_groups(2, Fraction(1, 4))
    actual = group_by_label(groups_df.select("set_id", "group_id").collect())
    assert actual == reference_overlap_groups(sets) and {"left", "right"} in actual
