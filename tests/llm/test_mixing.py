"""Test that source mixing meets each source's budget exactly."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from siltline.llm.mixing import apply_mix_plan, plan_mix, assign_cyclic_weights
from siltline.llm.text import text_or_empty, word_count
from siltline.session import settings
from siltline.sources.tables import create_small_df
from tests.llm.corpora import NO_BROADCAST_CONF, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("without_python")

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def water_filling_allocation(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    capped = {}
    while True:
        budget, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        shares = {
            source: budget * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                s: max_epochs * sizes[s]
                for s, share in shares.items()
                if share > max_epochs * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_meets_budgets_exactly_regardless_of_partitioning(spark):
    rng = Random(1)
    doc_counts = {"B": 3, "a": 900, "b": 200, "c": 90, "é": 300, None: 100}
    rows = [
        (rng.getrandbits(40), source, rng.randrange(200))
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [
        (None, "a", 7),
        (1, "a", 50),
        (1, "a", 50),
        (2, "b", None),
        (3, "zero", 0),
        (4, "a", 100_000),
    ]
    docs = with_conflicting_columns(create_small_df(spark, rows, DOC_SIZES_SCHEMA))
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()

    sizes, allocated = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row["size"]
        allocated[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row["size"] and row.key == "mine"
    targets = water_filling_allocation(
        sizes, dict(zip(["B", "a", "b", "c", "zero", "é", None], [5, 2, 1] * 3))
    )
    assert len(plan) == len(rows) and targets["c"] == 3 * sizes["c"]
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(
        abs(allocated[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row["size"] and row.taken % row["size"]
            ).values()
        )
        == 1
    )
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(
            plan_mix(docs.repartition(5), assign_cyclic_weights(docs, (5, 2, 1))), plan
        )


def test_cyclic_weights_continue_across_range_partitions(spark):
    sources = [*sorted(f"host{i}" for i in range(500)), None]
    docs = create_small_df(
        spark, [(source,) for source in sources * 2], "source string"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            assign_cyclic_weights(docs, (5, 2, 1)),
            list(zip(sources, [5.0, 2.0, 1.0] * len(sources))),
        )


def test_mix_repeats_texts_and_truncates_at_word_boundaries(spark):
    rng = Random(2)
    rows = [
        (1, "a", " one\ttwo\nthree "),
        (2, "b", generate_text(rng, 50_000)),
        (3, "b", None),
        (4, "unlisted", "x"),
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, source string, text string")
    weights = create_small_df(
        spark, [("a", 8), ("b", 49_996)], "source string, weight int"
    )
    mixed_df = apply_mix_plan(
        plan_mix(docs.withColumn("size", word_count(text_or_empty())), weights)
    )
    truncated_text = " ".join(rows[1][2].split()[:49_996])
    expected = [
        (1, 0, rows[0][2]),
        (1, 1, rows[0][2]),
        (1, 2, " one\ttwo"),
        (2, 0, truncated_text),
    ]
    assert_rows_equal(mixed_df.select("doc_id", "epoch", "text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0)]])
def test_empty_or_zero_size_corpus_allocates_nothing(spark, rows):
    docs = create_small_df(spark, rows, DOC_SIZES_SCHEMA)
    assert_rows_equal(
        plan_mix(docs, assign_cyclic_weights(docs, [1])).select("target", "taken"),
        [(0.0, 0)] * len(rows),
    )
