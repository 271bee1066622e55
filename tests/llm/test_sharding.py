"""Test that shards are balanced, co-locate duplicate texts and have contiguous slot numbers."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from siltline.llm.kernels.packing import place_by_dot_product
from siltline.llm.sharding import assign_shards, write_shards
from siltline.session import settings
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows_equal


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


@pytest.mark.parametrize(
    "limits", [{}, {"lane_groups": 500}], ids=["one lane", "tiers and lanes"]
)
def test_balances_bytes_tokens_and_rows_across_shards(spark, limits):
    rng = Random(1)
    texts = [
        generate_text(rng, int(rng.lognormvariate(3, 1)) + 2, rng.choice(["aa", "bb"]))
        for _ in range(3000)
    ]
    docs_df = documents(spark, enumerate([*texts, *texts[:300], *[texts[0]] * 40]))
    assignments = assign_shards(docs_df, 8, **limits).collect()
    loads = [
        [(len(r.text.encode()) + 16, len(r.text.split()), 1) for r in rows]
        for rows in group_by_shard(assignments).values()
    ]
    loads = np.array([np.sum(load, axis=0) for load in loads])
    assert (
        len(loads) == 8
        and (loads.max(axis=0) / loads.min(axis=0) < [1.01, 1.03, 1.1]).all()
    )
    assert len({(row.text, row.shard) for row in assignments}) == len(set(texts))
    if limits:
        assert_rows_equal(
            assign_shards(docs_df.repartition(3), 8, **limits), assignments
        )


@pytest.mark.parametrize(
    "ids",
    [range(1000, 1500), [1000] * 500, [None] * 500],
    ids=["own ids", "one id", "no id"],
)
def test_splits_oversized_duplicate_group_across_shards(spark, ids):
    rng = Random(2)
    duplicate_text = generate_text(rng, 20)
    rows = [
        *((doc_id, generate_text(rng, 20)) for doc_id in range(1000)),
        *((doc_id, duplicate_text) for doc_id in ids),
    ]
    assignments = assign_shards(documents(spark, rows), 8).collect()
    assert_rows_equal(
        [(row.doc_id, row.text) for row in assignments if row.key == "mine"], rows
    )
    shard_sizes = [
        sum(len(row.text) + 16 for row in shard_rows)
        for shard_rows in group_by_shard(assignments).values()
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.02 * min(shard_sizes)


def test_assigns_slots_to_edge_case_rows(spark):
    rows = [
        *[(1, "twice"), (None, "x")] * 2,
        (1, "other"),
        (2, None),
        (3, ""),
        (4, "long " * 300_000),
    ]
    assignments = assign_shards(documents(spark, rows), 40).collect()
    assert_rows_equal(
        [(row.doc_id, row.text) for row in assignments if row.key == "mine"], rows
    )
    assert len(group_by_shard(assignments)) == 5
    assert assign_shards(documents(spark, []), 40).count() == 0


def test_write_shards_writes_rows_in_slot_order(spark, tmp_path):
    rng = Random(3)
    sharded_df = assign_shards(
        documents(
            spark,
            [*((i, generate_text(rng, 9)) for i in range(400)), *[(None, None)] * 2],
        ),
        3,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, rows in group_by_shard(sharded_df.collect()).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        actual = [
            (r["slot"], r["doc_id"], r["text"])
            for file in files
            for r in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and actual == sorted(
            (row.slot, row.doc_id, row.text) for row in rows
        )


def test_dot_product_packing_matches_demand_to_remaining_capacity():
    capacity = np.array([[9.0, 1.0], [2.0, 7.0]])
    assert place_by_dot_product(
        np.array([[1.0, 3.0], [3.0, 1.0]]), capacity
    ).tolist() == [1, 0]
