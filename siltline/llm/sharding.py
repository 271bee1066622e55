"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Each group of identical texts is assigned to the shard whose residual capacity has the highest dot
product with the group's size vector. This heuristic is sequential, so groups are processed in size
tiers, largest first, and each tier is hash-partitioned into lanes of bounded size. Each lane packs
its own share of the residual capacity, and only shard loads are collected to the driver between tiers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from siltline.llm.kernels.packing import DIMENSIONS, make_lane_packer
from siltline.llm.prefix_sums import with_prefix_sum
from siltline.llm.steps import repartition_if_small, store, write_table
from siltline.llm.text import unique_column_names, text_or_empty, word_count
from siltline.storage.scratch import scratch_area, scratch_folder

ROW_OVERHEAD_BYTES = 16
LANE_GROUPS = 100_000
TIER_RATIO = 16
# Relative cost of an imbalance in bytes, tokens and rows when they cannot all be balanced.
DIMENSION_WEIGHTS = (1.0, 0.25, 0.02)
# Rows with the same key get consecutive slots. ``copy`` is 0 unless there are too many duplicates to keep together.
MEMBER_KEY = ("doc_id", "digest", "copy")


def stored_size() -> Column:
    """Return a row's size in a shard: the UTF-8 byte length of its text plus a fixed overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _aggregate_members(df: DataFrame, key_col: str, tokens: Column) -> DataFrame:
    """Sum bytes, tokens and rows per ``MEMBER_KEY``, read from the struct column ``key_col``."""
    row_sizes = repartition_if_small(df).select(
        f"{key_col}.*",
        stored_size().alias("n_bytes"),
        coalesce(tokens.cast("long"), lit(0)).alias("n_tokens"),
        lit(1).alias("n_rows"),
    )
    return store(row_sizes.groupBy(*MEMBER_KEY).agg(*_dimension_sums()), "members")


def _number_copies(
    df: DataFrame, key_col: str, skewed_members: DataFrame, folder: str
) -> DataFrame:
    """Give each row of ``skewed_members`` a unique ``copy`` id, materialized so that retries cannot change it."""
    skewed_keys = write_table(
        skewed_members.select(struct(*MEMBER_KEY).alias(key_col)), f"{folder}/keys"
    )
    unique_key = col(key_col).withField("copy", monotonically_increasing_id())
    copies = write_table(
        df.join(skewed_keys, key_col, "semi").withColumn(key_col, unique_key),
        f"{folder}/rows",
    )
    return df.join(skewed_keys, key_col, "anti").unionByName(copies)


def _split_oversized_groups(members: DataFrame, shard_bytes: float) -> DataFrame:
    """Add ``part``, hashing groups larger than a shard into parts of about 1/16 of a shard. Other groups get 0."""
    sizes = (
        members.groupBy("digest")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .filter(col("n_bytes") > shard_bytes)
    )
    # Safe to broadcast: there are always fewer oversized groups than shards.
    oversized = broadcast(
        sizes.select("digest", ceil(col("n_bytes") * 16 / shard_bytes).alias("parts"))
    )
    part = pmod(xxhash64("doc_id", "copy"), coalesce("parts", lit(1)))
    return (
        members.join(oversized, "digest", "left").withColumn("part", part).drop("parts")
    )


def _pack(
    groups: DataFrame, capacity: np.ndarray, weights: Sequence[float], lane_groups: int
) -> DataFrame:
    """Assign each group a ``shard``, given each shard's capacity per dimension."""
    totals = capacity.sum(axis=0).tolist()
    dominant_share = greatest(
        *(col(name) / total for name, total in zip(DIMENSIONS, totals))
    )
    tier = greatest(lit(0), ceil(-log(float(TIER_RATIO), dominant_share * lane_groups)))
    groups = store(groups.withColumn("tier", tier), "groups")
    unassigned = groups.withColumn("shard", lit(None).cast("int"))

    residual = capacity.copy()
    scale = np.sqrt(weights) / totals
    tiers = [unassigned.limit(0)]
    for tier_id, group_count in sorted(groups.groupBy("tier").count().collect()):
        num_lanes = math.ceil(group_count / lane_groups)
        by_lane = groups.filter(col("tier") == tier_id).groupBy(
            pmod(xxhash64("digest", "part"), lit(num_lanes))
        )
        tiers.append(
            store(
                by_lane.applyInArrow(
                    make_lane_packer(residual / num_lanes, scale), unassigned.schema
                ),
                "tier",
            )
        )
        for shard, *load in (
            tiers[-1].groupBy("shard").agg(*_dimension_sums()).collect()
        ):
            residual[shard] -= load
    return reduce(DataFrame.unionByName, tiers)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tokens: Column | None = None,
    weights: Sequence[float] = DIMENSION_WEIGHTS,
    lane_groups: int = LANE_GROUPS,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. Each shard's slots are contiguous from 0, in seeded random order.

    ``tokens`` is the token count per row and defaults to the word count. Identical texts share a shard
    unless their total bytes exceed the target shard size, in which case they are split across shards.
    ``lane_groups`` is the number of groups packed per task and should be a few hundred times
    ``num_shards``.

    Null text is treated as empty, and a null token count as 0. Rows with null or duplicate ids each get
    a slot and are distributed like other duplicates. A single text larger than a shard is not split.
    Shards may be empty if there are too few rows, and empty input returns an empty result. Ties go to
    the first shard. Other columns pass through.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark, (key_col,) = docs.sparkSession, unique_column_names(docs, "key")
    tokens = word_count(text_or_empty()) if tokens is None else tokens
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", _digest().alias("digest"), expr("0L AS copy"))
    )
    copies_folder = scratch_folder(spark, "copies")
    slots_folder = scratch_folder(spark, "shards")

    with scratch_area(spark):
        members = _aggregate_members(keyed_docs, key_col, tokens)
        shard_capacity = [
            (total or 1) / num_shards
            for total in members.agg(*_dimension_sums()).first()
        ]
        skewed_members = members.filter(
            f"n_rows > 1 AND (n_rows > {lane_groups} OR n_bytes > {shard_capacity[0] / 2})"
        )
        if not skewed_members.isEmpty():
            keyed_docs = _number_copies(
                keyed_docs, key_col, skewed_members, copies_folder
            )
            members = _aggregate_members(keyed_docs, key_col, tokens)
        members = store(_split_oversized_groups(members, shard_capacity[0]), "members")
        groups = members.groupBy("digest", "part").agg(*_dimension_sums())
        packed = _pack(
            groups, np.tile(shard_capacity, (num_shards, 1)), weights, lane_groups
        )
        assigned = members.join(
            packed.select("digest", "part", "shard"), ["digest", "part"]
        )
        assigned = store(assigned.select(*MEMBER_KEY, "n_rows", "shard"), "placed")
        slots = with_prefix_sum(
            assigned,
            "slot",
            group="shard",
            amount="n_rows",
            identity=MEMBER_KEY,
            seed=seed,
        )
        slots = write_table(
            slots.select(struct(*MEMBER_KEY).alias(key_col), "shard", "slot"),
            slots_folder,
        )

    keyed_docs = keyed_docs.drop("shard", "slot").join(slots, key_col)
    duplicate_offset = (
        row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    )
    return keyed_docs.withColumn("slot", col("slot") + duplicate_offset).drop(key_col)


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned as ``shard=<number>``.

    Rows are range-partitioned so that no single task writes all of a large shard. Reading a shard's
    files in part-number order yields its rows in slot order. Empty shards get no folder.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)
