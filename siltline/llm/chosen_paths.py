"""Chosen Path bucketing for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each bucket samples MinHash signature positions and is recursively split by the values at those positions.
Similar sets are likely to share a bucket in at least one branch; others soon become singletons and are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, xxhash64

from siltline.llm.kernels.shingles import NUM_MIN_HASHES
from siltline.llm.sparse_join import sparse_join
from siltline.llm.steps import store

# The initial run count assumes the typical depth. Buckets still oversized at the maximum depth are brute-forced.
USUAL_DEPTH, GREATEST_DEPTH = 4, 12
MAX_RUNS = 500
# Split a bucket only if less than this fraction of its pairs would remain.
MIN_SPLIT_SHARE = 0.75
DENSITY_TOKENS = 32


@dataclass(frozen=True)
class BranchingParams:
    """Branching parameters under which a pair at ``threshold`` shares a bucket with probability ``recall``."""

    threshold: float
    recall: float
    small_bucket: int
    seed: int

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def step(self) -> int:
        """The number of signature positions sampled per level. Sampling two halves the number of shuffles."""
        return 2 if self.threshold >= 0.75 else 1

    @property
    def branches(self) -> int:
        """The branching factor, chosen so that a pair at the threshold is expected to share more than one branch."""
        return math.ceil(1.25 / self.threshold**self.step)

    @property
    def least_agreement(self) -> int:
        """The minimum MinHash matches for a candidate pair: five standard deviations below the mean at the threshold."""
        return math.floor(
            NUM_MIN_HASHES * self.threshold
            - 5 * math.sqrt(NUM_MIN_HASHES * self.threshold * (1 - self.threshold))
        )

    def recall_of(self, num_runs: int, depth: int) -> float:
        """Return the probability that a pair at the threshold is compared, given a maximum path length of ``depth``."""
        recall = 0.0
        for matches in range(max(self.least_agreement, 0), NUM_MIN_HASHES + 1):
            collision_prob = (matches / NUM_MIN_HASHES) ** self.step
            miss_prob = 0.0
            for _ in range(depth):
                miss_prob = (1 - collision_prob * (1 - miss_prob)) ** self.branches
            binomial_prob = (
                math.comb(NUM_MIN_HASHES, matches)
                * self.threshold**matches
                * (1 - self.threshold) ** (NUM_MIN_HASHES - matches)
            )
            recall += binomial_prob * (1 - miss_prob**num_runs)
        return recall

    def runs_for(self, depth: int) -> int:
        """Return the minimum number of runs needed to reach the target recall."""
        for num_runs in range(1, MAX_RUNS):
            if self.recall_of(num_runs, depth) >= self.recall:
                return num_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach with {NUM_MIN_HASHES} tokens per set"
        )


def _branch(members_df: DataFrame, params: BranchingParams) -> DataFrame:
    """Assign each member to one child ``bucket`` per branch. Each branch samples its own signature positions."""
    token_exprs = (
        f"tokens[int(pmod(xxhash64(bucket, branch, {index}), {NUM_MIN_HASHES}))]"
        for index in range(params.step)
    )
    branched_df = members_df.withColumn(
        "branch", explode(lit(list(range(params.branches))))
    )
    return branched_df.selectExpr(
        f"xxhash64(bucket, branch, {', '.join(token_exprs)}) AS bucket",
        "set_id",
        "weight",
    )


def _mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity from sums of MinHash parities, without generating pairs."""
    sum_of_squares = " + ".join(
        f"pow(sum((tokens[{index}] & 1) * 2 - 1), 2)" for index in range(DENSITY_TOKENS)
    )
    return expr(
        f"(({sum_of_squares}) / {DENSITY_TOKENS} - count(*)) / count(*) / (count(*) - 1)"
    )


def _split_buckets(
    sets_df: DataFrame, run_ids: range, params: BranchingParams
) -> Iterator[DataFrame]:
    """Split buckets for several runs at once, yielding the members of the leaf buckets at each level."""
    root_buckets = explode(
        array(*(xxhash64(lit(params.seed), lit(run_id)) for run_id in run_ids))
    )
    members_df = sets_df.withColumn("bucket", root_buckets)
    for depth in range(1, GREATEST_DEPTH + 1):
        branched_df = _branch(members_df, params)
        stats_df = branched_df.groupBy("bucket").agg(
            count("*").alias("members"), F.sum("weight").alias("load")
        )
        buckets_df = store(
            branched_df.drop("weight").join(stats_df.filter("members > 1"), "bucket"),
            "buckets",
        )
        is_small = col("members") <= params.small_bucket
        if depth == GREATEST_DEPTH or buckets_df.filter(~is_small).isEmpty():
            yield buckets_df
            return
        large_buckets_df = sparse_join(sets_df, buckets_df.filter(~is_small), "set_id")
        remaining_pair_ratio = params.branches * F.pow(_mean_similarity(), params.step)
        density_df = large_buckets_df.groupBy("bucket").agg(
            (remaining_pair_ratio >= MIN_SPLIT_SHARE).alias("is_dense")
        )
        large_buckets_df = store(
            buckets_df.filter(~is_small).join(density_df, "bucket"), "crowded"
        )
        yield buckets_df.filter(is_small).unionByName(
            large_buckets_df.filter("is_dense").drop("is_dense")
        )
        if large_buckets_df.filter("NOT is_dense").isEmpty():
            return
        members_df = sparse_join(
            sets_df, large_buckets_df.filter("NOT is_dense"), "set_id"
        )


def assign_buckets(sets_df: DataFrame, params: BranchingParams) -> DataFrame:
    """Map each set (``set_id``, ``tokens``, ``weight``) to its leaf buckets and their total weight (``load``).

    A ``bucket`` is a leaf when it is small, or so dense with similar sets that splitting would only duplicate it.
    Deeper paths miss more pairs, so runs are added until the target recall holds at the depth reached.
    """
    leaf_dfs, num_runs, depth = [], 0, USUAL_DEPTH
    while (required_runs := params.runs_for(depth)) > num_runs:
        level_dfs = list(
            _split_buckets(sets_df, range(num_runs, required_runs), params)
        )
        leaf_dfs = leaf_dfs + level_dfs
        num_runs = required_runs
        depth = max(depth, len(level_dfs))
    return reduce(DataFrame.unionByName, leaf_dfs).select("bucket", "set_id", "load")
