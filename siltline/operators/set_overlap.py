"""Compute exact overlaps between many large sets, such as the event keys of loaded files.

A naive self-join on element is quadratic in each element's frequency. Two optimizations avoid this:

* Elements that belong to exactly the same sets are collapsed into one weighted token (``piece``), and
  elements that belong to only one set are dropped. A re-export of a million events is a single token.
* A set that must share n elements probes for candidates using only its rarest tokens: just enough to
  leave fewer than n elements remaining (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE
  2006). An element that appears in every set is never in that prefix.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siltline.operators.components import connected_components, relabel
from siltline.operators.dedup import first_per_key
from siltline.operators.lookup import lookup_join
from siltline.session import run_concurrently
from siltline.storage.scratch import materialize

# A token that appears in more sets than this is a hot token: its sets are not joined pairwise directly.
LARGE_GROUP_THRESHOLD = 16
ROWS_PER_TILE = 1000


def _ceil_fraction_expr(size: str, fraction: Fraction) -> str:
    """Return a SQL expression for ``ceil(size * fraction)`` using integer arithmetic."""
    return f"(({size}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"


def _tiled_join(probe_df: DataFrame, index_df: DataFrame, on: list[str]) -> DataFrame:
    """Run a salted many-to-many join, splitting each token's rows into tiles to spread the work across tasks."""
    num_tiles = f"ceil(holders / {ROWS_PER_TILE})"
    probe_df = probe_df.selectExpr("*", f"pmod(xxhash64(this), {num_tiles}) AS tile")
    index_df = index_df.selectExpr(
        "*", f"explode(sequence(0L, {num_tiles} - 1)) AS tile"
    ).drop("holders")
    num_partitions = int(probe_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        probe_df.repartition(num_partitions, *on, "tile")
        .join(index_df, [*on, "tile"])
        .drop("tile")
    )


class SetCollection:
    """A collection of sets defined by (``set_id``, ``element``) rows. Neither may be null; duplicates are ignored."""

    def __init__(self, members_df: DataFrame):
        members_df = materialize(members_df.distinct(), "members")
        sizes_df = members_df.groupBy("set_id").agg(expr("count(*) AS size"))
        membership_hash = (
            "struct(bit_xor(xxhash64(1, set_id)), bit_xor(xxhash64(2, set_id)))"
        )
        tokens_df = (
            members_df.groupBy("element")
            .agg(expr("count(*) AS holders"), expr(f"{membership_hash} AS held_by"))
            .filter("holders > 1")
            .groupBy("held_by", "holders")
            .agg(expr("min(element) AS element"), expr("count(*) AS weight"))
            .drop("held_by")
        )
        self._sizes, set_tokens_df = run_concurrently(
            members_df.sparkSession,
            [
                lambda: materialize(sizes_df, "sizes"),
                lambda: materialize(
                    lookup_join(members_df, tokens_df, ["element"]), "pieces"
                ),
            ],
        )
        # ``reach`` is the number of the set's elements in tokens at least as frequent as this one (inclusive).
        set_stats_df = (
            set_tokens_df.groupBy("set_id", "holders")
            .agg(expr("sum(weight) AS weight"), expr("count(*) AS pieces"))
            .join(self._sizes, "set_id")
            .selectExpr(
                "set_id",
                "holders",
                "struct(sum(pieces) OVER (PARTITION BY set_id) AS pieces, set_id, size) AS this",
                "sum(weight) OVER (PARTITION BY set_id ORDER BY holders DESC) AS reach",
            )
        )
        set_tokens_df = lookup_join(
            set_tokens_df, set_stats_df, ["set_id", "holders"]
        ).withColumnRenamed("element", "piece")
        self._holdings = materialize(set_tokens_df, "holdings")

    def similar_pairs(self, threshold: Fraction) -> DataFrame:
        """Return every pair of sets whose Jaccard similarity is at least ``threshold``.

        The columns are ``set_a`` < ``set_b``, ``size_a``, ``size_b`` and ``similarity``.
        """
        prefix_df = self._holdings.filter(
            f"reach >= {_ceil_fraction_expr('this.size', threshold)}"
        ).select("piece", "holders", "this")
        size_filter = f"least(this.size, other.size) >= {_ceil_fraction_expr('greatest(this.size, other.size)', threshold)}"
        candidates_df = _tiled_join(
            prefix_df, prefix_df.withColumnRenamed("this", "other"), ["piece"]
        )
        union_size = "this.size + other.size - shared"
        return (
            self._count_shared(candidates_df.filter(f"this < other AND {size_filter}"))
            .filter(f"shared >= {_ceil_fraction_expr(union_size, threshold)}")
            .selectExpr(
                "if(this.set_id < other.set_id, this, other) AS a",
                "if(this.set_id < other.set_id, other, this) AS b",
                f"shared / ({union_size}) AS similarity",
            )
            .selectExpr(
                "a.set_id AS set_a",
                "b.set_id AS set_b",
                "a.size AS size_a",
                "b.size AS size_b",
                "similarity",
            )
        )

    def overlap_groups(self, min_overlap: int, min_fraction: Fraction) -> DataFrame:
        """Return each ``set_id`` with its ``size`` and the ``group_id`` of its connected component.

        Two sets are connected if they share at least ``min_overlap`` elements and ``min_fraction`` of the smaller set.
        """

        def required_overlap_expr(size: str) -> str:
            return f"greatest({min_overlap}, {_ceil_fraction_expr(size, min_fraction)})"

        def find_edges(candidates_df: DataFrame) -> DataFrame:
            overlapping_df = self._count_shared(candidates_df).filter(
                f"shared >= {required_overlap_expr('least(this.size, other.size)')}"
            )
            return overlapping_df.selectExpr(
                "this.set_id AS node", "other.set_id AS other"
            )

        probe_df = self._holdings.filter(
            f"reach >= {required_overlap_expr('this.size')}"
        ).select("piece", "holders", "this")
        index_df = self._holdings.selectExpr("piece", "holders", "this AS other")
        hot_probe_df = probe_df.filter(f"holders > {LARGE_GROUP_THRESHOLD}")

        # Probing with one set per hot token takes linear work and already connects all duplicates and near-duplicates.
        initial_probe_df = probe_df.filter(f"holders <= {LARGE_GROUP_THRESHOLD}").union(
            first_per_key(hot_probe_df, ["piece"], ["this.size", "this"])
        )
        components_df = connected_components(
            find_edges(initial_probe_df.join(index_df.drop("holders"), "piece"))
        )

        if not hot_probe_df.isEmpty():
            # Only edges between different components still matter, so sets in the same component are never compared.
            hot_probe_df = relabel(
                hot_probe_df.selectExpr("*", "this.set_id AS own_group"),
                "own_group",
                components_df,
            )
            index_df = index_df.join(
                hot_probe_df.select("piece").distinct(), "piece", "semi"
            )
            index_df = relabel(
                index_df.selectExpr("*", "other.set_id AS other_group"),
                "other_group",
                components_df,
            )
            token_components_df = index_df.select(
                "piece", "holders", "other_group"
            ).distinct()
            cross_component_df = _tiled_join(
                hot_probe_df, token_components_df, ["piece"]
            ).filter("own_group != other_group")
            new_edges_df = find_edges(
                _tiled_join(cross_component_df, index_df, ["piece", "other_group"])
            )
            components_df = connected_components(new_edges_df.union(components_df))
        return relabel(
            self._sizes.selectExpr("*", "set_id AS group_id"), "group_id", components_df
        )

    def _count_shared(self, candidates_df: DataFrame) -> DataFrame:
        """Compute the intersection size of each pair (``this``, ``other``), probing from the side with fewer tokens."""
        pairs_df = (
            candidates_df.filter("this != other")
            .selectExpr("least(this, other) AS this", "greatest(this, other) AS other")
            .distinct()
            .selectExpr("*", "this.set_id AS set_id", "other.set_id AS other_id")
        )
        return (
            pairs_df.join(self._holdings.select("set_id", "piece", "weight"), "set_id")
            .join(
                self._holdings.selectExpr("set_id AS other_id", "piece"),
                ["other_id", "piece"],
                "semi",
            )
            .groupBy("this", "other")
            .agg(expr("sum(weight) AS shared"))
        )
