"""Detect cliques of mutually similar near-duplicates with one comparison per set.

Bucket splitting cannot break up a large cluster of near-duplicates, and brute force would compare every pair.
Instead, each set is compared with the cluster centre. Sets close enough to it form a clique, whose edges can be
counted without enumerating them. A poor centre shrinks the clique and leaves more pairs to brute force.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, pmod, xxhash64

from siltline.llm.kernels.centres import find_centres, keep_close
from siltline.llm.sparse_join import sparse_join
from siltline.llm.steps import store
from siltline.operators.lookup import lookup_join

# Maximum number of texts sampled to compute a cluster centre. Affects performance only, never the result.
WITNESSES = 15
# If the full centres table is too large to broadcast, only the centres of this many clusters are broadcast.
MAX_HOT_CLUSTERS = 32


def _assign_clusters(large_buckets_df: DataFrame) -> DataFrame:
    """Assign each set to one cluster (``crowd``).

    A cluster spans many buckets, so each bucket maps to the most common largest bucket among its sets.
    """
    largest_df = large_buckets_df.groupBy("set_id").agg(
        expr("max(struct(load, bucket)).bucket AS largest")
    )
    votes_df = (
        large_buckets_df.join(largest_df, "set_id").groupBy("bucket", "largest").count()
    )
    clusters_df = votes_df.groupBy("bucket").agg(
        expr("max(struct(count, largest)).largest AS crowd")
    )
    return (
        largest_df.withColumnRenamed("largest", "bucket")
        .join(clusters_df, "bucket")
        .select("set_id", "crowd")
    )


def _compute_centres(
    texts_df: DataFrame, members_df: DataFrame, shingle_words: int
) -> DataFrame:
    sample_groups = members_df.groupBy(
        "crowd", pmod(xxhash64("set_id"), lit(WITNESSES))
    )
    sample_df = sample_groups.agg(
        min_by("document", "set_id").alias("document")
    ).select("crowd", "document")
    sample_texts_df = (
        sparse_join(texts_df, sample_df, "document")
        .dropDuplicates(["document"])
        .select("crowd", "text")
    )
    partitioned_df = sample_texts_df.repartition("crowd").sortWithinPartitions("crowd")
    centres_df = partitioned_df.mapInArrow(
        partial(find_centres, width=shingle_words), "crowd bigint, centre binary"
    )
    return store(centres_df, "centres")


def find_cliques(
    texts_df: DataFrame,
    sets_df: DataFrame,
    large_buckets_df: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Return ``set_id``, ``copies``, ``weight`` and ``clique`` for each clique member in ``large_buckets_df``.

    ``texts_df`` maps each ``document`` to its ``text``. Every pair of sets in a clique meets the
    similarity threshold, and each set belongs to at most one clique.
    """
    if large_buckets_df.isEmpty():
        return sets_df.selectExpr("set_id", "copies", "weight", "0L AS clique").limit(0)
    members_df = sparse_join(
        sets_df.select("set_id", "copies", "weight", "document"),
        _assign_clusters(large_buckets_df),
        "set_id",
    )
    members_df = store(members_df, "crowds")
    centres_df = _compute_centres(texts_df, members_df, shingle_words)
    df = lookup_join(
        sparse_join(texts_df, members_df, "document"),
        centres_df,
        ["crowd"],
        is_stored=True,
        hot_keys=MAX_HOT_CLUSTERS,
    )
    # Cluster IDs are bucket IDs, so rehash them to keep clique IDs from colliding with bucket IDs.
    df = df.selectExpr(
        "set_id", "copies", "weight", "xxhash64(crowd) AS clique", "text", "centre"
    )
    filter_near_centre = partial(keep_close, width=shingle_words, threshold=threshold)
    return store(
        df.mapInArrow(
            filter_near_centre, df.drop("text", "centre").schema.toNullable()
        ).distinct(),
        "cliques",
    )


def clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return each ``set_id`` with its clique's ``leader`` and the document count of the clique's other sets (``links``)."""
    totals_df = cliques_df.groupBy("clique").agg(
        F.min("set_id").alias("leader"), F.sum("copies").alias("documents")
    )
    return cliques_df.join(totals_df, "clique").selectExpr(
        "set_id", "leader", "documents - copies AS links"
    )
