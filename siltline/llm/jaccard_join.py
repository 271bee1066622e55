"""Self-join documents on the Jaccard similarity of their word shingles, using the Chosen Path algorithm.

Identical shingle sets are deduplicated first. ``chosen_paths`` assigns the sets to buckets, which
are split into bounded-size tiles and compared pairwise: first on sketches, then exactly on the full
text for sets with a candidate match. Each pair is handled in the first bucket it shares, so links
(similar pairs) are counted once without being materialized. When near-duplicates overfill a bucket,
``cliques`` resolves the pairs that are guaranteed to match, and only the rest are compared.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
)

from siltline.llm.chosen_paths import BranchingParams, assign_buckets
from siltline.llm.cliques import clique_links, find_cliques
from siltline.llm.kernels.shingles import describe_sets
from siltline.llm.kernels.tiles import link_tiles, screen_tiles
from siltline.llm.sparse_join import sparse_join
from siltline.llm.steps import repartition_if_small, store, store_result
from siltline.llm.text import document_key, select_keyed_text, unique_column_names
from siltline.operators.components import connected_components

# A tile is a pair of blocks. Each set counts as at least this many shingles towards its block's size.
MIN_WEIGHT = 1024


def _distinct_sets(doc_signatures: DataFrame) -> DataFrame:
    grouped = doc_signatures.filter("size > 0").groupBy(
        "set_id", "size", "tokens", "sketch"
    )
    set_counts = grouped.agg(
        count("*").alias("copies"),
        F.min(struct("doc_id", "text_hash")).alias("document"),
    )
    return set_counts.withColumn("weight", greatest("size", lit(MIN_WEIGHT)))


def _collect_buckets_per_set(
    buckets: DataFrame, cliques: DataFrame, block_capacity: int
) -> DataFrame:
    """Collect each set's sorted buckets, with block counts for the heaviest clique (``inner_blocks``) and the rest (``blocks``)."""
    clique_loads = (
        sparse_join(buckets, cliques, "set_id")
        .groupBy("bucket", "clique")
        .agg(F.sum("weight").alias("load"))
    )
    heaviest_cliques = clique_loads.groupBy("bucket").agg(
        F.max(struct("load", "clique")).alias("heaviest")
    )
    block_counts = buckets.join(heaviest_cliques, "bucket", "left").selectExpr(
        "set_id",
        "bucket",
        "heaviest.clique",
        f"ceil(coalesce(heaviest.load, 0) / {block_capacity}) AS inner_blocks",
        f"ceil((load - coalesce(heaviest.load, 0)) / {block_capacity}) AS blocks",
    )
    sorted_buckets = sort_array(
        collect_list(struct("bucket", "clique", "inner_blocks", "blocks"))
    )
    return (
        block_counts.filter("blocks > 0")
        .groupBy("set_id")
        .agg(sorted_buckets.alias("homes"))
    )


def _assign_tiles(
    buckets: DataFrame, sets: DataFrame, cliques: DataFrame, block_capacity: int
) -> DataFrame:
    """Split each bucket into blocks and replicate each set to every ``tile`` (block pair) that includes its block.

    Inner blocks have negative indices and are never compared with each other. A set's clique is
    listed with its ``earlier`` buckets, so pairs within the clique are treated as already handled.
    """
    sketches = sets.select("set_id", "sketch").join(
        cliques.select("set_id", "clique"), "set_id", "left"
    )
    members = _collect_buckets_per_set(buckets, cliques, block_capacity).join(
        sketches, "set_id"
    )
    is_inner = "clique = home.clique"
    hash_expr = "xxhash64(set_id)"
    block_pairs = members.selectExpr(
        "*", "posexplode(homes) AS (rank, home)"
    ).selectExpr(
        "set_id",
        "sketch",
        "home.bucket",
        "if(clique IS NULL, array(), array(clique)) || slice(homes.bucket, 1, rank) AS earlier",
        f"if({is_inner}, -1 - pmod({hash_expr}, home.inner_blocks), pmod({hash_expr}, home.blocks)) AS block",
        f"explode(sequence(if({is_inner}, 0, -home.inner_blocks), home.blocks - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, least(block, other), greatest(block, other))"
    return block_pairs.selectExpr(
        f"{tile_expr} AS tile",
        "int(sign(block - other)) AS side",
        "set_id",
        "earlier",
        "sketch",
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "set_id")


def _links(
    texts: DataFrame,
    sets: DataFrame,
    tiles: DataFrame,
    paths: BranchingParams,
    shingle_words: int,
) -> DataFrame:
    find_candidates = partial(screen_tiles, least_agreement=paths.least_agreement)
    candidates = _partition_by_tile(tiles).mapInArrow(
        find_candidates, tiles.drop("sketch").schema.toNullable()
    )
    tiles_per_set = candidates.groupBy("set_id").agg(
        collect_list(struct("tile", "side", "earlier")).alias("visits")
    )
    candidate_sets = store(
        tiles_per_set.join(sets.select("set_id", "copies", "document"), "set_id"),
        "likely",
    )
    candidate_texts = sparse_join(texts, candidate_sets, "document").dropDuplicates(
        ["document"]
    )
    verify_candidates = partial(
        link_tiles, width=shingle_words, threshold=paths.threshold
    )
    tiled_texts = _partition_by_tile(
        candidate_texts.selectExpr("inline(visits)", "set_id", "copies", "text")
    )
    return store(
        tiled_texts.mapInArrow(
            verify_candidates, "set_id binary, leader binary, links bigint"
        ),
        "links",
    )


def _assign_classes(
    doc_signatures: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(
        links.selectExpr("set_id AS node", "leader AS other")
    )
    linked_sets = (
        sets.select("set_id", "copies", "document.doc_id")
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", coalesce("component", "set_id"))
    )
    linked_sets = store(linked_sets, "linked-sets")
    classes = linked_sets.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    set_classes = linked_sets.join(classes, "component").drop("doc_id")
    return doc_signatures.join(set_classes, "set_id", "left").selectExpr(
        "doc_id",
        "text_hash",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(copies, 1) - 1 + coalesce(links, 0) AS n_links",
    )


def similarity_classes(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    small_bucket: int = 256,
    block_sets: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents into similarity classes.

    Returns ``doc_id``, ``text_hash``, ``class_id``, ``class_size`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingles is at least ``threshold``.
    Text is lowercased and split on ASCII whitespace. A class is a connected component, identified
    by its smallest document ID. Every link is verified. A pair exactly at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. Buckets of up to
    ``small_bucket`` sets are not split, and a task compares two blocks of about ``block_sets`` sets
    at a time; neither setting limits the result.

    Long texts are not truncated, and a text with fewer than ``shingle_words`` words forms a single
    shingle. Null texts and texts without words have no links. Rows with the same ID and text count
    as one document, and rows with a null ID are excluded. Other columns are ignored. Empty input
    produces an empty result.
    """
    branching_params = BranchingParams(threshold, recall, small_bucket, seed)
    block_capacity = block_sets * MIN_WEIGHT
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    keyed_texts = texts.select(document_key().alias("document"), "text")

    def build() -> DataFrame:
        schema = "doc_id bigint, text_hash bigint, set_id binary, size bigint, tokens array<int>, sketch binary"
        doc_signatures = select_keyed_text(repartition_if_small(texts)).mapInArrow(
            partial(describe_sets, width=shingle_words, seed=seed), schema
        )
        doc_signatures = store(doc_signatures.distinct(), "documents")
        sets = store(_distinct_sets(doc_signatures), "sets")
        buckets = assign_buckets(sets, branching_params)
        cliques = find_cliques(
            keyed_texts,
            sets,
            buckets.filter(col("load") > block_capacity),
            threshold,
            shingle_words,
        )
        links = _links(
            keyed_texts,
            sets,
            _assign_tiles(buckets, sets, cliques, block_capacity),
            branching_params,
            shingle_words,
        )
        return _assign_classes(
            doc_signatures, sets, links.unionByName(clique_links(cliques))
        )

    return store_result(docs.sparkSession, "classes", build)


def drop_near_duplicates(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the rows with the smallest ID in each class and all rows without a class, leaving them unchanged."""
    (join_key,) = unique_column_names(docs, "key")
    duplicate_keys = classes.filter("doc_id != class_id").select(
        struct("doc_id", "text_hash").alias(join_key)
    )
    return docs.join(duplicate_keys, document_key() == col(join_key), "anti")
