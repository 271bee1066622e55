"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from siltline.llm import jaccard_join
from siltline.llm.chosen_paths import BranchingParams, assign_buckets
from siltline.llm.jaccard_join import drop_near_duplicates, similarity_classes
from siltline.llm.kernels.centres import is_close
from siltline.llm.kernels.shingles import min_hashes, shingle_sets
from siltline.session import settings
from siltline.sources.tables import create_small_df
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    documents,
    generate_words,
    generate_text,
)
from tests.support import assert_rows_equal


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    sets, labels, link_counts = (
        list(map(shingles, texts)),
        list(range(len(texts))),
        Counter(),
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 5 * overlap >= 4 * (len(sets[i]) + len(sets[j]) - overlap):
            link_counts.update((i, j))
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, label, labels.count(label), link_counts[doc_id])
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(1)
    template = generate_words(rng, 150)
    boilerplate = generate_text(rng, 60)
    long_doc = generate_words(rng, 60_000)
    chain = [generate_words(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    at_threshold = generate_words(rng, 104)
    word_lists = [
        *(replace_random_words(rng, template, rng.randint(0, 3)) for _ in range(120)),
        *chain,
        *(at_threshold, at_threshold[:84], at_threshold[21:]),
        *(
            long_doc,
            replace_random_words(rng, long_doc, 100),
            long_doc[:30_000] + generate_words(rng, 30_000),
        ),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Été",
        "été",
        "été\t",
        "two words",
        "two\xa0words",
        "a a a a a a",
        "a a a a a",
    ]
    return [
        *map(" ".join, word_lists),
        *(f"{boilerplate} {generate_text(rng, 30)}" for _ in range(150)),
        *edge_cases,
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"small_bucket": 6, "block_sets": 25}],
    ids=["default", "deep and tiled"],
)
def test_clusters_and_link_counts_match_brute_force(spark, texts, limits):
    with settings(spark, NO_BROADCAST_CONF if limits else {}):
        clusters = similarity_classes(documents(spark, enumerate(texts)), **limits)
    assert_rows_equal(clusters.drop("text_hash"), brute_force_clusters(texts))


def test_dense_clusters_with_cliques_outliers_and_duplicates_match_brute_force(spark):
    rng = Random(4)
    template = generate_words(rng, 200)
    unrelated = generate_words(rng, 90)
    groups = [
        (template, 250),
        (replace_random_words(rng, template, 3), 100),
        (unrelated, 100),
    ]
    texts = [
        " ".join(replace_random_words(rng, words, rng.randint(0, 4)))
        for words, count in groups
        for _ in range(count)
    ]
    texts += texts[::7]
    rows = list(enumerate(texts))
    with settings(spark, NO_BROADCAST_CONF):
        clusters = similarity_classes(
            documents(spark, rows + rows[:60]), small_bucket=20, block_sets=40
        )
    assert_rows_equal(clusters.drop("text_hash"), brute_force_clusters(texts))


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = Random(5)
    num_docs = 4000
    tile_row_counts = []
    real_links = jaccard_join._links

    def spy_on_links(texts, sets, tiles, *args):
        tile_row_counts.append(tiles.count())
        return real_links(texts, sets, tiles, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_on_links)
    template = generate_words(rng, 150)
    docs = documents(
        spark,
        (
            (doc_id, " ".join(replace_random_words(rng, template, 1)))
            for doc_id in range(num_docs)
        ),
    )
    assert_rows_equal(
        similarity_classes(docs).groupBy("class_id", "n_links").count(),
        [(0, num_docs - 1, num_docs)],
    )
    assert tile_row_counts == [0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_sets_close_to_same_centre_meet_jaccard_threshold(threshold):
    centre = np.arange(100)
    edits = [(missing, extra) for missing in range(30) for extra in range(0, 60, 3)]
    # Worst case: the left sets differ from the centre at its start, and the right sets at its end.
    left_sets = [np.r_[-extra:0, missing:100] for missing, extra in edits]
    left_sets = [
        set(left.tolist()) for left in left_sets if is_close(left, centre, threshold)
    ]
    right_sets = [{99 - value for value in left} for left in left_sets]
    min_similarity = min(
        len(left & right) / len(left | right)
        for left in left_sets
        for right in right_sets
    )
    assert threshold <= min_similarity < threshold + 0.02


def test_keeps_one_document_per_cluster_with_nulls_and_duplicate_ids(spark):
    text = generate_text(Random(2), 80)
    docs = documents(
        spark,
        [
            (1, text),
            (1, text),
            (2, text + " more"),
            (2, "another text"),
            (None, text),
            (3, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs, similarity_classes(docs))
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, text), (1, text), (2, "another text"), (None, text), (3, None)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(documents(spark, [])).count() == 0


def test_bucketing_meets_target_recall_for_pairs_at_threshold(spark):
    rng = Random(3)
    params = BranchingParams(threshold=0.8, recall=0.9, small_bucket=4, seed=0)
    pairs = [generate_words(rng, 104) for _ in range(400)]
    texts = [" ".join(variant) for words in pairs for variant in (words, words[:84])]
    signatures = (
        min_hashes(shingle_sets(pa.array(texts), 5), seed=0).view(np.int32).tolist()
    )
    sets = create_small_df(
        spark, enumerate(signatures), "set_id int, tokens array<int>"
    ).selectExpr("*", "1 AS weight")
    counts_df = (
        assign_buckets(sets, params)
        .selectExpr("bucket", "set_id div 2 AS pair")
        .groupBy("bucket", "pair")
        .count()
    )
    assert counts_df.filter("count = 2").select("pair").distinct().count() >= 0.9 * len(
        pairs
    )


def test_deeper_paths_and_higher_recall_require_more_runs():
    low_recall, high_recall = (
        BranchingParams(0.8, recall, 256, 0) for recall in (0.9, 0.9999)
    )
    assert low_recall.runs_for(4) < high_recall.runs_for(4) < high_recall.runs_for(12)
    with pytest.raises(ValueError, match="out of reach"):
        BranchingParams(0.8, 1 - 1e-12, 256, 0).runs_for(1)
