"""Validate the corpus queries on the test datasets against reference SQL, brute force or held-out labels."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from siltline.llm import queries
from siltline.plain_sql import get_job_sql
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.test_token_store import reference_token_ids
from tests.support import assert_rows_equal, run_sql

QUERIES_WITH_SQL = [
    queries.near_duplicates,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.exact_copies,
]


@pytest.fixture(scope="module")
def corpus(small_data) -> dict[int, str]:
    return dict(
        run_sql(small_data, "SELECT doc_id, text FROM documents ORDER BY doc_id")[1]
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_data, query):
    result = query(spark, medium_data)
    columns, expected = run_sql(medium_data, get_job_sql(query))
    assert result.columns == columns
    assert_rows_equal(result, expected)


def test_repeated_passages_match_brute_force(spark, small_data, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (_, spans, deduped) in zip(
            corpus.items(), brute_force_repeats(list(corpus.values()), 100)
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_data), expected)


def test_stored_tokens_match_reference_tokenizer(spark, small_data, corpus):
    token_ids = reference_token_ids(list(corpus.values()))
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        corpus,
        offsets,
        map(len, token_ids),
        (crc32(np.array(ids, "<u4")) for ids in token_ids),
    )
    assert_rows_equal(queries.stored_tokens(spark, small_data), expected)


def test_language_predictions_match_held_out_labels(spark, medium_data):
    labels = dict(run_sql(medium_data, "SELECT doc_id, lang FROM documents")[1])
    held_out = (
        queries.predicted_languages(spark, medium_data).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 3 == 1
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_source_mix_preserves_total_word_count(spark, small_data, corpus):
    mix = queries.source_mix(spark, small_data).collect()
    word_counts = {
        doc_id: len(text.encode().split()) for doc_id, text in corpus.items()
    }
    assert {row.doc_id: row["size"] for row in mix} == word_counts
    assert (
        abs(sum(row.taken for row in mix) - sum(word_counts.values()))
        <= len({row.source for row in mix}) / 2
    )


def test_max_shard_size_is_near_optimal(spark, medium_data):
    shard_sizes, group_sizes = Counter(), Counter()
    for row in queries.balanced_shards(spark, medium_data).collect():
        shard_sizes[row.shard] += row["size"]
        group_sizes[row.text_crc32] += row["size"]
    assert sorted(shard_sizes) == list(range(queries.SHARDS))
    assert max(shard_sizes.values()) < 1.03 * max(
        shard_sizes.total() / queries.SHARDS, *group_sizes.values()
    )
