"""Test exact deduplication and its extendible hash index against a simple group-by on text."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from siltline.llm import exact_dedup
from siltline.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from siltline.llm.steps import store
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("without_python")


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text, results = defaultdict(list), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        digest = sha256(text.encode()).hexdigest()
        results += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(400)]
    texts += [
        *texts[:50],
        *["a third of all rows"] * 250,
        None,
        "",
        " ",
        "é",
        "e\u0301",
        "a",
        "A",
        "a\0",
    ]
    return [
        *enumerate(texts),
        (None, "a"),
        (None, "no id"),
        (None, "no id"),
        (9000, "twice"),
        (9000, "twice"),
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"bucket_bytes": 600}, {"bucket_bytes": 600, "key_bits": 4}],
    ids=["default", "split", "colliding"],
)
def test_groups_byte_identical_texts(spark, rows, limits):
    long_prefix = "long " * 300_000
    rows = [
        *rows,
        (-1, long_prefix + "a"),
        (-2, long_prefix + "b"),
        (-3, long_prefix + "a"),
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), **limits), brute_force_dedup(rows)
    )


def test_persisted_index_supports_directory_doubling_overflow_pages_and_lookups(
    spark, rows, tmp_path
):
    docs = documents(spark, rows)
    HashIndex.build(docs, str(tmp_path / "index"), bucket_bytes=600)
    index = HashIndex.open(spark, str(tmp_path / "index"))
    slots = index.directory.collect()
    assert (
        len({slot.local_depth for slot in slots}) > 1
        and max(slot.pages for slot in slots) > 20
    )
    for slot in slots:
        assert sum(other.bucket == slot.bucket for other in slots) == 2 ** (
            slot.depth - slot.local_depth
        )
    assert_rows_equal(index.entries.drop("bucket", "key"), brute_force_dedup(rows))
    incoming_docs = documents(
        spark, [(1, "twice"), (2, "never seen"), (3, "a third of all rows")]
    )
    assert_rows_equal(index.find(incoming_docs, docs), [(1, 9000), (3, 699)])


def test_duplicates_with_null_ids_are_distributed_across_pages(spark, monkeypatch):
    page_sizes = []

    def store_and_record_page_sizes(df, label):
        stored_df = store(df, label)
        if label == "pages":
            page_sizes.extend(
                count
                for *_, count in stored_df.groupBy("bucket", "page").count().collect()
            )
        return stored_df

    monkeypatch.setattr(exact_dedup, "store", store_and_record_page_sizes)
    rows = [(None, "the same row throughout")] * 800
    docs = documents(spark, rows).repartition(16)
    assert_rows_equal(
        find_exact_duplicates(docs, bucket_bytes=600), brute_force_dedup(rows)
    )
    assert max(page_sizes) <= len(rows) / 4


def test_keeps_one_complete_row_per_text(spark, rows):
    docs = documents(spark, [*rows, (9001, None)])
    deduped_df = drop_exact_duplicates(docs, find_exact_duplicates(docs))
    last_ids = {
        text: doc_id for doc_id, text in rows if doc_id is not None and text
    } | {"no id": None, None: 9001}
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("text", "doc_id", "_key"),
        [(*row, "mine") for row in last_ids.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
