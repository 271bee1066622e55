"""Test benchmark n-gram decontamination against a brute-force search."""

from __future__ import annotations

import re
from random import Random

import pytest

from siltline.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_hit_spans,
)
from siltline.sources.tables import create_small_df
from tests.llm.corpora import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("without_python")

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            hits.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hits),
        sorted(map(str, matched_ids - {None})),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_bytes": 6000}], ids=["one pass", "several passes"]
)
def test_contamination_report_matches_brute_force(spark, limits):
    rng = Random(1)
    words = generate_words(rng, 30, "bb")
    items = [
        (9, " ".join(words)),
        (10, " ".join(words[10:])),
        (11, "École d'été"),
        (11, "ho " * 14),
        (None, "nobody"),
    ]
    items += [(12, None), (13, "?!"), items[0]]
    ngram = " ".join(words[:13])
    texts = [
        *(
            f"{generate_text(rng, num_words)} {ngram}"
            for num_words in (0, 247, 248, 60_000)
        ),
        *(
            " ".join(words[:12]),
            ",\n".join(words).encode().upper().decode(),
            f"{ngram} x {ngram} {ngram}",
        ),
        *("ÉCOLE D été", "école d'été", "ho " * 40, "a nobody", None, "", "..."),
    ]
    benchmark = with_conflicting_columns(create_small_df(spark, items, ITEMS_SCHEMA))
    report = find_contamination(documents(spark, enumerate(texts)), benchmark, **limits)
    expected = [
        (doc_id, *brute_force_overlap(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        report.select("doc_id", "n_words", "n_hit", "items", "contaminated"), expected
    )


def test_document_and_span_removal_handle_nulls_and_duplicate_ids(spark):
    filler = generate_text(Random(2), 100)
    rows = [
        (1, "So: What is up? Fine."),
        (1, "So: What is up? Fine."),
        (1, "clean"),
        (None, "what is up"),
        (2, None),
    ]
    docs = documents(spark, [*rows, (3, f"{filler}, what is up")])
    report = find_contamination(
        docs, create_small_df(spark, [(1, "what is up")], ITEMS_SCHEMA)
    )
    filtered_df = drop_contaminated(docs, report)
    redacted_df = remove_hit_spans(docs, report)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [(1, "clean"), (2, None), (3, f"{filler}, what is up")],
    )
    expected = [
        (1, "So? Fine."),
        (1, "So? Fine."),
        (1, "clean"),
        (None, ""),
        (2, None),
        (3, filler),
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    items = create_small_df(spark, [(1, "some words")], ITEMS_SCHEMA)
    assert_rows_equal(
        find_contamination(docs, items.limit(0)).select(
            "n_words", "n_hit", "contaminated"
        ),
        [(2, 0, False)],
    )
    assert find_contamination(docs.limit(0), items).count() == 0
