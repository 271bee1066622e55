"""Test suffix-array deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from siltline.llm.kernels.suffixes import APART, prefix_intervals
from siltline.llm.repeats import remove_repeats, repeat_groups
from siltline.session import settings
from tests.llm.corpora import NO_BROADCAST_CONF, documents, generate_text
from tests.support import assert_rows_equal


def brute_force_repeats(texts: list[str | None], window: int) -> list[tuple]:
    """Return (doc_id, removed byte ranges, remaining bytes) for each text."""
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        is_removed = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                is_removed[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        kept_bytes = bytes(
            byte for byte, removed in zip(content, is_removed) if not removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", is_removed)],
                kept_bytes,
            )
        )
    return results


def outcomes(df) -> list[tuple]:
    return [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"crowded_anchor": 2}], ids=["default", "crowded"]
)
def test_remove_repeats_matches_brute_force(spark, limits):
    rng = Random(1)
    passage = generate_text(rng, 70, "cc")
    long_text = generate_text(rng, 30_000)
    excerpts = [passage[rng.randrange(60) : -rng.randrange(1, 60)] for _ in range(40)]
    texts = [
        *(
            f"{generate_text(rng, 9)} {excerpt} {generate_text(rng, 9)}"
            for excerpt in excerpts
        ),
        *(long_text, long_text[100_000:150_000] + "!" + long_text[150_001:]),
        *(long_text[:99], long_text[:100], long_text[500:560], long_text[560:620]),
        *(
            "a" * 700,
            "ab" * 200,
            "\0" * 150,
            "\0" * 101 + "x",
            "é" * 90,
            passage,
            passage,
            None,
            "",
        ),
    ]
    with settings(spark, NO_BROADCAST_CONF if limits else {}):
        assert_rows_equal(
            outcomes(remove_repeats(documents(spark, enumerate(texts)), **limits)),
            brute_force_repeats(texts, 100),
        )


@pytest.mark.parametrize(
    ("window", "crowded_anchor"), [(1, 2000), (13, 2000), (17, 10)]
)
def test_removes_nested_and_overlapping_repeats_in_binary_alphabet(
    spark, window, crowded_anchor
):
    rng = Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(300))) for _ in range(40)]
    deduplicated_df = remove_repeats(
        documents(spark, enumerate(texts)),
        min_bytes=window,
        crowded_anchor=crowded_anchor,
    )
    assert_rows_equal(outcomes(deduplicated_df), brute_force_repeats(texts, window))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(Random(2), 40)
    docs_df = documents(spark, [(None, text), (None, text), (-5, text), (-5, "short")])
    deduplicated_df = remove_repeats(docs_df)
    unchanged_row = (None, [], text.encode())
    assert_rows_equal(
        outcomes(deduplicated_df),
        [unchanged_row, unchanged_row, (-5, [(0, len(text))], b""), (-5, [], b"short")],
    )
    assert set(deduplicated_df.columns) == set(docs_df.columns)
    assert remove_repeats(documents(spark, [])).count() == 0


def test_groups_list_every_occurrence_and_cover_every_repeated_window(spark):
    rng = Random(3)
    passage = generate_text(rng, 90)
    outer_passage = generate_text(rng, 120)
    texts = [
        f"1{passage}2",
        f"33{passage}4{passage}5",
        f"6{outer_passage}7",
        f"8{outer_passage}9",
        f"-{outer_passage[300:480]}+",
    ]
    groups = defaultdict(list)
    for row in repeat_groups(documents(spark, enumerate(texts))).collect():
        groups[row.group_id, row.length, row.occurrences].append(
            (row.doc_id, row.start)
        )
    substrings = []
    for (_, length, occurrences), positions in groups.items():
        doc_id, start = positions[0]
        substrings.append(substring := texts[doc_id][start : start + length])
        expected_positions = [
            (i, match.start())
            for i, text in enumerate(texts)
            for match in re.finditer(f"(?={substring})", text)
        ]
        assert (
            sorted(positions) == expected_positions
            and occurrences == len(positions) > 1
        )
    assert passage in substrings and outer_passage[300:480] in substrings
    window_counts = Counter(
        text[offset : offset + 100]
        for text in texts
        for offset in range(len(text) - 99)
    )
    assert all(
        any(window in substring for substring in substrings)
        for window, count in window_counts.items()
        if count > 1
    )


def test_prefix_intervals_returns_lcp_interval_tree():
    """The sorted suffixes of "banana" are a, ana, anana, banana, na and nana."""
    assert prefix_intervals(np.array([1, 3, 0, 0, 2])).T.tolist() == [
        [1, 3, 3],
        [0, 3, 1],
        [4, 6, 2],
        [0, 6, 0],
    ]
    assert prefix_intervals(np.array([2, APART, 2])).T.tolist() == [
        [0, 2, 2],
        [2, 4, 2],
    ]
