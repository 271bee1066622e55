"""Test that stored token IDs exactly match the reference tokenizer's output for each full document."""

from __future__ import annotations

import os
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from siltline.llm.kernels.tokenizing import Encoder
from siltline.llm.token_store import DICTIONARY_FILE, TokenStore
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows_equal

BYTE_BPE_FILE = "byte_bpe_50k.json"


def tokenizer_path(file_name: str = BYTE_BPE_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], file_name)


def reference_token_ids(
    texts: list[str | None], file_name: str = BYTE_BPE_FILE, end_id: int = 0
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(file_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "end_id"),
    [(BYTE_BPE_FILE, 0), (BYTE_BPE_FILE, 70_000), ("word_bpe_49k.json", 0)],
)
def test_word_cache_preserves_token_ids(name, end_id):
    rng = Random(1)
    fragments = [
        *"  \n\n\t\r.,'sa1Zé\xa0\x85\u2003\u3000\x1c\0語😀<",
        "'re",
        "...",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)),
    ]
    encoder = Encoder(tokenizer_path(name).read_text("utf-8"), end_id)
    buffers = encoder.encode(pa.array(texts[:2000])) + encoder.encode(
        pa.array(texts)[2000:]
    )
    assert [
        np.frombuffer(buffer, encoder.id_type).tolist() for buffer in buffers
    ] == reference_token_ids(texts, name, end_id)


def test_round_trips_in_doc_id_order_and_supports_filtered_reads(spark, tmp_path):
    rng = Random(2)
    rows = [
        (-1, None),
        (0, ""),
        *((doc_id, generate_text(rng, 25)) for doc_id in range(1, 3000)),
    ]
    rows += [
        (3000, generate_text(rng, 200_000)),
        (3001, "a"),
        (3001, "a"),
        (3001, "b"),
        (None, "no id"),
    ]
    TokenStore.write(
        documents(spark, rng.sample(rows, len(rows))),
        str(tmp_path / "the tokens"),
        tokenizer_path(),
    )

    store = TokenStore(spark, str(tmp_path / "the tokens"))
    expected_ids = reference_token_ids([text for _, text in rows])
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert_rows_equal(
        store.read(),
        [
            (row[0], offset, len(ids), ids)
            for row, offset, ids in zip(rows, offsets, expected_ids)
        ],
    )
    filtered_rows = store.read("doc_id IN (7, 9)", as_bytes=True).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in filtered_rows
    } == {7: expected_ids[8], 9: expected_ids[10]}

    size_with_dictionary = (
        store.index.filter("doc_id BETWEEN 1 AND 2999")
        .groupBy()
        .sum("length")
        .first()[0]
    )
    assert size_with_dictionary < 0.9 * sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for ids in expected_ids[2:3001]
    )


def test_rejects_mismatched_dictionary_and_existing_store(spark, tmp_path):
    docs_df = documents(spark, [(1, "too little to train on")])
    store = TokenStore.write(docs_df, str(tmp_path), tokenizer_path())
    # Simulate a partial file left by a failed task, then a mismatched compression dictionary.
    (tmp_path / "tokens-00000000-unfinished.bin").write_bytes(b"TOK")
    assert (
        store.read().first().ids == reference_token_ids(["too little to train on"])[0]
    )
    (tmp_path / DICTIONARY_FILE).write_bytes(b"some other dictionary")
    with pytest.raises(Exception, match="written with this dictionary"):
        store.read().collect()
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, str(tmp_path), tokenizer_path())


def test_empty_input_creates_empty_store(spark, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), tokenizer_path())
        .read()
        .count()
        == 0
    )
