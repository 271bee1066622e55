"""Test that each corpus pipeline stage handles injected bad records and preserves clean documents."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from siltline.llm.steps import store
from siltline.sources.tables import create_small_df
from tests.llm.corpora import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_benchmark(folder, text: str) -> None:
    pq.write_table(
        pa.table({"item_id": [1], "text": [text]}), folder / "benchmark.parquet"
    )


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, tmp_path):
    rng = Random(1)
    item_text = generate_text(rng, 20)
    write_benchmark(tmp_path, item_text)
    clean = [
        (n, generate_text(rng, 100, lang), lang, f"s{n % 3}", None)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean += [
        clean[5],
        (None, generate_text(rng, 50), None, None, None),
        (60, generate_text(rng, 50_000), "aa", "s2", 1),
    ]
    injected = {
        100: None,
        101: "",
        102: "12 34",
        103: clean[0][1],
        104: clean[2][1] + " ka",
        105: f"{item_text} ka lo",
    }
    docs = with_conflicting_columns(
        create_small_df(
            spark,
            [*clean, *((*row, "aa", "s0", 0) for row in injected.items())],
            DOCUMENTS_SCHEMA,
        )
    )

    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, str(tmp_path)), name)
        rows_by_stage[name] = docs.collect()
    for name, remaining_ids in [
        ("language_id", {103, 104, 105}),
        ("near_duplicates", {105}),
        ("decontamination", set()),
    ]:
        assert {row.doc_id for row in rows_by_stage[name]} & set(
            injected
        ) == remaining_ids
        assert len(rows_by_stage[name]) == len(clean) + len(remaining_ids)

    def count_words(stage: str, source: str | None) -> int:
        return sum(
            len(row.text.split())
            for row in rows_by_stage[stage]
            if row.source == source
        )

    sources = ["s0", "s1", None, "s2"]
    before, after = (
        [count_words(stage, source) for source in sources]
        for stage in ("decontamination", "source_mixing")
    )
    assert after[:3] == [3 * count for count in before[:3]] and sum(after) == sum(
        before
    )
    assert all(
        row.n_chars == len(row.text) and row["size"] == "mine"
        for row in rows_by_stage["source_mixing"]
    )
    assert len({(row.shard, row.slot) for row in rows_by_stage["sharding"]}) == len(
        rows_by_stage["source_mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_benchmark(tmp_path, "any text")
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shards = run(spark, str(tmp_path))
    assert shards.count() == 0 and shards.columns[-2:] == ["shard", "slot"]
