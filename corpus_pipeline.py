"""Five-stage pipeline from raw documents to training shards. Each stage consumes the previous stage's full output.

Every stage processes full texts of any length, passes through extra columns regardless of name, and
returns empty output for empty input. The filters treat duplicate rows identically and accept nulls in any column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from siltline.llm.decontamination import drop_contaminated, find_contamination
from siltline.llm.jaccard_join import drop_near_duplicates, similarity_classes
from siltline.llm.language import keep_languages, train_language_model
from siltline.llm.mixing import apply_mix_plan, plan_mix, assign_cyclic_weights
from siltline.llm.queries import SHARDS, SOURCE_WEIGHTS
from siltline.llm.sharding import assign_shards
from siltline.llm.steps import repartition_if_small, store, store_result
from siltline.llm.text import text_or_empty, word_count
from siltline.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled rows and keep texts that are at least half in one language.

    Null texts and texts without letters are dropped. If no row is labelled, no language is known and all are dropped.
    """
    return keep_languages(docs, train_language_model(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the lowest id in each cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs, similarity_classes(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches the benchmark table. Null texts are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight the sources while preserving the total word count.

    A document appears once per epoch that samples it, always with the same id. One text per source is
    truncated to fit the word budget, and texts without words are dropped.
    """
    passthrough = struct("*").dropFields("text").alias("rest")
    sized_docs = repartition_if_small(docs).select(
        "doc_id",
        "source",
        "text",
        word_count(text_or_empty()).alias("size"),
        passthrough,
    )
    mixed_docs = apply_mix_plan(
        plan_mix(
            store(sized_docs, "sized"), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
        )
    )
    return (
        mixed_docs.select("rest.*", "text")
        .withColumn("n_chars", length("text"))
        .to(docs.schema.toNullable())
    )


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` within it, including duplicates and null texts."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("source_mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    return store_result(
        spark,
        name,
        lambda: stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir),
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is written to the shared directory, read back, and deleted once the next output is written.
    """
    return _run_stages(spark, sf_dir, STAGES)
