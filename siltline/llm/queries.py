"""Queries that run each operator with production parameters on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url) and
``benchmark`` (item_id, text). To keep results compact, texts, spans and files are summarized as digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, expr, octet_length, sha2, size

from siltline.llm.decontamination import find_contamination
from siltline.llm.exact_dedup import find_exact_duplicates
from siltline.llm.jaccard_join import similarity_classes
from siltline.llm.language import identify_languages, train_language_model
from siltline.llm.mixing import plan_mix, assign_cyclic_weights
from siltline.llm.repeats import remove_repeats
from siltline.llm.sharding import assign_shards, stored_size
from siltline.llm.steps import repartition_if_small, store
from siltline.llm.text import text_or_empty, word_count
from siltline.llm.token_store import TokenStore
from siltline.llm.url_filter import classify_urls, create_rules_df
from siltline.sources.tables import read_table
from siltline.storage.scratch import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches with Jaccard similarity >= 0.8."""
    return similarity_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix of at most three epochs."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    sizes_df = store(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size")),
        "sizes",
    )
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL filter verdict and matching rule for each page."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 100-byte substrings that occur earlier in the corpus."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination and a digest of the matching items."""
    report_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files using the tokenizer in ``$TOKENIZER_DIR``, then read back and checksum each document."""
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        scratch_folder(spark, "tokens"),
        tokenizer_path,
    )
    return token_store.read(as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the last document with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal size."""
    docs = read_table(spark, data_dir, "documents")
    sized_df = docs.withColumns(
        {"size": stored_size(), "text_crc32": crc32(text_or_empty().cast("binary"))}
    )
    return assign_shards(sized_df, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
