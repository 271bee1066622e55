"""Exact deduplication with an extendible hash index (Fagin et al., 1979), using only DataFrame functions.

The index is a folder of Parquet tables. Its *directory* maps the leading bits of a text's hash to
a bucket and doubles in size while any bucket is over capacity. Duplicates share a hash and cannot
be separated by splitting, so a bucket they overfill gets overflow pages instead. Rows are
range-partitioned by bucket and page. Hash collisions are resolved by chaining, and the entries
(*links*) in a chain are distinguished by comparing their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc_nulls_last,
    expr,
    lag,
    length,
    lit,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from siltline.llm.steps import shuffle_partitions, store, write_table
from siltline.llm.text import unique_column_names, text_or_empty
from siltline.storage.folders import escape_glob
from siltline.storage.scratch import scratch_area, scratch_folder

KEY_BITS = 62
ENTRY_BYTES = 64
BUCKET_BYTES = (4 << 10, 32 << 20)
BUCKETS_PER_TASK = 4
# Broadcast directories of up to 2^20 slots (32 MB). Deeper ones use a shuffle join.
MAX_BROADCAST_DEPTH = 20


def _keyed(docs: DataFrame, key_bits: int) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("content"))
    return texts.withColumn(
        "key", shiftrightunsigned(xxhash64("content"), 64 - key_bits)
    )


def _slot(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth).alias("slot")


def _build_directory(
    texts: DataFrame, bucket_bytes: int | None, key_bits: int
) -> DataFrame:
    """Map each ``slot`` to a ``bucket`` (identified by its first key), its ``local_depth`` and its number of ``pages``."""
    row_bytes = length("content").cast("long") + ENTRY_BYTES
    key_sizes = store(
        texts.groupBy("key").agg(
            F.max(row_bytes).alias("once"), F.sum(row_bytes).alias("in_all")
        ),
        "hash-keys",
    )
    distinct_bytes = key_sizes.agg(F.sum("once")).first()[0] or 0
    if bucket_bytes is None:
        target_bytes = distinct_bytes // (
            BUCKETS_PER_TASK * shuffle_partitions(texts.sparkSession)
        )
        bucket_bytes = min(max(target_bytes, BUCKET_BYTES[0]), BUCKET_BYTES[1])
    needs_split = (col("once") > bucket_bytes + col("largest")) & (col("keys") > 2)

    # No shallower directory could hold the keys, so start at this depth and skip the scans for lower ones.
    depth = min((distinct_bytes // bucket_bytes).bit_length(), key_bits)
    directory = None
    while True:
        slot_stats = key_sizes.groupBy(_slot(depth, key_bits)).agg(
            *map(
                expr,
                (
                    "sum(once) AS once",
                    "max(once) AS largest",
                    "sum(in_all) AS in_all",
                    "count(*) AS keys",
                ),
            )
        )
        slot_stats = store(slot_stats, "bucket-loads")
        finalized_slots = slot_stats.filter(~needs_split).select(
            "slot",
            shiftleft("slot", key_bits - depth).alias("bucket"),
            lit(depth).alias("local_depth"),
            expr(f"(in_all - once) div {bucket_bytes} + 1 AS pages"),
        )
        directory = (
            finalized_slots
            if directory is None
            else directory.unionByName(finalized_slots)
        )
        slots_to_split = slot_stats.filter(needs_split).select("slot")
        if slots_to_split.isEmpty():
            return directory.withColumns(
                {"depth": lit(depth), "key_bits": lit(key_bits)}
            )
        key_sizes = (
            key_sizes.select("*", _slot(depth, key_bits))
            .join(slots_to_split, "slot", "semi")
            .drop("slot")
        )
        directory = directory.withColumn(
            "slot", expr("explode(array(2 * slot, 2 * slot + 1))")
        )
        depth += 1


def _assign_buckets(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the documents whose slot maps to a bucket, with ``content``, ``key``, ``bucket`` and ``pages``."""
    depth, key_bits = directory.select("depth", "key_bits").first() or (0, KEY_BITS)
    slots = directory.select("slot", "bucket", "pages")
    texts = _keyed(docs, key_bits).select("*", _slot(depth, key_bits))
    return texts.join(
        broadcast(slots) if depth <= MAX_BROADCAST_DEPTH else slots, "slot"
    ).drop("slot")


def _assign_pages(bucketed: DataFrame) -> DataFrame:
    """Partition texts by bucket and page, then number the distinct texts in each hash chain by comparing bytes.

    ``leads`` flags the first row of each chain entry. That row retains its ``content`` only if the
    same text could also be on another page.
    """
    # Duplicates can have identical or null IDs, so salt with the input partition ID. Results do not depend on the page.
    page = pmod(xxhash64("doc_id", spark_partition_id()), "pages")
    paged = bucketed.withColumn("page", page).repartitionByRange("bucket", "page")
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy(
        "content", desc_nulls_last("doc_id")
    )
    flagged = paged.withColumn(
        "leads", ~lag("content").over(chain_window).eqNullSafe(col("content"))
    )
    return flagged.select(
        "bucket",
        "page",
        "key",
        count_if("leads")
        .over(chain_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("link"),
        "doc_id",
        "leads",
        when(col("leads"), sha2("content", 256)).alias("text_sha256"),
        when(col("leads") & (col("pages") > 1), col("content")).alias("content"),
    )


def _merge_page_entries(paged: DataFrame) -> DataFrame:
    """Merge chain entries with identical content across pages and assign each row to its duplicate group."""
    entry_key_cols = ["bucket", "page", "key", "link"]
    entry_counts = paged.groupBy(*entry_key_cols).count()
    first_rows = paged.filter("leads").join(entry_counts, entry_key_cols)
    first_rows = first_rows.withColumn(
        "same_text", expr("struct(key, content, if(content IS NULL, link, 0) AS link)")
    )
    groups = first_rows.groupBy("same_text").agg(
        F.max(struct("doc_id", "page")).alias("keeper"),
        F.sum("count").alias("group_size"),
    )
    entry_groups = first_rows.join(groups, "same_text").select(
        *entry_key_cols, "keeper", "group_size", "text_sha256"
    )
    return (
        paged.select(*entry_key_cols, "doc_id", "leads")
        .join(store(entry_groups, "chains"), entry_key_cols)
        .selectExpr(
            "bucket",
            "key",
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "leads AND page = keeper.page AS kept",
            "text_sha256",
        )
    )


@dataclass(frozen=True)
class HashIndex:
    """A persistent hash index of texts. Build it once, then open it to check new batches for duplicates."""

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        *,
        bucket_bytes: int | None = None,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Index documents in a new folder. By default, buckets are sized so that each task gets a few."""
        with scratch_area(docs.sparkSession):
            slots = _build_directory(_keyed(docs, key_bits), bucket_bytes, key_bits)
            directory = write_table(slots, f"{folder}/directory")
            paged = store(_assign_pages(_assign_buckets(docs, directory)), "pages")
            return cls(
                directory, write_table(_merge_page_entries(paged), f"{folder}/entries")
            )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> HashIndex:
        """Load an existing index from ``folder``."""
        return cls(
            *(
                spark.read.parquet(escape_glob(f"{folder}/{name}"))
                for name in ("directory", "entries")
            )
        )

    def find(self, docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for documents that are byte-identical to an indexed document."""
        canonical_entries = self.entries.filter("kept").select(
            "bucket", "key", "keep_id"
        )
        candidates = _assign_buckets(docs, self.directory).join(
            canonical_entries, ["bucket", "key"]
        )
        indexed_texts = indexed_docs.select(
            col("doc_id").alias("stored_id"),
            text_or_empty().cast("binary").alias("stored"),
        )
        matches = candidates.join(
            indexed_texts, expr("keep_id <=> stored_id AND content = stored"), "semi"
        )
        return matches.select("doc_id", "keep_id")


def find_exact_duplicates(
    docs: DataFrame, *, bucket_bytes: int | None = None, key_bits: int = KEY_BITS
) -> DataFrame:
    """Group identical texts, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are compared byte for byte regardless of length, and null is treated as empty. Exactly one
    row per text is marked ``kept``, even if entire rows are duplicated: one with the largest ID,
    with null IDs ranked lowest. Other columns are ignored. Empty input produces an empty result.
    """
    folder = scratch_folder(docs.sparkSession, "hash-index")
    return HashIndex.build(
        docs, folder, bucket_bytes=bucket_bytes, key_bits=key_bits
    ).entries.drop("bucket", "key")


def drop_exact_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged row per text, as chosen by ``find_exact_duplicates``. Ties on ID are broken arbitrarily."""
    (join_key,) = unique_column_names(docs, "key")
    keyed_docs = docs.withColumn(
        join_key, struct("doc_id", sha2(text_or_empty(), 256).alias("text_sha256"))
    )
    canonical_keys = groups.filter("kept").select(
        struct("doc_id", "text_sha256").alias(join_key)
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(canonical_keys, join_key, "semi")
        .drop(join_key)
    )
