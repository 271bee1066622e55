"""Binary storage for token ids, with random access to individual documents.

Short documents compress poorly on their own, and block compression prevents reading them
individually. Each document is therefore a separate zstandard frame, and all frames share one
dictionary trained on serialized id arrays. A store contains:

- ``dictionary.zstd``, whose SHA-256 is recorded in the header of every file that uses it;
- ``tokens-*.bin``, with file names and frames in ascending ``doc_id`` order;
- ``index``, a Parquet table of ``doc_id``, ``file``, ``offset``, ``length``, ``n_tokens`` and ``start``.

The index is written last and lists the committed files; a failed task may leave an orphan file.
Tasks access the folder through PyArrow, so it must be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, left, lit
from pyspark.sql.pandas.types import from_arrow_schema

from siltline.llm.kernels.token_files import (
    FRAME_SCHEMA,
    open_file_system,
    read_frames,
    write_frames,
)
from siltline.llm.kernels.tokenizing import Encoder
from siltline.llm.sampling import balanced_sample
from siltline.llm.steps import shuffle_partitions, store, write_table
from siltline.llm.text import text_or_empty
from siltline.operators.lookup import estimate_size_bytes
from siltline.storage.folders import FileSystemClient, escape_glob
from siltline.storage.scratch import scratch_area

DICTIONARY_FILE = "dictionary.zstd"
# Train on prefixes only: a dictionary helps at the start of a frame, while later data can back-reference the frame.
SAMPLE_CHARACTERS = 2048


def _train_dictionary(
    texts: DataFrame, encoder: Encoder, size_bytes: int, sample_documents: int
) -> bytes:
    prefixes = texts.select(
        left("text", lit(SAMPLE_CHARACTERS)).alias("text"), lit(0).alias("kind")
    )
    sample = [
        row.text
        for row in balanced_sample(prefixes, "kind", sample_documents, seed=0).collect()
    ]
    token_arrays = encoder.encode(pa.array(sample, pa.string()))
    try:
        return zstandard.train_dictionary(
            size_bytes, token_arrays, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to the raw samples, since zstandard accepts any bytes as a dictionary.
        return b"".join(token_arrays)[:size_bytes]


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes a folder of compressed token files."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str | Path,
        *,
        end_id: int = 0,
        dictionary_bytes: int = 110 << 10,
        sample_documents: int = 1000,
        input_bytes_per_file: int = 64 << 20,
        level: int = 3,
    ) -> TokenStore:
        """Tokenize each ``text`` without special tokens, append ``end_id`` and write the ids to a new folder.

        ``tokenizer_file`` uses the JSON format of the tokenizers library and is only needed on the driver.
        The dictionary is trained on at most ``sample_documents`` documents, which only affects compressed size.

        Null or empty text is stored as just ``end_id``, and long text is never truncated. All rows are
        stored, sorted by id and then text, with null ids last. Other columns are ignored. Empty input
        produces an empty store.
        """
        spark = docs.sparkSession
        tokenizer = Path(tokenizer_file).read_text("utf-8")
        fs = FileSystemClient(spark, folder)
        if fs.names_in(fs.root):
            raise FileExistsError(f"{folder} is not empty")
        fs.make(fs.root)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        dictionary = _train_dictionary(
            texts, Encoder(tokenizer, end_id), dictionary_bytes, sample_documents
        )
        with open_file_system(fs.root).open_output_stream(
            DICTIONARY_FILE, compression=None
        ) as file:
            file.write(dictionary)

        size_bytes = estimate_size_bytes(docs)
        cores = spark.sparkContext.defaultParallelism
        num_files = (
            shuffle_partitions(spark)
            if size_bytes is None
            else max(cores, size_bytes // input_bytes_per_file + 1)
        )
        sort_key = asc_nulls_last("doc_id")
        sorted_texts = texts.repartitionByRange(
            num_files, sort_key
        ).sortWithinPartitions(sort_key, "text")
        write_partition = partial(
            write_frames,
            folder=fs.root,
            tokenizer=tokenizer,
            end_id=end_id,
            dictionary=dictionary,
            level=level,
        )
        with scratch_area(spark):
            frames = store(
                sorted_texts.mapInArrow(
                    write_partition, from_arrow_schema(FRAME_SCHEMA)
                ),
                "frames",
            )
            file_totals = frames.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
            token_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
            index = frames.join(
                file_totals.select("file", token_offset.alias("before")), "file"
            )
            write_table(
                index.withColumn("start", expr("before + start")).drop("before"),
                f"{fs.root}/index",
            )
        return cls(spark, folder)

    @property
    def index(self) -> DataFrame:
        """The location of each document. ``start`` is its token offset across the whole store."""
        return self.spark.read.parquet(escape_glob(f"{self.folder}/index"))

    def read(
        self, where: Column | str = "true", *, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for documents whose index rows match ``where``.

        ``ids`` is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set.
        The read fails if a frame is corrupt or a file was written with a different dictionary.
        """
        root = FileSystemClient(self.spark, self.folder).root
        with open_file_system(root).open_input_file(DICTIONARY_FILE) as file:
            read_partition = partial(
                read_frames, folder=root, dictionary=file.read(), as_bytes=as_bytes
            )
        # Set the partition count explicitly, since index rows are far smaller than the data they reference.
        entries = self.index.where(where).repartitionByRange(
            shuffle_partitions(self.spark), "file", "offset"
        )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
        return entries.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, schema
        )
