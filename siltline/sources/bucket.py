"""List and batch the files uploaded to a landing bucket.

Spark lists a directory in a single process and skips empty files and names that start with ``_`` or
``.``. This module distributes the listing across executors and includes all files. Executors use
PyArrow, which reads credentials from their environment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from siltline.functions.sql_text import any_of, literal
from siltline.functions.times import utc_time
from siltline.session import configure_session
from siltline.sources.tables import align_to_schema, create_small_df
from siltline.storage.folders import FileSystemClient, escape_glob
from siltline.storage.scratch import materialize, scratch_folder
from siltline.tasks import (
    FILE_ENTRY_SCHEMA,
    OPENED_FILE_SCHEMA,
    hash_stretches,
    list_folders,
    open_files,
)

# ``file_version`` is any string that changes when a path is re-uploaded, such as an ETag.
LISTING_SCHEMA = "file_name string, size_bytes bigint, file_last_modified timestamp_ntz, file_version string"

# Range partition boundaries are sampled, so target less than the batch size to fit most ranges in one batch.
RANGE_FILL_RATIO = 0.8
# After listing this many directories, a task returns the rest to be redistributed across executors.
FOLDERS_PER_TASK = 500
HASHED_STRETCH = 32 << 20


def path_matches(path_expr: str, prefix: str, suffixes: Iterable[str]) -> str:
    """Build a SQL predicate matching paths that start with the prefix and end with one of the suffixes."""
    has_suffix = any_of(
        f"endswith({path_expr}, {literal(suffix)})" for suffix in suffixes
    )
    return f"startswith({path_expr}, {literal(prefix)}) AND ({has_suffix})"


def to_file_listing(files_df: DataFrame) -> DataFrame:
    """Align a DataFrame with ``file_name`` to the listing schema, deriving missing versions from size and mtime."""
    version_expr = (
        "coalesce(file_version, concat_ws('@', size_bytes, file_last_modified))"
    )
    return align_to_schema(files_df, LISTING_SCHEMA).withColumn(
        "file_version", expr(version_expr)
    )


class Bucket:
    """Files under ``root`` on a shared mount, HDFS or an object store, identified by relative path.

    If an object store ``inventory`` is given, it is used instead of listing. Copying a bucket resets
    its files' modification times; pass ``upload_times`` (``file_name``, ``file_last_modified``) to
    supply the originals.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        upload_times: DataFrame | None = None,
        inventory: DataFrame | None = None,
    ):
        self.spark = configure_session(spark)
        self._files = FileSystemClient(spark, root)
        self.root = self._files.root
        self._upload_times = upload_times
        self._inventory = inventory

    def files(self, prefix: str, suffixes: Iterable[str]) -> DataFrame:
        """Recursively list the matching files in a directory without opening them."""
        if self._inventory is not None:
            return to_file_listing(self._inventory).where(
                path_matches("file_name", prefix, suffixes)
            )
        prefix_df = self.spark.range(0, 1, numPartitions=1).select(
            lit(prefix).alias("file_name")
        )
        return self.completed(self._visit(prefix_df), prefix, suffixes)

    def polls(self, prefix: str) -> DataFrame:
        """Return a stream that re-lists a directory in every micro-batch. Pass each batch to :meth:`completed`.

        This stream is stateless, whereas Spark's file source would keep every path it has seen in memory.
        """
        trigger_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return self._visit(trigger_df.select(lit(prefix).alias("file_name")))

    def completed(
        self, entries_df: DataFrame, prefix: str, suffixes: Iterable[str]
    ) -> DataFrame:
        """Complete a partial directory listing by traversing its remaining subdirectories."""
        listing_dfs = [materialize(entries_df, "listing")]
        while not (
            pending_dirs_df := listing_dfs[-1].where("size_bytes IS NULL")
        ).isEmpty():
            repartitioned_df = pending_dirs_df.repartition(
                self.spark.sparkContext.defaultParallelism
            )
            listing_dfs.append(materialize(self._visit(repartitioned_df), "listing"))
        files_df = reduce(DataFrame.union, listing_dfs).where("size_bytes IS NOT NULL")
        files_df = files_df.where(path_matches("file_name", prefix, suffixes))
        modified_expr = utc_time("timestamp_micros(modified_ns div 1000)")
        if self._upload_times is not None:
            files_df = files_df.join(self._upload_times, "file_name", "left")
            modified_expr = f"coalesce(file_last_modified, {modified_expr})"
        version_expr = "concat(size_bytes, '@', modified_ns) AS file_version"
        return files_df.selectExpr(
            "file_name",
            "size_bytes",
            f"{modified_expr} AS file_last_modified",
            version_expr,
        )

    def batches(self, listing_df: DataFrame, batch_size: int) -> Iterator[FileBatch]:
        """Yield all files in a listing in path order, in batches of at most ``batch_size``.

        Spark readers take a list of paths, so batching limits how many are held on the driver.
        """
        files = self.first_files(listing_df, batch_size + 1).files
        if files:
            yield FileBatch(self, files[:batch_size])
        if len(files) <= batch_size:
            return
        # Range-partition a large backlog once to avoid sorting all remaining files for every batch.
        backlog_df = materialize(
            listing_df.where(col("file_name") >= files[batch_size].file_name), "backlog"
        )
        num_ranges = int(backlog_df.count() / (RANGE_FILL_RATIO * batch_size)) + 1
        backlog_df = backlog_df.repartitionByRange(num_ranges, "file_name").withColumn(
            "range", spark_partition_id()
        )
        backlog_df = materialize(backlog_df, "ranges")
        for range_id in range(num_ranges):
            yield from self.batches(
                backlog_df.where(col("range") == range_id), batch_size
            )

    def first_files(self, listing_df: DataFrame, limit: int) -> FileBatch:
        """Return the first ``limit`` files of a listing in path order. Only the ``file_name`` column is required."""
        files_df = (
            align_to_schema(listing_df, f"{LISTING_SCHEMA}, loaded_digest string")
            .orderBy("file_name")
            .limit(limit)
        )
        return FileBatch(self, tuple(File(*row) for row in files_df.collect()))

    def _visit(self, dirs_df: DataFrame) -> DataFrame:
        list_entries = partial(
            list_folders, root=self.root, most_folders=FOLDERS_PER_TASK
        )
        return dirs_df.mapInArrow(list_entries, from_arrow_schema(FILE_ENTRY_SCHEMA))


class File(NamedTuple):
    """A listing entry, with the digest last loaded from its path and the results of inspecting the file."""

    file_name: str
    size_bytes: int | None
    file_last_modified: datetime | None
    file_version: str | None
    loaded_digest: str | None
    source: str | None = None
    source_bytes: int | None = None
    compression: str | None = None
    layout: str | None = None
    error: str | None = None
    content_digest: str | None = None

    @property
    def status(self) -> str:
        """The load status of the opened file: ``failed``, ``unchanged`` or ``loaded``."""
        is_unchanged = self.content_digest and self.content_digest == self.loaded_digest
        return "failed" if self.error else "unchanged" if is_unchanged else "loaded"


@dataclass(frozen=True)
class FileBatch:
    """A bounded batch of files from a bucket, in path order."""

    bucket: Bucket
    files: tuple[File, ...]

    @property
    def names(self) -> list[str]:
        return [file.file_name for file in self.files]

    @property
    def paths(self) -> list[str]:
        """The glob-escaped source paths of the opened files, for use with Spark readers."""
        if errors := [
            f"{file.file_name}: {file.error}" for file in self.files if file.error
        ]:
            raise OSError(f"cannot read {errors[0]}")
        return [escape_glob(file.source) for file in self.files]

    @property
    def loadable(self) -> FileBatch:
        """The opened files that are readable and either new or changed."""
        return self.only(
            file.file_name for file in self.files if file.status == "loaded"
        )

    def only(self, file_names: Iterable[str]) -> FileBatch:
        selected_names = set(file_names)
        return FileBatch(
            self.bucket,
            tuple(file for file in self.files if file.file_name in selected_names),
        )

    def parts(self, max_bytes: int) -> Iterator[FileBatch]:
        """Split the batch into sub-batches of at most ``max_bytes``. A larger file gets its own sub-batch."""
        start = total_bytes = 0
        for index, file in enumerate(self.files):
            file_bytes = file.size_bytes or 0
            if index > start and total_bytes + file_bytes > max_bytes:
                yield FileBatch(self.bucket, self.files[start:index])
                start, total_bytes = index, 0
            total_bytes += file_bytes
        yield FileBatch(self.bucket, self.files[start:])

    def opened(self, source_format: str) -> FileBatch:
        """Inspect file contents on the executors to detect compression and corruption, unless already inspected."""
        if all(file.source or file.error for file in self.files):
            return self
        spark = self.bucket.spark
        scratch_fs = FileSystemClient(spark, scratch_folder(spark, "copies"))
        scratch_fs.make(scratch_fs.root)
        inspect = partial(
            open_files,
            root=self.bucket.root,
            copies=scratch_fs.root,
            is_text=source_format == "csv",
        )
        rows = (
            self.as_table("file_name string")
            .mapInArrow(inspect, from_arrow_schema(OPENED_FILE_SCHEMA))
            .collect()
        )
        metadata_by_name = {row.file_name: row.asDict() for row in rows}
        return FileBatch(
            self.bucket,
            tuple(
                file._replace(**metadata_by_name[file.file_name]) for file in self.files
            ),
        )

    def with_digests(self) -> FileBatch:
        """Hash the decompressed contents of the opened files. Large files are hashed in chunks across tasks."""
        sizes = {file.source: file.source_bytes for file in self.files if file.source}
        chunks = (
            (source, offset)
            for source, size in sizes.items()
            for offset in range(0, size, HASHED_STRETCH)
        )
        chunk_digests_df = create_small_df(
            self.bucket.spark, chunks, "source string, offset bigint"
        ).mapInArrow(
            partial(hash_stretches, length=HASHED_STRETCH),
            "source string, offset bigint, digest string",
        )
        hashers = {source: sha256() for source in sizes}
        for source, _, digest in sorted(chunk_digests_df.collect()):
            hashers[source].update(digest.encode())
        digests = {source: hasher.hexdigest() for source, hasher in hashers.items()}
        files = (
            file._replace(content_digest=digests.get(file.source))
            for file in self.files
        )
        return FileBatch(self.bucket, tuple(files))

    def as_table(
        self,
        schema: str = "source string, file_name string, file_last_modified timestamp_ntz",
    ) -> DataFrame:
        """Return the file attributes named in ``schema`` as a DataFrame."""
        names = [column.split()[0] for column in schema.split(",")]
        return create_small_df(
            self.bucket.spark,
            ([getattr(file, name) for name in names] for file in self.files),
            schema,
        )
