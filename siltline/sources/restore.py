"""Restore an archived bucket to byte-identical files so that loads can run against it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from siltline.functions.sql_text import any_of, literal
from siltline.sources.archive import BucketArchive
from siltline.sources.bucket import Bucket
from siltline.storage.scratch import materialize
from siltline.tasks import write_file_pieces

CHUNK_COLUMNS = ("file_path", "offset", "size", "stored_as")


class RestoredBucket(Bucket):
    """A new bucket at ``root``, populated on demand with the archived files under ``prefixes``.

    On a mounted file system, the blocks of an uncompressed file are written in parallel, each at its
    own offset. Gzip files and object store objects allow only one writer and are written sequentially.
    Both cases are idempotent: a retried task writes the same bytes to the same location.
    """

    def __init__(self, archive: BucketArchive, root: str, prefixes: Iterable[str]):
        files_df = archive.listing.filter(
            any_of(f"startswith(file_path, {literal(prefix)})" for prefix in prefixes)
        )
        super().__init__(files_df.sparkSession, root)
        if self._files.names_in(self.root):
            raise FileExistsError(f"{self.root} is not empty")
        self._archived_files = files_df
        self._lines = archive.blocks()

    @cached_property
    def _pieces(self) -> DataFrame:
        """The target file and byte offset of each block of lines. An empty file has one chunk with a null block."""
        block_lengths_df = self._lines.groupBy("file_id", "block").agg(
            expr("sum(octet_length(line_text) + 1) AS length")
        )
        is_uncompressed = "(stored_as IN ('gzip', 'gzip_cut')) IS NOT TRUE"
        length_expr = (
            f"if({is_uncompressed}, coalesce(length, 0), 0)"
            if self.root.startswith("file:")
            else "0"
        )
        chunks_df = block_lengths_df.join(
            self._archived_files, "file_id", "right"
        ).selectExpr(
            "* EXCEPT (length, modified_at)",
            f"sum({length_expr}) OVER (PARTITION BY file_id ORDER BY block) - {length_expr} AS offset",
            f"sum({length_expr}) OVER (PARTITION BY file_id) AS size",
        )
        return materialize(chunks_df, "pieces")

    def receive(self, waves: Iterable[int] | None = None) -> RestoredBucket:
        """Restore the files in the next upload ``waves`` (default: all), overwriting files at the same paths."""
        is_current = should_write = col("replaced_in").isNull()
        if waves is not None:
            waves = list(waves)
            latest_wave = max(waves, default=0)
            is_current = (col("wave") <= latest_wave) & (
                is_current | (col("replaced_in") > latest_wave)
            )
            should_write = is_current & col("wave").isin(waves)
        chunks_df = self._pieces.filter(should_write)
        content_df = self._lines.join(chunks_df, ["file_id", "block"]).selectExpr(
            *CHUNK_COLUMNS, "line_no", r"binary(concat(line_text, '\n')) AS content"
        )
        empty_files_df = chunks_df.filter("block IS NULL").selectExpr(
            *CHUNK_COLUMNS, "0L AS line_no", "binary('') AS content"
        )
        (
            content_df.unionByName(empty_files_df)
            .repartition("file_path", "offset")
            .sortWithinPartitions("file_path", "offset", "line_no")
            .drop("line_no")
            .mapInArrow(partial(write_file_pieces, root=self.root), "file_path string")
            .write.format("noop")
            .mode("append")
            .save()
        )
        current_files_df = self._archived_files.filter(is_current)
        self._upload_times = current_files_df.selectExpr(
            "file_path AS file_name", "modified_at AS file_last_modified"
        )
        return self
