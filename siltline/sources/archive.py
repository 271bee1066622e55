"""A bucket archived as two tables: upload metadata and text lines.

Reports query the tables directly. Loads operate on files, so they restore the archive first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.config import Dataset
from siltline.functions.csv_fields import has_content, strip_carriage_return
from siltline.functions.sql_text import literal
from siltline.operators.dedup import first_per_key
from siltline.sources.bucket import path_matches
from siltline.sources.csv_scan import CsvScan
from siltline.sources.tables import read_table
from siltline.storage.scratch import materialize

LINES_PER_BLOCK = 32_768
UPLOAD_COLUMNS = ("file_path", "modified_at", "wave")


def filter_dataset_files(
    listing_df: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Filter an archived listing to the given datasets' files and add the dataset name as ``dataset``."""
    when_clauses = " ".join(
        f"WHEN {path_matches('file_path', ds.prefix, ds.endings)} THEN {literal(ds.name)}"
        for ds in datasets
    )
    return listing_df.selectExpr("*", f"CASE {when_clauses} END AS dataset").filter(
        "dataset IS NOT NULL"
    )


@dataclass(frozen=True)
class BucketArchive:
    """The file listing and contents of an archived bucket.

    ``lines`` has file_id, line_no and line_text.

    ``listing`` has file_id, file_path, modified_at, wave (the upload batch), replaced_in (the wave that
    overwrote the file, if any) and stored_as (plain, gzip, or gzip_cut for a truncated gzip file).
    """

    listing: DataFrame
    lines: DataFrame
    lines_per_block: int = LINES_PER_BLOCK

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> BucketArchive:
        """Open the archive in ``landing_files`` and ``landing_lines``, where file paths are unique."""
        listing_df = read_table(spark, data_dir, "landing_files").selectExpr(
            "file_id",
            *UPLOAD_COLUMNS,
            "int(NULL) AS replaced_in",
            "if(endswith(file_path, '.gz'), 'gzip', 'plain') AS stored_as",
        )
        return cls(listing_df, read_table(spark, data_dir, "landing_lines"))

    @classmethod
    def open_overwritten(cls, spark: SparkSession, data_dir: str) -> BucketArchive:
        """Open the archive in ``bucket_uploads`` and ``upload_lines``, keeping the latest upload per path and wave."""
        uploads_df = read_table(spark, data_dir, "bucket_uploads")
        listing_df = first_per_key(
            uploads_df, ["file_path", "wave"], ["modified_at DESC", "upload_id DESC"]
        ).selectExpr(
            "upload_id AS file_id",
            *UPLOAD_COLUMNS,
            "lead(wave) OVER (PARTITION BY file_path ORDER BY wave) AS replaced_in",
            "stored_as",
        )
        lines_df = read_table(spark, data_dir, "upload_lines").withColumnRenamed(
            "upload_id", "file_id"
        )
        return cls(materialize(listing_df, "uploads"), lines_df)

    def blocks(self) -> DataFrame:
        """Return the lines with a ``block`` number that splits each file into chunks of bounded size."""
        return self.lines.selectExpr(
            "*", f"line_no div {self.lines_per_block} AS block"
        )

    def waves(self) -> list[int]:
        """Return the distinct upload wave numbers in ascending order."""
        return sorted(
            row.wave for row in self.listing.select("wave").distinct().collect()
        )

    def scan(self, datasets: Sequence[Dataset]) -> CsvScan:
        """Scan the given datasets' files, adding ``dataset`` and ``modified_at`` to each record."""
        dialect = datasets[0].dialect
        if dialect.multiline or any(ds.dialect != dialect for ds in datasets):
            raise ValueError(
                "an archive is scanned in one single-line dialect; restore it to read others"
            )
        files_df = filter_dataset_files(self.listing, datasets).withColumnRenamed(
            "file_path", "file_name"
        )
        blocks_df = (
            self.blocks()
            .groupBy("file_id", "block")
            .agg(expr("min(line_no) AS start"))
            .selectExpr(
                "file_id",
                "block",
                "min(start) OVER (PARTITION BY file_id) AS first_line_no",
            )
            .join(files_df, "file_id", "semi")
        )
        lines_df = self.blocks().join(
            materialize(blocks_df, "file-blocks"), ["file_id", "block"]
        )
        has_byte_order_mark = (
            r"line_no = first_line_no AND startswith(line_text, '\uFEFF')"
        )
        block_window = "PARTITION BY file_id, block ORDER BY line_no"
        lines_df = (
            lines_df.withColumn(
                "text",
                expr(f"if({has_byte_order_mark}, substr(line_text, 2), line_text)"),
            )
            .selectExpr(
                "file_id",
                "block",
                "line_no",
                f"{strip_carriage_return('text')} AS text",
            )
            .filter(has_content("text"))
            .withColumn("position", expr(f"bigint(row_number() OVER ({block_window}))"))
            .selectExpr("file_id AS source", "block", "position", "text")
        )
        return CsvScan(
            files_df.selectExpr(
                "file_id AS source", "file_name", "dataset", "modified_at"
            ),
            lines_df,
            dialect,
        )
