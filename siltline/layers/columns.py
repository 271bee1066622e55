"""Schema inference for the columns that new files add to RAW."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from siltline.config import Dataset
from siltline.functions.sql_text import literal_list
from siltline.operators.dedup import top_n_per_key
from siltline.operators.inference import (
    inferred_type_expr,
    header_columns,
    compute_type_stats,
)
from siltline.sources.bucket import Bucket, FileBatch
from siltline.sources.csv_scan import CsvScan, read_csv
from siltline.sources.parquet_scan import read_parquet
from siltline.storage.scratch import scratch_area


@dataclass(frozen=True)
class NewColumn:
    """A column to add to RAW. ``initial`` is true if it appears in the files used to infer the table's first schema."""

    name: str
    type: str
    initial: bool
    sampled_values: int = 0


def sample_scan(
    bucket: Bucket, listing_df: DataFrame, dataset: Dataset
) -> tuple[FileBatch, CsvScan] | None:
    """Scan the first ``sample_files`` readable files that have a header, opening as few others as possible."""
    limit = dataset.sample_files
    while True:
        candidates = bucket.first_files(listing_df, limit)
        sample = batch = candidates.opened("csv").loadable
        if batch.files:
            scan = read_csv(batch, dataset.dialect)
            sample = batch.only(
                bucket.first_files(
                    scan.files.filter("header IS NOT NULL"), dataset.sample_files
                ).names
            )
        if len(sample.files) == dataset.sample_files or len(candidates.files) < limit:
            return (
                (sample, scan if sample == batch else read_csv(sample, dataset.dialect))
                if sample.files
                else None
            )
        limit *= 2


def _first_files_by_column(scan: CsvScan, limit: int) -> dict[str | None, list[str]]:
    """Map each header column, in order of first appearance, to the first ``limit`` files that contain it."""
    samples: dict[str | None, list[str]] = {}
    for row in sorted(
        top_n_per_key(
            header_columns(scan.files), ["column_name"], ["file_name"], limit, "rank"
        ).collect()
    ):
        samples.setdefault(row.column_name, []).append(row.file_name)
    return samples


def _first_file_by_layout(batch: FileBatch) -> dict[str | None, list[str]]:
    return {file.layout: [file.file_name] for file in reversed(batch.files)}


def _limit_files_per_header(batch: FileBatch, dataset: Dataset) -> FileBatch:
    """Drop files whose header is known to match that of ``sample_files`` earlier files."""
    if dataset.dialect.multiline:
        return batch
    layout_counts, file_names = Counter(), []
    for file in batch.files:
        layout_counts[file.layout] += 1
        if file.layout is None or layout_counts[file.layout] <= dataset.sample_files:
            file_names.append(file.file_name)
    return batch.only(file_names)


def select_inference_files(
    bucket: Bucket, backlog: Iterable[FileBatch], dataset: Dataset
) -> FileBatch:
    """Select a small sample of files that yields the same new columns as the whole backlog would in one batch.

    The sample consists of the first files containing each CSV column, or the first with each Parquet schema.
    """
    sample_counts, selected_files = Counter(), []
    for batch in backlog:
        with scratch_area(bucket.spark):
            readable_batch = batch.opened(dataset.source_format).loadable
            if dataset.source_format == "csv" and readable_batch.files:
                scan = read_csv(
                    _limit_files_per_header(readable_batch, dataset), dataset.dialect
                )
                samples = _first_files_by_column(scan, dataset.sample_files)
            else:
                samples = _first_file_by_layout(readable_batch)
        new_samples = {
            name: files[: dataset.sample_files - sample_counts[name]]
            for name, files in samples.items()
        }
        sample_counts.update({name: len(files) for name, files in new_samples.items()})
        selected_files += batch.only(chain.from_iterable(new_samples.values())).files
    return FileBatch(bucket, tuple(selected_files)).opened(dataset.source_format)


def new_parquet_columns(
    batch: FileBatch, known_columns: Collection[str] | None, dataset: Dataset
) -> list[NewColumn]:
    """Return the opened Parquet files' columns not in ``known_columns``, using the first file's type on conflict."""
    columns: dict[str, NewColumn] = {}
    for scan in read_parquet(
        batch.only(chain.from_iterable(_first_file_by_layout(batch).values()))
    ):
        for field in scan.columns:
            data_type = dataset.stored_types.get(
                field.name, field.dataType.simpleString()
            )
            columns.setdefault(
                field.name, NewColumn(field.name, data_type, known_columns is None)
            )
    return [
        column for name, column in columns.items() if name not in (known_columns or ())
    ]


def infer_new_columns(
    batch: FileBatch,
    scan: CsvScan,
    known_columns: Collection[str] | None,
    dataset: Dataset,
) -> list[NewColumn]:
    """Return the header columns not in ``known_columns``, with their types, in order of first appearance.

    A new table (``known_columns`` is None) takes its initial columns from its first ``sample_files`` files.
    Any other column's type is inferred from the first ``sample_files`` files that contain it.
    """
    samples = _first_files_by_column(scan, dataset.sample_files)
    sampled_files = sorted({file for files in samples.values() for file in files})
    initial_files = set(
        sampled_files[: dataset.sample_files] if known_columns is None else ()
    )
    samples = {
        name: sorted(initial_files.intersection(files)) or files
        for name, files in samples.items()
        if name is not None and name not in (known_columns or ())
    }
    declared_types = dataset.stored_types
    untyped_samples = {
        name: files
        for name, files in samples.items()
        if dataset.infer_types and name not in declared_types
    }
    inferred_types = (
        _infer_column_types(batch, scan, untyped_samples) if untyped_samples else {}
    )
    columns = []
    for name, files in samples.items():
        data_type, value_count = inferred_types.get(
            name, (declared_types.get(name, "string"), 0)
        )
        columns.append(
            NewColumn(name, data_type, files[0] in initial_files, value_count)
        )
    return columns


def _infer_column_types(
    batch: FileBatch, scan: CsvScan, samples: dict[str, list[str]]
) -> dict[str, tuple[str, int]]:
    """Return each column's inferred type and non-null count, using the files containing it up to its last sample file."""
    sample_batch = batch.only({file for files in samples.values() for file in files})
    cells_df = (
        scan if sample_batch == batch else read_csv(sample_batch, scan.dialect)
    ).cells()
    last_files = literal_list(
        text for name, files in samples.items() for text in (name, files[-1])
    )
    stats_df = compute_type_stats(
        cells_df.filter(f"file_name <= map({last_files})[column_name]"), ["column_name"]
    )
    rows = stats_df.selectExpr(
        "column_name", inferred_type_expr(), "non_null_values"
    ).collect()
    return {name: (data_type, value_count) for name, data_type, value_count in rows}
