"""RAW layer: append-only storage of every accepted source record, typed and with lineage columns.

Each dataset has three tables: ``<name>``, ``<name>_quarantine`` for rejected records and
``<name>_files``, the log of loaded and failed files.
A load writes one folder per table, then commits RAW with references to the other two folders. A run
interrupted before that commit changes no table; one interrupted after it is completed by the next run.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructField, StructType

from siltline.config import LINEAGE_FIELD_TYPES, Dataset, LineageColumn, spark_type
from siltline.functions.sql_text import literal, quoted
from siltline.functions.times import utc_instant, utc_time
from siltline.layers.columns import (
    NewColumn,
    select_inference_files,
    new_parquet_columns,
    infer_new_columns,
    sample_scan,
)
from siltline.layers.keyed import ADOPTED_ROW
from siltline.operators.conversion import (
    MALFORMED_COLUMN,
    REJECTION_COLUMN,
    REJECTION_TYPE,
    WHOLE_RECORD_LABEL,
    TargetColumn,
    convert_records,
)
from siltline.operators.merge import WORKING_COLUMNS
from siltline.session import run_concurrently
from siltline.sources.bucket import Bucket, FileBatch, to_file_listing
from siltline.sources.csv_scan import CsvScan, read_csv
from siltline.sources.parquet_scan import ParquetScan, read_parquet
from siltline.sources.tables import align_to_schema
from siltline.storage.lake import Lake
from siltline.storage.scratch import scratch_area
from siltline.storage.table import (
    PARTITION,
    UNPARTITIONED,
    Table,
    evolve_schema,
    part_name,
    read_folders,
)

OUTCOME_SCHEMA = (
    "file_name string, file_last_modified timestamp_ntz, file_version string,"
    " status string, error string, compression string, content_digest string"
)
LOG_SCHEMA = (
    f"{OUTCOME_SCHEMA}, header array<string>, records bigint, file_checksum string,"
    " load_number int, loaded_at timestamp_ntz"
)

# Matches temporary output of unfinished Spark and Hadoop jobs. These files are either moved or never committed.
UNCOMMITTED_OUTPUT_FILTER = (
    "file_name RLIKE '(^|/)(_temporary|[.]spark-staging-[^/]*)/'"
)

# Partition expression that splits records into RAW and quarantine folders in a single write.
OUTCOME = f"if({REJECTION_COLUMN} IS NULL, 'accepted', 'rejected')"

# Appended to a source column whose name collides with a reserved one, such as a lineage column.
COLLISION_SUFFIX = "__SOURCE"


@dataclass(frozen=True)
class Load:
    """The result of a completed load."""

    number: int
    added_columns: Sequence[NewColumn]


class RawLayer:
    """The RAW tables of one dataset."""

    def __init__(self, lake: Lake, dataset: Dataset):
        self.spark = lake.spark
        self.dataset = dataset
        self.table, self.quarantine, self.log = (
            lake.table(dataset.databases.raw, dataset.schema, dataset.name + suffix)
            for suffix in ("", "_quarantine", "_files")
        )
        lineage_names = [column.name for column in dataset.lineage]
        self._taken = {
            name.upper()
            for name in (
                *lineage_names,
                REJECTION_COLUMN,
                PARTITION,
                ADOPTED_ROW,
                *WORKING_COLUMNS,
            )
        }

    @property
    def tables(self) -> list[Table]:
        """The RAW, quarantine and file log tables that currently exist."""
        return [
            table for table in (self.table, self.quarantine, self.log) if table.exists
        ]

    def file_values(self) -> DataFrame:
        """Return RAW without lineage columns, using the upper-cased source header names."""
        columns = self._file_columns(self.table.schema)
        return (
            self.table.read()
            .selectExpr(*(quoted(field.name) for field in columns.values()))
            .toDF(*columns)
        )

    def create(self, bucket: Bucket) -> list[NewColumn]:
        """Create an empty RAW table, inferring its schema from sampled CSV files only. No-op if it exists."""
        if self.table.exists:
            return []
        with scratch_area(self.spark):
            sample = sample_scan(bucket, self.listing(bucket), self.dataset)
            if sample is None:
                return []
            columns = infer_new_columns(*sample, None, self.dataset)
        self.table.commit(schema=self._schema_with(columns))
        return columns

    def adopt(self, path: str) -> None:
        """Adopt existing RAW data and mark the files referenced by its lineage as loaded."""
        df = self.spark.read.parquet(path)
        ingested_at, file_name = map(
            quoted, self.dataset.lineage_names("ingested_timestamp", "file_name")
        )
        if df.selectExpr(ingested_at).dtypes[0][1] == "timestamp":
            ingested_at = utc_time(ingested_at)
        files_df = df.selectExpr(
            f"{file_name} AS file_name", f"{ingested_at} AS loaded_at"
        )
        run_concurrently(
            self.spark,
            [lambda: self.table.adopt(path), lambda: self.mark_loaded(files_df)],
        )

    def mark_loaded(self, files_df: DataFrame) -> None:
        """Log files (``file_name``, ``loaded_at``) as loaded without reading them."""
        self.recover()
        folder = self._write_log(
            files_df.groupBy("file_name").agg(expr("max(loaded_at) AS loaded_at"))
        )
        log_df = read_folders(self.spark, StructType.fromDDL(LOG_SCHEMA), [folder])
        self._commit_log(
            self._next_load, folder, log_df.selectExpr("max(loaded_at)").first()[0]
        )

    def listing(self, bucket: Bucket) -> DataFrame:
        """List the dataset's files in a bucket."""
        return bucket.files(self.dataset.prefix, self.dataset.endings)

    def logged_files(self) -> DataFrame:
        """Return the file log, with one row per file and load. ``status`` is loaded, failed or unchanged."""
        return align_to_schema(self.log.read(), LOG_SCHEMA).fillna({"status": "loaded"})

    def file_states(self, listing_df: DataFrame) -> DataFrame:
        """Add each file's ``state`` (loaded, failed or pending) and the time and digest of its last successful load.

        Re-uploading a failed file resets it to pending. A loaded file is reset only with ``reload_changed``.
        """
        loaded_filter = "FILTER (WHERE status = 'loaded')"
        history_df = (
            self.logged_files()
            .groupBy("file_name")
            .agg(
                expr("bool_or(status = 'loaded') AS was_loaded"),
                expr(f"max(loaded_at) {loaded_filter} AS loaded_at"),
                expr(
                    f"max_by(content_digest, load_number) {loaded_filter} AS loaded_digest"
                ),
                expr("max_by(struct(status, file_version), load_number) AS latest"),
            )
        )
        state_expr = f"""CASE
            WHEN was_loaded AND {not self.dataset.reload_changed} THEN 'loaded'
            WHEN latest.file_version = file_version THEN if(latest.status = 'failed', 'failed', 'loaded')
            WHEN was_loaded AND latest.file_version IS NULL THEN if(file_last_modified > loaded_at, 'pending', 'loaded')
            ELSE 'pending'
        END"""
        files_df = to_file_listing(listing_df)
        if self.dataset.source_format == "parquet":
            files_df = files_df.filter(f"NOT {UNCOMMITTED_OUTPUT_FILTER}")
        return files_df.join(history_df, "file_name", "left").selectExpr(
            "* EXCEPT (was_loaded, latest)", f"{state_expr} AS state"
        )

    def load(
        self,
        bucket: Bucket,
        listing_df: DataFrame | None = None,
        clock: datetime | None = None,
        *,
        retry: bool = False,
    ) -> list[Load]:
        """Load pending files from the bucket, or from ``listing_df`` if given, blocking until all are stored.

        An unreadable file is logged as failed, adds no rows and does not block other files. It is
        retried once it is replaced, or when ``retry`` is set. New columns are inferred across all
        pending files, so the result does not depend on how they are batched.

        All rows use ``clock`` (UTC) as their ingestion timestamp. It defaults to the current time, but
        always later than every previous load, so clock skew cannot reorder new rows relative to old ones.
        """
        self.recover()
        for table in self.tables:
            table.gather()
        clock = clock or max(
            datetime.now(UTC).replace(tzinfo=None),
            self._latest_clock + timedelta(microseconds=1),
        )
        with scratch_area(self.spark):
            states_df = self.file_states(
                self.listing(bucket) if listing_df is None else listing_df
            )
            pending_df = states_df.filter(
                "state != 'loaded'" if retry else "state = 'pending'"
            )
            batches, inferred_columns = (
                list(islice(self._batches(bucket, pending_df), 2)),
                None,
            )
            if len(batches) > 1:
                inferred_columns = self._new_columns(
                    select_inference_files(
                        bucket, self._batches(bucket, pending_df), self.dataset
                    )
                )
                batches = self._batches(bucket, pending_df)
            return [
                load
                for batch in batches
                for load in self._load_batch(batch, inferred_columns, clock)
            ]

    def repair(self, fixes: Mapping[str, str]) -> DataFrame:
        """Reprocess quarantined records and return those that are now accepted into RAW.

        ``fixes`` maps columns to Spark SQL expressions over ``value``, the text that failed conversion,
        such as ``replace(value, ',', '.')`` or ``NULL``. Repaired records keep their original lineage.
        """
        self.recover()
        if not self.quarantine.current.folders:
            return self.table.read([])
        columns, fixes = self._file_columns(self.table.schema), {
            name.upper(): fix for name, fix in fixes.items()
        }
        value_exprs = [
            f"if({REJECTION_COLUMN}.bad_columns = '{WHOLE_RECORD_LABEL}', {REJECTION_COLUMN}.bad_value, NULL) AS {MALFORMED_COLUMN}"
        ]
        for index, (name, field) in enumerate(columns.items()):
            label = literal(field.name.upper())
            value_expr = f"{REJECTION_COLUMN}.fields[{label}]"
            if name in fixes:
                is_invalid = f"array_contains(split({REJECTION_COLUMN}.bad_columns, ','), {label})"
                value_expr = f"if({is_invalid}, transform(array({value_expr}), value -> string({fixes[name]}))[0], {value_expr})"
            value_exprs.append(f"{value_expr} AS value_{index}")
        lineage = [
            quoted(name)
            for name in self.quarantine.schema.names
            if name != REJECTION_COLUMN
        ]
        target_columns = [self._target(name, field) for name, field in columns.items()]
        converted_df = convert_records(
            self.quarantine.read().selectExpr(*value_exprs, *lineage),
            target_columns,
            *lineage,
        )
        folders = self.table.write(converted_df, OUTCOME, gather=False)
        partition = f"repair-{self.table.current.number:06d}"
        self.table.commit(
            {partition: folders["accepted"]} if "accepted" in folders else None,
            last_repair={
                "of_version": self.quarantine.current.number,
                "quarantine": folders.get("rejected"),
            },
        )
        self._finish_last_repair()
        return self.table.read([partition])

    def _finish_last_repair(self) -> None:
        """Remove the records that the last repair moved to RAW from the quarantine table."""
        last_repair = self.table.current.notes.get("last_repair")
        if last_repair and last_repair["of_version"] == self.quarantine.current.number:
            unrepaired_folders = (
                {"unrepaired": last_repair["quarantine"]}
                if last_repair["quarantine"]
                else None
            )
            self.quarantine.commit(
                unrepaired_folders, replacing=self.quarantine.current.folders
            )

    def _batches(self, bucket: Bucket, files_df: DataFrame) -> Iterator[FileBatch]:
        for batch in bucket.batches(files_df, self.dataset.files_per_load):
            yield from batch.parts(self.dataset.bytes_per_load)

    def _new_columns(
        self, batch: FileBatch, scan: CsvScan | ParquetScan | None = None
    ) -> list[NewColumn]:
        existing_columns = (
            self._file_columns(self.table.schema) if self.table.exists else None
        )
        if not batch.files:
            return []
        if self.dataset.source_format == "parquet":
            return new_parquet_columns(batch, existing_columns, self.dataset)
        return infer_new_columns(
            batch,
            scan or read_csv(batch, self.dataset.dialect),
            existing_columns,
            self.dataset,
        )

    def _load_batch(
        self,
        batch: FileBatch,
        inferred_columns: list[NewColumn] | None,
        clock: datetime,
    ) -> list[Load]:
        with scratch_area(self.spark):
            batch = batch.opened(self.dataset.source_format)
            batch = batch.with_digests() if self.dataset.reload_changed else batch
            loadable = batch.loadable
            if not loadable.files:
                return [self._only_log(batch.as_table(OUTCOME_SCHEMA), clock)]
            if self.dataset.source_format == "parquet":
                scans = [(scan, scan.batch.names) for scan in read_parquet(loadable)]
            else:
                scans = [(read_csv(loadable, self.dataset.dialect), loadable.names)]
            columns = (
                self._new_columns(loadable, scans[0][0])
                if inferred_columns is None
                else inferred_columns
            )
            loads = []
            skipped_files = set(batch.names) - set(loadable.names)
            for scan, file_names in scans:
                outcomes_df = batch.only([*file_names, *skipped_files]).as_table(
                    OUTCOME_SCHEMA
                )
                files_df = outcomes_df.join(
                    scan.files.drop("file_last_modified"), "file_name", "left"
                )
                loads.append(self._append(scan, files_df, columns, clock))
                skipped_files.clear()
            return loads

    def _only_log(self, files_df: DataFrame, clock: datetime) -> Load:
        load_number = self._next_load
        self._commit_log(
            load_number,
            self._write_log(files_df.selectExpr("*", f"{literal(clock)} AS loaded_at")),
            clock,
        )
        return Load(load_number, [])

    def _append(
        self,
        scan: CsvScan | ParquetScan,
        files_df: DataFrame,
        inferred_columns: list[NewColumn],
        clock: datetime,
    ) -> Load:
        existing_columns = self._file_columns(self.table.schema)
        load_number = self._next_load
        new_columns = [
            column for column in inferred_columns if column.name not in existing_columns
        ]
        if not self.table.exists and not new_columns:
            return self._only_log(files_df, clock)
        files_df = files_df.selectExpr("*", f"{literal(clock)} AS loaded_at")
        schema = self._schema_with(new_columns)
        columns = self._file_columns(schema)
        source_df = scan.bind(list(columns)).selectExpr(
            "*", f"{literal(clock)} AS ingested_timestamp"
        )
        target_columns = [self._target(name, field) for name, field in columns.items()]
        converted_df = convert_records(
            source_df, target_columns, *map(_lineage_expression, self.dataset.lineage)
        )
        folders, log_folder = run_concurrently(
            self.spark,
            [
                lambda: self.table.write(converted_df, OUTCOME, gather=False),
                lambda: self._write_log(files_df),
            ],
        )
        self.table.commit(
            (
                {_load_partition(load_number): folders["accepted"]}
                if "accepted" in folders
                else None
            ),
            schema=schema,
            last_load={
                "number": load_number,
                "clock": clock.isoformat(),
                "log": log_folder,
                "quarantine": folders.get("rejected"),
            },
        )
        self.recover()
        return Load(load_number, new_columns)

    def recover(self) -> None:
        """Complete an interrupted load or repair by syncing the quarantine and file log tables with RAW."""
        self._finish_last_repair()
        last_load = self.table.current.notes.get("last_load")
        if last_load is None or last_load["number"] < self._next_load:
            return
        rejection_field = StructField(
            REJECTION_COLUMN, DataType.fromDDL(REJECTION_TYPE)
        )
        lineage = [
            field for field in self.table.schema if field.name.upper() in self._taken
        ]
        rejected_folders = (
            {_load_partition(last_load["number"]): last_load["quarantine"]}
            if last_load["quarantine"]
            else None
        )
        if rejected_folders or not self.quarantine.exists:
            self.quarantine.commit(
                rejected_folders,
                schema=evolve_schema(
                    self.quarantine.schema, [*lineage, rejection_field]
                ),
            )
        self._commit_log(
            last_load["number"],
            last_load["log"],
            datetime.fromisoformat(last_load["clock"]),
        )

    @property
    def _next_load(self) -> int:
        return self.log.current.notes.get("loads", 0) + 1

    @property
    def _latest_clock(self) -> datetime:
        return datetime.fromisoformat(
            self.log.current.notes.get("clock", datetime.min.isoformat())
        )

    def _write_log(self, files_df: DataFrame) -> str:
        return self.log.write(
            align_to_schema(
                files_df.selectExpr("*", f"{self._next_load} AS load_number"),
                LOG_SCHEMA,
            )
        )[UNPARTITIONED]

    def _commit_log(
        self, load_number: int, folder: str, clock: datetime | None
    ) -> None:
        latest_timestamp = max(self._latest_clock, clock or datetime.min).isoformat()
        schema = StructType.fromDDL(LOG_SCHEMA)
        self.log.commit(
            {_load_partition(load_number): folder},
            schema=schema,
            loads=load_number,
            clock=latest_timestamp,
        )

    def _schema_with(self, new_columns: Sequence[NewColumn]) -> StructType:
        """Return the evolved RAW schema: initial columns, then lineage, then later columns in arrival order."""

        def to_struct_field(column: NewColumn) -> StructField:
            name = (
                column.name + COLLISION_SUFFIX
                if column.name in self._taken
                else column.name
            )
            return StructField(name, DataType.fromDDL(column.type))

        lineage = [
            StructField(column.name, DataType.fromDDL(spark_type(column.type)))
            for column in self.dataset.lineage
        ]
        initial_fields = [
            to_struct_field(column) for column in new_columns if column.initial
        ]
        later_fields = [
            to_struct_field(column) for column in new_columns if not column.initial
        ]
        return evolve_schema(
            self.table.schema, [*initial_fields, *lineage, *later_fields]
        )

    def _file_columns(self, schema: StructType) -> dict[str, StructField]:
        """Return the fields populated from source files, keyed by upper-cased header name."""
        original_names = {name + COLLISION_SUFFIX: name for name in self._taken}
        named_fields = ((field.name.upper(), field) for field in schema)
        return {
            original_names.get(name, name): field
            for name, field in named_fields
            if name not in self._taken
        }

    def _target(self, header_name: str, field: StructField) -> TargetColumn:
        """Build a conversion target with the stored type. Strings are still validated for declared length or JSON."""
        data_type = field.dataType.simpleString()
        declared_type = self.dataset.declared_types.get(header_name, "")
        needs_validation = data_type == "string" and declared_type.startswith(
            ("variant", "varchar")
        )
        return TargetColumn(
            field.name, data_type, declared_type if needs_validation else None
        )


def _load_partition(load_number: int) -> str:
    return part_name("load", load_number)


def _lineage_expression(column: LineageColumn) -> str:
    data_type = spark_type(column.type)
    value_expr = column.expression
    if (
        data_type == "timestamp"
        and LINEAGE_FIELD_TYPES.get(value_expr) == "timestamp_ntz"
    ):
        value_expr = utc_instant(value_expr)
    return f"CAST({value_expr} AS {data_type}) AS {quoted(column.name)}"
