"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Spark has no ``MERGE`` for Parquet and cannot overwrite a folder it reads from. Every write therefore
goes to a new folder, and a small numbered JSON manifest then maps each partition to its folder. Until
the manifest exists readers see the previous version, so a failed job never exposes partial writes.
Adding a column is a metadata-only change; older folders read it as null. Concurrent writers are not
supported.

Rows appended to a partition go to an additional folder, called a *part*, to avoid rewriting existing data.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NullType, StructField, StructType

from siltline.functions.sql_text import quoted
from siltline.operators.lookup import estimate_size_bytes
from siltline.session import run_concurrently
from siltline.storage.folders import (
    SCANNED_PATH_EXPR,
    FileSystemClient,
    escape_glob,
    unique_folder_name,
)

PARTITION = "_partition"
UNPARTITIONED = "all"
ADOPTED = "adopted"
NO_LAYOUT = {"partition_by": None, "partition_column": None}

# This many parts of one tier are compacted into one part of the next, unless they exceed MAX_COMPACTION_BYTES.
PARTS_PER_TIER = 16
MAX_COMPACTION_BYTES = 64 * 2**30
_PART_NAME_PATTERN = re.compile(r"(?P<partition>.*)#(?P<tier>\d+)\.\d+", re.DOTALL)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds progress metadata that must be committed atomically with the data."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


def partition_name_expr(expression: str) -> str:
    """Return the SQL expression for a row's partition name, which is never null or empty."""
    return f"coalesce(nullif(string({expression}), ''), 'none')"


def part_name(partition: str, version: int, tier: int = 0) -> str:
    """Return the name of a part of ``partition``. ``tier`` is the number of times its rows have been compacted."""
    return f"{partition}#{tier}.{version:06d}"


def partition_of(name: str) -> str:
    """Return the partition that a part belongs to. A partition name is returned unchanged."""
    return match["partition"] if (match := _PART_NAME_PATTERN.fullmatch(name)) else name


def evolve_schema(schema: StructType, columns: Iterable[StructField]) -> StructType:
    """Append missing columns, ignoring case and skipping ``NullType``. No column is dropped, reordered or retyped."""
    existing_names = {name.lower() for name in schema.names}
    typed_columns = (column for column in columns if column.dataType != NullType())
    new_columns = [
        StructField(column.name, column.dataType)
        for column in typed_columns
        if column.name.lower() not in existing_names
    ]
    return StructType([*schema.fields, *new_columns]).toNullable()


def read_folders(
    spark: SparkSession, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    """Read zero or more Parquet folders with ``schema``, resolving columns by name."""
    paths = [escape_glob(folder) for folder in folders]
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .filter("false")
    )


class Table:
    """A versioned Parquet table called ``name``, stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self._files = FileSystemClient(spark, location)
        self.location = self._files.root
        self.current = self.version(self._latest_number())

    @property
    def exists(self) -> bool:
        return self.current.number > 0

    @property
    def schema(self) -> StructType:
        return self.current.schema

    def _version_file(self, version: int) -> str:
        return f"{self.location}/_versions/{version:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version number. Versions are contiguous, so a binary search avoids listing a long history."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def version(self, number: int) -> TableVersion:
        """Load a version from its manifest. Version 0 is the empty state before the table was created."""
        if number == 0:
            return TableVersion()
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        return TableVersion(
            number,
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
            manifest["notes"],
        )

    @property
    def partitions(self) -> set[str]:
        return set(map(partition_of, self.current.folders))

    def _named(self, names: Iterable[str]) -> list[str]:
        """Return the stored parts whose part name or partition name is in ``names``."""
        names = set(names)
        return sorted(
            name
            for name in self.current.folders
            if name in names or partition_of(name) in names
        )

    def read(
        self, partitions: Iterable[str] | None = None, *hidden_columns: StructField
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to some partitions or parts. Later commits do not affect it.

        ``hidden_columns`` exist in the data files but not in the table schema. A table that does not
        exist yet has no rows or columns.
        """
        folders = self.current.folders
        selected_parts = self._named(folders if partitions is None else partitions)
        return read_folders(
            self.spark,
            evolve_schema(self.schema, hidden_columns),
            map(folders.get, selected_parts),
        )

    def _folders_at(self, version: int) -> Mapping[str, str]:
        """Return a version's folders, or their replacements if the next commits only changed the file layout."""
        first_version, last_version = self.current.notes.get(
            "same_rows", (version, version)
        )
        return self.version(
            last_version if first_version <= version <= last_version else version
        ).folders

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions and parts that were added, rewritten or dropped after ``version``."""
        previous = self._folders_at(version)
        current = self.current.folders
        return {
            name
            for name in {*previous, *current}
            if previous.get(name) != current.get(name)
        }

    def rewritten_since(self, version: int) -> set[str]:
        """Return the partitions with changes other than appends after ``version``."""
        return set(
            map(
                partition_of,
                self.changed_since(version) & set(self._folders_at(version)),
            )
        )

    def write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        gather: bool = True,
        sort_by: Sequence[str] = (),
    ) -> dict[str, str]:
        """Write ``df`` to new folders and return them by partition name. They are not visible until :meth:`commit`.

        ``gather`` rebalances by partition first to avoid small files. Large partitions are still
        split across many tasks. ``sort_by`` lists the columns to sort by within each file.
        """
        folder = f"{self.location}/{unique_folder_name('data')}"
        null_type_columns = [
            column.name for column in df.schema if column.dataType == NullType()
        ]
        if partition_by is None:
            df.drop(*null_type_columns).write.parquet(folder)
            return {UNPARTITIONED: folder}
        df = df.selectExpr(
            "*", f"{partition_name_expr(partition_by)} AS {PARTITION}"
        ).drop(*null_type_columns)
        if gather:
            df = df.hint("rebalance", PARTITION)
        if sort_by:
            df = df.sortWithinPartitions(PARTITION, *map(quoted, sort_by))
        df.write.partitionBy(PARTITION).parquet(folder)
        return self._partition_folders(folder)

    def commit(
        self,
        folders: Mapping[str, str] | None = None,
        *,
        replacing: Iterable[str] = (),
        schema: StructType | None = None,
        **notes: Any,
    ) -> None:
        """Atomically drop the ``replacing`` partitions, point partitions at ``folders`` and update schema and notes."""
        dropped_parts = set(self._named(replacing))
        retained_folders = {
            name: folder
            for name, folder in self.current.folders.items()
            if name not in dropped_parts
        }
        next_version = TableVersion(
            self.current.number + 1,
            self.schema if schema is None else schema.toNullable(),
            {**retained_folders, **(folders or {})},
            {**self.current.notes, **notes},
        )
        manifest = {
            "schema": next_version.schema.jsonValue(),
            "folders": next_version.folders,
            "notes": next_version.notes,
        }
        self._files.create_text(
            self._version_file(next_version.number), json.dumps(manifest, indent=1)
        )
        self.current = next_version

    def extend(
        self,
        folders: Mapping[str, str],
        *,
        replacing: Iterable[str] = (),
        **commit_kwargs: Any,
    ) -> None:
        """Like :meth:`commit`, but append each folder to its partition, unless that partition is being replaced."""
        retained_partitions = self.partitions - set(replacing)
        version = self.current.number + 1
        parts = {
            part_name(name, version) if name in retained_partitions else name: folder
            for name, folder in folders.items()
        }
        self.commit(parts, replacing=replacing, **commit_kwargs)

    def rearrange(self, folders: Mapping[str, str], replacing: Iterable[str]) -> None:
        """Commit a layout-only change, such as compaction, which consumers that have read the old folders can skip."""
        current_version = self.current.number
        first_version, last_version = self.current.notes.get(
            "same_rows", (current_version, current_version)
        )
        self.commit(
            folders,
            replacing=replacing,
            same_rows=[
                first_version if last_version == current_version else current_version,
                current_version + 1,
            ],
        )

    def gather(self) -> None:
        """Compact small parts so that the folder count grows only logarithmically with the number of appends."""
        parts_by_target: dict[str, list[str]] = {}
        for match in filter(
            None, map(_PART_NAME_PATTERN.fullmatch, self.current.folders)
        ):
            target = part_name(
                match["partition"], self.current.number + 1, int(match["tier"]) + 1
            )
            parts_by_target.setdefault(target, []).append(match[0])
        candidates = {
            target: names[-PARTS_PER_TIER:]
            for target, names in parts_by_target.items()
            if len(names) >= PARTS_PER_TIER
        }
        sizes = {
            target: estimate_size_bytes(self.read(names))
            for target, names in candidates.items()
        }
        to_compact = {
            target: candidates[target]
            for target, size in sizes.items()
            if size <= MAX_COMPACTION_BYTES
        }
        if to_compact:
            write_jobs = [
                partial(self.write, self.read(names).hint("rebalance"))
                for names in to_compact.values()
            ]
            folders = (
                result[UNPARTITIONED]
                for result in run_concurrently(self.spark, write_jobs)
            )
            self.rearrange(
                dict(zip(to_compact, folders)),
                [name for names in to_compact.values() for name in names],
            )

    def ensure_columns(self, columns: Iterable[StructField]) -> list[str]:
        """Create the table if needed, add any missing columns and return their names."""
        schema = evolve_schema(self.schema, columns)
        added_columns = schema.names[len(self.schema) :]
        if added_columns:
            self.commit(schema=schema)
        return added_columns

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as a new partition, adding any new columns to the schema."""
        folders = {
            f"append-{self.current.number + 1:06d}": self.write(df)[UNPARTITIONED]
        }
        self.commit(folders, schema=evolve_schema(self.schema, df.schema), **NO_LAYOUT)

    def replace(
        self, df: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> None:
        """Overwrite the table's data and schema."""
        self.commit(
            self.write(df, partition_by),
            replacing=self.current.folders,
            schema=df.schema,
            **notes,
        )

    def delete(self, condition: str) -> None:
        """Delete rows matching a SQL condition. The other rows in affected folders are rewritten to one new partition."""
        if not self.current.folders:
            return
        matches_df = (
            self.read()
            .filter(condition)
            .selectExpr(f"regexp_replace({SCANNED_PATH_EXPR}, '/[^/]*$', '')")
        )
        folders = {row[0] for row in matches_df.distinct().collect()}
        if affected_parts := [
            name for name, folder in self.current.folders.items() if folder in folders
        ]:
            rewritten_folder = self.write(
                self.read(affected_parts).filter(f"({condition}) IS NOT TRUE")
            )[UNPARTITIONED]
            self.commit(
                {f"remains-{self.current.number + 1:06d}": rewritten_folder},
                replacing=affected_parts,
                **NO_LAYOUT,
            )

    def adopt(self, path: str, **notes: Any) -> None:
        """Initialize the table from existing Parquet data, which is never modified or deleted.

        An unpartitioned folder is referenced in place. A single file or a partitioned folder is copied,
        because a catalog partition must point to a flat folder.
        """
        if self.exists:
            raise FileExistsError(
                f"table {self.name} already exists at {self.location}"
            )
        source_fs = FileSystemClient(self.spark, path)
        df = self.spark.read.parquet(escape_glob(source_fs.root))
        is_flat_folder = source_fs.is_folder(
            source_fs.root
        ) and not source_fs.has_partitions(source_fs.root)
        folder = source_fs.root if is_flat_folder else self.write(df)[UNPARTITIONED]
        self.commit({ADOPTED: folder}, schema=df.schema, **notes)

    def written_folders(self) -> list[str]:
        """List every folder that :meth:`write` has created for this table, whether or not a version references it."""
        data_folders = [
            f"{self.location}/{name}"
            for name in self._files.names_in(self.location)
            if name.startswith("data-")
        ]
        return [
            folder
            for data_folder in data_folders
            for folder in self._partition_folders(data_folder).values() or [data_folder]
        ]

    def _partition_folders(self, folder: str) -> dict[str, str]:
        children = (
            name
            for name in self._files.names_in(folder)
            if name.startswith(f"{PARTITION}=")
        )
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}" for name in children
        }
