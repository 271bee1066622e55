"""CURATED layer: named subsets of STAGING for downstream consumers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from siltline.config import Dataset, Subset
from siltline.functions.sql_text import all_of, quoted, quoted_list
from siltline.session import run_concurrently
from siltline.sources.tables import missing_columns, with_missing_columns
from siltline.storage.catalog import register, register_view, quoted_table_name
from siltline.storage.lake import Lake
from siltline.storage.table import Table


def filter_subset(staged_df: DataFrame, subset: Subset, dataset: Dataset) -> DataFrame:
    """Return the rows that match all of the subset's filters, each evaluated as a separate predicate."""
    missing = missing_columns(staged_df, dataset.expected_columns)
    return (
        with_missing_columns(staged_df, missing)
        .filter(all_of(subset.filters))
        .drop(*missing)
    )


class CuratedLayer:
    """Publishes and reads the subsets of one dataset.

    A view reflects STAGING as registered in the catalog at query time. A table is a snapshot that
    is unchanged until the next publish. Access control for both is left to the catalog.
    """

    def __init__(self, lake: Lake, dataset: Dataset):
        self.spark = lake.spark
        self.dataset = dataset
        self._lake = lake
        self._tables = {
            subset.name: lake.table(
                dataset.databases.curated, dataset.schema, subset.name
            )
            for subset in dataset.subsets
        }

    @property
    def tables(self) -> list[Table]:
        """The stored snapshot tables."""
        return [table for table in self._tables.values() if table.exists]

    def publish(self, staging: Table) -> None:
        """Create or replace every subset, with all of STAGING's columns."""
        snapshot_tasks = [
            partial(self._publish_snapshot, subset, staging)
            for subset in self.dataset.subsets
            if not subset.view
        ]
        run_concurrently(
            self.spark, [partial(self._publish_views, staging), *snapshot_tasks]
        )

    def register(self, staging: Table) -> None:
        """Register the published subsets in this session's catalog without rebuilding them."""
        self._publish_views(staging)
        for subset in self.dataset.subsets:
            if not subset.view and self._tables[subset.name].exists:
                register(self._tables[subset.name])

    def read(self, name: str) -> DataFrame:
        """Read a subset from the catalog. The result has no rows or columns until the STAGING table exists."""
        staging = self._lake.table(
            self.dataset.databases.staging, self.dataset.schema, self.dataset.name
        )
        if not staging.exists:
            return staging.read()
        subset_df = self.spark.table(quoted_table_name(self._tables[name]))
        return subset_df.drop(*missing_columns(staging.read([]), subset_df.columns))

    def snapshots(self, staging: Table) -> dict[str, DataFrame]:
        """Return a point-in-time snapshot of each published subset, unaffected by later runs."""
        return {
            subset.name: (
                filter_subset(staging.read(), subset, self.dataset)
                if subset.view
                else self._tables[subset.name].read()
            )
            for subset in self.dataset.subsets
        }

    def _publish_views(self, staging: Table) -> None:
        register(staging)
        staging_columns = {name.lower() for name in staging.schema.names}
        null_exprs = (
            f"NULL AS {quoted(name)}"
            for name in self.dataset.expected_columns
            if name.lower() not in staging_columns
        )
        source_query = (
            f"SELECT {', '.join(['*', *null_exprs])} FROM {quoted_table_name(staging)}"
        )
        base_query = f"SELECT {quoted_list(staging.schema.names)} FROM ({source_query})"
        for subset in self.dataset.subsets:
            if subset.view:
                register_view(
                    self._tables[subset.name],
                    f"{base_query} WHERE {all_of(subset.filters)}",
                )

    def _publish_snapshot(self, subset: Subset, staging: Table) -> None:
        table = self._tables[subset.name]
        partition_by = (
            staging.current.notes.get("partition_by") if subset.incremental else None
        )
        if partition_by and missing_columns(
            staging.read([]), self.dataset.staging.primary_keys
        ):
            partition_by = None
        published_metadata = table.current.notes
        metadata = {
            "definition": [*subset.filters, partition_by],
            "staging_version": staging.current.number,
        }
        metadata["partition_column"] = (
            staging.current.notes.get("partition_column") if partition_by else None
        )
        if (
            partition_by is None
            or published_metadata.get("definition") != metadata["definition"]
        ):
            subset_df = filter_subset(staging.read(), subset, self.dataset)
            table.replace(subset_df, partition_by, **metadata)
        elif published_metadata["staging_version"] != staging.current.number:
            rewritten_partitions = staging.rewritten_since(
                published_metadata["staging_version"]
            )
            changed_df = staging.read(
                rewritten_partitions
                | staging.changed_since(published_metadata["staging_version"])
            )
            table.gather()
            folders = table.write(
                filter_subset(changed_df, subset, self.dataset), partition_by
            )
            table.extend(
                folders,
                replacing=rewritten_partitions,
                schema=staging.schema,
                **metadata,
            )
        register(table)
