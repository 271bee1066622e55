"""Initial loads and incremental refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from siltline.config import Dataset
from siltline.functions.sql_text import literal
from siltline.layers.curated import CuratedLayer
from siltline.layers.raw import Load, RawLayer
from siltline.layers.staging import StagingLayer
from siltline.session import run_concurrently
from siltline.sources.bucket import Bucket
from siltline.sources.tables import union_all
from siltline.storage.catalog import register
from siltline.storage.lake import Lake

TABLE_SIZES_SCHEMA = "dataset string, table_name string, row_count bigint"


class Layers:
    """The RAW, STAGING and CURATED layers of one dataset in a lake."""

    def __init__(self, lake: Lake, dataset: Dataset):
        self.lake = lake
        self.spark = lake.spark
        self.dataset = dataset
        self.raw = RawLayer(lake, dataset)
        self.staging = StagingLayer(lake, dataset)
        self.curated = CuratedLayer(lake, dataset)

    def refresh(
        self,
        bucket: Bucket,
        listing_df: DataFrame | None = None,
        clock: datetime | None = None,
        *,
        retry: bool = False,
    ) -> list[Load]:
        """Load new files, merge them into STAGING and republish the subsets.

        Missing tables are created and each step resumes from its persisted state, so the same call
        handles the initial load, incremental refreshes and recovery after a failure.
        """
        loads = self.raw.load(bucket, listing_df, clock, retry=retry)
        self.propagate()
        return loads

    def propagate(self) -> None:
        """Run the post-load steps: merge, republish and re-register the RAW tables."""
        run_concurrently(self.spark, [self.transform, self._register_raw])

    def register(self) -> None:
        """Register all stored tables and the views for SQL queries in this session."""
        self._register_raw()
        if self.staging.table.exists:
            self.curated.register(self.staging.table)

    def transform(self) -> None:
        """Merge new RAW rows into STAGING and republish the subsets."""
        self.staging.catch_up(self.raw.table)
        if self.staging.table.exists:
            self.curated.publish(self.staging.table)

    def sizes(self) -> DataFrame:
        """Return current row counts for RAW, STAGING and each subset; empty until the first header is loaded."""
        tables = {}
        if self.staging.table.exists:
            tables = {
                "raw": self.raw.table.read(),
                "staging": self.staging.table.read(),
            }
            tables |= self.curated.snapshots(self.staging.table)
        count_dfs = (
            df.selectExpr(
                f"{literal(self.dataset.name)} AS dataset",
                f"{literal(name)} AS table_name",
                "count(*) AS row_count",
            )
            for name, df in tables.items()
        )
        return union_all(self.spark, count_dfs, TABLE_SIZES_SCHEMA)

    def _register_raw(self) -> None:
        for table in self.raw.tables:
            register(table)


def refresh(
    lake: Lake,
    bucket: Bucket,
    datasets: Sequence[Dataset],
    clock: datetime | None = None,
    *,
    retry: bool = False,
) -> list[Layers]:
    """Refresh several datasets concurrently. A failure in one does not block the others."""
    dataset_layers = [Layers(lake, dataset) for dataset in datasets]
    run_concurrently(
        lake.spark,
        (
            partial(layers.refresh, bucket, clock=clock, retry=retry)
            for layers in dataset_layers
        ),
    )
    return dataset_layers
