"""Folder layout and table naming for all layers of the data lake."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from siltline.session import configure_session
from siltline.storage.scratch import scratch_folder
from siltline.storage.table import Table


class Lake:
    """A data lake with tables at ``<root>/<layer>_<schema>/<name>``, named ``<prefix><layer>_<schema>.<name>``.

    The prefix lets several lakes, such as production and a sandbox, share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch folder, with a unique catalog prefix."""
        return cls(spark, scratch_folder(spark, "lake"), f"trial_{uuid4().hex[:10]}_")

    def table(self, layer: str, schema: str, name: str) -> Table:
        """Open a table, which need not exist yet."""
        database = f"{layer}_{schema}".lower()
        return Table(
            self.spark,
            f"{self.prefix}{database}.{name}".lower(),
            f"{self.root}/{database}/{name.lower()}",
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"
