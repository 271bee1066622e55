"""Replay a stored table as a stream, to backfill a streaming table or test a streaming query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltline.datasets import LOAD_ORDER
from siltline.functions.sql_text import quoted_list
from siltline.storage.folders import FileSystemClient, escape_glob
from siltline.storage.scratch import scratch_folder
from siltline.streaming.runner import Stream

# Hash rows into three batches that span event times and source files, so that some rows arrive late.
OUT_OF_ORDER_DELIVERY = f"pmod(xxhash64({quoted_list(LOAD_ORDER)}), 3)"


class TableReplay:
    """Expose a table as the streaming DataFrame ``rows``, batched by the SQL expression ``batch_expr``."""

    def __init__(self, df: DataFrame, batch_expr: str = OUT_OF_ORDER_DELIVERY):
        spark = df.sparkSession
        self._files = FileSystemClient(spark, scratch_folder(spark, "replay"))
        self._waiting, self._arrived = (
            f"{self._files.root}/waiting",
            f"{self._files.root}/arrived",
        )
        df.selectExpr("*", f"{batch_expr} AS delivery").write.partitionBy(
            "delivery"
        ).parquet(self._waiting)
        self._files.make(self._arrived)
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        self.rows = reader.parquet(escape_glob(self._arrived))

    def run(self, stream: Stream) -> None:
        """Replay the batches one at a time. The stream stops after each and resumes from its checkpoint."""
        for name in self._files.names_in(self._waiting):
            if name.startswith("delivery="):
                self._files.move(
                    f"{self._waiting}/{name}",
                    f"{self._arrived}/{name.replace('=', '-')}",
                )
                stream.catch_up()
