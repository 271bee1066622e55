"""Configure and start Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siltline.session import settings
from siltline.storage.scratch import materialize, scratch_area

# Use RocksDB to keep per-key state on disk instead of on the executor heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def small_state_conf(spark: SparkSession) -> dict[str, int]:
    """Return a config with fewer partitions for a few thousand state rows, as each commits a state store per batch."""
    return {
        "spark.sql.shuffle.partitions": max(
            2, int(spark.conf.get("spark.sql.shuffle.partitions")) // 64
        )
    }


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and the sink that processes its micro-batches.

    Spark replays the last micro-batch after a failure, so ``sink`` must be idempotent.
    """

    rows: DataFrame
    sink: Callable[[DataFrame, int], object]
    checkpoint: str
    output_mode: str = "append"
    state_settings: Mapping[str, object] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` (e.g. '1 minute'), or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.foreachBatch(self._deliver)
            .outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with settings(self.rows.sparkSession, self.state_settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> None:
        """Process all available data, then stop. Raises if a micro-batch fails."""
        self.start().awaitTermination()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_area(self.rows.sparkSession):
            # Materialize updates: an upsert reads its input twice, but a stateful batch should run only once.
            self.sink(
                (
                    materialize(batch_df, "updates")
                    if self.output_mode == "update"
                    else batch_df
                ),
                batch_id,
            )
