"""Partitioning strategies that use one shuffle both to co-locate equal keys and to write table partitions.

Hash partitioning on the key alone gives every task rows from every table partition, so writing
well-sized files needs a second shuffle. Instead, each partition is assigned a contiguous offset range
sized by its row count, and the combined range is split evenly across tasks. A key's hash determines
its offset within its partition's range. Rows that arrived together therefore mostly stay together,
which improves compression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from siltline.functions.sql_text import quoted_list
from siltline.operators.dedup import first_per_key
from siltline.sources.tables import create_small_df

MOST_ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 5_000
# Each partition's rows are counted in this many key hash buckets to detect hot keys.
NUM_CELLS = 64

PLACEMENT_COLUMNS = ("_key_hash", "_key", "_task", "_stretch")


@dataclass(frozen=True)
class PartitionStats:
    """Row counts per partition (``rows``) and, under heavy skew, the hottest key's estimated count (``commonest``)."""

    rows: Counter[str]
    commonest: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], partition_expr: str
    ) -> PartitionStats:
        """Count rows per partition, where ``partition_expr`` is the SQL expression for the partition name."""
        buckets_df = df.selectExpr(
            f"{partition_expr} AS name",
            f"pmod(xxhash64({quoted_list(keys)}), {NUM_CELLS}) AS cell",
        )
        counts = (
            buckets_df.groupBy("name", "cell")
            .count()
            .groupBy("name")
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        hot_key_rows = max(
            (
                max_bucket_rows - total // NUM_CELLS
                for _, total, max_bucket_rows in counts
            ),
            default=0,
        )
        return cls(Counter({name: total for name, total, _ in counts}), hot_key_rows)

    def __add__(self, other: PartitionStats) -> PartitionStats:
        return PartitionStats(
            self.rows + other.rows, max(self.commonest, other.commonest)
        )


class Placement:
    """Ranks and joins rows by key in a single shuffle, using Spark's default partitioning. Key matching is null-safe.

    Results include the working columns in ``on``, which avoid further shuffles until they are dropped.
    """

    on = ("_key_hash", "_key")

    def __init__(self, keys: Sequence[str]):
        self.keys = keys

    def place(self, df: DataFrame) -> DataFrame:
        """Add the shuffle key columns listed in ``on``."""
        # Struct equality is null-safe for its fields, so ranking and joining can share a shuffle.
        keys = quoted_list(self.keys)
        return df.selectExpr(
            "*", f"xxhash64({keys}) AS _key_hash", f"struct({keys}) AS _key"
        )

    def winners(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Apply :meth:`place` and deduplicate, keeping the first row per key by ``order``."""
        return first_per_key(self.place(df), self.on, order)

    def join(self, placed_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join placed rows to ``other_df`` by key. It is never broadcast, as file size is a poor size estimate."""
        return placed_df.join(
            self.place(other_df).drop(*self.keys).hint("merge"), list(self.on), how
        )


class PartitionPlacement(Placement):
    """Assigns each task a bounded number of rows from as few table partitions as possible."""

    on = (*Placement.on, "_task")

    def __init__(
        self,
        keys: Sequence[str],
        partition_expr: str,
        stats: PartitionStats,
        num_cores: int,
    ):
        super().__init__(keys)
        self._partition = partition_expr
        self._census = stats
        self._total = max(stats.rows.total(), 1)
        self._tasks = max(
            self._total // MOST_ROWS_PER_TASK + 1,
            min(num_cores, self._total // MIN_ROWS_PER_TASK),
        )
        self._rows_per_task = -(-self._total // self._tasks)

    def place(self, df: DataFrame) -> DataFrame:
        partition_names = sorted(self._census.rows)
        row_counts = [self._census.rows[name] for name in partition_names]
        ranges = zip(partition_names, accumulate(row_counts, initial=0), row_counts)
        ranges_df = create_small_df(
            df.sparkSession, ranges, "name string, start bigint, length bigint"
        )
        ranges_df = broadcast(ranges_df.selectExpr("struct(*) AS _stretch"))
        offset_expr = f"pmod(xxhash64({quoted_list(self.keys)}), coalesce(_stretch.length, {self._total}))"
        task_expr = f"int((coalesce(_stretch.start, 0) + {offset_expr}) div {self._rows_per_task}) AS _task"
        df = df.join(ranges_df, expr(f"{self._partition} = _stretch.name"), "left")
        return super().place(
            df.selectExpr("* EXCEPT (_stretch)", task_expr).repartitionById(
                self._tasks, "_task"
            )
        )

    def winners(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Keep the first row per key, reducing duplicates map-side first if a hot key would overload its task."""
        if self._census.commonest > self._rows_per_task:
            df = first_per_key(df, self.keys, order)
        return super().winners(df, order)
