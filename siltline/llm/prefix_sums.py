"""Distributed prefix sums in a seeded random order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from siltline.llm.steps import shuffle_partitions, store
from siltline.llm.text import unique_column_names

RANGES_PER_TASK = 4


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    *,
    group: str,
    amount: str,
    identity: Sequence[str],
    seed: int,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each ``group``.

    Rows are ordered by a hash of the ``identity`` columns. Hashes are uniform, so their leading bits
    split each group into balanced key ranges without sampling. Each range is sorted and summed
    independently, then offset by the total of the preceding ranges. Nulls form their own group.
    """
    hash_col, group_key_col, range_col, offset_col = unique_column_names(
        df, "key", "member", "range", "offset"
    )
    range_bits = (RANGES_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    keyed_df = df.withColumns(
        {hash_col: xxhash64(lit(seed), *identity), group_key_col: struct(group)}
    )
    keyed_df = keyed_df.withColumn(range_col, shiftright(hash_col, 64 - range_bits))

    totals_df = keyed_df.groupBy(group_key_col, range_col).agg(
        F.sum(amount).alias(offset_col)
    )
    range_offset = F.sum(offset_col).over(
        Window.partitionBy(group_key_col).orderBy(range_col)
    ) - col(offset_col)
    offsets_df = store(totals_df.withColumn(offset_col, range_offset), "range-offsets")

    window_spec = (
        Window.partitionBy(group_key_col, range_col)
        .orderBy(hash_col, *identity)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col(offset_col) + F.sum(amount).over(window_spec) - col(amount)
    return (
        keyed_df.join(offsets_df, [group_key_col, range_col])
        .withColumn(output_col, prefix_sum)
        .drop(hash_col, group_key_col, range_col, offset_col)
    )
