"""Deterministic, size-limited sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

HASH_VALUES = 1 << 53


def balanced_sample(
    df: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, roughly balanced across non-null labels where counts allow.

    Rows are filtered map-side on a hash of all columns, so only the sample is shuffled and the result
    is independent of partitioning. One count per label is collected to the driver.
    """
    label_counts = (
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .limit(max_rows + 1)
        .collect()
    )
    if len(label_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more values than a sample of {max_rows} rows can hold"
        )
    if not label_counts:
        return df.limit(0)
    fractions = create_map(
        *(
            lit(item)
            for label, count in label_counts
            for item in (label, max_rows / len(label_counts) / count)
        )
    )
    sample_key = (
        pmod(xxhash64(lit(seed), *df.columns), lit(HASH_VALUES))
        / HASH_VALUES
        / fractions[col(label_col)]
    )
    return df.filter(sample_key < 1).distinct().orderBy(sample_key).limit(max_rows)
