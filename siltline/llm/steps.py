"""Checkpoint the steps of a long job to shared storage, so that executor loss reruns at most one step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siltline.operators.lookup import estimate_size_bytes
from siltline.session import configure_session, settings
from siltline.storage.folders import escape_glob
from siltline.storage.scratch import scratch_area, scratch_folder

# Shuffle files are unused once a table is written, but by default Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BYTES_PER_CORE = 4 << 20


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and return a DataFrame that reads it back."""
    spark = configure_session(df.sparkSession)
    with settings(spark, SHUFFLE_CLEANUP_CONFIG):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def store(df: DataFrame, label: str) -> DataFrame:
    """Compute rows once, into the folder that ``spark.checkpoint.dir`` names."""
    return write_table(df, scratch_folder(df.sparkSession, label))


def store_result(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables."""
    folder = scratch_folder(spark, label)
    with scratch_area(spark):
        return write_table(build(), folder)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to give every core an input split. Larger tables are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    is_small = size_bytes is not None and size_bytes < cores * BYTES_PER_CORE
    return df.repartition(cores) if is_small and len(df.inputFiles()) < cores else df
