"""Spark session defaults and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_settings_lock = RLock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's default Spark settings without overriding values the user has set."""
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        # By default this depends on the number of live executors. Row numbering scans a file twice
        # and needs identical splits, even if executors are added or removed between scans.
        "spark.sql.files.minPartitionNum": parallelism,
        # Buckets contain many small files, so use fewer tasks to read and list them.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            parallelism, 256
        ),
        # The JVM does not JIT-compile larger methods, and conversions on a wide table easily exceed this limit.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # Optimize skewed joins even when that adds a downstream shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Arrow batches sent to Python are copied several times outside Spark-managed memory.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        # Shredding turns JSON keys into Parquet columns, where keys that differ only in case collide.
        "spark.sql.variant.inferShreddingSchema": "false",
    }
    if is_local(spark):
        # In local mode, opening files is cheap and a few small tasks are enough to use all cores.
        defaults["spark.sql.shuffle.partitions"] = parallelism
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = (
            parallelism
        )
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = 4096
        defaults["spark.sql.files.openCostInBytes"] = "16k"
        defaults["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "16m"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    with _settings_lock:
        previous_values = {key: spark.conf.get(key, None) for key in values}
        for key, value in values.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order.

    All jobs run to completion even if one fails; the first exception in input order is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
