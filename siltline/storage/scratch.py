"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, ends the plan behind it and has a size that can be checked.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from siltline.session import is_local
from siltline.storage.folders import FileSystemClient, escape_glob, unique_folder_name

_current_scratch_area: ContextVar[str | None] = ContextVar("scratch_area", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="siltline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(Path(temp_dir).as_uri())
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path that every executor can access."""
    return f"{_current_scratch_area.get() or _get_shared_folder(spark)}/{unique_folder_name(prefix)}"


@contextmanager
def scratch_area(spark: SparkSession) -> Iterator[None]:
    """Place the scratch folders of a ``with`` block under one new folder, and delete it on exit."""
    scratch_dir = scratch_folder(spark, "area")
    token = _current_scratch_area.set(scratch_dir)
    try:
        yield
    finally:
        _current_scratch_area.reset(token)
        FileSystemClient(spark, scratch_dir).remove(scratch_dir)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, so that it is computed only once."""
    spark = df.sparkSession
    folder = scratch_folder(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))
