"""Trial runs that load an archived bucket into a new lake, isolated from production tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from siltline.config import Dataset
from siltline.sources.archive import BucketArchive
from siltline.sources.restore import RestoredBucket
from siltline.storage.lake import Lake
from siltline.storage.scratch import scratch_folder


class Sandbox:
    """An empty lake, and an empty bucket into which the given datasets' archived folders can be restored.

    With ``overwritten``, the files come from the archive of the bucket whose paths are overwritten by re-uploads.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *datasets: Dataset,
        overwritten: bool = False,
    ):
        self.archive = (
            BucketArchive.open_overwritten if overwritten else BucketArchive.open
        )(spark, data_dir)
        self.bucket = RestoredBucket(
            self.archive,
            scratch_folder(spark, "bucket"),
            [dataset.prefix for dataset in datasets],
        )
        self.lake = Lake.scratch(spark)

    def upload_waves(self) -> Iterator[int]:
        """Restore the files one upload batch (wave) at a time, yielding the wave number after each."""
        for wave in self.archive.waves():
            self.bucket.receive([wave])
            yield wave
