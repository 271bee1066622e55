"""File system operations that the DataFrame API lacks, implemented with Spark's Hadoop client."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# The full path of a row's source file, normalized to the same format as ``FileSystemClient.root``.
SCANNED_PATH_EXPR = """replace(
    if(contains(_metadata.file_path, '%'), url_decode(replace(_metadata.file_path, '+', '%2B')), _metadata.file_path),
    ':///', ':/')"""


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def unique_folder_name(prefix: str) -> str:
    """Return a folder name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid4().hex[:16]}"


class FileSystemClient:
    """A client for the Hadoop file system containing ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = (
            self._system.makeQualified(self._path(root)).toString().rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def has_partitions(self, folder: str) -> bool:
        """Return whether a folder contains Hive-style ``column=value`` partitions."""
        return (
            len(self._system.globStatus(self._path(f"{escape_glob(folder)}/*=*"))) > 0
        )

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def make(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot create {target}; is another writer at work?")

    def remove(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/{unique_folder_name('.draft')}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
