"""File system utilities for jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark ignores names that start with an underscore or a dot, such as markers and checksums.
_VISIBLE_FILES_GLOB = "[!_.]*"


def decode_file_path(uri: str) -> str:
    """Convert a percent-encoded `_metadata.file_path` to the format returned by `Location.uri`."""
    return unquote(uri).replace(":///", ":/", 1)


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same path in every process."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def count_files(self) -> int:
        """Count the data files in this directory (non-recursive), or return 1 if this is a file."""
        return (
            1 if self._fs.isFile(self._path) else len(self._glob(_VISIBLE_FILES_GLOB))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted URIs matching a glob. Each match costs JVM calls, so use it for directories."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last(self, pattern: str) -> Location | None:
        """Return the glob match that sorts last by name, or None if nothing matches."""
        matches = self._glob(pattern)
        if not matches:
            return None
        return Location(self.spark, matches[len(matches) - 1].getPath().toString())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raise FileExistsError if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def _glob(self, pattern: str) -> Sequence:
        if set(self.path) & set("*?[]{}\\"):
            raise ValueError(f"Spark would read this path as a pattern: {self.path}")
        return self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []


class ManagedDirectory(Location):
    """A uniquely named directory owned by this run. The library never deletes other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def rename_child(self, name: str, new_name: str) -> None:
        """Rename a child atomically, so readers of the new path never see partial data."""
        if not self._fs.rename((self / name)._path, (self / new_name)._path):
            raise OSError(f"could not rename {name} in {self.path}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)
