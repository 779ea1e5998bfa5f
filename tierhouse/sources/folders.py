"""Filesystem access to any storage Spark supports, using the session's credentials."""

from __future__ import annotations

import copy
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path with the metadata operations that tables need. Does not read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_hadoop = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_hadoop(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._to_hadoop(self.path))

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._to_hadoop(self.path)).isFile()

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return (
            self._fs.getFileStatus(self._to_hadoop(self.path)).getModificationTime()
            / 1000
        )

    def matches(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths that match the glob `pattern` in reverse order, fetching each one lazily."""
        depth = pattern.count("/") + 1
        for status in reversed(
            self._fs.globStatus(self._to_hadoop((self / pattern).path)) or []
        ):
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def read_file(self) -> bytes:
        """Return the contents of a small file."""
        stream = self._fs.open(self._to_hadoop(self.path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes = b"") -> str:
        """Write a small file and return its path. Fails if the file already exists."""
        stream = self._fs.create(self._to_hadoop((self / name).path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).path

    def remove(self) -> None:
        """Delete the folder recursively. Only call this on folders created by the current run."""
        self._fs.delete(self._to_hadoop(self.path), True)
