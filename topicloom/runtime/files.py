"""Directory listing and small JSON file I/O on the Hadoop file systems that Spark writes to."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``path``; ``root`` is the fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path(str(path))
        self._hadoop = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._hadoop.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` for a directory."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        status = self._hadoop.getFileStatus(self._path(path))
        return status.getLen() if status.isFile() else None

    def total_size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._hadoop.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """List the entry names directly under ``folder``; empty if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def entries(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """Yield ``(name, size)`` from a paginated listing; the size of a subdirectory is ``None``."""
        statuses = self._hadoop.listStatusIterator(self._path(folder))
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), (
                status.getLen() if status.isFile() else None
            )

    def read_json(self, path: str) -> Any:
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.pending")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def remove(self, folder: str) -> None:
        self._hadoop.delete(self._path(folder), True)
