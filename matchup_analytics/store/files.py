"""File utilities for local, HDFS and object store paths."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified URI, so other processes resolve the same location."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def contains(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.contains(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return [entry.getPath().toString() for entry in entries]

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_new(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another process")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a unique temporary subdirectory, yield its path, and delete it on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
