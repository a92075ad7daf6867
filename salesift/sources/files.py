"""Hadoop FileSystem wrappers for file operations that the DataFrame API doesn't provide."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def qualified(self) -> str:
        """The fully qualified URI, which is identical for equivalent paths."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of everything in the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self, last_n: int | None = None) -> list[str]:
        """List sorted entry names, or only the ``last_n``; empty if the directory is missing."""
        entries = (
            self._file_system.globStatus((self / "*")._path) if self.exists() else []
        )
        indices = range(len(entries))[-last_n if last_n else 0 :]
        return [entries[index].getPath().getName() for index in indices]

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> bool:
        """Move the file unless ``target`` exists, and return whether the move succeeded."""
        self._file_system.mkdirs(target._path.getParent())
        return not target.exists() and self._file_system.rename(
            self._path, target._path
        )


class OwnLocation(Location):
    """A location created by this application. Only these locations can be deleted."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


class TemporaryFolder(OwnLocation):
    """A new directory that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location, label: str) -> None:
        super().__init__(parent.spark, (parent / make_unique_name(label)).uri)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._path)


def make_unique_name(label: str) -> str:
    """Return ``label`` with a UUID suffix to avoid file name collisions between runs."""
    return f"{label}-{uuid4().hex}"
