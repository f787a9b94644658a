"""File system operations not covered by Spark's readers and writers.

These use the Hadoop FileSystem API, so local, HDFS and object store paths resolve the same way
as they do in Spark.
"""

import uuid
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory path that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def matches_any(self) -> bool:
        """Like ``exists``, but supports glob patterns."""
        return bool(self._file_system.globStatus(self._hadoop_path))

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """List directory entries in sorted order, skipping hidden ones as Spark's readers do."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing file."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``. The target must not exist, but its parent directory must."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class StagingFolder(Location):
    """A staging directory with a random unique name. This is the only ``Location`` that supports deletion."""

    def __init__(self, parent: Location):
        self.name = uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


class Ledger:
    """A persistent set of names, each stored as an empty marker file so that adding one is atomic."""

    def __init__(self, folder: Location):
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        return (self._folder / encode_path_segment(name)).exists()

    def add(self, name: str) -> None:
        (self._folder / encode_path_segment(name)).write_text("")

    def names(self) -> set[str]:
        return {
            unquote(entry.removeprefix(encode_path_segment("")))
            for entry in self._folder.names()
        }


def encode_path_segment(name: str) -> str:
    """URL-encode ``name`` as a single path segment, prefixed so that it is never treated as hidden."""
    return f"id-{quote(name, safe='')}"
