"""Basic file operations on any Hadoop-compatible file system, using the session's Hadoop configuration."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Directories reserved by this process. These are the only paths this module can delete.
_claimed_paths: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A file or directory accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def claim(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name for this process to write to."""
        name = prefix + uuid.uuid4().hex
        _claimed_paths.add((self / name).path)
        return name

    def remove_if_claimed(self) -> bool:
        """Delete this directory if this process reserved it with ``claim``. Return whether it was deleted."""
        return self.path in _claimed_paths and self._file_system.delete(
            self._path, True
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file. The file must not already exist."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Atomically create a small file. If it already exists, leave it unchanged and return False."""
        temp_file = Location(self.spark, f"{self.path}.draft-{uuid.uuid4().hex}")
        temp_file.write_text(text)
        return temp_file.move_to(self)

    def move_to(self, target: "Location") -> bool:
        """Rename this path to ``target`` unless ``target`` exists. Return whether it was renamed."""
        return not target.exists() and self._file_system.rename(
            self._path, target._path
        )
