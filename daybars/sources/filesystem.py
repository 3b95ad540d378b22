"""Path operations for any file system available through the session's Hadoop configuration."""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import Any, Self

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# (file name, modification time in epoch microseconds, size in bytes)
FileEntry = tuple[str, int, int]


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not self.path:
            raise ValueError("a path is required")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def touch(self) -> None:
        """Atomically create a marker file. It contains its own name because Spark skips empty files."""
        fs, path = self._resolve()
        temp_path = path.suffix(".part")
        with closing(fs.create(temp_path)) as stream:
            stream.write(self.name.encode())
        if not fs.rename(temp_path, path):
            raise OSError(f"{self.path} could not be created")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def remove_at_exit(self) -> None:
        """Register a directory created by this application for deletion on exit."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def remove_early(self) -> None:
        """Delete the path now if it was registered with ``remove_at_exit``; otherwise do nothing."""
        fs, path = self._resolve()
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)

    def files(self) -> Iterator[FileEntry]:
        """Lazily list the files in this directory."""
        fs, path = self._resolve()
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield status.getPath().getName(), status.getModificationTime() * 1000, status.getLen()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        fs, path = (self / pattern)._resolve()
        return [status.getPath().getName() for status in fs.globStatus(path) or ()]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        fs, path = (self / pattern)._resolve()
        statuses = fs.globStatus(path)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if the path has no scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the equivalent PyArrow URI for use inside tasks."""
        scheme, _, rest = self.uri().partition(":")
        return f"{'s3' if scheme == 's3a' else scheme}:{rest}"

    def opens_in_arrow(self) -> bool:
        """Return whether PyArrow supports this file system. Assumes the same support on every node."""
        try:
            arrow_fs.FileSystem.from_uri(self.arrow_uri())
        except (pa.ArrowException, OSError):
            return False
        return True

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
