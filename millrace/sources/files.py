"""Basic file operations on any Hadoop-compatible file system."""

import re
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves without the session's defaults."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob, or None."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def last_suffix(self, prefix: str) -> str | None:
        """Return the suffix of the lexicographically last name with this prefix, or None."""
        name = self.last_match(f"{escape_glob(prefix)}*")
        return name and name.removeprefix(prefix)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Write an empty marker file at this path."""
        self._fs.create(self._path, True).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: "SharedPath") -> None:
        """Rename this directory. The rename is atomic on hierarchical file systems."""
        self._fs.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete recursively. Use only on uniquely named directories created by this run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)

    def _hadoop_path(self, uri: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(uri)

    @cached_property
    def _path(self):
        return self._hadoop_path(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
