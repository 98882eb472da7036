"""Folder operations on the cluster's file system, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def _ignore_missing_path() -> Iterator[None]:
    """Suppress `FileNotFoundException`, which can occur while a concurrent writer is replacing the path."""
    try:
        yield
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.io.FileNotFoundException":
            raise


class Folder:
    """A Hadoop path wrapper that supports inspection and marker files, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def name(self) -> str:
        return self._location.getName()

    @cached_property
    def full_path(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    @cached_property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def depth(self) -> int:
        """Return the number of components in the fully qualified path."""
        return self._files.makeQualified(self._location).depth()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._location, name))

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield entry names matching the glob `pattern`, or nothing if the folder doesn't exist."""
        if self._files.exists(self._location):
            glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
                pattern
            )
            with _ignore_missing_path():
                for status in self._files.listStatus(self._location, glob_filter):
                    yield status.getPath().getName()

    def has_data(self) -> bool:
        """Return whether the folder has entries other than the markers and temp folders that Spark readers ignore."""
        return any(self.names("[!_.]*"))

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.createNewFile(self._hadoop_path(self._location, name))

    def write(self, name: str, content: bytes) -> str:
        """Write a small file in the folder and return its path."""
        with closing(
            self._files.create(self._hadoop_path(self._location, name), True)
        ) as stream:
            stream.write(content)
        return f"{self.path}/{name}"

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        self.write(name, "\n".join(lines).encode())

    def lines(self, name: str) -> list[str]:
        """Return the lines of a small file, or an empty list if it doesn't exist."""
        with _ignore_missing_path(), closing(
            self._files.open(self._hadoop_path(self._location, name))
        ) as stream:
            return stream.readAllBytes().decode().splitlines()
        return []

    def last_bytes(self, count: int) -> bytes:
        """Return the last `count` bytes of the file at this path, or the whole file if it is shorter."""
        with closing(self._files.open(self._location)) as stream:
            stream.seek(
                max(self._files.getFileStatus(self._location).getLen() - count, 0)
            )
            return bytes(stream.readAllBytes())

    def modified_millis(self) -> int:
        """Return the path's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._location).getModificationTime()


class TempFolder(Folder):
    """A randomly named folder created by this process. These are the only folders the process ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._marks: list[str] = []

    def mark(self, name: str) -> None:
        super().mark(name)
        self._marks.append(name)

    def remove(self) -> None:
        """Delete the folder, marker files first, so a partially deleted folder never appears complete."""
        for name in self._marks:
            self._files.delete(self._hadoop_path(self._location, name), False)
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
