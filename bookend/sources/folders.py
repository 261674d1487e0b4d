"""Folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._was_published_here = False

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Folder:
        qualified_path = self._file_system.makeQualified(self._hadoop_path)
        return Folder(self.spark, qualified_path.getParent().toString())

    @property
    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._hadoop_path)
        return [child.getPath().getName() for child in children]

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def add_file(self, name: str, contents: bytes) -> str:
        """Write a small new file into this folder, and return its full path."""
        path = self._file_system.makeQualified((self / name)._hadoop_path)
        with closing(self._file_system.create(path, False)) as stream:
            stream.write(contents)
        return path.toString()

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def new_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = (self / f"{prefix}-{uuid4().hex}").create()
        child._file_system.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = (self / f"{prefix}-{uuid4().hex}").create()
        try:
            yield child
        finally:
            child._file_system.delete(child._hadoop_path, True)

    def publish(self, write_fn: Callable[[Folder], object]) -> None:
        """Create this folder atomically, unless it already exists.

        ``write_fn`` writes to a hidden staging folder, which is then committed with a single rename.
        Readers never see partial output, and retries are idempotent.
        """
        if self.exists():
            return
        with self.parent.temporary_child("_staging") as staging:
            write_fn(staging / "data")
            if not self.exists():
                (staging / "data").move_to(self)
                self._was_published_here = True

    def withdraw(self) -> None:
        """Roll back ``publish`` by deleting the folder, but only if this instance published it."""
        if self._was_published_here:
            self._file_system.delete(self._hadoop_path, True)
            self._was_published_here = False


Location = str | os.PathLike | Folder
