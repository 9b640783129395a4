"""Path utilities for Hadoop-compatible file systems: local, HDFS or object storage."""

import uuid
from copy import copy
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A minimal `pathlib`-style wrapper around the Hadoop FileSystem API, used for marker and schema files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = location.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._as_hadoop_path().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made_here = False

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> Self:
        return self._at(f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._system.makeQualified(self._as_hadoop_path()).toString()

    def with_name(self, name: str) -> Self:
        """Return a sibling path with the given name."""
        return self._at(self._location.removesuffix(self.name) + name)

    def exists(self) -> bool:
        return self._system.exists(self._as_hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._as_hadoop_path())
        )

    def read_text(self) -> str:
        stream = self._system.open(self._as_hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a file atomically. Does nothing if the file already exists."""
        if self.exists():
            return
        temp_path = self.with_name(f"_draft-{uuid.uuid4().hex}")._as_hadoop_path()
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._as_hadoop_path()):
            raise OSError(f"could not create {self}")

    def new_folder(self, prefix: str) -> Self:
        """Create a uniquely named subdirectory."""
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        subdir._made_here = self._system.mkdirs(subdir._as_hadoop_path())
        return subdir

    def remove(self) -> None:
        """Recursively delete this directory. Only allowed for paths returned by `new_folder` in this run."""
        self._system.delete(self._own_folder(), True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until application exit, for directories that a returned DataFrame still reads."""
        self._system.deleteOnExit(self._own_folder())

    def _own_folder(self) -> JavaObject:
        if not self._made_here:
            raise PermissionError(f"{self} was not made by this run")
        return self._as_hadoop_path()

    def _at(self, location: str) -> Self:
        new_path = copy(self)
        new_path._location, new_path._made_here = location, False
        return new_path

    def _as_hadoop_path(self) -> JavaObject:
        return self._path_class(self._location)


class CompletionMarkers:
    """Tracks completed steps with one empty marker file each, so a job can resume after a restart."""

    def __init__(self, marker_dir: HadoopPath):
        self._folder = marker_dir

    def __contains__(self, step: object) -> bool:
        return (self._folder / str(step)).exists()

    def add(self, step: object) -> None:
        (self._folder / str(step)).create()

    def names(self) -> list[str]:
        return [name for name in self._folder.names() if not name.startswith("_")]
