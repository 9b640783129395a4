"""Direct file I/O from Spark tasks, in a folder shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from quotemill.sources.paths import HadoopPath

_MOUNTED = "file:"
# Maps the Hadoop URI schemes that Arrow supports to their Arrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def require_empty_folder(folder: HadoopPath) -> HadoopPath:
    """Raise if `folder` is not empty, to avoid overwriting or mixing with the output of an earlier run."""
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    return folder


def tasks_can_open(uri: str) -> bool:
    return uri.partition(":")[0] in _ARROW_SCHEMES


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path, compression=None)


@contextmanager
def published_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `name` on success.

    A failed task leaves at most a hidden temporary file, and a retried task overwrites its own earlier output.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, f"{folder}/{name}")


def distribute_folder(spark: SparkSession, folder_uri: str) -> None:
    """Make a uniquely named folder available to `local_folder`. Spark copies it to executors unless it is mounted."""
    if not folder_uri.startswith(_MOUNTED):
        spark.sparkContext.addFile(folder_uri, recursive=True)


def local_folder(folder_uri: str) -> str:
    """Return the local path of a distributed folder, so that a task can memory-map its files."""
    if folder_uri.startswith(_MOUNTED):
        return _resolve_filesystem(folder_uri)[1]
    return SparkFiles.get(folder_uri.rpartition("/")[2])


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-formatted URI, which is not percent-encoded."""
    if uri.startswith(_MOUNTED):
        return LocalFileSystem(), "/" + uri.removeprefix(_MOUNTED).lstrip("/")
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
