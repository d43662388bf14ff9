"""Direct binary file I/O from Spark tasks, in a folder shared by all executors."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from trefoil.sources import files

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. Raise `FileExistsError` if it is a file or is not empty."""
    if files.is_file(spark, folder) or len(files.matches(spark, folder, "*")):
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return resolve_uri(spark, folder)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so tasks resolve it to the same location as Spark."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temp file that is renamed on success, so a failed task exposes no partial file."""
    file_system, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map for local files and range reads for remote storage."""
    file_system, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
