"""File listing, small metadata files and staged dataset overwrites on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
REPLACED_MARKER = "_replaced"

_SPARK_OUTPUT_GLOB = "{part-*,status=*,_*,.spark-staging-*,.*.crc}"


class IncompleteDatasetError(FileNotFoundError):
    """Raised when a dataset is missing or the job writing it did not finish."""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters such as `[` and `*` so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the Spark job that wrote `folder` committed, first completing any interrupted swap."""
    marker = f"{folder}/{SUCCESS_MARKER}"
    if exists(spark, marker):
        return True
    if (backups := list_replaced_datasets(spark, folder)) and not exists(spark, folder):
        _rename(spark, f"{backups[-1].removesuffix('/old')}/new", folder)
    return exists(spark, marker)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def matches(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    """Return the Hadoop `FileStatus` of each entry in `folder` that matches a glob pattern."""
    file_system, hadoop_pattern = resolve_hadoop_path(
        spark, f"{literal_path(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_pattern) or ()


@contextmanager
def staged(df: DataFrame, folder: str, **options: str) -> Iterator[None]:
    """Write `df` to a staging directory and swap it with the existing dataset in `folder` if the block succeeds.

    `options` are passed to `DataFrameWriter.save`; the default format is Parquet. The existing dataset is untouched
    until the two final renames, after which it appears in `list_replaced_datasets`. Raises `FileExistsError` if the
    path contains anything other than previous Spark output. Assumes a single writer.
    """
    spark = df.sparkSession
    if is_file(spark, folder) or len(matches(spark, folder, "*")) > len(
        matches(spark, folder, _SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(f"{folder} holds something other than an earlier output")
    writer = df.write.format("parquet")
    if not is_complete(spark, folder) and not matches(spark, folder, "*"):
        writer.save(folder, mode="append", **options)
        yield
        return

    attempt_dir = f"{_staging_folder(spark, folder)}/{time.time_ns()}"
    try:
        writer.save(f"{attempt_dir}/new", **options)
        yield
    except Exception:
        file_system, attempt_path = resolve_hadoop_path(spark, attempt_dir)
        file_system.delete(attempt_path, True)
        raise
    _rename(spark, folder, f"{attempt_dir}/old")
    _rename(spark, f"{attempt_dir}/new", folder)
    if exists(spark, f"{attempt_dir}/new"):
        raise OSError(f"could not put {attempt_dir}/new in place of {folder}")


def replace(df: DataFrame, folder: str, **options: str) -> None:
    """Overwrite a dataset via `staged`, so that a failed write leaves the existing data intact."""
    with staged(df, folder, **options):
        pass


def list_replaced_datasets(spark: SparkSession, folder: str) -> list[str]:
    """List the backups of datasets replaced at `folder`, oldest first. A retention policy may expire them."""
    return sorted(
        status.getPath().toString()
        for status in matches(spark, _staging_folder(spark, folder), "*/old")
    )


def _staging_folder(spark: SparkSession, folder: str) -> str:
    """Return the staging path for `folder`, under a hidden sibling directory that readers of the parent skip."""
    file_system, path = resolve_hadoop_path(spark, folder)
    path = file_system.makeQualified(path)
    return (
        f"{path.getParent().toString().rstrip('/')}/{REPLACED_MARKER}/{path.getName()}"
    )


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory idempotently. Skip it if the target exists, as Hadoop would move the source inside it."""
    if exists(spark, source) and not exists(spark, target):
        file_system, path = resolve_hadoop_path(spark, source)
        file_system.rename(path, resolve_hadoop_path(spark, target)[1])


def list_partition_values(spark: SparkSession, root: str, key: str) -> list[str]:
    """Return the sorted values of the `key=value` partition directories in `root`."""
    return sorted(
        status.getPath().getName().removeprefix(f"{key}=")
        for status in matches(spark, root, f"{key}=*")
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def write_json_file(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON file."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json_file(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON file. Return None if it is missing or malformed, e.g. after an interrupted write."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None
