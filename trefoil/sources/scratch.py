"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trefoil.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="trefoil-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory. It is deleted when the enclosing `scratch_scope` exits."""
    folder = f"{get_checkpoint_dir(spark)}/trefoil-{label}-{uuid.uuid4().hex}"
    file_system, path = files.resolve_hadoop_path(spark, folder)
    register_cleanup(lambda: file_system.delete(path, True))
    return folder


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the enclosing `scratch_scope` exits, or at program exit if there is none."""
    if (scope := _scope.get()) is not None:
        scope.callback(callback)
    else:
        atexit.register(_try_cleanup, callback)


def _try_cleanup(callback: Callable[[], object]) -> None:
    """Run `callback` and ignore errors, since the session and its catalog may be gone by program exit."""
    with suppress(Exception):
        callback()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the intermediate results created within the block.

    Use as a context manager or decorator around work that writes its output elsewhere, such as a micro-batch.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to Parquet with the given `options` and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "step")
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it ends instead of waiting for garbage collection.

    For steps that each `materialize` their result, peak disk usage is then that of the largest step, not the total.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner takes a join side to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_size_stats(df: DataFrame) -> DataFrame:
    """Give the optimizer accurate size statistics for a join input derived from a large table.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side of the
    join before runtime statistics are available. A materialized copy has a known size: Spark broadcasts it if
    it is within `spark.sql.autoBroadcastJoinThreshold`, and otherwise plans a shuffle join in which adaptive
    query execution splits skewed keys. An input already estimated within the threshold stays lazy.
    """
    return df if fits_broadcast(df) else materialize(df)
