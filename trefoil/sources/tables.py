"""Readers for the input tables, stored as Parquet datasets named `<table>.parquet` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trefoil import schemas
from trefoil.sources import files
from trefoil.sources.scratch import estimate_size_bytes

TABLE_SCHEMAS = {
    "ratings": schemas.RAW_RATINGS,
    "rating_updates": schemas.RATING_UPDATES,
    "rating_csv_lines": schemas.ARCHIVED_LINES,
    "extract_lines": schemas.ARCHIVED_LINES,
    "snapshot_lines": schemas.ARCHIVED_LINES,
    "filter_selections": schemas.FILTER_SELECTIONS,
    "stored_chunks": schemas.STORED_CHUNKS,
    "standing_questions": schemas.STANDING_QUESTIONS,
    "chat_questions": schemas.CHAT_QUESTIONS,
    "documents": schemas.DOCUMENTS,
}

BYTES_PER_TRIGGER = 16 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first. Each micro-batch contains at least one file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so use a glob for a single-file table.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path)


def repartition_if_small(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged.

    Parquet cannot be split below a row group, so an input smaller than one full split would use only a few
    cores regardless of the task count. For a derived `df`, pass its scan as `source_df` to check that size instead.
    """
    spark = df.sparkSession
    if (
        estimate_size_bytes(df if source_df is None else source_df)
        >= spark._jconf.filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)
