"""Shared input loaders for the named queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators.enrich import Run, clean_ratings, enrich_ratings, score_ratings
from trefoil.operators.updates import score_updates
from trefoil.sources.archive import (
    restore_csv_files,
    restore_json_files,
    restore_ordered_files,
)
from trefoil.sources.ratings_csv import read_ratings_csv
from trefoil.sources.scratch import new_scratch_path
from trefoil.sources.tables import read_table, repartition_if_small

# Pin named queries to the ratings table's as-of timestamp so that their results are comparable.
RUN_CONTEXT = Run.at(datetime(2026, 6, 1, 6))


def load_cleaned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings table with cleaned text, finite raw scores and parsed dates."""
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the ratings table, adding normalized scores and risk bands."""
    return score_ratings(read_table(spark, data_dir, "ratings"))


def load_enriched_ratings(
    spark: SparkSession, data_dir: str, run: Run = RUN_CONTEXT
) -> DataFrame:
    """Load the ratings table with all 34 enriched columns."""
    return enrich_ratings(read_table(spark, data_dir, "ratings"), run)


def enrich_for_indexing(raw_df: DataFrame) -> DataFrame:
    """Enrich raw ratings for indexing, repartitioning so that even a single small file uses all cores."""
    return repartition_if_small(enrich_ratings(raw_df, RUN_CONTEXT), raw_df)


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and score the valid records from the update feed."""
    return score_updates(read_table(spark, data_dir, "rating_updates"))


def restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV delivery to a scratch directory and return its path."""
    return restore_csv_files(
        read_table(spark, data_dir, "rating_csv_lines"),
        new_scratch_path(spark, "delivery"),
    )


def load_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted raw records from the archived CSV delivery."""
    return read_ratings_csv(
        spark, restore_csv_folder(spark, data_dir), new_scratch_path(spark, "landing")
    ).accepted


def restore_json_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived JSON extracts to a scratch directory and return its path."""
    return restore_json_files(
        read_table(spark, data_dir, "extract_lines"),
        new_scratch_path(spark, "extracts"),
    )


def restore_snapshot_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived JSON array snapshots to a scratch directory and return its path."""
    return restore_ordered_files(
        read_table(spark, data_dir, "snapshot_lines"),
        new_scratch_path(spark, "snapshots"),
    )
