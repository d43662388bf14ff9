"""Queries that run a streaming job over all available input and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trefoil.plans import inputs
from trefoil.retrieval.generators import Generator, first_line
from trefoil.sources.scratch import new_scratch_path
from trefoil.sources.tables import read_table, stream_table
from trefoil.streaming import ratings
from trefoil.streaming.arrivals import CsvIngestionStream
from trefoil.streaming.chat import ChatAnswers


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score each update on arrival, and write it exactly once."""
    return _run_update_stream(ratings.ScoredUpdates, spark, data_dir)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each company, handling late and duplicate updates."""
    return _run_update_stream(ratings.LatestRatings, spark, data_dir)


def stream_industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running aggregates per industry from each company's latest rating."""
    return _run_update_stream(ratings.LiveIndustrySummary, spark, data_dir)


def stream_daily_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the update count, late update count and mean score per publication date and risk band."""
    return _run_update_stream(ratings.DailyRiskCounts, spark, data_dir)


def stream_downgrade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each downgrade to a worse risk band, corrected for late updates."""
    return _run_update_stream(ratings.DowngradeAlerts, spark, data_dir)


def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered CSV file exactly once and return the load log."""
    job = CsvIngestionStream(
        spark,
        inputs.restore_csv_folder(spark, data_dir),
        new_scratch_path(spark, "stream"),
    )
    return job.catch_up(job.new_files())


def stream_chat_answers(
    spark: SparkSession, data_dir: str, generator: Generator = first_line
) -> DataFrame:
    """Answer each chat question on arrival and return the answer log."""
    job = ChatAnswers(
        spark,
        new_scratch_path(spark, "stream"),
        read_table(spark, data_dir, "stored_chunks"),
        generator,
    )
    return job.catch_up(stream_table(spark, data_dir, "chat_questions")).drop("error")


def _run_update_stream(
    job_class: type[ratings.UpdateStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_class(spark, new_scratch_path(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "rating_updates")
    )
