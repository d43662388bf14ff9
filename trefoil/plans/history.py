"""Queries on rating changes, based on the update feed and on comparisons between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trefoil.jobs.history import Backfill, CurrentRatings, build_rating_periods
from trefoil.operators import history, updates
from trefoil.operators.enrich import score_ratings
from trefoil.plans import inputs
from trefoil.sources.scratch import new_scratch_path
from trefoil.sources.tables import read_table
from trefoil.sources.warehouse import Warehouse


def merge_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire update feed into the full ratings list and return the current ratings table."""
    current = CurrentRatings(spark, new_scratch_path(spark, "current"))
    current.load(read_table(spark, data_dir, "ratings"))
    return current.merge(read_table(spark, data_dir, "rating_updates"))


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all month-end snapshots, rewrite the latest one, and read them all back."""
    backfill = Backfill.of(
        read_table(spark, data_dir, "rating_updates"),
        new_scratch_path(spark, "month-ends"),
    )
    backfill.write()
    backfill.write(only=backfill.month_ends[-1:])
    return backfill.read()


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the CSV delivery with the full list and return the companies added, missing or scored differently."""
    return updates.delivery_diff(
        inputs.scored(spark, data_dir),
        score_ratings(inputs.load_delivered_records(spark, data_dir)),
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's change in overall rank after all updates are applied."""
    return updates.rank_movers(
        inputs.scored(spark, data_dir), inputs.updates(spark, data_dir)
    )


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies in the feed per month and industry, per month, and overall."""
    return updates.company_coverage(inputs.updates(spark, data_dir))


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update that changes a company's score, along with the previous score."""
    return history.score_changes(inputs.updates(spark, data_dir))


def rating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the validity periods of each company's industry and risk band."""
    return build_rating_periods(
        Warehouse.temporary(spark), inputs.updates(spark, data_dir)
    )


def ratings_when_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating of each feed ticker mentioned in a chat question, as of the time the question was asked."""
    return history.ratings_as_of_questions(
        read_table(spark, data_dir, "chat_questions"), inputs.updates(spark, data_dir)
    )


def rolling_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's rolling score over a trailing 30-day window."""
    return history.rolling_scores(inputs.updates(spark, data_dir))


def monthly_industry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each industry's mean score across consecutive month ends."""
    return history.monthly_industry_trend(inputs.updates(spark, data_dir))


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk band transition matrix between consecutive month ends."""
    return history.risk_migration(inputs.updates(spark, data_dir))
