"""Machine learning queries: clustering, regression and classification."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trefoil.learning import downgrades, environment, grades, segments, themes, weights
from trefoil.plans import inputs
from trefoil.sources.scratch import new_scratch_path
from trefoil.sources.tables import read_table

MONITORING_START = datetime(2026, 10, 1, tzinfo=timezone.utc)


def pillar_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five segments by pillar scores, to complement the fixed risk bands."""
    return segments.pillar_clusters(inputs.scored(spark, data_dir))


def vector_cells(
    spark: SparkSession, data_dir: str, cells: int = 16, seed: int = 0
) -> DataFrame:
    """Cluster chunk embeddings into cells, write the centroids and assignments, and return the assignments."""
    clusters = segments.vector_cells(
        read_table(spark, data_dir, "stored_chunks"), cells, seed=seed
    )
    return clusters.publish(new_scratch_path(spark, "vector-cells")).members


def pillar_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pillar's weight in the provider's total score, per industry."""
    return weights.pillar_weights(inputs.load_cleaned_ratings(spark, data_dir))


def predict_total_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total grade for every rating with a total score."""
    return grades.predict_total_grade(
        inputs.load_cleaned_ratings(spark, data_dir), new_scratch_path(spark, "grades")
    ).rows


def expected_environment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's environment score for imputation and anomaly detection."""
    model_dir = new_scratch_path(spark, "environment")
    return environment.expected_environment_score(
        inputs.load_cleaned_ratings(spark, data_dir), model_dir
    ).rows


def classify_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the theme of each chat question."""
    return themes.classify_questions(
        read_table(spark, data_dir, "chat_questions"), new_scratch_path(spark, "themes")
    ).rows


def predict_downgrades(
    spark: SparkSession, data_dir: str, cutoff: datetime = MONITORING_START
) -> DataFrame:
    """For each update at or after the cutoff, predict the probability that the next rating is in a worse risk band."""
    return downgrades.predict_downgrades(
        inputs.updates(spark, data_dir), cutoff, new_scratch_path(spark, "downgrades")
    ).rows
