"""K-means clustering of companies by pillar scores and of stored chunks by embedding."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
)

from trefoil.operators import kmeans
from trefoil.retrieval.encoders import DIMENSIONS
from trefoil.retrieval.search import has_usable_embedding
from trefoil.rules import PILLARS
from trefoil.sources.scratch import materialize
from trefoil.sources.versions import VersionedTable
from trefoil.vectors import to_lists, to_matrix

# A bin width of 4 reduces the clamped scores to at most 26**3 summary points.
GRID_BIN_WIDTH = 4
RANDOM_STARTS = 5
SAMPLES_PER_CELL = 500

_CLUSTERS_SCHEMA = "cluster int, environment double, social double, governance double, company_count long"
_CENTROIDS_SCHEMA = "cell int, centre array<double>"


class CellClustering(NamedTuple):
    """The centroid (`centre`) of each `cell`, and each chunk's assigned `cell` and squared `distance` to its centroid."""

    centres: DataFrame
    members: DataFrame

    def publish(self, folder: str) -> CellClustering:
        """Publish both tables under `folder` and return the published copies."""
        spark = self.members.sparkSession
        centroids = VersionedTable(spark, f"{folder}/centres").publish(self.centres)
        members = VersionedTable(spark, f"{folder}/members").publish(
            self.members, centres=centroids.folder
        )
        return CellClustering(centroids.rows, members.rows)


def pillar_clusters(
    ratings_df: DataFrame, k: int = 5, tolerance: float = 0.09, seed: int = 0
) -> DataFrame:
    """Group scored ratings that have all three pillars into `k` clusters, numbered by ascending score sum.

    Scores are clamped to 0-100 so that a mistyped value cannot form its own cluster. Iteration stops once
    every centroid is within `tolerance` points of its cluster's mean.
    """
    score_cols = [f"{pillar}_score_normalized" for pillar in PILLARS]
    clamped = [
        least(greatest(name, lit(0.0)), lit(100.0)).alias(name) for name in score_cols
    ]
    weighted_df = materialize(
        ratings_df.dropna(subset=score_cols)
        .groupBy(*clamped)
        .agg(count("*").alias("weight"))
    )
    means = (F.sum(col(name) * col("weight")) / F.sum("weight") for name in score_cols)
    bins = (
        weighted_df.groupBy(*(floor(col(name) / GRID_BIN_WIDTH) for name in score_cols))
        .agg(array(*means).alias("mean"), F.sum("weight").alias("weight"))
        .toArrow()
    )
    if not bins.num_rows:
        return ratings_df.sparkSession.createDataFrame([], _CLUSTERS_SCHEMA)

    bins = bins.sort_by(
        [(name, "ascending") for name in bins.column_names[: len(PILLARS)]]
    )
    bin_means = to_matrix(bins["mean"])
    weights = bins["weight"].to_numpy()
    init_centroids = kmeans.fit_summary(
        bin_means,
        weights,
        _initial_centroid_sets(bin_means, weights, k, seed),
        steps=100,
    )
    points_df = weighted_df.select(array(*score_cols).alias("embedding"), "weight")
    iterations = kmeans.lloyd_passes(
        points_df,
        init_centroids[np.argsort(init_centroids.sum(axis=1))],
        k,
        kmeans.column_tally,
    )
    converged = next(
        state
        for state in iterations
        if np.abs(state.means - state.centres).max() <= tolerance
    )

    order = np.argsort(converged.centres.sum(axis=1))
    cluster_ids = np.arange(1, len(order) + 1, dtype=np.int32)
    columns = [cluster_ids, *converged.centres[order].T, converged.counts[order]]
    return ratings_df.sparkSession.createDataFrame(
        pa.table(columns, ["cluster", *PILLARS, "company_count"])
    )


def vector_cells(
    chunks_df: DataFrame,
    k: int = 16,
    max_reassigned_fraction: float = 0.015,
    seed: int = 0,
    dimensions: int = DIMENSIONS,
) -> CellClustering:
    """Cluster chunks by embedding into `k` cells, numbered by lowest `chunk_id`. Each centroid is its cell's mean.

    Iteration stops once at most `max_reassigned_fraction` of the chunks are closer to another cell's centroid.
    """
    spark = chunks_df.sparkSession
    valid_df = chunks_df.filter(has_usable_embedding(dimensions)).select(
        "chunk_id", "embedding"
    )
    n_chunks = valid_df.count()
    if not n_chunks:
        return CellClustering(
            spark.createDataFrame([], _CENTROIDS_SCHEMA),
            valid_df.selectExpr("chunk_id", "0 AS cell", "0D AS distance"),
        )

    sample = kmeans.sample_vectors(
        valid_df, "chunk_id", n_chunks, k * SAMPLES_PER_CELL, seed
    )
    init_centroids = kmeans.fit_summary(
        sample, np.ones(len(sample)), [kmeans.distinct_rows(sample, k)], steps=20
    )
    iteration_pairs = pairwise(
        kmeans.lloyd_passes(valid_df, init_centroids, k, kmeans.matrix_tally)
    )
    converged = next(
        state
        for state, next_state in iteration_pairs
        if next_state.moved <= max_reassigned_fraction
    )

    assignment = kmeans.assignment(spark, converged.centres, converged.means).alias(
        "placed"
    )
    members_df = materialize(
        valid_df.select("chunk_id", assignment).select("chunk_id", "placed.*")
    )
    min_chunk_ids = (
        members_df.groupBy("cluster").agg(F.min("chunk_id").alias("first")).collect()
    )
    order = [
        row["cluster"] for row in sorted(min_chunk_ids, key=lambda row: row["first"])
    ]
    centroids = pa.table(
        {
            "cell": np.arange(1, len(order) + 1, dtype=np.int32),
            "centre": to_lists(converged.means[order]),
        }
    )
    cell = array_position(lit(order), col("cluster")).cast("int").alias("cell")
    return CellClustering(
        spark.createDataFrame(centroids),
        members_df.select("chunk_id", cell, "distance"),
    )


def _initial_centroid_sets(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[np.ndarray]:
    """Return one centroid set at evenly spaced weighted quantiles of the score sum, plus several random sets."""
    order = np.argsort(points.sum(axis=1))
    probs = weights / weights.sum()
    quantile_indices = order[
        np.searchsorted(np.cumsum(probs[order]), (np.arange(k) + 0.5) / k)
    ]
    rng = np.random.default_rng(seed)
    random_indices = (
        rng.choice(len(points), min(k, len(points)), replace=False, p=probs)
        for _ in range(RANDOM_STARTS)
    )
    return [points[indices] for indices in (quantile_indices, *random_indices)]
