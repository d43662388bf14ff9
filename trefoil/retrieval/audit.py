"""Retrieval quality and staleness checks for stored chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from trefoil.functions.text import has_text, null_to_empty, ticker_mentions
from trefoil.operators.relational import join_lookup
from trefoil.retrieval.blocks import DEFAULT_SIZES, BlockSizes, compare_blocks
from trefoil.retrieval.encoders import DIMENSIONS
from trefoil.retrieval.profiles import profile_metadata
from trefoil.retrieval.search import (
    HITS_PER_QUESTION,
    NEAREST_FIRST,
    candidate_hits,
    has_usable_embedding,
    nearest_chunks,
)
from trefoil.sources.scratch import materialize
from trefoil.vectors import (
    iter_distance_blocks,
    rounding_error_bound,
    rowwise_squared_distances,
    squared_norms,
    to_matrix,
)


def retrieval_audit(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = HITS_PER_QUESTION,
    dimensions: int = DIMENSIONS,
    sizes: BlockSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Return the `best_rank` and the number of top-`k` `hits` for each indexed ticker that a question mentions.

    Ranking avoids a global sort: the rank is one plus the number of chunks ordered before the
    ticker's nearest chunk, and each task computes a partial count over its own chunks.
    """
    is_valid = has_usable_embedding(dimensions)
    key_columns = ["question_id", "ticker"]
    valid_questions = questions.filter(is_valid)
    valid_chunks = chunks.filter(is_valid).select(
        "chunk_id", "embedding", "metadata.ticker"
    )

    mentions = valid_questions.select(
        "question_id", "embedding", explode(ticker_mentions("question")).alias("zone")
    )
    chunks_by_ticker = valid_chunks.withColumns(
        {"zone": col("ticker"), "scope": col("ticker")}
    )
    targets = materialize(
        candidate_hits(
            mentions.withColumn("scopes", array("zone")),
            chunks_by_ticker,
            1,
            ["ticker"],
            sizes=sizes,
        )
        .groupBy(*key_columns)
        .agg(F.min(struct(*NEAREST_FIRST)).alias("best"))
        .join(valid_questions, "question_id")
        .select(*key_columns, "best.*", "embedding", lit(0).alias("zone"))
    )

    count_schema = targets.select(
        *key_columns, lit(0).cast("long").alias("ahead")
    ).schema
    partial_counts = compare_blocks(
        targets,
        valid_chunks.withColumn("zone", lit(0)).drop("ticker"),
        _count_closer_chunks,
        count_schema,
        sizes,
    )
    ranks = partial_counts.groupBy(*key_columns).agg(
        (F.sum("ahead") + 1).alias("best_rank")
    )
    top_hits = nearest_chunks(
        valid_questions.join(targets, "question_id", "left_semi"),
        valid_chunks,
        k,
        ["ticker"],
        dimensions,
        sizes,
    )
    return ranks.join(
        top_hits.groupBy(*key_columns).count(), key_columns, "left"
    ).selectExpr(
        *key_columns,
        "best_rank",
        "coalesce(count, 0) AS hits",
        "count IS NOT NULL AS found",
    )


def index_entry_status(chunks: DataFrame, ratings: DataFrame) -> DataFrame:
    """Classify each chunk against the scored ratings as `unlabelled`, `orphan`, `current` or `stale`.

    A chunk is current if any rating for its ticker matches on industry, grade and risk.
    """
    join_keys = ["ticker", "industry", "grade", "risk"]
    rating_labels = (
        ratings.select(profile_metadata().alias("metadata"))
        .select("metadata.*")
        .select(*join_keys)
        .distinct()
    )
    chunk_labels = chunks.select(
        "chunk_id",
        "metadata.ticker",
        *(null_to_empty(f"metadata.{name}").alias(name) for name in join_keys[1:]),
    )
    chunk_labels = join_lookup(
        chunk_labels,
        rating_labels.select("ticker").distinct().withColumn("listed", lit(True)),
        ["ticker"],
    )
    chunk_labels = join_lookup(
        chunk_labels, rating_labels.withColumn("agrees", lit(True)), join_keys
    )
    status = (
        when(~has_text("ticker"), "unlabelled")
        .when(col("listed").isNull(), "orphan")
        .when(col("agrees"), "current")
        .otherwise("stale")
    )
    return chunk_labels.select("chunk_id", "ticker", status.alias("status"))


def _count_closer_chunks(targets: pa.Table, chunks: pa.Table) -> pa.Table:
    """Count the chunks in this block that rank ahead of each target by distance, breaking ties by lower chunk ID."""
    queries = to_matrix(targets["embedding"])
    points = to_matrix(chunks["embedding"])
    target_distances = targets["distance"].to_numpy()
    target_ids = targets["chunk_id"].to_numpy()
    chunk_ids = chunks["chunk_id"].to_numpy()
    tolerances = rounding_error_bound(squared_norms(queries), target_distances)
    counts = np.zeros(len(queries), np.int64)
    for query_slice, block in iter_distance_blocks(queries, points):
        for row, distances in enumerate(block, query_slice.start):
            deltas = distances - target_distances[row]
            near_ties = np.flatnonzero(np.abs(deltas) <= tolerances[row])
            exact_distances = rowwise_squared_distances(queries[row], points[near_ties])
            wins_tie = (exact_distances == target_distances[row]) & (
                chunk_ids[near_ties] < target_ids[row]
            )
            counts[row] = np.count_nonzero(
                deltas < -tolerances[row]
            ) + np.count_nonzero((exact_distances < target_distances[row]) | wins_tie)
    return targets.select(["question_id", "ticker"]).append_column(
        "ahead", pa.array(counts)
    )
