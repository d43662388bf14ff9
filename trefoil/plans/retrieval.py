"""Queries for indexing, vector search and retrieval-augmented question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from trefoil.functions.text import ascii_tokens, null_to_empty
from trefoil.jobs.answering import answer_from_ratings
from trefoil.operators.relational import union_all
from trefoil.operators.updates import as_current_table, merge_updates
from trefoil.plans import inputs
from trefoil.plans.inputs import enrich_for_indexing
from trefoil.retrieval import answers, audit, chunking, profiles, search
from trefoil.retrieval.cell_index import CellIndex
from trefoil.retrieval.encoders import (
    DEFAULT_ENCODER,
    Encoder,
    get_configured_encoder,
    embed_text,
)
from trefoil.retrieval.generators import (
    Generator,
    configured_generator,
    first_line,
    quote_context,
)
from trefoil.retrieval.index import SearchIndex, index_changes
from trefoil.sources.scratch import materialize, new_scratch_path
from trefoil.sources.tables import read_table, repartition_if_small


def render_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each rating as a text profile with metadata, ready for indexing."""
    return profiles.render_profiles(inputs.load_enriched_ratings(spark, data_dir))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into overlapping chunks of at most 500 characters."""
    return chunking.chunk_documents(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )


def embed_questions(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Embed each chat question with the index's encoder and count its tokens."""
    questions = read_table(spark, data_dir, "chat_questions").select(
        "question_id", "question"
    )
    token_count = size(ascii_tokens(null_to_empty("question"))).alias("token_count")
    return embed_text(questions, "question", encoder).select(
        "question_id", token_count, "embedding"
    )


def build_index(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Build the search index from all ratings and read it back."""
    index = SearchIndex(spark, new_scratch_path(spark, "index"), encoder)
    index.build(enrich_for_indexing(read_table(spark, data_dir, "ratings")))
    return index.open().drop("chunk_id")


def sync_index(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Index all ratings, sync the index with the update feed and return the changes."""
    ratings = read_table(spark, data_dir, "ratings")
    index = SearchIndex(spark, new_scratch_path(spark, "index"), encoder)
    previous = index.build(enrich_for_indexing(ratings))
    merged = materialize(
        merge_updates(
            as_current_table(ratings), read_table(spark, data_dir, "rating_updates")
        )
    )
    return index_changes(previous, index.sync(enrich_for_indexing(merged)))


def stale_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored chunk still matches a current rating of its company."""
    return audit.index_entry_status(
        read_table(spark, data_dir, "stored_chunks"), inputs.scored(spark, data_dir)
    )


def nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest stored chunks for each standing question, using exact search."""
    return search.nearest_chunks(*_read_questions_and_chunks(spark, data_dir))


def nearest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest distinct companies for each standing question, filtered by its industry if set."""
    return search.nearest_companies(*_read_questions_and_chunks(spark, data_dir))


def retrieval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether search retrieves the company mentioned in a standing question, and at what rank."""
    return audit.retrieval_audit(*_read_questions_and_chunks(spark, data_dir))


def approx_nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve five chunks for each chat question from a persisted approximate nearest neighbor index."""
    return _build_cell_index(spark, data_dir).search(
        read_table(spark, data_dir, "chat_questions")
    )


def answer_questions(
    spark: SparkSession, data_dir: str, generator: Generator = quote_context
) -> DataFrame:
    """Answer each standing question from the stored chunks, returning the context, prompt and answer or error."""
    answered = answers.answer_questions(
        *_read_questions_and_chunks(spark, data_dir), generator
    )
    return answered.select(
        "question_id", "hit_count", "context", "prompt", "answer", "failed", "error"
    )


def ratings_to_answers(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = DEFAULT_ENCODER,
    generator: Generator = first_line,
) -> DataFrame:
    """Index the ratings and answer the standing questions, using the same encoder for both."""
    ratings, questions = (
        read_table(spark, data_dir, name) for name in ("ratings", "standing_questions")
    )
    answered = answer_from_ratings(
        lambda: enrich_for_indexing(ratings),
        questions,
        new_scratch_path(spark, "index"),
        encoder,
        generator,
    )
    distance_columns = ("nearest_distance", "farthest_distance")
    return answered.select(
        "question_id", "hit_count", *distance_columns, "context", "answer", "failed"
    )


def embed_with_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all profile chunks and chat questions with the configured sentence model.

    Falls back to the hashing encoder if `spark.trefoil.encoder.folder` is not set. The `encoder`
    column records which encoder was used.
    """
    encoder = get_configured_encoder(spark)
    chunks = chunking.chunk_documents(
        profiles.render_profiles(
            enrich_for_indexing(read_table(spark, data_dir, "ratings"))
        )
    )
    questions = read_table(spark, data_dir, "chat_questions")
    texts = union_all(
        chunks.selectExpr(
            "'chunk' AS kind", "metadata.ticker AS key", "chunk_no", "text"
        ),
        questions.selectExpr(
            "'question' AS kind",
            "string(question_id) AS key",
            "0 AS chunk_no",
            "question AS text",
        ),
    )
    return embed_text(texts, "text", encoder).withColumn("encoder", lit(encoder.name))


def answer_with_language_model(
    spark: SparkSession, data_dir: str, threads: int = 4
) -> DataFrame:
    """Answer each chat question from five retrieved chunks with the configured language model.

    If `spark.trefoil.generator.endpoint` is not set, the answer quotes the nearest chunk and the
    `model` column is null. Each task makes up to `threads` concurrent requests. The answers are
    materialized so that later actions do not call the model again.
    """
    generator = configured_generator(spark)
    index = _build_cell_index(spark, data_dir, "text")
    questions = read_table(spark, data_dir, "chat_questions")
    answered = answers.answer_from_index(questions, index, generator, threads=threads)
    model = lit(getattr(generator, "model", None)).cast("string").alias("model")
    return materialize(
        answered.select(
            "question_id", "question", "chunk_ids", "answer", "failed", "error", model
        )
    )


def _read_questions_and_chunks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "standing_questions"), read_table(
        spark, data_dir, "stored_chunks"
    )


def _build_cell_index(spark: SparkSession, data_dir: str, *details: str) -> CellIndex:
    chunks = read_table(spark, data_dir, "stored_chunks").select(
        "chunk_id", "embedding", *details
    )
    return CellIndex.open_or_build(chunks, new_scratch_path(spark, "cells"))
