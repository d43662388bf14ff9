"""Predefined queries that each apply one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from trefoil.llm import (
    chat,
    decontamination,
    embedding_dedup,
    html_text,
    licenses,
    mixing,
    simhash,
    token_shards,
    toxicity,
    warc,
)
from trefoil.sources.scratch import new_scratch_path
from trefoil.sources.tables import repartition_if_small

SOURCE_WEIGHTS = mixing.cyclic_weights((5, 2, 1))
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark`, `pages`, `embeddings` or `conversations`.

    Also sets the Arrow batch byte limit unless the session already has one. For these texts, Spark's default
    batch of 10,000 rows takes tens of megabytes in both the JVM and Python.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping any that are a prefix of a longer one."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (`taken`) in a corpus-sized mix with cyclic source weights 5, 2, 1."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted = html_text.extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token shards and return each document's offset and a checksum of the token ids read back."""
    return store_tokens(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group, linked at Hamming distance <= 4."""
    groups = simhash.find_near_duplicate_groups(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a WARC archive with deduplicated payloads and read back each page's record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(
        repartition_if_small(read_table(spark, data_dir, "pages")), warc_dir
    )
    records = warc.resolve_revisits(warc.read_warc(spark, warc_dir, payloads=False))
    return records.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and whether it was held out from training."""
    scored = toxicity.score_toxicity(
        repartition_if_small(read_table(spark, data_dir, "documents")),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and hash the matching item ids."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return decontamination.measure_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and the positions of exact licence phrase matches (the "base" matches)."""
    return licenses.scan_licenses(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on `data_dir`, excluding the labels of the held-out third of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )


def store_tokens(
    documents: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards with the tokenizer in `tokenizer_dir` or `$TOKENIZER_DIR`, and return their manifest."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_shards.write_token_shards(documents, output_dir, tokenizer_file, END_ID)
    stored_tokens = token_shards.read_token_shards(
        documents.sparkSession, output_dir, packed=True
    )
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
