"""From raw documents to the token files of a training run.

The pipeline filters out toxic documents, removes near duplicates, and drops documents that contain benchmark text.
The remaining documents are upsampled or downsampled to match the source weights, then tokenized.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing the other tables. Every stage except the last returns rows of `docs` with the schema unchanged. Null and
empty texts are neither toxic nor contaminated, and count as near duplicates of each other. Rows with null or
duplicate ids are each evaluated on their own text. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from trefoil.llm import decontamination, mixing, queries, simhash, toxicity
from trefoil.session import build_session
from trefoil.sources import files
from trefoil.sources.scratch import new_scratch_path, scratch_scope
from trefoil.sources.tables import repartition_if_small


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop documents scoring 0.7 or higher."""
    return toxicity.drop_toxic(
        repartition_if_small(docs), queries.train_toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 4) and keep the one with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document zero to three times with its original id."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards to `folder` (a scratch path by default) and return each row's location and checksum."""
    return queries.store_tokens(docs, folder or new_scratch_path(spark, "tokens"))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the last stage's output.

    Each stage's output is written as Parquet under the new directory `output_dir` (a scratch path by default) and
    read back by the next stage. Token shards are written to `output_dir/tokens`. Any other intermediate data is
    cleaned up when its stage finishes.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage_kwargs = (
            {"folder": f"{output_dir}/tokens"} if stage is write_tokens else {}
        )
        with scratch_scope():
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                f"{output_dir}/{name}"
            )
        docs = spark.read.parquet(files.literal_path(f"{output_dir}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "target", help="shared folder for the result of each stage and the token shards"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.target).selectExpr(
        "count(*)", "sum(n_tokens)"
    ).show()
