"""Weak supervision: derive word labels from document labels by marking discriminative words in toxic documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trefoil.llm.crf import MISSING_FEATURE
from trefoil.llm.tagger import (
    MAX_FEATURES,
    SPANS_SCHEMA,
    Tokens,
    most_frequent_features,
)
from trefoil.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    splitmix64_mix,
    shingle_hashes,
    iter_text_blocks,
)
from trefoil.operators.relational import join_lookup, top_k_per_group, union_all
from trefoil.sources.scratch import materialize
from trefoil.sources.tables import repartition_if_small

# A cue must occur in at least MIN_CUE_DOCUMENTS toxic documents and be MIN_CUE_LIFT times as frequent in toxic as in
# clean text. In case no feature is that discriminative, half the pooled lift of the most significant ones also passes.
MIN_CUE_DOCUMENTS = 2
MIN_CUE_LIFT = 20
TOP_CUES_BY_SUPPORT = 10
# Cap on the occurrences of a feature counted per document.
MAX_VOTES = 3
# MinHash parameters: texts are near-duplicates if they share a minimum shingle hash under any salt.
SHINGLE_WORDS = 5
SALTS = range(3)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` per class by id hash, returning `text` and a boolean `toxic` column.

    Null labels, conflicting labels and labels without a matching document are ignored.
    """
    label = col("toxic").cast("int")
    mean_labels = (
        labels.where(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("share"))
    )
    matched_labels = materialize(
        mean_labels.join(documents.select("doc_id"), "doc_id", "semi")
    )
    class_dfs = (
        matched_labels.where(col("share") == class_label) for class_label in (0, 1)
    )
    sampled_labels = union_all(
        *(df.orderBy(xxhash64("doc_id")).limit(max_documents) for df in class_dfs)
    )

    # The per-class limit above bounds the size of both broadcasts.
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = top_k_per_group(texts, ["doc_id"], [xxhash64("text")], 1)
    sample = repartition_if_small(
        materialize(
            texts.selectExpr("xxhash64(doc_id) AS lot", "text", "share = 1 AS toxic")
        )
    )
    return repartition_if_small(
        materialize(
            sample.join(
                broadcast(_find_excess_near_duplicates(sample)), "lot", "anti"
            ).drop("lot")
        )
    )


def mark_cues(labelled: DataFrame) -> DataFrame:
    """Build examples (`text`, `spans`) from `sample_labelled_documents`, marking cue words in toxic documents.

    Toxic documents without a cue are dropped, since they would become false negatives in the training data.
    """
    cues = _select_cues(labelled)

    def mark_cue_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens = Tokens(block["text"])
            has_cue = (tokens.numbered(cues) != MISSING_FEATURE).any(axis=0)
            yield pa.record_batch(
                {
                    "text": block["text"],
                    "spans": tokens.spans(has_cue.astype(np.float64)),
                }
            )

    marked = (
        labelled.where("toxic")
        .mapInArrow(mark_cue_spans, f"text string, spans {SPANS_SCHEMA}")
        .where("size(spans) > 0")
    )
    return marked.unionByName(
        labelled.where("NOT toxic").select("text"), allowMissingColumns=True
    )


def _find_excess_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return the id hashes (`lot`) of the toxic near-duplicates to drop.

    Each MinHash bucket keeps one toxic document, plus roughly as many as it has clean documents. Otherwise every
    rare word in a heavily duplicated toxic text would be selected as a cue.
    """

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = TokenizedTexts(block["text"], ALPHANUMERIC_TABLE)
            hashes = words.hashes()
            has_shingle = words.remaining() >= SHINGLE_WORDS
            for salt in SALTS:
                # Initialize with a per-document hash so texts too short for a shingle do not share a bucket.
                minhashes = splitmix64_mix(
                    block["lot"].to_numpy().view(np.uint64) + np.uint64(salt)
                )
                np.minimum.at(
                    minhashes,
                    words.owners[has_shingle],
                    shingle_hashes(hashes, SHINGLE_WORDS, salt)[has_shingle],
                )
                yield block.drop_columns("text").append_column(
                    "least", pa.array(minhashes.view(np.int64))
                )

    hashed = materialize(
        sample.mapInArrow(compute_minhashes, "lot long, toxic boolean, least long")
    )
    buckets = hashed.groupBy("least").agg(
        F.min(when(col("toxic"), col("lot"))).alias("first"),
        count_if("toxic").alias("n_toxic"),
        count_if(~col("toxic")).alias("n_clean"),
    )
    near_duplicates = join_lookup(
        hashed.where("toxic"), buckets.where("n_toxic > 1"), ["least"], "inner"
    )
    return near_duplicates.where(
        "lot != first AND pmod(lot, n_toxic) >= n_clean"
    ).select("lot")


def _select_cues(labelled: DataFrame) -> pd.Index:
    """Select the features that are strongly overrepresented in toxic documents, correcting for multiple testing."""
    full_span = array(struct(lit(0).alias("start"), F.length("text").alias("end")))
    candidates, _ = most_frequent_features(
        labelled.where("toxic").withColumn("spans", full_span), MAX_FEATURES
    )
    counts = (
        _count_candidate_occurrences(labelled, candidates).toArrow().sort_by("number")
    )
    n_toxic_docs, n_toxic, n_clean = (
        column.to_numpy() for column in counts.columns[1:]
    )
    has_support = n_toxic_docs >= MIN_CUE_DOCUMENTS
    # Under the null hypothesis, rare features follow the toxic share of text length, and common ones that of documents.
    is_toxic = col("toxic").cast("int")
    length = F.length("text")
    base_rate = labelled.agg(
        greatest(try_divide(F.sum(length * is_toxic), F.sum(length)), avg(is_toxic))
    ).first()[0]
    if not has_support.any() or base_rate == 1:
        return candidates[:0]

    # Score each feature by its log-likelihood ratio (LLR) against the null hypothesis.
    toxic_freq = n_toxic / base_rate
    clean_freq = n_clean / (1 - base_rate)
    llr = n_toxic * np.log(toxic_freq / (n_toxic + n_clean)) + n_clean * np.log(
        clean_freq.clip(1) / (n_toxic + n_clean)
    )
    is_significant = (
        has_support & (toxic_freq > clean_freq) & (llr >= np.log(has_support.sum()))
    )
    top_ids = np.flatnonzero(is_significant)[
        np.argsort(-llr[is_significant], kind="stable")[:TOP_CUES_BY_SUPPORT]
    ]
    meets_relative_lift = (
        2 * toxic_freq * clean_freq[top_ids].sum()
        >= toxic_freq[top_ids].sum() * clean_freq
    )
    return candidates[
        is_significant
        & ((toxic_freq >= MIN_CUE_LIFT * clean_freq) | meets_relative_lift)
    ]


def _count_candidate_occurrences(
    labelled: DataFrame, candidates: pd.Index
) -> DataFrame:
    """Return the toxic document frequency and capped toxic and clean occurrences per candidate index (`number`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, len(candidates)))
        for block in iter_text_blocks(batches):
            tokens = Tokens(block["text"])
            for feature_ids in tokens.numbered(candidates):
                pairs, counts = np.unique_counts(
                    (tokens.owners * len(candidates) + feature_ids)[
                        feature_ids != MISSING_FEATURE
                    ]
                )
                text_idx, feature_idx = np.divmod(pairs, len(candidates))
                is_toxic, capped = np.array(block["toxic"])[text_idx], np.minimum(
                    counts, MAX_VOTES
                )
                totals += [
                    np.bincount(feature_idx, n, len(candidates))
                    for n in (is_toxic, capped * is_toxic, capped * ~is_toxic)
                ]
        seen_ids = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [seen_ids, *totals[:, seen_ids]], ["number", "texts", "toxic", "clean"]
        )

    partial_counts = labelled.mapInArrow(
        count_partition, "number long, texts double, toxic double, clean double"
    )
    return partial_counts.groupBy("number").sum("texts", "toxic", "clean")
