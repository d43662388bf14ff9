"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block is a window of `2 * stride` words starting at a multiple of `stride`, where `stride` is the template length
rounded up to a power of two. Every notice therefore fits in at least one block regardless of line wrapping, while
words scattered across a long text do not match. A block matches if the fraction of the template's distinct
words it contains meets the threshold.

The first scan computes the document frequency of each template word to order the words from rarest to most
common. The second emits blocks that contain a word from any template's prefix in that order. These candidates
are joined with the prefixes, filtered by length and position, and verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from trefoil.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from trefoil.llm.rows import row_key
from trefoil.llm.set_join import candidate_pairs, prefix_postings
from trefoil.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    slices_to_list_array,
    iter_text_blocks,
)
from trefoil.operators.relational import join_lookup
from trefoil.sources.scratch import materialize

THRESHOLD = 0.8
# Token id for out-of-vocabulary words, which appear in no template.
OOV_TOKEN_ID = -1

_KEY_SCHEMA = "key struct<doc_id: long, digest: long>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = NOTICES,
    phrases: Sequence[LicenseTemplate] = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find the licences mentioned in each row of `documents` (`doc_id`, `text`).

    Returns `doc_id`, `n_words`, `matches` (for each matching block: its zero-based, end-exclusive word range,
    label, template index into `phrases` followed by `templates`, and containment), the sorted distinct `labels`,
    and `score` (the highest containment, or 0 if nothing matches). `phrases` are matched like templates, and
    `places` lists their exact occurrences in order. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased.

    Null and empty texts have no words or matches. Each row is matched on its own text, even if its id is null
    or duplicated. Tied templates are all listed. Other columns are ignored, and empty input gives empty
    output.
    """
    spark = documents.sparkSession
    probes = [*phrases, *templates]
    texts = documents.select(row_key("text"), "text")
    vocabulary = sorted(
        {
            word
            for probe in probes
            for word in _tokenize(f"{probe.text} {probe.needs} {probe.unless}")
        }
    )

    profiles = materialize(_build_document_profiles(texts, vocabulary))
    doc_frequencies = dict(
        profiles.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ranked_vocabulary = [
        word
        for _, word in sorted(
            (doc_frequencies.get(token_id, 0), word)
            for token_id, word in enumerate(vocabulary)
        )
    ]

    matched_blocks = _find_matching_blocks(
        texts,
        _build_probe_table(spark, probes, ranked_vocabulary),
        ranked_vocabulary,
        threshold,
    )
    match = struct(
        "start", "end", "label", col("probe").alias("template"), "containment"
    )
    exact_matches = transform(
        "verbatim", lambda start: struct(start.alias("start"), "label")
    )
    summary = matched_blocks.groupBy("key").agg(
        sort_array(collect_list(match)).alias("matches"),
        sort_array(
            flatten(collect_list(when(col("probe") < len(phrases), exact_matches)))
        ).alias("places"),
        sort_array(collect_set("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    return join_lookup(profiles.drop("tokens"), summary, ["key"]).select(
        "key.doc_id",
        "n_words",
        *(
            coalesce(name, array()).alias(name)
            for name in ("matches", "places", "labels")
        ),
        coalesce("score", lit(0.0)).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return TokenizedTexts(pa.array([text]), ALPHANUMERIC_TABLE).strings().to_pylist()


def _to_token_ids(words: TokenizedTexts, vocabulary: Sequence[str]) -> np.ndarray:
    """Map each word to its vocabulary index, or to `OOV_TOKEN_ID` if it is absent."""
    return (
        pc.index_in(words.strings(), pa.array(vocabulary, pa.string()))
        .fill_null(OOV_TOKEN_ID)
        .to_numpy()
    )


def _build_document_profiles(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return each document's `key`, `n_words` and distinct in-vocabulary `tokens`."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
            token_ids = _to_token_ids(words, vocabulary)
            doc_token_pairs = np.unique(
                (words.owners << 32 | token_ids)[token_ids != OOV_TOKEN_ID]
            )
            offsets = np.searchsorted(doc_token_pairs >> 32, np.arange(len(batch) + 1))
            distinct_tokens = slices_to_list_array(
                doc_token_pairs.astype(np.int32), offsets[:-1], offsets[1:]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": words.counts,
                    "tokens": distinct_tokens,
                }
            )

    return texts.mapInArrow(
        profile_batches, f"{_KEY_SCHEMA}, n_words long, tokens array<int>"
    )


def _build_probe_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ranked_vocabulary: Sequence[str],
) -> DataFrame:
    """Build a DataFrame of templates with each word encoded as its frequency rank, rarest first."""
    rank_by_word = {word: rank for rank, word in enumerate(ranked_vocabulary)}
    records = []
    for probe_id, template in enumerate(templates):
        token_ids, required_ids, excluded_ids = (
            [rank_by_word[word] for word in _tokenize(text)] for text in template[1:]
        )
        if not token_ids:
            raise ValueError(f"a template of {template.label} has no words")
        records.append(
            (
                probe_id,
                template.label,
                1 << (len(token_ids) - 1).bit_length(),
                token_ids,
                required_ids,
                excluded_ids,
            )
        )
    fields = {"probe": pa.int32(), "label": pa.string(), "stride": pa.int32()}
    fields |= dict.fromkeys(("wording", "needs", "unless"), pa.list_(pa.int32()))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(records, pa.struct(fields)))
    )


def _build_candidate_blocks(
    texts: DataFrame,
    ranked_vocabulary: Sequence[str],
    prefix_tokens_by_stride: dict[int, list[int]],
) -> DataFrame:
    """Return the distinct blocks that contain at least one prefix token for their stride."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches):
            words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
            token_ids = _to_token_ids(words, ranked_vocabulary)
            for stride, prefix_tokens in prefix_tokens_by_stride.items():
                # Add one extra entry so that OOV_TOKEN_ID (-1) indexes a trailing zero.
                is_prefix_token = np.bincount(
                    prefix_tokens, minlength=len(ranked_vocabulary) + 1
                )
                cumulative_hits = counts_to_offsets(is_prefix_token[token_ids])
                starts, ends = words.tiles(stride, 2 * stride)
                is_candidate = cumulative_hits[ends] > cumulative_hits[starts]
                starts = starts[is_candidate]
                ends = ends[is_candidate]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(words.owners[starts]),
                        "stride": np.full(len(starts), stride, np.int32),
                        "start": starts - words.bounds[words.owners[starts]],
                        "wording": slices_to_list_array(token_ids, starts, ends),
                    }
                )

    return texts.mapInArrow(
        extract_blocks, f"{_KEY_SCHEMA}, stride int, start long, wording array<int>"
    ).distinct()


def _build_postings(token_sets: DataFrame, id_column: str) -> DataFrame:
    """Build postings for the distinct tokens of each `wording`, rarest first. Tokens only join within a stride."""
    with_ranks = token_sets.withColumn(
        "ranks", sort_array(array_distinct(array_remove("wording", OOV_TOKEN_ID)))
    )
    exploded = with_ranks.select("*", posexplode("ranks").alias("position", "rank"))
    return exploded.select(
        id_column,
        size("ranks").alias("size"),
        "position",
        struct("stride", "rank").alias("token"),
    )


def _find_matching_blocks(
    texts: DataFrame,
    probes: DataFrame,
    ranked_vocabulary: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return matching block-template pairs. `verbatim` lists exact-match start offsets in the block's first half."""
    prefixes = prefix_postings(_build_postings(probes, "probe"), threshold)
    prefix_tokens_by_stride = dict(
        prefixes.groupBy("token.stride").agg(collect_set("token.rank")).collect()
    )
    blocks = _build_candidate_blocks(
        texts, ranked_vocabulary, prefix_tokens_by_stride
    ).withColumn("block", struct("key", "start", "wording"))
    candidates = candidate_pairs(_build_postings(blocks, "block"), prefixes).join(
        probes, "probe"
    )
    verified = candidates.withColumn(
        "overlap", size(array_intersect("block.wording", "wording"))
    ).filter(
        "overlap >= needed AND size(array_except(needs, block.wording)) = 0 "
        "AND NOT arrays_overlap(unless, block.wording)"
    )
    return verified.selectExpr(
        "block.key",
        "probe",
        "label",
        "block.start",
        "block.start + size(block.wording) AS end",
        "overlap / size(array_distinct(wording)) AS containment",
        "filter(sequence(block.start, block.start + stride - 1), "
        "at -> slice(block.wording, int(at - block.start) + 1, size(wording)) = wording) AS verbatim",
    )
