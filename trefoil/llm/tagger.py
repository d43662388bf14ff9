"""Word-level sequence tagging with a conditional random field (CRF) trained on labelled spans.

A word's features are the word itself, its bigram with the previous word, its 3- to 8-byte prefixes and its 4-byte
suffix. The tagger therefore needs no lexicon, is language-agnostic and generalises to unseen inflections. Spans are
zero-based, end-exclusive code point offsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, xxhash64

from trefoil.llm.crf import MISSING_FEATURE, LinearChainCRF, fit_crf
from trefoil.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    expand_run_lengths,
    counts_to_offsets,
    to_string_array,
    splitmix64_mix,
    slices_to_list_array,
    iter_text_blocks,
)
from trefoil.sources.scratch import materialize
from trefoil.sources.tables import repartition_if_small

# Training limits: number of features, number of distinct text segments, and words per segment.
MAX_FEATURES = 100_000
MAX_SEGMENTS = 100_000
SEGMENT_WORDS = 8
L2_PENALTY = 0.01
# A feature is selected if at least this fraction of the words that have it are labelled positive.
MIN_POSITIVE_RATE = 0.05

SPANS_SCHEMA = "array<struct<start: long, end: long, probability: double>>"

_PREFIX_BYTES = range(3, 9)
_SUFFIX_BYTES = 4
_NUM_FEATURE_TYPES = len(_PREFIX_BYTES) + 3


class Tokens(TokenizedTexts):
    """The lowercased words of a batch of texts in any script, with their features."""

    def __init__(self, texts: pa.Array) -> None:
        # Both normalization steps preserve the number of code points.
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(to_string_array(texts)), r"[^\x00-\x7F\pL\pN\pM]", " "
        )
        super().__init__(normalized, ALPHANUMERIC_TABLE)
        self.first = np.diff(self.owners, prepend=-1) > 0

    def features(self, mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hashed features of the words selected by `mask`, one array per feature type."""
        return (hashes[mask & (hashes != 0)].view(np.int64) for hashes in self._kinds())

    def numbered(self, vocabulary: pd.Index) -> np.ndarray:
        """Map features to `vocabulary` indices or `MISSING_FEATURE`, with shape (feature types, words)."""
        return np.stack(
            [
                vocabulary.get_indexer(hashes.view(np.int64)).astype(np.int32)
                for hashes in self._kinds()
            ]
        )

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that start within one of their text's spans."""
        text_offsets = self._code_points(self.text_starts)
        text_indices = np.array(pc.list_parent_indices(spans))
        word_starts = self._code_points(self.starts)

        def count_preceding_boundaries(field: str) -> np.ndarray:
            offsets = text_offsets[text_indices] + np.array(
                pc.struct_field(pc.list_flatten(spans), field).fill_null(0)
            )
            return np.searchsorted(
                np.sort(
                    offsets.clip(
                        text_offsets[text_indices], text_offsets[text_indices + 1]
                    )
                ),
                word_starts,
                "right",
            )

        return count_preceding_boundaries("start") > count_preceding_boundaries("end")

    def spans(self, marginals: np.ndarray) -> pa.ListArray:
        """Return each text's spans of consecutive words with marginals above 0.5, each with its maximum marginal."""
        positives = np.flatnonzero(marginals > 0.5)
        run_starts = np.flatnonzero(
            (np.diff(positives, prepend=-2) > 1) | self.first[positives]
        )
        first_words = positives[run_starts]
        last_words = positives[np.roll(run_starts, -1) - 1]
        byte_offsets = np.stack(
            [
                self.text_starts[self.owners[first_words]],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        text_offsets, starts, ends = self._code_points(byte_offsets)
        max_marginals = np.maximum.reduceat(marginals[positives], run_starts)
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets, max_marginals],
            ["start", "end", "probability"],
        )
        bounds = np.searchsorted(first_words, self.bounds)
        return slices_to_list_array(spans, bounds[:-1], bounds[1:])

    def _kinds(self) -> Iterator[np.ndarray]:
        """Yield one array per feature type covering all words, with 0 where a word lacks that feature."""
        hashes = self.hashes()
        lengths = self.ends - self.starts
        yield hashes
        yield (hashes + splitmix64_mix(np.roll(hashes, 1))) * ~self.first
        yield ~self.packed(np.maximum(self.ends - _SUFFIX_BYTES, 0), _SUFFIX_BYTES) * (
            lengths > _SUFFIX_BYTES
        )
        prefixes = self.packed(self.starts, lengths)
        for n_bytes in _PREFIX_BYTES:
            yield (prefixes & np.uint64(256**n_bytes - 1)) * (lengths >= n_bytes)

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the concatenated texts to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_offsets
        )


class Tagger(NamedTuple):
    """A trained CRF and the hashed `features` that its weights correspond to."""

    features: pd.Index
    chain: LinearChainCRF

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Compute the probability that each word is in a span, using forward-backward over its full text."""
        return self.chain.marginals(tokens.numbered(self.features), tokens.first)


def train_tagger(
    examples: DataFrame,
    max_features: int = MAX_FEATURES,
    max_segments: int = MAX_SEGMENTS,
) -> Tagger:
    """Train the CRF on `examples`: a `text` and its `spans` (`start`, `end`), where null means no spans.

    A word is positive if it starts within a span. Spark splits the texts into short segments and counts those with
    identical tags and features, which collapses nearly all negative ones. Training uses the `max_segments` most frequent.
    """
    examples = repartition_if_small(materialize(examples.select("text", "spans")))
    features = _select_informative_features(examples, max_features)
    if features.empty:
        return Tagger(features, LinearChainCRF(np.zeros(0), -math.inf, 0.0))

    segment_counts = (
        _pieces(examples, features).groupBy("length", "cells", "values").count()
    )
    segments = (
        segment_counts.orderBy(desc("count"), xxhash64("length", "cells", "values"))
        .limit(max_segments)
        .toArrow()
    )
    lengths = segments["length"].to_numpy()
    counts = segments["count"].to_numpy().astype(np.float64)
    segment_indices, positions = expand_run_lengths(lengths)
    word_indices, row_indices = np.divmod(
        np.array(pc.list_flatten(segments["cells"])), 1 + _NUM_FEATURE_TYPES
    )
    matrix = np.full((1 + _NUM_FEATURE_TYPES, len(segment_indices)), MISSING_FEATURE)
    matrix[
        row_indices,
        counts_to_offsets(lengths)[pc.list_parent_indices(segments["cells"])]
        + word_indices,
    ] = pc.list_flatten(segments["values"])
    tags = (matrix[0] != MISSING_FEATURE).astype(np.float64)
    return Tagger(
        features,
        fit_crf(
            matrix[1:],
            positions == 0,
            tags,
            counts[segment_indices],
            len(features),
            L2_PENALTY,
        ),
    )


def most_frequent_features(
    examples: DataFrame, limit: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the `limit` most frequent features of positive words and their counts, excluding those seen only once."""

    def count_positive_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens = Tokens(block["text"])
            for features in tokens.features(tokens.within(block["spans"])):
                yield pa.record_batch(
                    list(np.unique_counts(features)), ["feature", "n"]
                )

    counts = examples.where("size(spans) > 0").mapInArrow(
        count_positive_features, "feature long, n long"
    )
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n")).where("n > 1")
    top_features = counts.orderBy(desc("n"), "feature").limit(limit).toArrow()
    return pd.Index(top_features["feature"].to_numpy()), top_features["n"].to_numpy()


def _select_informative_features(examples: DataFrame, max_features: int) -> pd.Index:
    """Select the most frequent features of positive words, dropping those below `MIN_POSITIVE_RATE`."""
    candidates, positive_counts = most_frequent_features(examples, max_features)

    def count_all_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            feature_ids = Tokens(block["text"]).numbered(candidates)
            yield pa.record_batch(
                list(np.unique_counts(feature_ids[feature_ids != MISSING_FEATURE])),
                ["number", "n"],
            )

    totals = (
        examples.select("text")
        .mapInArrow(count_all_occurrences, "number int, n long")
        .groupBy("number")
        .sum("n")
    )
    return candidates[
        positive_counts
        >= MIN_POSITIVE_RATE * totals.toArrow().sort_by("number")[1].to_numpy()
    ]


def _pieces(examples: DataFrame, features: pd.Index) -> DataFrame:
    """Encode each segment as a sparse matrix of per-word tags and features: flat indices (`cells`) and `values`."""

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens = Tokens(block["text"])
            matrix = np.vstack(
                [
                    np.where(tokens.within(block["spans"]), 1, MISSING_FEATURE),
                    tokens.numbered(features),
                ]
            ).T
            word_indices, column_indices = np.nonzero(matrix != MISSING_FEATURE)
            cells = (
                word_indices - tokens.bounds[tokens.owners[word_indices]]
            ) % SEGMENT_WORDS * (1 + _NUM_FEATURE_TYPES) + column_indices
            starts, ends = tokens.tiles(SEGMENT_WORDS, SEGMENT_WORDS)
            cell_bounds = np.searchsorted(word_indices, starts), np.searchsorted(
                word_indices, ends
            )
            yield pa.record_batch(
                {
                    "length": ends - starts,
                    "cells": slices_to_list_array(cells, *cell_bounds),
                    "values": slices_to_list_array(
                        matrix[word_indices, column_indices], *cell_bounds
                    ),
                }
            )

    return examples.mapInArrow(
        split_into_segments, "length long, cells array<long>, values array<long>"
    )
