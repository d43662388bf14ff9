"""Document toxicity scoring from the marginals of a conditional random field (CRF) that tags toxic spans.

A document's marginals give a probability distribution over its toxic word count. The score weights each count by
how often such documents were labelled toxic, since a single toxic word does not always make a text toxic.

With span-level labels, build a model with `ToxicityModel(train_tagger(examples))`. Use `train_toxicity` when only
document-level labels are available.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from trefoil.functions import ColumnOrName
from trefoil.llm.tagger import SPANS_SCHEMA, Tagger, Tokens, train_tagger
from trefoil.llm.weak_labels import sample_labelled_documents, mark_cues
from trefoil.llm.words import block_ranges, iter_text_blocks
from trefoil.vectors import cumulative_counts

THRESHOLD = 0.7
MAX_DOCUMENTS = 10_000
# Score only a text's highest-probability words; otherwise any sufficiently long text would be classified as toxic.
MAX_CANDIDATE_WORDS = 10
MIN_TOXIC_PROBABILITY = 1e-3
# Prior probability that a text is toxic, indexed by toxic word count. The last entry covers five or more.
SEVERITY_PRIOR = (0.0, 1.0, 1.0, 1.0, 1.0, 1.0)


class ToxicityModel(NamedTuple):
    """A toxic span tagger and the `severity` weight for each toxic word count."""

    tagger: Tagger
    severity: tuple[float, ...] = SEVERITY_PRIOR


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> ToxicityModel:
    """Train a model from `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`), where `toxic` is 1 or 0.

    Samples at most `max_documents` full documents per class. Null, conflicting and unmatched labels are
    ignored. Unless there is at least one toxic and one clean document, all scores are 0.
    """
    labelled = sample_labelled_documents(documents, labels, max_documents)
    tagger = train_tagger(mark_cues(labelled))
    return ToxicityModel(
        tagger,
        (
            SEVERITY_PRIOR
            if tagger.features.empty
            else _estimate_severity(labelled, tagger)
        ),
    )


def toxicity(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return a struct with the text's overall `score` from 0 to 1 and its toxic `spans`.

    A span is a run of words with marginals above 0.5, given as zero-based, end-exclusive code point offsets with
    its maximum marginal. A null text, or one without words, has no spans and gets the minimum score.
    """

    def score_block(texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        marginals = model.tagger.marginals(tokens)
        scores = (_toxic_count_probabilities(tokens, marginals) @ model.severity).round(
            12
        )
        return pa.StructArray.from_arrays(
            [scores, tokens.spans(marginals)], ["score", "spans"]
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_block(texts[block]) for block in block_ranges(texts)]
        )

    return arrow_udf(score_batch, f"struct<score: double, spans: {SPANS_SCHEMA}>")(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` with the `score` and `spans` from `toxicity` for each row of `documents` (`doc_id`, `text`).

    Null ids and duplicate rows are preserved, and other columns are ignored. Empty input produces empty output.
    """
    return documents.select("doc_id", toxicity("text", model).alias("toxicity")).select(
        "doc_id", "toxicity.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `documents` to rows that score below `threshold`, keeping all columns. Requires no shuffle."""
    return documents.filter(toxicity("text", model)["score"] < threshold)


def _estimate_severity(labelled: DataFrame, tagger: Tagger) -> tuple[float, ...]:
    """Estimate the toxic document rate per toxic word count, smoothed with one `SEVERITY_PRIOR` pseudo-count each."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens = Tokens(block["text"])
            count_probs = _toxic_count_probabilities(tokens, tagger.marginals(tokens))
            toxic = np.array(block["toxic"]) @ count_probs
            total = count_probs.sum(axis=0)
            yield pa.record_batch(
                {"words": np.arange(len(SEVERITY_PRIOR)), "toxic": toxic, "all": total}
            )

    counts = (
        labelled.mapInArrow(
            compute_expected_counts, "words long, toxic double, all double"
        )
        .groupBy("words")
        .sum("toxic", "all")
    )
    toxic_rates = [
        (toxic + SEVERITY_PRIOR[n_words]) / (total + 1)
        for n_words, toxic, total in sorted(counts.collect())
    ]
    # Enforce monotonicity: severity must not decrease as the toxic word count grows.
    return tuple(np.minimum.accumulate(toxic_rates[::-1])[::-1].round(6).tolist())


def _toxic_count_probabilities(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Compute each text's distribution over the toxic word count, using only its highest-probability words."""
    candidates = np.flatnonzero(marginals >= MIN_TOXIC_PROBABILITY)
    candidates = candidates[np.argsort(-marginals[candidates])]
    ranks = cumulative_counts(tokens.owners[candidates])
    count_probs = np.tile(np.eye(len(SEVERITY_PRIOR))[0], (len(tokens.counts), 1))
    for word_indices in (
        candidates[ranks == rank] for rank in range(MAX_CANDIDATE_WORDS)
    ):
        shifted_mass = (
            count_probs[tokens.owners[word_indices], :-1]
            * marginals[word_indices, None]
        )
        count_probs[tokens.owners[word_indices], :-1] -= shifted_mass
        count_probs[tokens.owners[word_indices], 1:] += shifted_mass
    return count_probs
