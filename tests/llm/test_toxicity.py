"""Tests for toxicity training and scoring. The toxic terms used here are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pytest

from tests.helpers import read_records, records, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
)
from trefoil.llm import queries
from trefoil.llm.crf import MISSING_FEATURE, LinearChainCRF, fit_crf
from trefoil.llm.tagger import train_tagger
from trefoil.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = random_text(seed, 60).split()
    for _ in range(3):
        words.insert(
            rng.randrange(60), rng.choice(["zorkhead", "zorkface", "zorkish", "blärg"])
        )
    return " ".join(words)


def enumerate_label_sequences(crf, features):
    """Return all possible label sequences for one input sequence, with their probabilities."""
    tags = np.array(list(itertools.product((0, 1), repeat=features.shape[1])))
    weights = np.exp(
        tags @ crf.log_odds(features)
        + crf.stay * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
    )
    return tags, weights / weights.sum()


@pytest.fixture(scope="module")
def model(spark):
    base_text = make_toxic_text(999) + " rare harmless words"
    texts = [
        make_toxic_text(n) if n % 8 == 0 else random_text(n, 60) for n in range(400)
    ]
    texts += [mutate_text(base_text, n, 1) for n in range(60)]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(460)] + [
        (1, None),
        (None, 1),
        (2, 1),
        (9999, 1),
        (3, 0),
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("stay", [-3.0, 0.0, 6.0])
def test_crf_marginals_match_brute_force(stay):
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(0, 2, 6), -stay, stay)
    sequences = [
        rng.integers(MISSING_FEATURE, 6, (2, length)) for length in (1, 9, 2, 12)
    ]
    is_sequence_start = np.concatenate(
        [np.arange(features.shape[1]) == 0 for features in sequences]
    )
    expected = [
        probabilities @ tags
        for tags, probabilities in (
            enumerate_label_sequences(crf, features) for features in sequences
        )
    ]
    assert crf.marginals(np.hstack(sequences), is_sequence_start) == pytest.approx(
        np.concatenate(expected), abs=1e-9
    )


def test_fit_crf_recovers_true_parameters():
    rng = np.random.default_rng(0)
    true_crf = LinearChainCRF(np.array([2.0, -1.0, 0.5]), -2.0, 1.5)
    sequences = [rng.integers(MISSING_FEATURE, 3, (1, 6)) for _ in range(4000)]
    tags = np.concatenate(
        [
            rng.choice(tags, p=probabilities)
            for tags, probabilities in (
                enumerate_label_sequences(true_crf, s) for s in sequences
            )
        ]
    )
    fitted_crf = fit_crf(
        np.hstack(sequences),
        np.arange(len(tags)) % 6 == 0,
        tags,
        np.ones(len(tags)),
        3,
        0.01,
    )
    assert [*fitted_crf.weights, fitted_crf.bias, fitted_crf.stay] == pytest.approx(
        [2, -1, 0.5, -2, 1.5], abs=0.15
    )


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    examples = [
        (f"{random_text(n, 9)} soggy w1 turnip w2 you {random_text(-n, 9)}", None)
        for n in range(100)
    ]
    for n in range(100):
        prefix = f"é {random_text(n, n % 7)} "
        examples.append(
            (
                f"{prefix}you soggy turnip {random_text(-n, 9)}",
                [(len(prefix), len(prefix) + 16)],
            )
        )
    annotated_df = spark.createDataFrame(
        examples, "text string, spans array<struct<start: int, end: int>>"
    )
    model = ToxicityModel(train_tagger(annotated_df))
    results = collect_by_id(
        score_toxicity(
            documents(spark, ["😀 So: You soggy turnip!", "a soggy day for a turnip"]),
            model,
        )
    )
    assert [(span["start"], span["end"]) for span in results[0]["spans"]] == [(6, 22)]
    assert results[0]["score"] > 0.9 > 0.3 > results[1]["score"]


def test_learns_toxic_spans_from_document_labels_without_overfitting_to_near_duplicates(
    spark, model
):
    texts = ["Ça «BLÄRG» w1 w2 zorkheads.", "w3 rare harmless words w4"]
    texts += [random_text(1, 300_000), f"{random_text(2, 300_000)} zorkish"]
    results = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert [texts[0][span["start"] : span["end"]] for span in results[0]["spans"]] == [
        "BLÄRG",
        "zorkheads",
    ]
    assert [results[n]["score"] >= 0.7 for n in range(4)] == [True, False, False, True]


def test_scores_and_retains_edge_case_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "fine", "fine", make_toxic_text(5)]
    corpus = with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None, None])
    )
    scores = records(score_toxicity(corpus, model))
    assert len({row["score"] for row in scores[:3]}) == 1
    assert all(0 <= scores[0]["score"] <= row["score"] <= 1 for row in scores)
    assert collect_row_counts(drop_toxic(corpus, model)) == collect_row_counts(
        corpus.limit(len(texts) - 1)
    )
    assert score_toxicity(corpus.limit(0), model).collect() == []


def test_single_toxic_word_scores_below_threshold_when_labeled_clean(spark):
    texts = [
        (
            make_toxic_text(n)
            if n % 8 == 0
            else random_text(n, 60) + " zorkish" * (n % 50 == 1)
        )
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    model = train_toxicity(documents(spark, texts), labels)
    results = collect_by_id(
        score_toxicity(documents(spark, ["w1 zorkface w2", make_toxic_text(1)]), model)
    )
    assert results[0]["spans"] and results[0]["score"] < 0.7 < results[1]["score"]


def test_classifies_by_frequency_when_toxic_words_are_common_in_clean_documents(spark):
    def make_text(n):
        return (
            f"{make_toxic_text(n)} {make_toxic_text(-n)}"
            if n % 4 == 0
            else random_text(n, 120) + " zorkish" * (n % 2)
        )

    corpus = documents(spark, list(map(make_text, range(600))))
    model = train_toxicity(
        corpus,
        spark.createDataFrame(
            [(n, int(n % 4 == 0)) for n in range(400)], LABELS_SCHEMA
        ),
    )
    results = collect_by_id(score_toxicity(corpus, model))
    assert (
        np.mean([(results[n]["score"] >= 0.7) == (n % 4 == 0) for n in range(400, 600)])
        >= 0.97
    )


def test_learns_from_near_duplicates_with_different_labels(spark):
    texts = [
        f"{random_text(0, 200)} {'zorkhead' if n % 5 == 0 else 'friend'} {n}"
        for n in range(100)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(80)], LABELS_SCHEMA
    )
    clean_df = drop_toxic(
        documents(spark, texts), train_toxicity(documents(spark, texts), labels)
    )
    assert set(collect_by_id(clean_df)) == {n for n in range(100) if n % 5}


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1), (2, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    corpus = documents(spark, [make_toxic_text(0), make_toxic_text(1), None])
    model = train_toxicity(corpus, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_row_counts(score_toxicity(corpus, model), "score") == {(0.0,): 3}


def test_toxicity_scores_are_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_records(f"{data_root}/sf0.1", "labels")
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(corrupted_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_root}/sf0.1/documents.parquet")

    results = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert {doc_id for doc_id in labels if results[doc_id]["held_out"]} == held_out_ids
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    flagged_ids = {doc_id for doc_id in held_out_ids if results[doc_id]["predicted"]}
    # Recall is limited: about 1 in 16 toxic documents is so garbled that it contains no toxic word.
    assert len(toxic_ids & flagged_ids) >= max(
        0.9 * len(toxic_ids), 0.97 * len(flagged_ids)
    )
