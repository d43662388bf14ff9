import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import read_records, records, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE_WORD_PATTERN,
    collect_by_id,
    documents,
    with_conflicting_columns,
    words_of,
)
from trefoil.llm import queries
from trefoil.llm.mixing import (
    LANDING_PHASE_SIZE,
    cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)


def sum_sampled_by_source(plan):
    sampled_words = Counter()
    for row in plan:
        sampled_words[row["source"]] += row["size"] * row["copies"]
    return sampled_words


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.pareto(1.5, 150).round() * 10, np.zeros(10))
    probabilities = rng.uniform(0.05, 0.95, len(sizes))
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert np.allclose(samples.sum(axis=1), probabilities.sum()) and np.allclose(
        samples @ sizes, probabilities @ sizes
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= LANDING_PHASE_SIZE
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.06


def test_landing_phase_minimizes_word_count_error():
    selection = run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0]),
        np.array([7.0, 100, 60, 41, 9]),
        np.random.default_rng(0),
    )
    assert selection.tolist() in ([1, 1, 0, 0, 0], [1, 0, 1, 1, 0])


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights 5, 2, 1, 5 split 1000 words. "B" hits its cap immediately; "a" only after receiving part of B's excess.
    sizes = {"B": 10, "a": 60, "b": 630, None: 300}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    plan = records(
        plan_mix(
            documents(spark, ["w " * 10] * 100, sources=sources),
            cyclic_weights((5, 2, 1)),
        )
    )
    targets = {"B": 30, "a": 180, "b": 790 / 6, None: 790 * 5 / 6}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert sum_sampled_by_source(plan) == {"B": 30, "a": 180, "b": 130, None: 660}


def test_balances_skewed_source_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = ["w " * int(20 * rng.paretovariate(1.5)) for _ in range(3000)]
    corpus = documents(
        spark,
        texts,
        sources=rng.choices(["hot", "warm", "unwanted"], [6, 3, 1], k=3000),
    )
    plans = [
        plan_mix(df, {"hot": 1, "warm": 1}, documents_per_block=100)
        for df in (corpus, corpus.repartition(3))
    ]
    assert collect_row_counts(plans[0]) == collect_row_counts(plans[1])

    plan = records(plans[0])
    for source, sampled_words in sum_sampled_by_source(plan).items():
        source_rows = [row for row in plan if row["source"] == source]
        assert (
            abs(sampled_words - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2
        )
        expected_copies = (
            len(source_rows) * source_rows[0]["target"] / source_rows[0]["source_size"]
        )
        assert (
            abs(sum(row["copies"] for row in source_rows) - expected_copies)
            < LANDING_PHASE_SIZE / 2
        )
    assert sum_sampled_by_source(plan)["unwanted"] == 0


def test_source_mix_counts_words_and_meets_targets(spark, data_dir):
    mix = collect_by_id(queries.source_mix(spark, data_dir))
    corpus = read_records(data_dir, "documents")
    sizes = {
        row["doc_id"]: len(words_of(row["text"], WHITESPACE_WORD_PATTERN))
        for row in corpus
    }
    assert {doc_id: row["size"] for doc_id, row in mix.items()} == sizes
    targets = {row["source"]: row["target"] for row in mix.values()}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sum_sampled_by_source(mix.values()) == pytest.approx(targets, rel=0.03)
    assert all(row["taken"] <= 3 * row["size"] for row in mix.values())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_samples_edge_case_and_duplicate_rows_as_planned_and_preserves_columns(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    texts = [
        *EDGE_CASE_TEXTS,
        "twice here",
        "twice here",
        "no id",
        "no id either",
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, None, 60]
    corpus = with_conflicting_columns(
        documents(
            spark, texts, ids, ["a"] * len(EDGE_CASE_TEXTS) + [None] * 4 + ["blank"]
        )
    )
    weights = {"a": 1, None: 5, "blank": 1}
    plan = records(plan_mix(corpus, weights))
    mixed_df = mix_sources(corpus, weights)
    assert Counter(row["doc_id"] for row in plan) == Counter(ids)
    assert mixed_df.columns == corpus.columns
    copy_counts = collect_row_counts(mixed_df, "doc_id")
    assert copy_counts == Counter(
        (row["doc_id"],) for row in plan for _ in range(row["copies"])
    )
    assert (copy_counts[50,], copy_counts[None,], copy_counts[60,]) == (6, 6, 0)
    assert mix_sources(corpus.limit(0), weights).count() == 0
