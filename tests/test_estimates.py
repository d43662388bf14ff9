"""Compare sketch-based estimates and samples with exact results."""

import math
from collections import Counter

import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    ratings,
    records,
    run_sql,
    collect_row_counts,
)
from trefoil.operators.dashboard import scatter_sample
from trefoil.operators.enrich import score_ratings
from trefoil.plans import dashboard, history, inputs, insights
from trefoil.plans.inputs_sql import scored_rows
from trefoil.plans.models_sql import PILLAR_ROWS


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, any_dir):
    exact_sql = f"""
        SELECT industry, pillar, list(cents / 100 ORDER BY cents) AS scores
        FROM {PILLAR_ROWS} WHERE cents IS NOT NULL GROUP BY ALL"""
    scores_by_group = {
        (row["industry"], row["pillar"]): row["scores"]
        for row in run_sql(any_dir, exact_sql).to_pylist()
    }
    for row in records(insights.approx_score_quantiles(spark, any_dir)):
        scores = scores_by_group.pop((row["industry"], row["pillar"]))
        assert row["scored_count"] == len(scores)
        for percentile in (10, 25, 50, 75, 90):
            min_rank = (percentile - 1) * len(scores) // 100
            max_rank = math.ceil((percentile + 1) * len(scores) / 100)
            assert row[f"p{percentile}"] in scores[max(min_rank - 1, 0) : max_rank]
    assert not scores_by_group


def test_approx_company_counts_are_within_five_percent(spark, any_dir):
    exact_sql = f"""
        SELECT ['industry', 'month', NULL, 'total'][grouping(month, industry) + 1], month, industry,
            count(*), count(DISTINCT ticker)
        FROM (SELECT *, date_trunc('month', make_timestamp(epoch_us(published_at)))::DATE AS month
              FROM {scored_rows("rating_updates")} WHERE ticker <> '' AND published_at IS NOT NULL)
        GROUP BY ROLLUP (month, industry) HAVING count(*) > 0"""
    exact_counts = {
        tuple(key): count
        for *key, count in map(dict.values, run_sql(any_dir, exact_sql).to_pylist())
    }
    for *key, estimate in map(
        dict.values, records(history.approx_company_counts(spark, any_dir))
    ):
        assert estimate == pytest.approx(exact_counts.pop(tuple(key)), rel=0.05, abs=3)
    assert not exact_counts


def test_sample_is_stratified_by_risk_band(spark, any_dir):
    point_columns = ["ticker", "environment", "governance"]
    population = brute_force.load_scored_ratings(any_dir).dropna(
        subset=point_columns[1:]
    )
    sample = dashboard.scatter_sample(spark, any_dir).toArrow().to_pandas()
    assert set(sample["risk"]) == set(population["risk"])
    for risk, band in population.groupby("risk"):
        band_sample = sample[sample["risk"] == risk]
        assert len(band_sample) == min(200, len(band))
        assert set(band_sample["weight"]) == {len(band) / len(band_sample)}
        assert Counter(map(tuple, band_sample[point_columns].values)) <= Counter(
            map(tuple, band[point_columns].values)
        )
        for column in point_columns[1:]:
            assert (
                abs(band_sample[column].mean() - band[column].mean())
                <= 0.35 * band[column].std(ddof=0) + 1e-9
            )


def test_samples_duplicate_and_unique_rows_with_equal_probability(spark):
    duplicate_rows = [
        {"ticker": "HOT", "environment_score": 300.0, "governance_score": 300.0}
    ] * 1000
    unique_rows = [duplicate_rows[0] | {"ticker": f"T{n}"} for n in range(2000)]
    sample_counts = collect_row_counts(
        scatter_sample(score_ratings(ratings(spark, *duplicate_rows, *unique_rows))),
        "ticker",
    )
    assert 45 <= sample_counts[("HOT",)] <= 90


def test_sample_depends_on_seed_but_not_partitioning(spark, data_dir):
    scored_df = inputs.scored(spark, data_dir)
    assert_same_rows(
        scatter_sample(scored_df.repartition(5)), scatter_sample(scored_df)
    )
    assert collect_row_counts(scatter_sample(scored_df, seed=1)) != collect_row_counts(
        scatter_sample(scored_df)
    )
