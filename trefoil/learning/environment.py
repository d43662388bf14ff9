"""Predict a company's environment score from its industry and its social and governance scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, coalesce, col, count, covar_pop, expr, lit

from trefoil.learning.evaluation import Predictions, is_held_out, publish_predictions
from trefoil.operators.relational import join_lookup
from trefoil.rules import PILLARS, SCORE_BOUNDS
from trefoil.sources.scratch import materialize, scratch_scope
from trefoil.sources.versions import Version, VersionedTable

FEATURE_PILLARS = ("social", "governance")

# An industry's offset is shrunk by half at this many training rows, and less as the row count grows.
SHRINKAGE_PRIOR_ROWS = 5


@scratch_scope()
def expected_environment_score(cleaned_df: DataFrame, folder: str) -> Predictions:
    """Predict a raw-scale `expected_score` for each rating that has social and governance scores.

    The model is linear in the two pillars, with a per-industry offset, and is fitted in one pass over
    the training split. Scores are clamped to their bounds to limit the influence of mistyped values.
    """
    ratings_df = cleaned_df.dropna(subset=["social_score", "governance_score"]).select(
        "ticker",
        "industry",
        "social_score",
        "governance_score",
        "environment_score",
        is_held_out().alias("held_out"),
    )
    model_table = VersionedTable(cleaned_df.sparkSession, f"{folder}/model")
    _fit(
        ratings_df.filter(~col("held_out")).dropna(subset=["environment_score"]),
        model_table,
    )
    return publish_predictions(
        with_expected_score(ratings_df, model_table.current()),
        folder,
        _evaluate_holdout_error,
    )


def with_expected_score(df: DataFrame, model: Version) -> DataFrame:
    """Add `expected_score` using a saved model. Unseen industries get the pooled prediction with no offset."""
    baseline = _predict_linear(
        model.properties, _clamp_score("social"), _clamp_score("governance")
    )
    joined_df = join_lookup(df, model.rows, ["industry"])
    return joined_df.select(
        *df.columns, (baseline + coalesce("level", lit(0.0))).alias("expected_score")
    )


def _fit(train_df: DataFrame, model_table: VersionedTable) -> None:
    """Fit and publish the pooled regression coefficients and the per-industry offsets (`level`)."""
    moments = {pillar: avg(_clamp_score(pillar)) for pillar in PILLARS}
    moments |= {
        f"{a}_{b}": covar_pop(_clamp_score(a), _clamp_score(b))
        for a in FEATURE_PILLARS
        for b in PILLARS
    }
    agg_exprs = (moment.alias(name) for name, moment in moments.items())
    stats_df = materialize(
        train_df.groupBy("industry").agg(count("*").alias("rows"), *agg_exprs)
    )
    coefs = _fit_pooled_regression(
        stats_df.selectExpr(
            *(f"sum({name} * rows) / sum(rows) {name}" for name in moments)
        ).first()
    )

    residual = col("environment") - _predict_linear(
        coefs, col("social"), col("governance")
    )
    offset = residual * col("rows") / (col("rows") + SHRINKAGE_PRIOR_ROWS)
    model_table.publish(stats_df.select("industry", offset.alias("level")), **coefs)


def _fit_pooled_regression(moments: Row) -> dict[str, float | None]:
    """Fit within-industry slopes and an intercept through the overall means. All are None without training rows."""
    if moments["environment"] is None:
        return dict.fromkeys(("intercept", *FEATURE_PILLARS))
    feature_cov = [
        [moments[f"{a}_{b}"] for b in FEATURE_PILLARS] for a in FEATURE_PILLARS
    ]
    target_cov = [moments[f"{a}_environment"] for a in FEATURE_PILLARS]
    slopes = dict(
        zip(
            FEATURE_PILLARS,
            np.linalg.lstsq(feature_cov, target_cov, rcond=1e-9)[0].tolist(),
        )
    )
    return {
        "intercept": moments["environment"]
        - sum(slopes[name] * moments[name] for name in FEATURE_PILLARS),
        **slopes,
    }


def _clamp_score(pillar: str) -> Column:
    low, high = SCORE_BOUNDS[pillar]
    return expr(f"least(greatest({pillar}_score, {low}), {high})")


def _predict_linear(
    coefs: dict[str, float | None], social: Column, governance: Column
) -> Column:
    return (
        social * coefs["social"] + governance * coefs["governance"] + coefs["intercept"]
    )


def _evaluate_holdout_error(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.filter("held_out").selectExpr(
        "count(environment_score) AS held_out_rows",
        "avg(abs(environment_score - expected_score)) AS mean_absolute_error",
    )
