"""Predict the probability that each company's next rating falls into a worse risk band."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, unix_seconds

from trefoil.functions.scores import band_floor
from trefoil.learning.evaluation import (
    Predictions,
    publish_predictions,
    evaluate_auc_and_calibration,
    save_and_reload_model,
)
from trefoil.operators.history import scored_history
from trefoil.operators.timelines import with_adjacent_updates
from trefoil.sources.scratch import materialize, scratch_scope

# Features available when an update is published. Each is bounded to limit the influence of mistyped scores.
FEATURE_EXPRESSIONS = {
    "room_above_edge": "least(margin, 25)",
    "closeness_to_edge": "exp(-margin / 2)",
    "implausibly_high": "double(score > 150)",
    "first_rating": "double(previous IS NULL)",
    "last_move": "tanh(coalesce(score - previous.score, 0) / 10)",
    "time_since_last": "log1p(least(coalesce(seconds_since_last, 0) / 3600, 48))",
}


@scratch_scope()
def predict_downgrades(
    updates_df: DataFrame, cutoff: datetime, folder: str
) -> Predictions:
    """Predict the downgrade `probability` of each update at or after `cutoff` that is not in the worst band.

    `updates_df` holds the rows of `score_updates`. An update is used for training only if the next update,
    which determines its label, was also published before the cutoff.
    """
    lower_bound = band_floor("score")
    examples_df = materialize(
        with_adjacent_updates(scored_history(updates_df), "published_at", "score")
        .withColumns(
            {
                "margin": col("score") - lower_bound,
                "downgraded": col("next.score") < lower_bound,
                "seconds_since_last": unix_seconds("published_at")
                - unix_seconds("previous.published_at"),
                "outcome_known": col("next.published_at") < cutoff,
                "watched": col("published_at") >= cutoff,
            }
        )
        .dropna(subset=["margin"])
        .withColumns(
            {name: expr(expression) for name, expression in FEATURE_EXPRESSIONS.items()}
        )
        .select(
            "update_id",
            "ticker",
            "score",
            "downgraded",
            "outcome_known",
            "watched",
            *FEATURE_EXPRESSIONS,
        )
    )

    features = array_to_vector(array(*FEATURE_EXPRESSIONS))
    inference_df = examples_df.filter("watched")
    # The solver makes many passes, so train on counts per rounded feature combination instead of the raw rows.
    rounded_features = (F.round(name, 1).alias(name) for name in FEATURE_EXPRESSIONS)
    label = col("downgraded").cast("double").alias("label")
    train_df = materialize(
        examples_df.filter("outcome_known").groupBy(label, *rounded_features).count()
    )
    if train_df.select("label").distinct().count() == 2:
        regression = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-4)
        model = save_and_reload_model(
            regression.fit(train_df.withColumn("features", features)), folder
        )
        scored_df = model.transform(inference_df.withColumn("features", features))
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        # Fitting needs both classes. Fall back to a probability of 0.5 at the band's lower bound, decaying above it.
        scored_df = inference_df.withColumn("probability", col("closeness_to_edge") / 2)
    return publish_predictions(
        scored_df.select("update_id", "ticker", "score", "downgraded", "probability"),
        folder,
        lambda df: evaluate_auc_and_calibration(df, "downgraded", "probability"),
    )
