"""Predict the provider's total grade from raw scores, to suggest a value where the grade cannot be parsed."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, coalesce, col, get, lit, when

from trefoil.functions.scores import normalize_grade
from trefoil.learning.evaluation import (
    Predictions,
    evaluate_holdout_accuracy,
    is_held_out,
    publish_predictions,
    save_and_reload_model,
)
from trefoil.rules import GRADE_SCALE
from trefoil.schemas import SCORE_COLUMNS

# Sentinel for a missing pillar score. It is below every real score, so a tree split can isolate it.
MISSING_SCORE = -1e6


def predict_total_grade(cleaned_df: DataFrame, folder: str) -> Predictions:
    """Return a `predicted_grade` for each rating with a total score, training on graded rows that are not held out.

    Grades correspond to score ranges, so a shallow decision tree models them well.
    """
    grades = list(GRADE_SCALE)
    grade = normalize_grade("total_grade")
    features_df = cleaned_df.dropna(subset=["total_score"]).select(
        "ticker",
        "total_score",
        when(grade.isin(grades), grade).alias("given_grade"),
        is_held_out().alias("held_out"),
        array_to_vector(
            array(*(coalesce(name, lit(MISSING_SCORE)) for name in SCORE_COLUMNS))
        ).alias("features"),
    )
    label = (array_position(lit(grades), col("given_grade")) - 1.0).alias(
        "label", metadata={"ml_attr": {"type": "nominal", "vals": grades}}
    )
    train_df = (
        features_df.filter(~col("held_out"))
        .dropna(subset=["given_grade"])
        .select("features", label)
    )

    if train_df.isEmpty():
        scored_df = features_df.withColumn("prediction", lit(None))
    else:
        tree = DecisionTreeClassifier(
            maxDepth=6, maxBins=256, impurity="entropy", seed=0
        )
        scored_df = save_and_reload_model(tree.fit(train_df), folder).transform(
            features_df
        )
    predicted_grade = get(lit(grades), col("prediction").cast("int")).alias(
        "predicted_grade"
    )
    return publish_predictions(
        scored_df.select(
            "ticker", "total_score", "given_grade", "held_out", predicted_grade
        ),
        folder,
        lambda df: evaluate_holdout_accuracy(df, "given_grade", "predicted_grade"),
    )
