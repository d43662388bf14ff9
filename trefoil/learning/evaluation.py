"""Shared helpers for prediction jobs: the holdout split, and publishing predictions with evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any, NamedTuple, TypeVar

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    md5,
    sqrt,
)

from trefoil.sources import files
from trefoil.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

FittedModel = TypeVar("FittedModel", bound=Model)


class Predictions(NamedTuple):
    """A job's published predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    report: dict[str, Any]


def is_held_out(ticker_col: str = "ticker") -> Column:
    """Flag 3/16 of the tickers as held out, by hash, so that all rows of a company are in the same split."""
    return coalesce(md5(ticker_col) < "3", lit(False))


def save_and_reload_model(model: FittedModel, folder: str) -> FittedModel:
    """Save a model as the next version under `folder` and reload it, so predictions come from the saved copy."""
    path = VersionedTable(SparkSession.active(), f"{folder}/model").next_folder()
    model.save(path)
    return type(model).load(path)


def publish_predictions(
    df: DataFrame, folder: str, evaluate: Callable[[DataFrame], DataFrame]
) -> Predictions:
    """Publish predictions under `folder` and write the single row returned by `evaluate` to `report.json`."""
    published_df = (
        VersionedTable(df.sparkSession, f"{folder}/predictions").publish(df).rows
    )
    report = evaluate(published_df).first().asDict()
    files.write_json_file(df.sparkSession, f"{folder}/report.json", report)
    logger.info("quality of the model in %s: %s", folder, report)
    return Predictions(published_df, report)


def evaluate_holdout_accuracy(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the number of labelled held-out rows and the accuracy on them."""
    is_correct = (col(label_col) == col(prediction_col)).cast("double")
    labelled_df = df.filter("held_out").dropna(subset=[label_col])
    return labelled_df.agg(
        count("*").alias("held_out_rows"), avg(is_correct).alias("accuracy")
    )


def evaluate_auc_and_calibration(
    df: DataFrame, label_col: str, probability_col: str, n_bins: int = 100_000
) -> DataFrame:
    """Compute calibration metrics and approximate the ROC AUC from counts in `n_bins` probability bins."""
    bins_df = (
        df.dropna(subset=[label_col])
        .groupBy(floor(sqrt(probability_col) * n_bins).alias("bin"))
        .agg(
            count_if(label_col).alias("yes"),
            count_if(~col(label_col)).alias("no"),
            F.sum(probability_col).alias("mass"),
        )
    )
    negatives_below = F.sum("no").over(Window.orderBy("bin")) - col("no") / 2
    return bins_df.withColumn("beaten", negatives_below).selectExpr(
        "coalesce(sum(yes + no), 0) AS rows_with_outcome",
        "try_divide(sum(yes * beaten), double(sum(yes)) * sum(no)) AS area_under_roc",
        "sum(mass) / sum(yes + no) AS mean_probability",
        "sum(yes) / sum(yes + no) AS observed_share",
    )
