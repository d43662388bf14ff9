"""Classify questions by theme, so that ranking and counting questions can be routed to the exact reports."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

from trefoil.functions.text import null_to_empty
from trefoil.learning.evaluation import (
    Predictions,
    evaluate_holdout_accuracy,
    publish_predictions,
    save_and_reload_model,
)

HOLDOUT_MODULUS = 5
FEATURE_BUCKETS = 2**14


def classify_questions(questions_df: DataFrame, folder: str) -> Predictions:
    """Return a `predicted_theme` for every question, training on the text of labelled ones that are not held out.

    Naive Bayes trains in a single pass and tolerates some label noise.
    """
    features_df = with_text_features(questions_df).select(
        "question_id",
        "theme",
        (col("question_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        "features",
    )
    train_df = features_df.filter(~col("held_out")).dropna(subset=["theme"])
    if train_df.isEmpty():
        scored_df = features_df.withColumn("predicted_theme", lit(None).cast("string"))
    else:
        indexer = StringIndexer(
            inputCol="theme", outputCol="label", handleInvalid="keep"
        )
        model = save_and_reload_model(
            Pipeline(stages=[indexer, NaiveBayes(smoothing=0.05)]).fit(train_df), folder
        )
        themes = lit(model.stages[0].labels)
        scored_df = model.transform(features_df).withColumn(
            "predicted_theme", get(themes, col("prediction").cast("int"))
        )
    return publish_predictions(
        scored_df.select("question_id", "theme", "held_out", "predicted_theme"),
        folder,
        lambda df: evaluate_holdout_accuracy(df, "theme", "predicted_theme"),
    )


def with_text_features(questions_df: DataFrame) -> DataFrame:
    """Add `features`: a hashed binary vector of lowercase word unigrams and bigrams, in any Unicode script."""
    words = regexp_extract_all(
        lower(null_to_empty("question")), lit(r"[\p{L}\p{N}]+"), 0
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words",
        next_words,
        lambda word, next_word: concat(word, lit(" "), null_to_empty(next_word)),
    )
    terms_df = questions_df.withColumn("words", words).withColumn(
        "terms", concat("words", bigrams)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_BUCKETS, binary=True
    )
    return hashing_tf.transform(terms_df).drop("words", "terms")
