"""Test each model against a simple baseline on holdout data, and on degenerate input."""

import hashlib
import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    ratings,
    records,
    run_sql,
    collect_row_counts,
)
from trefoil.learning import downgrades, environment, grades, segments, themes, weights
from trefoil.learning.evaluation import is_held_out
from trefoil.operators.enrich import clean_ratings, score_ratings
from trefoil.plans import inputs, learning
from trefoil.plans.inputs_sql import VALID_UPDATES
from trefoil.rules import GRADE_SCALE, PILLARS, SCORE_BOUNDS
from trefoil.schemas import SCORE_COLUMNS, STORED_CHUNKS
from trefoil.sources.tables import read_table


def table(df):
    return df.toArrow().to_pandas()


def squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def test_pillar_clusters_converge_and_beat_quantile_baseline(spark, filled_dir):
    points = (
        brute_force.load_scored_ratings(filled_dir)[list(PILLARS)]
        .dropna()
        .clip(0, 100)
        .to_numpy()
    )
    clusters_pdf = table(learning.pillar_clusters(spark, filled_dir)).sort_values(
        "cluster"
    )
    centroids = clusters_pdf[list(PILLARS)].to_numpy()
    distances = squared_distances(points, centroids)
    labels = distances.argmin(axis=1)
    assert (
        list(clusters_pdf["cluster"]) == [1, 2, 3, 4, 5]
        and (np.diff(centroids.sum(axis=1)) >= 0).all()
    )
    assert list(clusters_pdf["company_count"]) == list(np.bincount(labels))
    assert (
        np.abs(
            [points[labels == label].mean(axis=0) for label in range(5)] - centroids
        ).max()
        <= 0.1
    )
    quantile_groups = np.array_split(points[points.sum(axis=1).argsort()], 5)
    assert distances.min(axis=1).sum() <= sum(
        np.square(group - group.mean(axis=0)).sum() for group in quantile_groups
    )


@pytest.mark.parametrize("distinct, clusters", [(1, 1), (3, 3), (7, 5)])
def test_pillar_clusters_handle_few_or_nearly_identical_points(
    spark, distinct, clusters
):
    rows = [
        dict(zip(SCORE_COLUMNS, (305.0 + i, 300.0, 300.0))) for i in range(distinct)
    ] * 3
    counts = [
        row["company_count"]
        for row in records(
            segments.pillar_clusters(score_ratings(ratings(spark, *rows)))
        )
    ]
    assert (len(counts), sum(counts), min(counts) > 0) == (clusters, len(rows), True)


def test_vector_cells_converge(spark, filled_dir):
    vectors = brute_force.load_valid_embeddings(filled_dir, "stored_chunks")
    cells_pdf = table(learning.vector_cells(spark, filled_dir)).sort_values("chunk_id")
    assert list(cells_pdf["chunk_id"]) == sorted(vectors)
    assert list(cells_pdf["cell"].unique()) == list(range(1, 17))
    points = np.array([vectors[chunk_id] for chunk_id in cells_pdf["chunk_id"]])
    labels = cells_pdf["cell"].to_numpy() - 1
    distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(16)])
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.allclose(cells_pdf["distance"], assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert len(
        {(point.tobytes(), label) for point, label in zip(points, labels)}
    ) == len(np.unique(points, axis=0))


def test_nearly_identical_embeddings_get_separate_cells(spark):
    vectors = [[1.0, 1e-12], [1.0, 2e-12]]
    chunks_df = make_dataframe(
        spark,
        [{"chunk_id": i, "embedding": vector} for i, vector in enumerate(vectors)],
        STORED_CHUNKS,
    )
    assert collect_row_counts(
        segments.vector_cells(chunks_df, dimensions=2).members, "cell"
    ) == {(1,): 1, (2,): 1}


def test_pillar_weights_match_least_squares(spark, filled_dir):
    ratings_pdf = brute_force.load_scored_ratings(filled_dir)
    for measure, bounds in SCORE_BOUNDS.items():
        ratings_pdf = ratings_pdf[ratings_pdf[f"{measure}_score"].between(*bounds)]
    industries = {
        name: group
        for name, group in ratings_pdf.groupby("industry")
        if len(group) >= 30
    }
    for row in records(learning.pillar_weights(spark, filled_dir)):
        scores = industries.pop(row["industry"])[list(SCORE_COLUMNS)].to_numpy()
        coefficients, (rss,), *_ = np.linalg.lstsq(scores[:, :3], scores[:, 3])
        assert [row[f"{pillar}_weight"] for pillar in PILLARS] == pytest.approx(
            coefficients, abs=1e-9
        )
        assert (row["row_count"], row["rmse"]) == (
            len(scores),
            round((rss / len(scores)) ** 0.5, 2),
        )
    assert not industries


def test_pillar_weights_are_null_only_for_rank_deficient_input(spark):
    scores_by_industry = {
        "plain sum": [(300 + i, 200 + i * i % 17, 150 + i * 7 % 31) for i in range(30)],
        "barely unique": [(700, 450, 380)] * 28 + [(701, 450, 380), (700, 451, 380)],
        "all equal": [(301, 203, 157)] * 30,
        "dependent": [
            (300 + i + i * i % 17, 200 + i * i % 17, 100 + i) for i in range(30)
        ],
        "too few": [(300, 200, 150)] * 29,
    }
    rows = [
        dict(zip(SCORE_COLUMNS, (*row, sum(row))), industry=name)
        for name, rows in scores_by_industry.items()
        for row in rows
    ]
    assert set(
        collect_row_counts(weights.pillar_weights(clean_ratings(ratings(spark, *rows))))
    ) == {
        ("plain sum", 30, 1.0, 1.0, 1.0, 0.0),
        ("barely unique", 30, 1.0, 1.0, 1.0, 0.0),
        ("all equal", 30, None, None, None, None),
        ("dependent", 30, None, None, None, None),
    }


def test_grade_model_beats_bucketed_mode_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    cleaned_df = inputs.load_cleaned_ratings(spark, data_dir)
    predictions_df, report = grades.predict_total_grade(cleaned_df, str(tmp_path))
    predictions_pdf = table(predictions_df).assign(
        hundred=lambda pdf: pdf["total_score"] // 100
    )
    assert (
        len(predictions_pdf)
        == brute_force.load_scored_ratings(data_dir)["total_score"].count()
    )
    expected_held_out = [
        ticker is not None and hashlib.md5(ticker.encode()).hexdigest()[0] in "012"
        for ticker in predictions_pdf["ticker"]
    ]
    assert list(predictions_pdf["held_out"]) == expected_held_out and set(
        predictions_pdf["predicted_grade"]
    ) <= set(GRADE_SCALE)

    train_pdf, holdout_pdf = (
        split
        for _, split in predictions_pdf.dropna(subset="given_grade").groupby("held_out")
    )
    mode_by_bucket = train_pdf.groupby("hundred")["given_grade"].agg(
        lambda labels: labels.mode()[0]
    )
    accuracy = (holdout_pdf["predicted_grade"] == holdout_pdf["given_grade"]).mean()
    assert (
        accuracy
        >= (
            holdout_pdf["hundred"].map(mode_by_bucket) == holdout_pdf["given_grade"]
        ).mean()
    )
    assert report == {"held_out_rows": len(holdout_pdf), "accuracy": accuracy}
    assert json.loads((tmp_path / "report.json").read_text()) == report

    perturbed_df = cleaned_df.withColumn(
        "total_grade", when(is_held_out(), "AAA").otherwise(col("total_grade"))
    )
    rerun_df = grades.predict_total_grade(perturbed_df, str(tmp_path)).rows
    assert_same_rows(rerun_df.drop("given_grade"), predictions_df.drop("given_grade"))


def test_environment_model_beats_mean_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    cleaned_df = inputs.load_cleaned_ratings(spark, data_dir)
    predictions_df, report = environment.expected_environment_score(
        cleaned_df, str(tmp_path)
    )
    train_pdf, holdout_pdf = (
        split for _, split in table(predictions_df).groupby("held_out")
    )
    mae = (
        (holdout_pdf["environment_score"] - holdout_pdf["expected_score"]).abs().mean()
    )
    assert (
        mae
        <= 0.85
        * (holdout_pdf["environment_score"] - train_pdf["environment_score"].mean())
        .abs()
        .mean()
    )
    assert report["mean_absolute_error"] == pytest.approx(mae)

    perturbed_score = when(is_held_out(), 700.0).otherwise(col("environment_score"))
    perturbed_df = cleaned_df.withColumn("environment_score", perturbed_score)
    rerun_df = environment.expected_environment_score(perturbed_df, str(tmp_path)).rows
    assert_same_rows(
        rerun_df.drop("environment_score"), predictions_df.drop("environment_score")
    )


def test_theme_model_beats_majority_baseline_and_ignores_holdout_labels_case_and_padding(
    spark, data_dir, tmp_path
):
    questions_df = read_table(spark, data_dir, "chat_questions")
    predictions_df, report = themes.classify_questions(questions_df, str(tmp_path))
    train_pdf, holdout_pdf = (
        split
        for _, split in table(predictions_df).dropna(subset="theme").groupby("held_out")
    )
    assert (
        report["accuracy"]
        == (holdout_pdf["predicted_theme"] == holdout_pdf["theme"]).mean()
    )
    assert (
        report["accuracy"]
        >= 0.2 + (holdout_pdf["theme"] == train_pdf["theme"].mode()[0]).mean()
    )

    perturbed_df = questions_df.selectExpr(
        "question_id",
        "if(question_id % 5 = 0, 'leaked', theme) AS theme",
        "' ' || translate(question, 'aeiouWH', 'AEIOUwh') || '\n' AS question",
    )
    assert_same_rows(
        themes.classify_questions(perturbed_df, str(tmp_path)).rows.drop("theme"),
        predictions_df.drop("theme"),
    )


def test_downgrade_model_meets_auc_and_calibration_targets_without_lookahead(
    spark, data_dir, tmp_path
):
    updates_df = inputs.updates(spark, data_dir)
    predictions_df, report = downgrades.predict_downgrades(
        updates_df, learning.MONITORING_START, str(tmp_path)
    )
    labels_sql = f"""
        SELECT update_id, ticker, score,
            lead(score) OVER (PARTITION BY ticker ORDER BY published_at, update_id)
                < least(floor(score / 25) * 25, 75) AS downgraded
        FROM {VALID_UPDATES} WHERE score IS NOT NULL QUALIFY score >= 25 AND published_at >= '2026-10-01'"""
    assert_same_rows(predictions_df.drop("probability"), run_sql(data_dir, labels_sql))

    labelled_pdf = table(predictions_df.dropna())
    auc = area_under_roc(labelled_pdf["downgraded"], labelled_pdf["probability"])
    band_floors = np.minimum(labelled_pdf["score"] // 25 * 25, 75)
    assert (
        auc
        >= area_under_roc(
            labelled_pdf["downgraded"], band_floors - labelled_pdf["score"]
        )
        - 0.03
    )
    assert (
        abs(labelled_pdf["probability"].mean() - labelled_pdf["downgraded"].mean())
        <= 0.05
    )
    assert report["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    truncated_df = updates_df.where(
        col("published_at") < learning.MONITORING_START + timedelta(days=9)
    )
    early_predictions = downgrades.predict_downgrades(
        truncated_df, learning.MONITORING_START, str(tmp_path)
    ).rows
    early_predictions, final_predictions = (
        dict(collect_row_counts(df, "update_id", "probability").keys())
        for df in (early_predictions, predictions_df)
    )
    assert early_predictions == pytest.approx(
        {update_id: final_predictions[update_id] for update_id in early_predictions}
    )


PREDICTION_COLUMNS = {
    learning.predict_total_grade: "predicted_grade",
    learning.expected_environment_score: "expected_score",
    learning.classify_questions: "predicted_theme",
    learning.predict_downgrades: "probability",
}


@pytest.mark.parametrize("query", PREDICTION_COLUMNS, ids=lambda query: query.__name__)
def test_edge_case_rows_have_non_null_predictions(spark, awkward_dir, query):
    predictions = table(query(spark, awkward_dir))[PREDICTION_COLUMNS[query]]
    assert len(predictions) and predictions.notna().all()


@pytest.mark.parametrize(
    "query",
    [
        *PREDICTION_COLUMNS,
        learning.pillar_clusters,
        learning.vector_cells,
        learning.pillar_weights,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_predictions_are_null_without_training_rows_and_constant_with_one(
    spark, tmp_path
):
    unlabelled = {
        "social_score": 300.0,
        "governance_score": 300.0,
        "total_score": 900.0,
    }
    labelled = unlabelled | {"environment_score": 400.0, "total_grade": "BB"}
    for rows, grade, score in (
        ([unlabelled], None, None),
        ([unlabelled, labelled], "BB", 400.0),
    ):
        cleaned_df = clean_ratings(ratings(spark, *rows))
        assert set(
            collect_row_counts(
                grades.predict_total_grade(cleaned_df, f"{tmp_path}/a").rows,
                "predicted_grade",
            )
        ) == {(grade,)}
        predictions_df = environment.expected_environment_score(
            cleaned_df, f"{tmp_path}/b"
        ).rows
        assert set(collect_row_counts(predictions_df, "expected_score")) == {(score,)}
