"""One small test case per report, with hand-calculated expected results. The companies are fictional."""

from datetime import date

import pytest

from tests.helpers import (
    denormalize_total,
    collect_row_counts,
    update,
    parse_utc,
    write_tables,
)
from trefoil.operators import ranking
from trefoil.plans import dashboard, history, inputs, models

JUNE, AUGUST = date(2026, 6, 1), date(2026, 8, 1)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    def make_rating(ticker, industry, score, grade, processing_date=None):
        score_fields = {
            "total_score": score and denormalize_total(score),
            "total_grade": grade,
        }
        return {
            "ticker": ticker,
            "industry": industry,
            "last_processing_date": processing_date,
            **score_fields,
        }

    updates = [
        update(1, "a", "2026-06-01", denormalize_total(80), industry="Tech"),
        update(2, "A ", "2026-06-30", denormalize_total(60.01), industry="Tech"),
        update(3, "a", "2026-06-30", denormalize_total(60.01), industry="Tech"),
        update(4, "b", "2026-06-15", denormalize_total(50), industry="Tech"),
        update(5, "a", "2026-08-05", None, industry="Tech"),
        update(6, "a", "2026-08-10", denormalize_total(20), industry="Oil"),
        update(7, "n", "2026-08-20", denormalize_total(90), industry="Oil"),
    ]
    csv_lines = [
        "ticker,total_score",
        f"a,{denormalize_total(80)}",
        f"B,{denormalize_total(45)}",
        "c,N/A",
        f"n,{denormalize_total(10)}",
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        ratings=[
            make_rating("a", "Tech", 80, "AA", "1-5-2026"),
            make_rating(" A", "Tech ", 79.999, " aa", "02-05-2026"),
            make_rating("b", "Tech", 40, "AA", "31-2-2026"),
            make_rating("c", "Oil", 70, "AA"),
            make_rating("d", "Oil", None, "NR"),
            make_rating(None, None, 10, None),
        ],
        rating_updates=[*updates, updates[1], update(8, "a", None, 0.0)],
        rating_csv_lines=[
            {"line_id": n, "file_name": "a.csv", "line": line}
            for n, line in enumerate(csv_lines)
        ],
        chat_questions=[
            {
                "question_id": 1,
                "asked_at": parse_utc("2026-06-30"),
                "question": "Is a better than B, or n?",
            },
            {
                "question_id": 2,
                "asked_at": parse_utc("2026-08-06"),
                "question": "And A?",
            },
        ],
        filter_selections=[
            {"selection_id": 1},
            {"selection_id": 2, "risk": "Low Risk"},
        ],
    )
    return lambda query, *columns: sorted(
        collect_row_counts(query(spark, data_dir), *columns).elements(), key=str
    )


def test_score_changes(result):
    assert result(history.score_changes) == [
        (2, "A", parse_utc("2026-06-30"), parse_utc("2026-06-01"), 60.01, 80.0, -19.99),
        (6, "A", parse_utc("2026-08-10"), parse_utc("2026-06-30"), 20.0, 60.01, -40.01),
    ]


def test_rolling_scores(result):
    assert result(history.rolling_scores)[:3] == [
        ("A", JUNE, 80.0, 1, 80.0, 80.0, 80.0),
        ("A", date(2026, 6, 30), 60.01, 3, 60.01, 80.0, 66.67),
        ("A", date(2026, 8, 10), 20.0, 1, 20.0, 20.0, 20.0),
    ]


def test_monthly_industry_trend(result):
    assert result(history.monthly_industry_trend) == [
        (JUNE, "Tech", 2, 55.01, None),
        (AUGUST, "Oil", 2, 55.0, None),
        (AUGUST, "Tech", 1, 50.0, -5.01),
    ]


def test_risk_migration(result):
    expected = [
        ("Medium Risk", "Medium Risk", 1, 0.5),
        ("Medium Risk", "Very High Risk", 1, 0.5),
    ]
    assert result(history.risk_migration) == expected


def test_rank_movers(result):
    expected = [
        ("A", 80.0, 20.0, 1, 4, -3),
        ("B", 40.0, 50.0, 3, 3, 0),
        ("C", 70.0, 70.0, 2, 2, 0),
    ]
    assert result(history.rank_movers) == expected


def test_delivery_diff(result):
    assert result(history.delivery_diff) == [
        ("B", "changed", 40.0, 45.0, 5.0),
        ("C", "changed", 70.0, None, None),
        ("D", "missing", None, None, None),
        ("N", "added", None, 10.0, None),
    ]


def test_ratings_as_of_question_time(result):
    actual = result(
        history.ratings_when_asked, "question_id", "ticker", "update_id", "risk"
    )
    assert actual == [
        (1, "A", 3, "Medium Risk"),
        (1, "B", 4, "Medium Risk"),
        (2, "A", 5, "Unknown"),
    ]


def test_grade_score_ranges(result):
    assert result(models.grade_score_ranges)[2:] == [
        ("social", 0, 6, None, None, None),
        ("total", 0, 2, 10.0, 10.0, 10.0),
        ("total", 6, 4, 40.0, 75.0, 80.0),
    ]


def test_rank_reconciliation(result):
    assert result(models.rank_reconciliation) == [
        ("A", "Tech", 80.0, 2, 1, "rounding"),
        ("D", "Oil", None, None, 2, "no_score"),
        (None, None, 10.0, None, 1, "no_industry"),
    ]


@pytest.mark.parametrize(
    ("operator", "column", "expected"),
    [
        (ranking.with_overall_rank, "overall_rank", [1, 1, 4, 3, 6, 5]),
        (ranking.with_industry_rank, "industry_rank", [1, 2, 3, 1, None, None]),
        (ranking.with_industry_rank_recalc, "industry_rank_recalc", [1, 1, 3, 1, 2, 1]),
        (
            ranking.with_industry_average,
            "industry_avg_score",
            [66.67, 66.67, 66.67, 70.0, 70.0, None],
        ),
    ],
)
def test_ranking_operator_in_isolation(result, operator, column, expected):
    actual = result(lambda *args: operator(inputs.scored(*args)), "ticker", column)
    assert actual == list(zip([*"AABCD", None], expected))


def test_dedupe_ratings(result):
    assert result(
        models.dedupe_ratings,
        "ticker",
        "total_score",
        "last_processing_date",
        "n_records",
    ) == [
        ("A", denormalize_total(79.999), date(2026, 5, 2), 2),
        ("B", denormalize_total(40), None, 1),
        ("C", denormalize_total(70), None, 1),
        ("D", None, None, 1),
    ]


def test_top_industries(result):
    assert result(dashboard.top_industries) == [
        (1, "Oil", 70.0, 2),
        (1, "Tech", 200 / 3, 1),
        (2, "Tech", 80.0, 1),
    ]


def test_dashboard_cube(result):
    cube = {row[:3]: row[3:] for row in result(dashboard.dashboard_cube)}
    assert cube["All", "All", "All"] == (6, 56.0, 2, 2)
    assert cube["Tech", "All", "AA"] == (2, 60.0, 1, 1)
    assert cube["Oil", "Unknown", "NR"] == (1, None, 0, 1)
    assert cube["All", "Very High Risk", "All"] == (1, 10.0, 0, 0)
    assert len(cube) == 29
