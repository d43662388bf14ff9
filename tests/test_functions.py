import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.helpers import parse_utc
from trefoil.functions import dates, numbers, scores, text
from trefoil.rules import SCORE_BOUNDS


@pytest.fixture
def evaluate(spark):
    def apply(function, data_type, values):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return df.select(function(col("value"))).toArrow().column(0).to_pylist()

    return apply


CASES = {
    "strip_text": (
        text.strip_text,
        "string",
        {
            " a b ": "a b",
            "\t\n\xa0\u3000x\u2028\x85": "x",
            "\u200bx": "\u200bx",
            " ": "",
            None: None,
        },
    ),
    "clean_ticker": (
        text.clean_ticker,
        "string",
        {" brk.b\n": "BRK.B", "éa": "ÉA", "": "", None: None},
    ),
    "clean_exchange": (
        text.clean_exchange,
        "string",
        {' " A, B " ': " A, B ", 'a"b': "ab", None: None},
    ),
    "is_blank": (
        text.is_blank,
        "string",
        {None: True, "": True, text.WHITE_SPACE: True, " x ": False},
    ),
    "ticker_mentions": (
        text.ticker_mentions,
        "string",
        {"ab, $AB c1é2ß": ["AB", "C1", "2"], "?": [], None: None},
    ),
    "finite": (
        numbers.finite,
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    ),
    "parse_number": (
        numbers.parse_number,
        "string",
        {
            " 12 ": 12.0,
            "-.5": -0.5,
            "1e2": 100.0,
            "1,5": None,
            "12d": None,
            "0x10": None,
            "inf": None,
            "1e999": None,
        },
    ),
    "format_score": (
        numbers.format_score,
        "double",
        {
            48.0: "48.0/100",
            48.05: "48.1/100",
            -1.25: "-1.3/100",
            -0.04: "0.0/100",
            None: None,
        },
    ),
    "score_text": (
        numbers.score_text,
        "double",
        {
            75.0: "75.0",
            47.34: "47.34",
            -0.01: "-0.01",
            12345678.9: "12345678.9",
            2e7: "20000000.0",
            None: None,
        },
    ),
    "parse_processing_date": (
        dates.parse_processing_date,
        "string",
        {"1-4-2022": date(2022, 4, 1), "29-02-2024": date(2024, 2, 29)}
        | dict.fromkeys(
            [
                "29-02-2023",
                "2022-04-01",
                "1-4-22",
                "1-4-2022 ",
                "1-4-2022\n",
                "001-4-2022",
                "",
                None,
            ]
        ),
    ),
    "parse_utc_timestamp": (
        dates.parse_utc_timestamp,
        "string",
        {"2026-05-27T06:00:27.5": parse_utc("2026-05-27 06:00:27.5")}
        | dict.fromkeys(
            ["2026-05-27", "2026-05-27T06:00:27Z", "2026-02-30T06:00:27", "NaT"]
        ),
    ),
    "utc_day": (
        dates.utc_day,
        "timestamp",
        {
            parse_utc("2026-06-30 23:59:59.999999"): date(2026, 6, 30),
            parse_utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
        },
    ),
    "grade_ordinal": (
        scores.grade_ordinal,
        "string",
        {"AAA": 7, " bbb\t": 4, "CCC": 1, "A+": 0, "": 0, None: 0},
    ),
    "risk_band": (
        scores.risk_band,
        "double",
        {75.0: "Low Risk", 74.99: "Medium Risk", 50.0: "Medium Risk", 25.0: "High Risk"}
        | {24.99: "Very High Risk", -3.0: "Very High Risk", None: "Unknown"},
    ),
    "band_floor": (
        scores.band_floor,
        "double",
        {900.0: 75.0, 50.0: 50.0, 49.99: 25.0, 24.99: None, None: None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_function_handles_edge_cases(evaluate, name):
    function, data_type, expected = CASES[name]
    assert evaluate(function, data_type, expected) == list(expected.values())


@pytest.mark.parametrize("low, high", SCORE_BOUNDS.values())
def test_scale_score_matches_exact_half_even_rounding(evaluate, low, high):
    raw_scores = [i / 4 for i in range(-4, 8000)]
    expected = [
        float(round((Fraction(value) - low) / (high - low) * 100, 2))
        for value in raw_scores
    ]
    assert (
        evaluate(
            lambda value: scores.scale_score(value, low, high), "double", raw_scores
        )
        == expected
    )


def test_score_text_avoids_negative_zero(evaluate):
    formatted = evaluate(
        lambda value: numbers.score_text(scores.scale_score(value, 600, 1536)),
        "double",
        [599.99],
    )
    assert formatted == ["0.0"]


def test_score_text_uses_shortest_repr_for_plausible_scores(spark):
    formatted = (
        spark.range(-20_000, 200_000)
        .select(numbers.score_text(col("id") / 100))
        .toArrow()
        .column(0)
    )
    assert formatted.to_pylist() == [
        repr(value / 100) for value in range(-20_000, 200_000)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("sign", [1, -1])
def test_mean_rounds_half_away_from_zero_regardless_of_partitioning(
    spark, partitions, sign
):
    df = spark.range(0, 2000, numPartitions=partitions).selectExpr(
        f"{sign} * if(id % 2 = 0, 0.21D, 99.68D) AS score"
    )
    assert df.agg(numbers.rounded_mean_score("score")).first()[0] == sign * 49.95


def test_mean_does_not_overflow_on_extreme_scores(evaluate):
    assert evaluate(numbers.rounded_mean_score, "double", [1e30, 3e30]) == [
        pytest.approx(2e30)
    ]
