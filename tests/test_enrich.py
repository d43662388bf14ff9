"""Tests for enrichment and marts, using twelve synthetic companies with hand-computed expected results."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, expr, lit, rank, sin

from tests.helpers import (
    assert_same_rows,
    ratings,
    records,
    collect_row_counts,
    parse_utc,
)
from trefoil.operators import marts
from trefoil.operators.enrich import Run, enrich_ratings
from trefoil.rules import SCORE_BOUNDS, ScoringRules
from trefoil.schemas import ENRICHED_RATINGS, RAW_RATINGS, RISK_COLUMN, SCORE_COLUMN

RUN = Run.at(datetime(2026, 6, 1, 6))

EDGE_CASES = """\
ticker,industry,environment_score,social_score,governance_score,total_score,total_grade,last_processing_date
" aaa ","Tech ",719,667,475,1536,AAA,19-04-2022
bbb,Tech,500,400,402,1302," a ",1-4-2022
ccc,Tech,500,500,302,1302,AA,19-04-2022
ddd,Tech,600,401,300,1301,BBB,2022-04-19
eee,Energy,400,368,300,1068,BBB,19-04-2022
fff,Energy,,300,200,834,BB,19-04-2022
ggg,Energy,200,160,475,833,B,19-04-2022
hhh,Energy,,,,,,31-02-2022
iii,N/A,300,300,300,900,C,19-04-2022
jjj,Retail,100,200,200,500,CCC,19-04-2022
kkk,Utilities,700,458,375,1533,A,19-04-2022
lll,Utilities,201,201,200,602,B,19-04-2022
"""


def test_industry_rank_matches_window_rank_for_distinct_scores(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    null_columns = {field.name: lit(None).cast(field.dataType) for field in RAW_RATINGS}
    overrides = {
        "industry": expr("string(least(id % 4, 2))"),
        "total_score": 900 + sin("id"),
    }
    raw_df = spark.range(3000).withColumns(null_columns | overrides)
    enriched_df = enrich_ratings(raw_df, RUN).select(
        "industry", "total_score", "industry_rank"
    )
    window_rank = rank().over(
        Window.partitionBy("industry").orderBy(desc("total_score"))
    )
    assert_same_rows(enriched_df, enriched_df.withColumn("industry_rank", window_rank))


def test_normalizes_headers_and_allows_missing_link_columns(spark):
    raw_df = ratings(spark, {"ticker": "a", "total_score": 1068.0}).drop("logo", "cik")
    unnormalized_df = raw_df.toDF(*(f" {name.upper()} " for name in raw_df.columns))
    assert records(
        enrich_ratings(unnormalized_df, RUN).select("ticker", SCORE_COLUMN)
    ) == [{"ticker": "A", SCORE_COLUMN: 50.0}]


def test_applies_custom_scoring_rules(spark):
    rules = ScoringRules(
        SCORE_BOUNDS | {"total": (0, 1000)}, {"GOLD": 3}, (90, 60, 30), "Very High Risk"
    )
    enriched_df = enrich_ratings(
        ratings(spark, {"total_score": 800.0, "total_grade": "gold"}, {}), RUN, rules
    )
    expected = {(80.0, "Medium Risk", 3), (None, "Very High Risk", 0)}
    assert (
        set(
            collect_row_counts(
                enriched_df, SCORE_COLUMN, RISK_COLUMN, "total_grade_numeric"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"bounds": {"total": (0, 1)}},
        {"bounds": SCORE_BOUNDS | {"total": (5, 5)}},
        {"risk_floors": (25, 50, 75)},
    ],
)
def test_rejects_invalid_scoring_rules(fields):
    with pytest.raises(ValueError):
        ScoringRules(**fields)


def test_run_date_uses_utc():
    local_time = datetime(2026, 5, 31, 22, tzinfo=timezone(timedelta(hours=-8)))
    assert Run.at(local_time) == RUN
