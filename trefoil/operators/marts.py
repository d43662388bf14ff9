"""The staging model and the company and industry marts built from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    row_number,
    when,
)

from trefoil.functions.numbers import percent_of, rounded_mean_score
from trefoil.operators.enrich import with_above_average
from trefoil.operators.ranking import (
    RANKING_COLUMNS,
    with_industry_average,
    with_ranking_columns,
)
from trefoil.rules import PILLARS, RISK_BANDS
from trefoil.schemas import ENRICHED_RATINGS, RISK_COLUMN, SCORE_COLUMN

STAGING_SELECT = tuple(
    "name AS company_name" if name == "name" else name
    for name in ENRICHED_RATINGS.names
)

COMPANY_MART_COLUMNS = (
    *("ticker", "company_name", "industry", "exchange"),
    *(f"{measure}_score_normalized" for measure in ("total", *PILLARS)),
    *(f"{measure}_grade" for measure in ("total", *PILLARS)),
    *(RISK_COLUMN, "strongest_pillar", "weakest_pillar"),
    *("industry_rank", "industry_avg_score", "above_industry_avg"),
    *("overall_rank", "industry_rank_recalc", "as_of_date"),
)


def build_staging_model(enriched: DataFrame) -> DataFrame:
    """Select the 34 columns of the schema contract, renaming `name` to `company_name`. Fails if any is missing."""
    return enriched.selectExpr(*STAGING_SELECT)


def company_leaderboard(staged: DataFrame) -> DataFrame:
    """Build the company mart: every rating with its overall and industry rank."""
    return with_ranking_columns(staged, "overall_rank", "industry_rank_recalc").select(
        *COMPANY_MART_COLUMNS
    )


def leaderboard_from_ratings(ratings: DataFrame) -> DataFrame:
    """Build the company mart from `with_row_level_columns` output, using one lookup for all ranks and the mean."""
    ranked = with_above_average(with_ranking_columns(ratings, *RANKING_COLUMNS))
    return ranked.withColumnRenamed("name", "company_name").select(
        *COMPANY_MART_COLUMNS
    )


def band_count(band: str) -> Column:
    """Return an aggregate counting the rows in a risk band, aliased after the band (e.g. `low_risk_count`)."""
    return count_if(col(RISK_COLUMN) == band).alias(
        f"{band.lower().replace(' ', '_')}_count"
    )


def industry_score_stats() -> list[Column]:
    """Return aggregates for the row count, the mean of each normalized score, and the min and max total score."""
    return [
        count("*").alias("company_count"),
        rounded_mean_score(SCORE_COLUMN).alias("avg_esg_score"),
        *(
            rounded_mean_score(f"{pillar}_score_normalized").alias(
                f"avg_{pillar}_score"
            )
            for pillar in PILLARS
        ),
        F.min(SCORE_COLUMN).alias("min_esg_score"),
        F.max(SCORE_COLUMN).alias("max_esg_score"),
    ]


def industry_risk_counts() -> list[Column]:
    """Return aggregates counting the rows in each risk band (excluding unscored rows) and the rows above average."""
    return [
        *map(band_count, RISK_BANDS),
        count_if("above_industry_avg").alias("above_avg_count"),
    ]


def industry_summary(staged: DataFrame) -> DataFrame:
    """Build the industry mart in one shuffle: score statistics and risk counts per industry, including null."""
    percentages = {
        "pct_low_risk": percent_of("low_risk_count", "company_count"),
        "pct_above_avg": percent_of("above_avg_count", "company_count"),
    }
    return (
        staged.groupBy("industry")
        .agg(*industry_score_stats(), *industry_risk_counts())
        .withColumns(percentages)
    )


def industry_summary_from_ratings(scored: DataFrame) -> DataFrame:
    """Build the industry mart directly from scored ratings, which requires the industry mean but no ranks."""
    return industry_summary(with_above_average(with_industry_average(scored)))


def reconcile_models(
    staged: DataFrame, company_mart: DataFrame, industry_mart: DataFrame
) -> DataFrame:
    """Report each industry's row count in all three models, with its mean score and top-ranked company."""
    leader_ticker = when(col("industry_rank_recalc") == 1, col("ticker"))
    summaries = (
        staged.groupBy("industry").agg(count("*").alias("staged_rows")),
        company_mart.groupBy("industry").agg(
            count("*").alias("company_mart_rows"),
            F.min("overall_rank").alias("best_overall_rank"),
            F.min(leader_ticker).alias("leader_ticker"),
        ),
        industry_mart.select("industry", "company_count", "avg_esg_score"),
    )
    # Union instead of joining to preserve the null industry and any industry missing from a model.
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    count_cols = ("staged_rows", "company_mart_rows", "company_count")
    metric_cols = (*count_cols, "avg_esg_score", "best_overall_rank", "leader_ticker")
    return unioned.groupBy("industry").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def list_companies(company_mart: DataFrame) -> DataFrame:
    """Sort the company mart by rank. The ticker tiebreaker avoids partition skew when many rows share a rank."""
    return company_mart.orderBy("overall_rank", "ticker")


def list_industries(industry_mart: DataFrame) -> DataFrame:
    """Sort the industry mart by descending mean score and add each row's `position`."""
    rank_window = Window.orderBy(
        desc_nulls_last("avg_esg_score"), asc_nulls_last("industry")
    )
    return industry_mart.withColumn(
        "position", row_number().over(rank_window).cast("long")
    ).orderBy("position")
