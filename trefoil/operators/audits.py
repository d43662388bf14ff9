"""Audit the scoring methodology against the data: score bounds, grades, ranks and rating freshness.

Every function takes scored ratings and counts rows without deduplicating them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_diff,
    inline,
    lit,
    struct,
    when,
)

from trefoil.functions.numbers import to_hundredths
from trefoil.functions.scores import grade_ordinal
from trefoil.operators.ranking import with_ranking_columns
from trefoil.rules import DEFAULT_RULES, MEASURES, ScoringRules
from trefoil.schemas import SCORE_COLUMN


def score_bounds_audit(
    ratings: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count nulls and values outside the scaling bounds for each raw score, and report its min and max."""
    findings = []
    for measure, (low, high) in rules.bounds.items():
        score = col(f"{measure}_score")
        findings.append(
            struct(
                lit(measure).alias("pillar"),
                lit(float(low)).alias("low"),
                lit(float(high)).alias("high"),
                count(score).alias("scored_count"),
                count_if(score.isNull()).alias("missing_count"),
                count_if(score < low).alias("below_count"),
                count_if(score > high).alias("above_count"),
                F.min(score).alias("observed_min"),
                F.max(score).alias("observed_max"),
            )
        )
    return ratings.agg(array(*findings).alias("findings")).select(inline("findings"))


def grade_score_ranges(
    ratings: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the min, median and max normalized score per pillar and grade.

    The median is exact. It is computed from cumulative counts per score to avoid collecting each group's values.
    """
    pillar_structs = (
        struct(
            lit(measure).alias("pillar"),
            col(f"{measure}_grade").alias("grade"),
            col(f"{measure}_score_normalized").alias("score"),
        )
        for measure in MEASURES
    )
    counts = (
        ratings.select(inline(array(*pillar_structs)))
        .groupBy("pillar", "grade", "score")
        .count()
    )

    grade_window = Window.partitionBy("pillar", "grade_numeric")
    scored_count = when(col("score").isNotNull(), col("count"))
    midpoint_offset = F.sum(scored_count).over(
        grade_window.orderBy("score")
    ) * 2 - F.sum(scored_count).over(grade_window)
    lower_median = F.min(when(col("past_half") >= 0, to_hundredths("score")))
    upper_median = F.min(when(col("past_half") > 0, to_hundredths("score")))
    return (
        counts.withColumn("grade_numeric", grade_ordinal("grade", rules.grades))
        .withColumn("past_half", midpoint_offset)
        .groupBy("pillar", "grade_numeric")
        .agg(
            F.sum("count").alias("company_count"),
            F.min("score").alias("min_score"),
            ((lower_median + upper_median) / 200).alias("median_score"),
            F.max("score").alias("max_score"),
        )
    )


def rank_reconciliation(ratings: DataFrame) -> DataFrame:
    """Return rows whose rank by raw total is missing or differs from the company mart's, with the reason."""
    scores = ratings.select("ticker", "industry", "total_score", SCORE_COLUMN)
    reason = when(col("industry").isNull(), "no_industry").when(
        col(SCORE_COLUMN).isNull(), "no_score"
    )
    return (
        with_ranking_columns(scores, "industry_rank", "industry_rank_recalc")
        .filter(~col("industry_rank").eqNullSafe(col("industry_rank_recalc")))
        .select(
            "ticker",
            "industry",
            col(SCORE_COLUMN).alias("score"),
            "industry_rank",
            "industry_rank_recalc",
            reason.otherwise("rounding").alias("reason"),
        )
    )


def rating_freshness(
    ratings: DataFrame, run_date: date, stale_after_days: int = 365
) -> DataFrame:
    """Count undated, future-dated, recent and stale ratings per industry as of `run_date`."""
    age_days = date_diff(lit(run_date), "last_processing_date")
    return ratings.groupBy("industry").agg(
        count_if(age_days.isNull()).alias("undated_count"),
        count_if(age_days < 0).alias("future_count"),
        count_if(age_days.between(0, stale_after_days)).alias("recent_count"),
        count_if(age_days > stale_after_days).alias("stale_count"),
        avg(when(age_days >= 0, age_days)).alias("avg_age_days"),
        F.min("last_processing_date").alias("oldest_date"),
    )
