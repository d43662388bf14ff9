"""Exact ranking and count queries for questions that cannot be answered from a few retrieved chunks.

Every function takes scored or enriched ratings. Input rows are not deduplicated before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from trefoil.functions.numbers import (
    from_hundredths,
    to_hundredths,
    percent_of,
    rounded_mean_score,
    score_difference,
)
from trefoil.functions.scores import PILLAR_LABELS
from trefoil.functions.text import ticker_mentions
from trefoil.operators.enrich import with_pillar_extremes
from trefoil.operators.ranking import INDUSTRY, count_ranked_higher
from trefoil.operators.relational import join_lookup, first_row, top_k_per_group
from trefoil.rules import LOW_RISK
from trefoil.schemas import RISK_COLUMN, SCORE_COLUMN
from trefoil.sources.scratch import with_size_stats


def industry_leaders(ratings: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return the rows ranked up to `max_rank` in each industry by raw total, with their gap to the leader.

    Ties make the result size unbounded, so ranks are computed on distinct totals and joined back.
    """
    scored = _select_industry_scores(ratings, "total_score")
    counts = scored.groupBy("industry", "total_score", "score").count()
    top_scores = top_k_per_group(
        counts, INDUSTRY, [desc("total_score")], max_rank
    ).select(
        "industry",
        "total_score",
        (count_ranked_higher(INDUSTRY, "total_score") + 1).alias("industry_rank"),
        score_difference(
            F.max("score").over(Window.partitionBy("industry")), "score"
        ).alias("gap_to_leader"),
    )
    leaders = join_lookup(
        scored,
        top_scores.filter(col("industry_rank") <= max_rank),
        ["industry", "total_score"],
        "inner",
    )
    return leaders.select(
        "industry", "industry_rank", "ticker", "name", "score", "gap_to_leader"
    )


def weakest_governance(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the bottom `k` rows by governance score, each with its industry's mean governance score."""
    company_cols = ("ticker", "name", "industry")
    governance = col("governance_score_normalized").alias("governance")
    scored = ratings.select(*company_cols, governance).dropna(subset=["governance"])
    sort_order = [col("governance"), *map(asc_nulls_last, company_cols)]
    position = row_number().over(Window.orderBy(*sort_order)).cast("long")
    bottom_k = scored.orderBy(*sort_order).limit(k).withColumn("position", position)
    means = scored.groupBy("industry").agg(
        rounded_mean_score("governance").alias("industry_governance")
    )
    return bottom_k.join(means, "industry", "left").select(
        "position", *company_cols, "governance", "industry_governance"
    )


def low_risk_industries(ratings: DataFrame) -> DataFrame:
    """Rank industries with low-risk companies by low-risk count, and add their share of all low-risk companies."""
    counts = ratings.groupBy("industry").agg(
        count_if(col(RISK_COLUMN) == LOW_RISK).alias("low_risk_count"),
        count("*").alias("company_count"),
    )
    rank_window = Window.orderBy(desc("low_risk_count"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.filter(col("low_risk_count") > 0).withColumns(
        {
            "pct_low_risk": percent_of("low_risk_count", "company_count"),
            "pct_of_all_low_risk": percent_of(
                "low_risk_count", F.sum("low_risk_count").over(total_window)
            ),
            "rank": rank().over(rank_window).cast("long"),
        }
    )


def above_average_companies(ratings: DataFrame) -> DataFrame:
    """Return the rows above their industry's rounded mean, with the margin and the percentage of peers outscored."""
    scored = _select_industry_scores(ratings)
    industry_window = Window.partitionBy("industry")
    peer_count = F.sum("count").over(industry_window)
    count_below = F.sum("count").over(industry_window.orderBy("score")) - col("count")
    mean = from_hundredths(
        F.sum(to_hundredths("score") * col("count")).over(industry_window) / peer_count
    )
    above_avg_scores = (
        scored.groupBy("industry", "score")
        .count()
        .select(
            "industry",
            "score",
            mean.alias("industry_avg_score"),
            percent_of(count_below, peer_count).alias("pct"),
        )
        .filter(col("score") > col("industry_avg_score"))
    )
    return join_lookup(scored, above_avg_scores, ["industry", "score"], "inner").select(
        *scored.columns,
        "industry_avg_score",
        score_difference("score", "industry_avg_score").alias("margin"),
        col("pct").alias("pct_outscored"),
    )


def pillar_strength_mix(ratings: DataFrame) -> DataFrame:
    """Count how often each pillar is a company's strongest and how often its weakest, per industry."""
    pillar_counts = (
        struct(
            lit(label).alias("pillar"),
            count_if(col("strongest_pillar") == label).alias("strongest_count"),
            count_if(col("weakest_pillar") == label).alias("weakest_count"),
        )
        for label in PILLAR_LABELS
    )
    return (
        with_pillar_extremes(ratings)
        .groupBy("industry")
        .agg(
            count("strongest_pillar").alias("rated"),
            array(*pillar_counts).alias("tallies"),
        )
        .filter(col("rated") > 0)
        .select("industry", inline("tallies"))
    )


def exchange_industry_rollup(ratings: DataFrame) -> DataFrame:
    """Roll up counts and mean score by exchange and industry, by exchange, and overall; `grain` marks the level."""
    grain = when(grouping("exchange") == 1, "total").when(
        grouping("industry") == 1, "exchange"
    )
    metrics = ratings.rollup("exchange", "industry").agg(
        grain.otherwise("industry").alias("grain"),
        count("*").alias("company_count"),
        rounded_mean_score(SCORE_COLUMN).alias("avg_score"),
        count_if(col(RISK_COLUMN) == LOW_RISK).alias("low_risk_count"),
    )
    return metrics.select(
        "grain", "exchange", "industry", "company_count", "avg_score", "low_risk_count"
    )


def look_up_companies(questions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the name, score and risk band of the highest-scoring rating for each ticker in a question."""
    mentions = questions.select(
        "question_id", explode(ticker_mentions("question")).alias("ticker")
    )
    companies = ratings.selectExpr(
        "ticker", "name", f"{SCORE_COLUMN} AS score", f"{RISK_COLUMN} AS risk"
    )
    best_rating = first_row(
        [-col("score"), col("name")], ["name", "score", "risk"]
    ).alias("best")
    # Spark pushes this semi-join below the aggregation if the candidate tickers can be broadcast.
    candidate_tickers = with_size_stats(mentions.select("ticker").distinct())
    matched_ratings = (
        companies.groupBy("ticker")
        .agg(best_rating)
        .join(candidate_tickers, "ticker", "left_semi")
    )
    return join_lookup(mentions, matched_ratings, ["ticker"], "inner").select(
        "question_id", "ticker", "best.*"
    )


def _select_industry_scores(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    df = ratings.select(
        "ticker", "name", "industry", col(SCORE_COLUMN).alias("score"), *extra_cols
    )
    return df.dropna(subset=["industry", "score"])
