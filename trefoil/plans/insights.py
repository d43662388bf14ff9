"""Queries that compare companies with their peers, and industries and markets with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import benchmarks, insights
from trefoil.operators.listings import link_listings
from trefoil.operators.peers import find_pillar_peers
from trefoil.plans import inputs
from trefoil.sources.tables import read_table


def industry_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies ranked in each industry's top ten, with their score gap to the leader."""
    return insights.industry_leaders(inputs.scored(spark, data_dir))


def weakest_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest governance scores with their industry means."""
    return insights.weakest_governance(inputs.scored(spark, data_dir))


def low_risk_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by their number of low-risk companies."""
    return insights.low_risk_industries(inputs.scored(spark, data_dir))


def above_average_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies scoring above their industry mean, with the margin and percentage of peers outscored."""
    return insights.above_average_companies(inputs.scored(spark, data_dir))


def pillar_strength_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pillar is the strongest and the weakest, per industry."""
    return insights.pillar_strength_mix(inputs.scored(spark, data_dir))


def exchange_industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by exchange and industry, with subtotals and a grand total."""
    return insights.exchange_industry_rollup(inputs.scored(spark, data_dir))


def question_company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ratings for the companies mentioned in chat questions by exact ticker match."""
    return insights.look_up_companies(
        read_table(spark, data_dir, "chat_questions"), inputs.scored(spark, data_dir)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate deciles, quartiles and median of each score, per industry."""
    return benchmarks.score_quantiles(inputs.scored(spark, data_dir))


def clipped_industry_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute industry means before and after sigma clipping, which drops outliers such as mistyped scores."""
    return benchmarks.clipped_industry_means(inputs.scored(spark, data_dir))


def approx_pillar_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's exact five nearest neighbors within its industry, without comparing all pairs."""
    return find_pillar_peers(inputs.scored(spark, data_dir))


def link_company_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticker to its issuer by linking listings that share a CIK or website URL."""
    return link_listings(read_table(spark, data_dir, "ratings"))
