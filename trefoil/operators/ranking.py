"""Ranks and peer group averages, computed from a score histogram instead of individual rows.

`rank()` over a window sorts a whole industry, or the whole table, in one task. A rank also equals one
plus the number of rows with a higher score, and normalized scores have two decimals, so the 0-100 range
has at most 10,001 values regardless of the number of companies. The windows here therefore run over
counts per score, and the results are joined back to the rows as a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    when,
)

from trefoil.functions.numbers import from_hundredths, to_hundredths
from trefoil.operators.relational import join_lookup
from trefoil.schemas import SCORE_COLUMN
from trefoil.sources.scratch import with_size_stats

INDUSTRY = ("industry",)
PEER_RANKING_COLUMNS = ("industry_rank", "industry_avg_score")
RANKING_COLUMNS = (*PEER_RANKING_COLUMNS, "overall_rank", "industry_rank_recalc")


def count_ranked_higher(group_cols: Sequence[str], value_col: str) -> Column:
    """Count the rows with a higher value in the group, given a histogram with one `count` per value. Nulls rank last."""
    higher_window = Window.partitionBy(*group_cols).orderBy(desc_nulls_last(value_col))
    return coalesce(
        F.sum("count").over(higher_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )


def build_rank_table(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each distinct value within its group, highest first. Ties share a rank and leave a gap."""
    value_counts = counts.groupBy(*group_cols, value_col).agg(
        F.sum("count").alias("count")
    )
    return value_counts.select(
        *group_cols,
        value_col,
        (count_ranked_higher(group_cols, value_col) + 1).alias(rank_col),
    )


def with_ranking_columns(
    scored: DataFrame, *columns: str, peers: Sequence[str] = INDUSTRY
) -> DataFrame:
    """Add the requested `RANKING_COLUMNS` using one histogram and one lookup join. See the functions below for each.

    Raw totals can all be distinct, so `industry_rank` needs a second, sparse lookup. It offsets the rank of the
    normalized score by the number of rows with the same normalized score but a higher raw total.
    """
    score_keys = [*peers, SCORE_COLUMN]
    grain = [*score_keys, "total_score"] if "industry_rank" in columns else score_keys
    counts = with_size_stats(scored.groupBy(*grain).count()).repartition(*peers)

    has_peer_keys = ~array_contains(array(*map(isnull, peers)), True)
    has_score = col(SCORE_COLUMN).isNotNull()
    window = Window.partitionBy(*peers)
    rank = count_ranked_higher(peers, SCORE_COLUMN) + 1
    mean = F.sum(to_hundredths(SCORE_COLUMN) * col("count")).over(window) / F.sum(
        when(has_score, col("count"))
    ).over(window)
    lookup = (
        counts.groupBy(*score_keys)
        .agg(F.sum("count").alias("count"))
        .select(
            *score_keys,
            when(has_peer_keys & has_score, rank).alias("industry_rank"),
            when(has_peer_keys, from_hundredths(mean)).alias("industry_avg_score"),
            rank.alias("industry_rank_recalc"),
        )
    )
    if "overall_rank" in columns:
        lookup = join_lookup(
            lookup,
            build_rank_table(counts, (), SCORE_COLUMN, "overall_rank"),
            [SCORE_COLUMN],
            match_nulls=True,
        )
    scored = join_lookup(
        scored, lookup.select(*score_keys, *columns), score_keys, match_nulls=True
    )
    if "industry_rank" not in columns:
        return scored
    rank_offsets = counts.select(
        *grain, count_ranked_higher(score_keys, "total_score").alias("ahead")
    ).filter("ahead > 0")
    adjusted_rank = col("industry_rank") + coalesce("ahead", lit(0))
    return (
        join_lookup(scored, rank_offsets, grain, match_nulls=True)
        .withColumn("industry_rank", adjusted_rank)
        .drop("ahead")
    )


def with_overall_rank(scored: DataFrame) -> DataFrame:
    """Add `overall_rank` by normalized total. Rows with a null score tie for last."""
    return with_ranking_columns(scored, "overall_rank")


def with_industry_rank_recalc(scored: DataFrame) -> DataFrame:
    """Add `industry_rank_recalc` by normalized total. Null industries form one group, and null scores tie for last."""
    return with_ranking_columns(scored, "industry_rank_recalc")


def with_industry_rank(scored: DataFrame) -> DataFrame:
    """Add `industry_rank` by raw total. The rank is null if the industry or score is null."""
    return with_ranking_columns(scored, "industry_rank")


def with_industry_average(scored: DataFrame) -> DataFrame:
    """Add `industry_avg_score`, the mean normalized total rounded half to even; null if the industry is null.

    Computing this column alone needs only one aggregate row per industry, so no histogram is built.
    """
    mean = from_hundredths(avg(to_hundredths(SCORE_COLUMN))).alias("industry_avg_score")
    return join_lookup(scored, scored.groupBy(*INDUSTRY).agg(mean), INDUSTRY)
