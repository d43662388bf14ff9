"""Operators that process the rating update feed and apply it to the full ratings list.

Each update is a complete rating record. It is valid if it has a ticker and a publication time. A ticker's
updates are ordered by that time, then by id, so results never depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from trefoil.functions.dates import utc_month
from trefoil.functions.numbers import score_difference
from trefoil.functions.text import clean_ticker, has_text, is_blank
from trefoil.operators.enrich import score_ratings, with_finite_scores
from trefoil.operators.ranking import build_rank_table
from trefoil.operators.relational import join_lookup, last_per_key, union_all
from trefoil.rules import DEFAULT_RULES, ScoringRules
from trefoil.schemas import RATING, RISK_COLUMN, SCORE_COLUMN
from trefoil.sources.scratch import materialize, with_size_stats

UPDATE_ORDER = ("published_at", "update_id")

# 2**14 buckets per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def is_valid_update() -> Column:
    """Check that a raw update has a ticker and a publication time. The result is never null."""
    return ~is_blank("ticker") & col("published_at").isNotNull()


def score_updates(
    raw_updates: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Clean and score the valid updates, with the normalized total as `score` and its risk band as `risk`."""
    scored = score_ratings(raw_updates.filter(is_valid_update()), rules)
    return scored.withColumnsRenamed({SCORE_COLUMN: "score", RISK_COLUMN: "risk"})


def latest_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Return the id, publication time and `columns` of each ticker's latest update."""
    return last_per_key(
        updates.select("ticker", "update_id", "published_at", *columns),
        ["ticker"],
        UPDATE_ORDER,
    )


def union_deliveries(raw_ratings: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Union the ratings list and the update feed into one raw archive, without dropping rows or cleaning text."""
    combined = union_all(
        _with_null_update_columns(raw_ratings).withColumn("origin", lit("ratings")),
        raw_updates.select(
            *RATING.names, *UPDATE_ORDER, lit("rating_updates").alias("origin")
        ),
    )
    return with_finite_scores(combined).select(
        "origin", "update_id", "published_at", *RATING.names
    )


def as_current_table(raw_ratings: DataFrame) -> DataFrame:
    """Convert the full ratings list to the target schema of `merge_updates`, with `action` set to `kept`."""
    df = _with_null_update_columns(raw_ratings).withColumns(
        {"ticker": clean_ticker("ticker"), "action": lit("kept")}
    )
    return with_finite_scores(df).select(
        *RATING.names, "action", "update_id", "published_at"
    )


def merge_updates(current: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Upsert each ticker's latest update, replacing all of its rows unless the table already has a newer update.

    The table tracks the last applied update, so the merge is idempotent and batches can be applied in any order.
    `action` is always relative to the original list: `kept`, `updated` or `inserted`.
    """
    valid_updates = with_finite_scores(
        raw_updates.filter(is_valid_update())
    ).withColumn("ticker", clean_ticker("ticker"))
    latest = materialize(latest_updates(valid_updates, *RATING.names[1:]))
    current_versions = (
        current.groupBy("ticker")
        .agg(
            F.max(struct(*UPDATE_ORDER)).alias("held"),
            bool_or(col("action") != "inserted").alias("listed"),
        )
        .join(latest, "ticker", "left_semi")
    )
    upserts = with_size_stats(
        latest.join(current_versions, "ticker", "left")
        .filter(col("held.update_id").isNull() | (struct(*UPDATE_ORDER) > col("held")))
        .withColumn("action", when(col("listed"), "updated").otherwise("inserted"))
        .select(*current.columns)
    )
    return union_all(current.join(upserts, "ticker", "left_anti"), upserts)


def max_score_per_ticker(ratings: DataFrame, output_col: str) -> DataFrame:
    """Return each ticker's highest normalized total in the scored ratings as `output_col`, which may be null."""
    return (
        ratings.filter(has_text("ticker"))
        .groupBy("ticker")
        .agg(F.max(SCORE_COLUMN).alias(output_col))
    )


def delivery_diff(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the tickers that are added, missing or scored differently in a new delivery. Both inputs must be scored."""
    old = max_score_per_ticker(current, "old_score").withColumn("in_old", lit(True))
    new = max_score_per_ticker(delivered, "new_score").withColumn("in_new", lit(True))
    status = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "missing")
        .when(~col("old_score").eqNullSafe(col("new_score")), "changed")
    )
    change = score_difference("new_score", "old_score").alias("score_change")
    joined = old.join(new, "ticker", "full")
    diff = joined.select(
        "ticker", status.alias("status"), "old_score", "new_score", change
    )
    return diff.dropna(subset=["status"])


def rank_movers(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare overall ranks before and after all updates, for companies with both an old and a new score."""
    new_score = when(col("update_id").isNull(), col("old_score")).otherwise(
        col("score")
    )
    companies = with_size_stats(
        max_score_per_ticker(ratings, "old_score")
        .join(latest_updates(updates, "score"), "ticker", "full")
        .select("ticker", "old_score", new_score.alias("new_score"))
    )
    ranked = companies
    for score, rank in (("old_score", "old_rank"), ("new_score", "new_rank")):
        ranked = join_lookup(
            ranked,
            build_rank_table(companies.groupBy(score).count(), (), score, rank),
            [score],
            "inner",
        )
    return ranked.selectExpr(
        *companies.columns,
        "old_rank",
        "new_rank",
        "old_rank - new_rank AS places_gained",
    )


def company_coverage(updates: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers per month and industry, per month, and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the rollup levels.
    """
    sketches = updates.groupBy(
        utc_month("published_at").alias("month"), "industry"
    ).agg(
        count("*").alias("rows"), hll_sketch_agg("ticker", SKETCH_BITS).alias("tickers")
    )
    grain = when(grouping("month") == 1, "total").when(
        grouping("industry") == 1, "month"
    )
    coverage = sketches.rollup("month", "industry").agg(
        grain.otherwise("industry").alias("grain"),
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("tickers")).alias("company_count"),
    )
    return coverage.select("grain", "month", "industry", "row_count", "company_count")


def _with_null_update_columns(raw_ratings: DataFrame) -> DataFrame:
    return raw_ratings.selectExpr(
        *RATING.names, "timestamp(null) AS published_at", "bigint(null) AS update_id"
    )
