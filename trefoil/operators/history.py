"""Rating history per company. Every function takes the output of `score_updates`.

The feed can be heavily skewed by ticker, so no window here spans all of a ticker's updates. Updates are
either pre-aggregated to one row per day or month, or processed in slices by `timelines`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
)

from trefoil.functions.dates import utc_day, utc_month
from trefoil.functions.numbers import (
    rounded_mean_from_sum,
    rounded_mean_score,
    score_difference,
    sum_hundredths,
)
from trefoil.functions.text import ticker_mentions
from trefoil.operators.ranking import PEER_RANKING_COLUMNS, with_ranking_columns
from trefoil.operators.relational import join_lookup, last_per_key
from trefoil.operators.timelines import (
    build_validity_periods,
    with_adjacent_updates,
    join_updates_as_of,
)
from trefoil.operators.updates import UPDATE_ORDER
from trefoil.schemas import SCORE_COLUMN
from trefoil.sources.scratch import materialize


def scored_history(updates: DataFrame) -> DataFrame:
    """Select `update_id`, `ticker`, `published_at` and `score` of scored updates. Redeliveries remain as duplicates."""
    return updates.select("update_id", "ticker", "published_at", "score").dropna(
        subset=["score"]
    )


def score_changes(updates: DataFrame) -> DataFrame:
    """Return the updates whose score differs from the ticker's previous scored update."""
    return (
        with_adjacent_updates(scored_history(updates), "published_at", "score")
        .filter(col("score") != col("previous.score"))
        .select(
            "update_id",
            "ticker",
            "published_at",
            col("previous.published_at").alias("previous_at"),
            "score",
            col("previous.score").alias("previous_score"),
            score_difference("score", "previous.score").alias("score_change"),
        )
    )


def rating_periods(updates: DataFrame) -> DataFrame:
    """Collapse a ticker's consecutive updates with the same industry and risk band into numbered SCD Type 2 periods."""
    return build_validity_periods(updates, "industry", "risk")


def periods_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Filter the output of `rating_periods` to each ticker's period in effect at `as_of`."""
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return periods.filter((col("valid_from") <= as_of) & not_expired)


def ratings_as_of_questions(questions: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join each ticker in a question to the update in effect at `asked_at`, dropping unmatched mentions."""
    mentions = questions.select(
        "question_id", "asked_at", explode(ticker_mentions("question")).alias("ticker")
    )
    matched_updates = join_lookup(
        updates, mentions.select("ticker").distinct(), ["ticker"], "left_semi"
    )
    history = materialize(
        matched_updates.select("ticker", *UPDATE_ORDER, "score", "risk")
    )
    matched_mentions = join_lookup(
        mentions, history.select("ticker").distinct(), ["ticker"], "left_semi"
    ).select(*mentions.columns)
    return join_updates_as_of(
        matched_mentions, "asked_at", history, "score", "risk"
    ).dropna(subset=["update_id"])


def rolling_scores(updates: DataFrame, days: int = 30) -> DataFrame:
    """Compute the closing score and rolling statistics over the trailing `days`, per ticker and day with an update."""
    daily = (
        scored_history(updates)
        .distinct()
        .groupBy("ticker", utc_day("published_at").alias("day"))
        .agg(
            max_by("score", struct(*UPDATE_ORDER)).alias("closing_score"),
            count("*").alias("updates"),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
            sum_hundredths("score").alias("total"),
        )
    )
    rolling_window = (
        Window.partitionBy("ticker")
        .orderBy("day_no")
        .rangeBetween(1 - days, Window.currentRow)
    )
    update_count = F.sum("updates").over(rolling_window)
    return daily.withColumn("day_no", unix_date("day")).select(
        "ticker",
        "day",
        "closing_score",
        update_count.alias("update_count"),
        F.min("lowest").over(rolling_window).alias("min_score"),
        F.max("highest").over(rolling_window).alias("max_score"),
        rounded_mean_from_sum(F.sum("total").over(rolling_window), update_count).alias(
            "avg_score"
        ),
    )


def active_months(updates: DataFrame) -> list[date]:
    """Return the sorted start dates of months with updates. Safe to collect, as there is one row per month."""
    return sorted(
        month
        for (month,) in updates.select(utc_month("published_at")).distinct().collect()
    )


def month_end_ratings(
    updates: DataFrame, months: Sequence[date], *columns: str
) -> DataFrame:
    """Forward-fill `columns` from each ticker's latest update to the end of each of the `active_months`.

    `month_no` is the month's 1-based index in `months`.
    """
    months_array = lit(list(months)).cast("array<date>")
    month_no = (
        array_position(months_array, utc_month("published_at"))
        .cast("int")
        .alias("month_no")
    )
    updates_with_month = updates.select("ticker", month_no, *UPDATE_ORDER, *columns)
    latest_per_month = last_per_key(
        updates_with_month, ["ticker", "month_no"], UPDATE_ORDER
    )
    next_update_month = lead("month_no", default=len(months) + 1).over(
        Window.partitionBy("ticker").orderBy("month_no")
    )
    return (
        latest_per_month.withColumn("last_month_no", next_update_month - 1)
        .withColumn("month_no", explode(sequence("month_no", "last_month_no")))
        .select(
            "ticker",
            "month_no",
            element_at(months_array, col("month_no")).alias("month"),
            "update_id",
            *columns,
        )
    )


def month_end_snapshots(updates: DataFrame, months: Sequence[date]) -> DataFrame:
    """Snapshot the ratings in effect at each month end, with the industry rank and mean as of that date."""
    effective_ratings = month_end_ratings(
        updates, months, "industry", "total_score", "score"
    )
    snapshots = materialize(
        effective_ratings.selectExpr(
            "last_day(month) AS as_of_date",
            "ticker",
            "update_id",
            "industry",
            "total_score",
            f"score AS {SCORE_COLUMN}",
        )
    )
    return with_ranking_columns(
        snapshots, *PEER_RANKING_COLUMNS, peers=("as_of_date", "industry")
    ).selectExpr(
        "as_of_date",
        "ticker",
        "update_id",
        "industry",
        f"{SCORE_COLUMN} AS score",
        "industry_rank",
        "industry_avg_score",
    )


def monthly_industry_trend(updates: DataFrame) -> DataFrame:
    """Compute each industry's month-end company count, mean score and month-over-month score change."""
    monthly_stats = (
        month_end_ratings(updates, active_months(updates), "industry", "score")
        .groupBy("month_no", "month", "industry")
        .agg(
            count("*").alias("company_count"),
            rounded_mean_score("score").alias("avg_score"),
        )
    )
    previous_month_window = (
        Window.partitionBy("industry").orderBy("month_no").rangeBetween(-1, -1)
    )
    change = score_difference(
        "avg_score", F.max("avg_score").over(previous_month_window)
    )
    return monthly_stats.withColumn("score_change", change).drop("month_no")


def risk_migration(updates: DataFrame) -> DataFrame:
    """Compute the risk band transition matrix between consecutive month ends, including unchanged bands."""
    month_ends = month_end_ratings(updates, active_months(updates), "risk")
    from_risk = lag("risk").over(Window.partitionBy("ticker").orderBy("month_no"))
    transitions = (
        month_ends.select(from_risk.alias("from_risk"), col("risk").alias("to_risk"))
        .dropna(subset=["from_risk"])
        .groupBy("from_risk", "to_risk")
        .agg(count("*").alias("moves"))
    )
    return transitions.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_risk"))
    )
