"""Streaming jobs that maintain tables from rating updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_micros, when

from trefoil.functions.dates import utc_day, utc_month
from trefoil.functions.numbers import (
    to_hundredths,
    mean_from_sum,
    rounded_mean_from_sum,
)
from trefoil.functions.scores import band_floor, risk_band
from trefoil.operators.enrich import score_ratings, with_pillar_extremes
from trefoil.operators.relational import join_lookup, union_all, filter_by_keys
from trefoil.operators.timelines import with_adjacent_updates
from trefoil.operators.updates import UPDATE_ORDER, latest_updates, score_updates
from trefoil.rules import DEFAULT_RULES, LOW_RISK, ScoringRules
from trefoil.schemas import NORMALIZED_COLUMNS, RISK_COLUMN, SCORE_COLUMN
from trefoil.sources.scratch import materialize
from trefoil.sources.versions import VersionedTable
from trefoil.streaming.job import StreamJob
from trefoil.streaming.sinks import BatchLog, UpdateLedger, UpsertTable
from trefoil.streaming.totals import RunningTotals

LATE_AFTER_HOURS = 24


class UpdateStream(StreamJob):
    """Base class for jobs that score a stream of raw updates."""

    def __init__(
        self, spark: SparkSession, target: str, rules: ScoringRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, target)
        self.rules = rules


class ScoredUpdates(UpdateStream):
    """Cleans and scores each update, and appends it exactly once to a table partitioned by received date."""

    SCHEMA = (
        "update_id long, published_at timestamp, received_date date, ticker string, industry string, "
        + "".join(f"{name} double, " for name in NORMALIZED_COLUMNS)
        + f"{RISK_COLUMN} string, strongest_pillar string, weakest_pillar string"
    )

    def __init__(
        self, spark: SparkSession, target: str, rules: ScoringRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, target, rules)
        self.ledger = UpdateLedger(
            spark, f"{target}/scored_updates", self.SCHEMA, "received_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_pillar_extremes(score_ratings(stream_df, self.rules)).select(
            "update_id",
            "published_at",
            utc_day("received_at").alias("received_date"),
            "ticker",
            "industry",
            *NORMALIZED_COLUMNS,
            RISK_COLUMN,
            "strongest_pillar",
            "weakest_pillar",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read().drop("batch")


class LatestRatings(UpdateStream):
    """Upserts each company's latest rating by publication order, so late data never overwrites a newer rating."""

    DETAILS = ("name", "industry", "total_grade", "score", "risk")
    SCHEMA = (
        "ticker string, update_id long, published_at timestamp, name string, industry string, "
        "total_grade string, score double, risk string"
    )

    def __init__(
        self, spark: SparkSession, target: str, rules: ScoringRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, target, rules)
        self.latest = UpsertTable(
            spark, f"{target}/latest_ratings", self.SCHEMA, ["ticker"], UPDATE_ORDER
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return score_updates(stream_df, self.rules).select(
            "ticker", *UPDATE_ORDER, *self.DETAILS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(latest_updates(batch_df, *self.DETAILS), batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


class LiveIndustrySummary(LatestRatings):
    """Maintains the latest ratings and writes a per-industry summary after each batch.

    The summary is derived from counts by industry and score, updated incrementally for the companies in each batch.
    """

    COUNTS_SCHEMA = "industry string, score double, risk string, count long"
    SUMMARY_SCHEMA = "industry string, company_count long, avg_score double, min_score double, max_score double, low_risk_count long"

    def __init__(
        self, spark: SparkSession, target: str, rules: ScoringRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, target, rules)
        self.summaries = BatchLog(
            spark, f"{target}/industry_summary", self.SUMMARY_SCHEMA
        )
        self.counts = RunningTotals(
            spark,
            f"{target}/score_counts",
            self.COUNTS_SCHEMA,
            ["industry", "score", "risk"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(latest_updates(batch_df, *self.DETAILS))
        old_df = materialize(
            filter_by_keys(self.latest.read(before=batch_id), incoming_df, "ticker")
        )
        new_df = latest_updates(union_all(old_df, incoming_df), *self.DETAILS)
        self.latest.upsert(incoming_df, batch_id)
        deltas = (
            df.select("industry", "score", "risk", lit(n).alias("count"))
            for df, n in ((old_df, -1), (new_df, 1))
        )
        self.counts.add(union_all(*deltas), batch_id)

        count = col("count")
        scored_count = F.sum(when(col("score").isNotNull(), count))
        summary_df = (
            self.counts.read()
            .groupBy("industry")
            .agg(
                F.sum(count).alias("company_count"),
                rounded_mean_from_sum(
                    F.sum(to_hundredths("score") * count), scored_count
                ).alias("avg_score"),
                F.min("score").alias("min_score"),
                F.max("score").alias("max_score"),
                F.sum(when(col("risk") == LOW_RISK, count).otherwise(0)).alias(
                    "low_risk_count"
                ),
            )
        )
        self.summaries.write(summary_df, batch_id)

    def result(self) -> DataFrame:
        return self.summaries.read(self.summaries.batches()[-1:]).drop("batch")


class DailyRiskCounts(UpdateStream):
    """Counts updates by publication day and risk band. Each batch adds its new updates to the running totals."""

    LEDGER_SCHEMA = (
        "update_id long, day date, month date, risk string, score double, late boolean"
    )
    SCHEMA = "day date, risk string, count long, late_count long, scored_count long, score_sum double"

    def __init__(
        self, spark: SparkSession, target: str, rules: ScoringRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, target, rules)
        self.ledger = UpdateLedger(
            spark, f"{target}/counted_updates", self.LEDGER_SCHEMA, "month"
        )
        self.counts = RunningTotals(
            spark, f"{target}/daily_risk_counts", self.SCHEMA, ["day", "risk"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("published_at")
        return score_ratings(
            stream_df.dropna(subset=["published_at"]), self.rules
        ).select(
            "update_id",
            utc_day("published_at").alias("day"),
            utc_month("published_at").alias("month"),
            col(RISK_COLUMN).alias("risk"),
            col(SCORE_COLUMN).alias("score"),
            (delay_micros > LATE_AFTER_HOURS * 3600 * 10**6).alias("late"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.ledger.read(self.ledger.append(batch_df, batch_id)).filter(
            col("batch") == batch_id
        )
        deltas_df = new_df.groupBy("day", "risk").agg(
            F.count("*").alias("count"),
            count_if("late").alias("late_count"),
            F.count("score").alias("scored_count"),
            F.sum(to_hundredths("score")).alias("score_sum"),
        )
        self.counts.add(deltas_df, batch_id)

    def result(self) -> DataFrame:
        mean = mean_from_sum("score_sum", "scored_count").alias("avg_score")
        return self.counts.read().select(
            "day", "risk", col("count").alias("update_count"), "late_count", mean
        )


class DowngradeAlerts(UpdateStream):
    """Emits an alert for each update in a worse risk band than the company's previous scored update.

    A late-arriving update changes the predecessor of the next update, so that update is re-evaluated too:
    its alert may be inserted, updated or deleted.
    """

    LEDGER_SCHEMA = "update_id long, ticker string, published_at timestamp, score double, month date"
    SCHEMA = (
        "update_id long, ticker string, published_at timestamp, previous_score double, score double, "
        "previous_risk string, risk string"
    )

    def __init__(
        self, spark: SparkSession, target: str, rules: ScoringRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, target, rules)
        self.ledger = UpdateLedger(
            spark, f"{target}/score_history", self.LEDGER_SCHEMA, "month", "ticker"
        )
        self.openings = VersionedTable(spark, f"{target}/opening_scores")
        self.alerts = UpsertTable(spark, f"{target}/alerts", self.SCHEMA, ["update_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = score_updates(stream_df, self.rules).dropna(subset=["score"])
        return scored_df.select(
            "update_id",
            "ticker",
            "published_at",
            "score",
            utc_month("published_at").alias("month"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        months = self.ledger.append(batch_df, batch_id)
        if not months:
            return
        floors = self.rules.risk_floors
        is_downgrade = coalesce(
            col("score") < band_floor("previous.score", floors), lit(False)
        )
        needs_upsert = when(col("batch") == batch_id, is_downgrade).otherwise(
            col("previous.batch") == batch_id
        )
        history_df = filter_by_keys(
            self._recent_history(min(months)), batch_df, "ticker"
        )
        changes_df = (
            with_adjacent_updates(
                materialize(_get_affected_updates(history_df, batch_id)),
                "score",
                "batch",
            )
            .filter(needs_upsert)
            .select(
                "update_id",
                "ticker",
                "published_at",
                col("previous.score").alias("previous_score"),
                "score",
                risk_band("previous.score", floors).alias("previous_risk"),
                risk_band("score", floors).alias("risk"),
                (~is_downgrade).alias("deleted"),
            )
        )
        self.alerts.upsert(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _recent_history(self, first_month: date) -> DataFrame:
        """Return the updates since a cutoff at or just before `first_month`, plus each ticker's last earlier update.

        The earlier updates are stored in a snapshot that is rolled forward as the months advance, so a typical
        batch scans only two or three monthly partitions regardless of history size. The snapshot is rebuilt
        only when a batch contains updates from before its cutoff.
        """
        months = self.ledger.dates()
        old_months = months[: max(0, months.index(first_month) - 1)]
        snapshot = self.openings.find()
        if not old_months and not snapshot:
            return self.ledger.read().drop("month")
        cutoff = date.fromisoformat(snapshot.properties["month"]) if snapshot else None
        if cutoff not in (months[len(old_months)], first_month):
            incremental = cutoff in old_months
            old_df = self.ledger.read(
                old_months[old_months.index(cutoff) :] if incremental else old_months
            ).drop("month")
            openings_df = latest_updates(
                union_all(old_df, snapshot.rows) if incremental else old_df,
                "score",
                "batch",
            )
            cutoff = months[len(old_months)]
            snapshot = self.openings.publish(openings_df, month=str(cutoff))
        return union_all(
            snapshot.rows,
            self.ledger.read(months[months.index(cutoff) :]).drop("month"),
        )


def _get_affected_updates(history_df: DataFrame, batch_id: int) -> DataFrame:
    """For each ticker in the batch, return all updates from its earliest new one onward, plus the preceding one."""
    since_df = (
        history_df.filter(col("batch") == batch_id)
        .groupBy("ticker")
        .agg(F.min("published_at").alias("since"))
    )
    joined_df = join_lookup(history_df, since_df, ["ticker"], "inner")
    is_earlier = col("published_at") < col("since")
    predecessors_df = latest_updates(
        joined_df.filter(is_earlier & (col("batch") < batch_id)), "score", "batch"
    )
    return union_all(joined_df.filter(~is_earlier).drop("since"), predecessors_df)
