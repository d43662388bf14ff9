"""Tables maintained from the update feed: current ratings, month-end snapshots and rating periods."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import history
from trefoil.operators.updates import (
    as_current_table,
    is_valid_update,
    merge_updates,
    score_updates,
)
from trefoil.rules import DEFAULT_RULES, ScoringRules
from trefoil.sources.extracts import read_snapshots, write_snapshots
from trefoil.sources.scratch import scratch_scope
from trefoil.sources.versions import VersionedTable
from trefoil.sources.warehouse import Relation, Warehouse

RATING_PERIODS = Relation("marts", "rating_periods")


class CurrentRatings:
    """The current ratings table under `target`. An interrupted merge leaves the table unchanged."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = VersionedTable(spark, f"{target}/current_ratings")
        self.ignored = VersionedTable(spark, f"{target}/ignored_updates")

    def load(self, raw_ratings: DataFrame) -> DataFrame:
        """Replace the table with a full load of raw ratings."""
        return self.table.publish(as_current_table(raw_ratings)).rows

    @scratch_scope()
    def merge(self, raw_updates: DataFrame) -> DataFrame:
        """Upsert a batch of updates. Rows missing a ticker or timestamp are quarantined, one version per merge."""
        current_ratings = self.table.current().rows
        self.ignored.publish(raw_updates.filter(~is_valid_update()))
        return self.table.publish(merge_updates(current_ratings, raw_updates)).rows


@dataclass(frozen=True)
class Backfill:
    """Month-end snapshots derived from an update feed, to be written under `root` together or individually."""

    root: str
    month_ends: list[date]
    rows: DataFrame

    @classmethod
    def of(
        cls, raw_updates: DataFrame, root: str, rules: ScoringRules = DEFAULT_RULES
    ) -> Backfill:
        """Build a snapshot for the last day of each month in which an update was published."""
        updates = score_updates(raw_updates, rules)
        months = history.active_months(updates)
        month_ends = [
            month.replace(day=calendar.monthrange(month.year, month.month)[1])
            for month in months
        ]
        return cls(root, month_ends, history.month_end_snapshots(updates, months))

    def write(self, only: Sequence[date] | None = None) -> None:
        """Overwrite all month-end snapshots, or just those listed in `only`. Other dates are untouched."""
        snapshot_dates = self.month_ends if only is None else only
        if invalid_dates := sorted(set(snapshot_dates) - set(self.month_ends)):
            raise ValueError(
                f"not the last day of a month with updates: {', '.join(map(str, invalid_dates))}"
            )
        write_snapshots(self.rows, self.root, snapshot_dates)

    def read(self) -> DataFrame:
        """Read all complete snapshots under `root`."""
        return read_snapshots(self.rows.sparkSession, self.root, self.rows.schema)


def build_rating_periods(warehouse: Warehouse, scored_updates: DataFrame) -> DataFrame:
    """Overwrite the SCD Type 2 history table that tracks each company's industry and risk band."""
    return warehouse.materialize_table(
        history.rating_periods(scored_updates), RATING_PERIODS
    )
