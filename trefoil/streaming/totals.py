"""Running totals updated incrementally from each batch's deltas, to avoid rescanning the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trefoil.streaming.sinks import BatchLog


class RunningTotals:
    """A small table of sums by `key`, including a `count` column. Each batch writes a full snapshot."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ) -> None:
        self._states = BatchLog(spark, location, schema)
        self._key = key

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Apply deltas to the last snapshot before this batch, dropping keys whose `count` reaches zero."""
        previous_df = self._states.read(
            [state_id for state_id in self._states.batches() if state_id < batch_id][
                -1:
            ]
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self._key
        )
        totals_df = (
            deltas_df.unionByName(previous_df.drop("batch"))
            .groupBy(*self._key)
            .agg(*sum_exprs)
        )
        self._states.write(totals_df.filter("count != 0"), batch_id)

    def read(self) -> DataFrame:
        """Return the totals as of the last completed batch."""
        return self._states.read(self._states.batches()[-1:]).drop("batch")
