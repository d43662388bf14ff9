"""Order-dependent operations on each ticker's updates, using one shuffle and splitting hot tickers across tasks.

About one in `ROWS_PER_SLICE` updates is selected by hash as a *cut*, a split point in its ticker's timeline. A hot
ticker is thus range-partitioned into *slices* of about that many rows, even if all share one publication time, while
most tickers are not split. Each slice is sorted independently. Cross-slice logic needs only the first and last rows
of each slice, which form a small table.

Every function expects updates with `ticker`, `published_at` and `update_id`. Exact duplicates count once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trefoil.operators.relational import join_lookup
from trefoil.operators.updates import UPDATE_ORDER
from trefoil.sources.scratch import materialize, with_size_stats

ROWS_PER_SLICE = 1_000_000

_SLICE_KEYS = ["ticker", "slice"]


class SlicedTimelines(NamedTuple):
    """Timeline rows and their partition `keys`. The `slice` and `is_cut` columns exist only if a ticker was split."""

    rows: DataFrame
    keys: list[str]

    @property
    def has_cuts(self) -> bool:
        """Whether any ticker has more than one slice."""
        return self.keys == _SLICE_KEYS

    def gathered(self) -> DataFrame:
        """Repartition the rows by slice and deduplicate them."""
        return self.rows.repartition(*self.keys).distinct()


def slice_timelines(df: DataFrame, sort_key: Column) -> SlicedTimelines:
    """Split each ticker's rows into numbered slices by `sort_key`, a struct that is equal only for duplicate rows."""
    is_split_point = pmod(xxhash64(sort_key), lit(ROWS_PER_SLICE)) == 0
    cuts = with_size_stats(
        df.filter(is_split_point)
        .groupBy("ticker")
        .agg(sort_array(collect_set(sort_key)).alias("cuts"))
    )
    max_cuts = cuts.agg(F.max(size("cuts"))).first()[0]
    if not max_cuts:
        return SlicedTimelines(df, ["ticker"])
    df = join_lookup(df, cuts, ["ticker"]).withColumns(
        {"is_cut": isnotnull("cuts"), "slice": lit(0)}
    )
    # Unroll the binary search so it shares the join's codegen stage and the array is not copied for each row.
    for power in reversed(range(max_cuts.bit_length())):
        candidate = col("slice") + 2**power
        df = df.withColumn(
            "slice",
            when(get("cuts", candidate - 1) <= sort_key, candidate).otherwise(
                col("slice")
            ),
        )
    return SlicedTimelines(df.drop("cuts"), _SLICE_KEYS)


def with_adjacent_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Add `previous` and `next` structs holding `columns` from the ticker's adjacent updates; null if there is none."""
    payload = struct(*columns)
    sort_key = struct(*UPDATE_ORDER)
    sliced = slice_timelines(updates, sort_key)
    slice_window = Window.partitionBy(*sliced.keys).orderBy(*UPDATE_ORDER)
    df = sliced.gathered().withColumns(
        {
            "previous": lag(payload).over(slice_window),
            "next": lead(payload).over(slice_window),
        }
    )
    if not sliced.has_cuts:
        return df

    ticker_window = Window.partitionBy("ticker").orderBy("slice")
    slice_neighbors = (
        sliced.rows.filter("is_cut")
        .groupBy(*_SLICE_KEYS)
        .agg(
            min_by(payload, sort_key).alias("first"),
            max_by(payload, sort_key).alias("last"),
        )
        .select(
            *_SLICE_KEYS,
            lag("last").over(ticker_window).alias("before"),
            lead("first").over(ticker_window).alias("after"),
        )
    )
    return join_lookup(df, slice_neighbors, _SLICE_KEYS, match_nulls=True).select(
        *updates.columns,
        coalesce("previous", "before").alias("previous"),
        coalesce("next", "after").alias("next"),
    )


def build_validity_periods(updates: DataFrame, *columns: str) -> DataFrame:
    """Collapse a ticker's consecutive updates with equal `columns` (null-safe) into SCD Type 2 validity periods.

    Each period has a 1-based `period_no`, `valid_from`, `valid_to` (null for the last) and `update_count`.
    """
    sliced = slice_timelines(
        updates.select("ticker", *UPDATE_ORDER, *columns), struct(*UPDATE_ORDER)
    )
    slice_window = Window.partitionBy(*sliced.keys)
    ordered_window = slice_window.orderBy(*UPDATE_ORDER)
    runs = (
        sliced.gathered()
        .withColumn("state", struct(*columns))
        .withColumn(
            "starts_run", ~col("state").eqNullSafe(lag("state").over(ordered_window))
        )
        .withColumn("period_no", count_if("starts_run").over(ordered_window))
        .groupBy(
            *sliced.rows.drop(*UPDATE_ORDER, *columns).columns, "period_no", "state"
        )
        .agg(
            F.min("published_at").alias("valid_from"), count("*").alias("update_count")
        )
        .withColumn(
            "valid_to", lead("valid_from").over(slice_window.orderBy("period_no"))
        )
    )
    periods = _merge_runs_across_slices(materialize(runs)) if sliced.has_cuts else runs
    return periods.select(
        "ticker", "period_no", "state.*", "valid_from", "valid_to", "update_count"
    )


def join_updates_as_of(
    events: DataFrame, event_time_col: str, updates: DataFrame, *columns: str
) -> DataFrame:
    """As-of join each event to the time, id and `columns` of its ticker's latest update at or before `event_time_col`.

    Events and updates are unioned and ordered by time, so an event never fans out to multiple updates.
    """
    event = struct(*events.columns).alias("event")
    update = struct(*UPDATE_ORDER, *columns).alias("update")
    timeline = events.select(
        "ticker", col(event_time_col).alias("published_at"), event
    ).unionByName(
        updates.select("ticker", "published_at", update), allowMissingColumns=True
    )
    sort_key = struct(
        "published_at",
        isnotnull("event"),
        coalesce("update.update_id", xxhash64("event")),
    )
    sliced = slice_timelines(timeline, sort_key)
    slice_window = Window.partitionBy(*sliced.keys).orderBy("published_at")
    joined = sliced.rows.withColumn(
        "update", F.max("update").over(slice_window)
    ).filter(col("event").isNotNull())
    if sliced.has_cuts:
        preceding_window = (
            Window.partitionBy("ticker")
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        latest_per_slice = (
            sliced.rows.filter("is_cut")
            .groupBy(*_SLICE_KEYS)
            .agg(F.max("update").alias("closing"))
        )
        prior = latest_per_slice.select(
            *_SLICE_KEYS, F.max("closing").over(preceding_window).alias("carried")
        )
        joined = join_lookup(joined, prior, _SLICE_KEYS, match_nulls=True).withColumn(
            "update", coalesce("update", "carried")
        )
    return joined.select("event.*", "update.*")


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge runs into per-ticker periods. Input runs are numbered per slice, and each slice's last has a null `valid_to`.

    A slice's first run `continues` the previous period if its state matches the preceding run. Every later run
    in the slice starts a new period, so the last run's period number is the first's plus its offset in the slice.
    """
    run_no = col("period_no")
    ticker_window = Window.partitionBy("ticker").orderBy("slice", "period_no")
    period_increment = when(run_no == 1, (~col("continues")).cast("int")).otherwise(
        run_no - 1
    )
    period_window = Window.partitionBy("ticker", "number")
    slice_boundaries = (
        runs.filter("is_cut AND (period_no = 1 OR valid_to IS NULL)")
        .withColumn(
            "continues",
            (run_no == 1) & col("state").eqNullSafe(lag("state").over(ticker_window)),
        )
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(ticker_window))
        )
        .withColumn("number", F.sum(period_increment).over(ticker_window))
        .withColumn("update_count", F.sum("update_count").over(period_window))
        .withColumn("valid_to", max_by("valid_to", "slice").over(period_window))
        .groupBy(*_SLICE_KEYS)
        .agg(
            min_by(struct("number", "continues"), run_no).alias("opening"),
            max_by(struct("valid_to", "update_count"), run_no).alias("closing"),
        )
    )
    last_run_values = when(col("valid_to").isNull(), col("closing"))
    return (
        join_lookup(runs, slice_boundaries, _SLICE_KEYS)
        .filter("period_no > 1 OR opening.continues IS NOT TRUE")
        .withColumns(
            {
                "period_no": run_no + coalesce("opening.number", lit(1)) - 1,
                "valid_to": coalesce("valid_to", last_run_values["valid_to"]),
                "update_count": coalesce(
                    last_run_values["update_count"], "update_count"
                ),
            }
        )
    )
