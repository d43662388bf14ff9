from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    denormalize_total,
    run_sql,
    collect_row_counts,
    update,
    parse_utc,
)
from tests.test_queries_match_sql import REFERENCE_SQL
from trefoil.jobs.history import Backfill, CurrentRatings
from trefoil.operators import history, timelines
from trefoil.operators.updates import score_updates
from trefoil.plans import history as queries
from trefoil.plans.history_sql import MERGED_RATINGS_SQL
from trefoil.schemas import RATING_UPDATES
from trefoil.sources.tables import read_table


def test_merge_result_is_independent_of_batching(spark, awkward_dir, tmp_path):
    updates_df = read_table(spark, awkward_dir, "rating_updates")
    is_recent = coalesce(col("published_at") > parse_utc("2026-10-15"), lit(False))
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.load(read_table(spark, awkward_dir, "ratings"))
    for batch_df in (
        updates_df.filter("update_id % 2 = 0"),
        updates_df.filter(is_recent),
        updates_df.filter(~is_recent),
    ):
        merged_df = current_ratings.merge(batch_df)
    assert_same_rows(merged_df, run_sql(awkward_dir, MERGED_RATINGS_SQL))

    ignored = current_ratings.ignored.current().rows.collect()
    assert ignored and all(
        row.published_at is None or not (row.ticker or "").strip() for row in ignored
    )


def test_backfill_overwrites_only_requested_month_end_partition(spark, tmp_path):
    updates = [
        update(1, "a", "2026-06-30 23:59:59", 900.0),
        update(2, "a", "2026-08-01", 1000.0),
    ]
    Backfill.of(make_dataframe(spark, updates, RATING_UPDATES), str(tmp_path)).write()
    june_files = set(tmp_path.glob("as_of_date=2026-06-30/*"))

    corrected = Backfill.of(
        make_dataframe(
            spark, [*updates, update(3, "b", "2026-06-02", 800.0)], RATING_UPDATES
        ),
        str(tmp_path),
    )
    corrected.write(only=[date(2026, 8, 31)])
    assert set(tmp_path.glob("as_of_date=2026-06-30/*")) == june_files
    stored_rows = sorted(
        collect_row_counts(corrected.read(), "as_of_date", "update_id").elements()
    )
    assert stored_rows == [
        (date(2026, 6, 30), 1),
        (date(2026, 8, 31), 2),
        (date(2026, 8, 31), 3),
    ]
    with pytest.raises(ValueError):
        corrected.write(only=[date(2026, 7, 31)])


@pytest.mark.parametrize("rows_per_slice", [1, 5])
@pytest.mark.parametrize(
    "query", [queries.score_changes, queries.rating_periods, queries.ratings_when_asked]
)
def test_results_are_independent_of_timeline_slice_size(
    spark, awkward_dir, monkeypatch, query, rows_per_slice
):
    monkeypatch.setattr(timelines, "ROWS_PER_SLICE", rows_per_slice)
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, REFERENCE_SQL[query])
    )


def test_skewed_ticker_with_tied_timestamps_is_spread_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(timelines, "ROWS_PER_SLICE", 200)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = (
        "id AS update_id",
        "if(id % 3 = 0, 'HOT', string(id)) AS ticker",
        "timestamp_seconds(0) AS published_at",
    )
    adjacent_df = timelines.with_adjacent_updates(
        spark.range(30_000).selectExpr(*columns), "update_id"
    )
    hot_key_rows = [
        row
        for row in adjacent_df.withColumn("task", spark_partition_id()).collect()
        if row.ticker == "HOT"
    ]
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 3
    )
    assert all(
        row.previous.update_id == row.update_id - 3
        for row in hot_key_rows
        if row.update_id
    )


@pytest.mark.parametrize("rows_per_slice", [2, timelines.ROWS_PER_SLICE])
def test_rating_periods_span_slices_and_support_as_of_lookups(
    spark, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(timelines, "ROWS_PER_SLICE", rows_per_slice)
    timeline = [
        ("10:00", 80),
        ("10:20", 81),
        ("10:40", 82),
        ("10:41", 60),
        ("10:41", 30),
        ("10:42", 80),
        ("11:30", 99),
    ]
    updates = [
        update(update_id, "a", f"2026-06-01 {time}", denormalize_total(score))
        for update_id, (time, score) in enumerate(timeline)
    ]
    periods_df = history.rating_periods(
        score_updates(make_dataframe(spark, updates, RATING_UPDATES))
    )

    def to_timestamp(time):
        return parse_utc(f"2026-06-01 {time}")

    assert sorted(
        collect_row_counts(
            periods_df, "period_no", "risk", "valid_from", "valid_to", "update_count"
        )
    ) == [
        (1, "Low Risk", to_timestamp("10:00"), to_timestamp("10:41"), 3),
        (2, "Medium Risk", to_timestamp("10:41"), to_timestamp("10:41"), 1),
        (3, "High Risk", to_timestamp("10:41"), to_timestamp("10:42"), 1),
        (4, "Low Risk", to_timestamp("10:42"), None, 2),
    ]
    for time, expected in {"09:59": [], "10:41": [3], "23:00": [4]}.items():
        assert [
            row.period_no
            for row in history.periods_as_of(periods_df, to_timestamp(time)).collect()
        ] == expected
