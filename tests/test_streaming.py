"""Streaming results across micro-batches, restarts and replays must match a single batch run over all input."""

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    denormalize_total,
    records,
    run_sql,
    collect_row_counts,
    update,
)
from trefoil.operators.enrich import enrich_ratings
from trefoil.plans import streams_sql
from trefoil.plans.inputs import RUN_CONTEXT
from trefoil.rules import ScoringRules
from trefoil.schemas import CHAT_QUESTIONS, RATING_UPDATES, RAW_RATINGS
from trefoil.sources.scratch import get_checkpoint_dir
from trefoil.sources.tables import read_table, stream_table
from trefoil.streaming import ratings
from trefoil.streaming.arrivals import CsvIngestionStream

FINAL_TABLES = {
    ratings.ScoredUpdates: streams_sql.SCORED_UPDATES_SQL,
    ratings.LatestRatings: streams_sql.LATEST_RATINGS_SQL,
    ratings.LiveIndustrySummary: streams_sql.LIVE_INDUSTRY_SUMMARY_SQL,
    ratings.DailyRiskCounts: streams_sql.DAILY_RISK_COUNTS_SQL,
    ratings.DowngradeAlerts: streams_sql.DOWNGRADE_ALERTS_SQL,
}


def stream_in_three_batches(spark, data_dir, name, source_dir):
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    batch_size = len(table) // 3 + 1
    (source_dir / f"{name}.parquet").mkdir()
    for i in range(3):
        pq.write_table(
            table.slice(i * batch_size, batch_size),
            source_dir / f"{name}.parquet" / f"{i}.parquet",
        )
    return stream_table(spark, str(source_dir), name, bytes_per_trigger=1)


def stop_before_commit(job, stream, last_batch):
    """Run until `last_batch` is written, then fail the query before Spark commits that batch."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == last_batch:
            raise InterruptedError("stopped")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(stream)


@pytest.mark.parametrize("job", FINAL_TABLES, ids=lambda job: job.__name__)
def test_stream_matches_batch_despite_late_updates_duplicates_and_restart(
    spark, awkward_dir, tmp_path, job
):
    stream = stream_in_three_batches(spark, awkward_dir, "rating_updates", tmp_path)
    stop_before_commit(job(spark, f"{tmp_path}/out"), stream, last_batch=1)
    assert_same_rows(
        job(spark, f"{tmp_path}/out").catch_up(stream),
        run_sql(awkward_dir, FINAL_TABLES[job]),
    )


def process_alert_batch(job, batch_id, scores):
    """Process a batch of one ticker's scores, keyed by `MM-DD`, and return all alerts as (previous_score, score)."""
    updates = [
        update(int(day.replace("-", "")), "a", f"2026-{day}", denormalize_total(score))
        for day, score in scores.items()
    ]
    job.store(job.prepare(make_dataframe(job.spark, updates, RATING_UPDATES)), batch_id)
    return set(collect_row_counts(job.result(), "previous_score", "score"))


def test_late_update_revises_retracts_and_adds_alerts(spark, tmp_path):
    job = ratings.DowngradeAlerts(spark, str(tmp_path))
    assert process_alert_batch(job, 0, {"06-10": 80, "06-20": 40}) == {(80, 40)}
    assert process_alert_batch(job, 1, {"06-12": 60}) == {(80, 60), (60, 40)}
    assert process_alert_batch(job, 2, {"06-14": 30}) == {(80, 60), (60, 30)}


def test_alerts_use_previous_score_from_pruned_months(spark, tmp_path):
    job = ratings.DowngradeAlerts(spark, str(tmp_path))
    other_ticker_updates = [
        update(month, "b", f"2026-0{month}-01", 900.0) for month in range(1, 7)
    ]
    job.store(
        job.prepare(make_dataframe(spark, other_ticker_updates, RATING_UPDATES)), 0
    )
    assert process_alert_batch(job, 1, {"01-15": 90}) == set()
    assert process_alert_batch(job, 2, {"06-20": 10}) == {(90, 10)}
    assert process_alert_batch(job, 3, {"02-15": 80}) == {(80, 10)}
    assert process_alert_batch(job, 4, {"06-10": 60}) == {(80, 60), (60, 10)}
    openings_dir = job.openings.current().folder
    assert process_alert_batch(job, 5, {"05-10": 30}) == {(80, 30), (60, 10)}
    assert job.openings.current().folder == openings_dir


@pytest.mark.parametrize(
    "job",
    [ratings.DailyRiskCounts, ratings.DowngradeAlerts],
    ids=lambda job: job.__name__,
)
def test_late_and_new_batches_do_not_scan_old_month_partitions(spark, tmp_path, job):
    updates = [
        update(month, "a", f"2026-{month:02}-15", denormalize_total(100 - 9 * month))
        for month in range(1, 12)
    ]
    batches = [
        updates[:8],
        updates[8:9],
        [update(99, "a", "2026-09-01", denormalize_total(90))],
        updates[9:10],
        updates[10:],
    ]
    batch_job = job(spark, f"{tmp_path}/whole")
    incremental_job = job(spark, f"{tmp_path}/stepwise")
    batch_job.store(
        batch_job.prepare(make_dataframe(spark, sum(batches, []), RATING_UPDATES)), 0
    )
    for batch_id, batch in enumerate(batches):
        incremental_job.store(
            incremental_job.prepare(make_dataframe(spark, batch, RATING_UPDATES)),
            batch_id,
        )
        # From the second batch on, corrupt the old month partitions so that any scan of them fails.
        for file in (
            tmp_path.glob("stepwise/*/month=2026-0[1-7]-01/*/*.parquet")
            if batch_id
            else ()
        ):
            file.write_text("not to be read")
    assert_same_rows(incremental_job.result(), batch_job.result())


def test_industry_change_updates_min_max_and_drops_empty_industry(spark, tmp_path):
    job = ratings.LiveIndustrySummary(spark, str(tmp_path))
    first_batch = [
        update(1, "a", "2026-06-02", denormalize_total(80), industry="Old"),
        update(2, "b", "2026-06-02", denormalize_total(10)),
    ]
    second_batch = [
        update(3, "a", "2026-06-03", denormalize_total(30)),
        update(4, "b", "2026-06-01", denormalize_total(99)),
    ]
    for batch_id, batch in ((0, first_batch), (1, second_batch), (1, second_batch)):
        job.store(job.prepare(make_dataframe(spark, batch, RATING_UPDATES)), batch_id)
    assert collect_row_counts(job.result()) == {(None, 2, 20.0, 10.0, 30.0, 0): 1}


def test_running_stream_picks_up_new_files(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    job = ratings.LatestRatings(
        spark, f"{tmp_path}/out", ScoringRules(risk_floors=(90, 50, 25))
    )
    query = job.start(
        spark.readStream.schema(RATING_UPDATES).parquet(f"{tmp_path}/feed"),
        interval="1 second",
    )
    try:
        for i, (score, risk) in enumerate([(80, "Medium Risk"), (95, "Low Risk")], 1):
            update_df = make_dataframe(
                spark,
                [update(i, "a", f"2026-06-0{i}", denormalize_total(score))],
                RATING_UPDATES,
            )
            update_df.write.parquet(f"{tmp_path}/feed", mode="append")
            # Wait twice: a file listing that started before the write can make the first call return early.
            query.processAllAvailable()
            query.processAllAvailable()
            assert set(collect_row_counts(job.result(), "update_id", "risk")) == {
                (i, risk)
            }
    finally:
        query.stop()


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    (source_dir / "first [1].csv").write_text(
        "ticker,total_score\na,1536\nb,600\nc,1,surplus\n"
    )
    (source_dir / "only header.csv").write_text("ticker\n")
    job = CsvIngestionStream(spark, str(source_dir), f"{tmp_path}/out")
    stop_before_commit(job, job.new_files(files_per_batch=1), last_batch=1)

    (source_dir / "later%20.csv").write_text("TOTAL_SCORE,TICKER\nn/a,d\n")
    job = CsvIngestionStream(spark, str(source_dir), f"{tmp_path}/out")
    assert collect_row_counts(job.catch_up(job.new_files())) == Counter(
        [
            ("first [1].csv", 2, 1, 2, 50.0),
            ("only header.csv", 0, 0, 0, None),
            ("later%20.csv", 1, 0, 0, None),
        ]
    )
    assert sorted(row.ticker for row in job.landing().accepted.collect()) == [
        "a",
        "b",
        "d",
    ]
    assert collect_row_counts(job.landing().rejected) == Counter(
        [("first [1].csv", "c,1,surplus")]
    )
