import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.helpers import failing, make_dataframe, ratings, collect_row_counts
from trefoil.jobs import models
from trefoil.jobs.refresh import STAGES, Refresh
from trefoil.operators import marts
from trefoil.operators.enrich import Run
from trefoil.operators.quality import Check, quality_report
from trefoil.operators.relational import filter_equals, union_all
from trefoil.schemas import ENRICHED_RATINGS
from trefoil.sources.warehouse import Warehouse

MONDAY = Run.at(datetime(2026, 6, 1, 6))
TUESDAY = Run.at(datetime(2026, 6, 2, 6))


@pytest.fixture
def stages(monkeypatch):
    """Replace each stage with a stub that records its calls and fails `failures[name]` times."""
    calls, failures = [], {}

    def make_stub(name):
        def stage(self):
            calls.append(name)
            if failures.get(name):
                failures[name] -= 1
                raise OSError(f"{name} broke")

        return stage

    for name in STAGES:
        monkeypatch.setattr(Refresh, name, make_stub(name))
    return calls, failures


def make_refresh(warehouse, run=MONDAY):
    return Refresh("unused", warehouse, run, retry_delay_seconds=0)


def test_failed_stage_is_retried_twice(spark, stages):
    calls, failures = stages
    failures["publish"] = 2
    make_refresh(Warehouse.temporary(spark)).execute()
    assert calls == [
        "ingest",
        "publish",
        "publish",
        "publish",
        "load",
        "build",
        "check",
    ]


@pytest.mark.parametrize("broken", STAGES)
def test_run_resumes_from_failed_stage(spark, stages, broken):
    calls, failures = stages
    failures[broken] = 3
    refresh = make_refresh(Warehouse.temporary(spark))
    with pytest.raises(OSError):
        refresh.execute()
    assert calls == [*STAGES[: STAGES.index(broken)], broken, broken, broken]
    assert not refresh.passed
    outcome = json.loads(
        Path(refresh.warehouse.root, "reports/2026-06-01/outcome.json").read_text()
    )
    assert outcome == {"status": "failed", "failed_stage": broken}
    calls.clear()
    refresh.execute()
    assert calls == list(STAGES[STAGES.index(broken) :])


def test_completed_or_superseded_run_restarts_from_first_stage(spark, stages):
    calls, _ = stages
    warehouse = Warehouse.temporary(spark)
    make_refresh(warehouse).execute(until="publish")
    make_refresh(warehouse, TUESDAY).execute(until="publish")
    calls.clear()
    make_refresh(warehouse).execute()
    make_refresh(warehouse).execute()
    assert calls == list(STAGES) * 2


def test_restart_reingests_when_source_changes(spark, stages, tmp_path):
    calls, _ = stages
    warehouse = Warehouse.temporary(spark)
    for row_count in (5, 400):
        Refresh(spark.range(row_count), warehouse, MONDAY).execute(until="ingest")
        (tmp_path / "ratings.csv").write_text("ticker\n" * row_count)
        for _ in range(2):
            Refresh(str(tmp_path), warehouse, MONDAY).execute(until="ingest")
    (tmp_path / "ratings.csv").write_text("ticker\n")
    Refresh(str(tmp_path), warehouse, MONDAY).execute(until="ingest")
    for row_count in (5, 400):
        Refresh(spark.range(row_count), warehouse, MONDAY).execute(until="ingest")
    assert calls == ["ingest"] * 7


def test_failed_load_or_build_preserves_source_view_and_marts(spark, monkeypatch):
    warehouse = Warehouse.temporary(spark)
    old_df, new_df = (
        make_dataframe(spark, [{"industry": name}], ENRICHED_RATINGS)
        for name in ("Old", "New")
    )
    warehouse.materialize_table(old_df, models.SOURCE)
    models.build_models(warehouse)
    with pytest.raises(Exception, match="made to fail"):
        warehouse.materialize_table(failing(new_df), models.SOURCE)
    assert [model.first().industry for model in models.load_models(warehouse)] == [
        "Old"
    ] * 3

    warehouse.materialize_table(new_df, models.SOURCE)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(marts, "industry_summary", failing)
        models.build_models(warehouse)
    assert [model.first().industry for model in models.load_models(warehouse)] == [
        "New",
        "Old",
        "Old",
    ]
    assert [model.first().industry for model in models.build_models(warehouse)] == [
        "New"
    ] * 3


def test_restart_in_new_catalog_overwrites_partial_output(spark, tmp_path):
    raw_df = ratings(
        spark,
        {"ticker": "a", "total_score": 1536.0},
        {"ticker": "b", "total_score": 1068.0},
    )
    Refresh(raw_df, Warehouse(spark, str(tmp_path), "before_the_stop"), MONDAY).execute(
        until="load"
    )
    partial_output_dir = tmp_path / "marts" / "companies"
    partial_output_dir.mkdir(parents=True)
    # Simulate an interrupted write with a corrupt file.
    (partial_output_dir / "part-0.parquet").write_text("cut off")

    restarted = Refresh(
        raw_df, Warehouse(spark, str(tmp_path), "after_the_stop"), MONDAY
    )
    restarted.execute()
    assert restarted.passed
    assert collect_row_counts(restarted.control_totals().drop("dataset")) == {
        (MONDAY.as_of_date, 2, 2, 150.0): 5
    }
    summary = json.loads(
        (tmp_path / "reports" / "2026-06-01" / "ingest.json").read_text()
    )
    assert (
        summary["row_count"],
        summary["low_risk_count"],
        summary["industry_count"],
    ) == (2, 1, 0)
    assert [company["ticker"] for company in summary["top_companies"]] == ["A", "B"]


def test_failed_check_marks_run_failed_and_preserves_models(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.materialize_table(
        make_dataframe(spark, [{"ticker": "A"}] * 2, ENRICHED_RATINGS), models.SOURCE
    )
    models.build_models(warehouse)
    outcome_path = Path(warehouse.root, "outcome.json")
    assert not models.check_models(warehouse, str(outcome_path)).passed
    outcome = json.loads(outcome_path.read_text())
    assert outcome["status"] == "failed"
    assert {check["model"] for check in outcome["failed_checks"]} == {
        "staging",
        "company_mart",
    }
    assert models.load_models(warehouse).company_mart.count() == 2


def test_staging_view_reflects_source_and_excludes_extra_columns(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.materialize_table(
        make_dataframe(spark, [{"name": "Old"}], ENRICHED_RATINGS), models.SOURCE
    )
    models.publish_staging(warehouse)
    new_df = make_dataframe(spark, [{"name": "New"}], ENRICHED_RATINGS)
    warehouse.materialize_table(
        new_df.select(lit(1).alias("extra"), "*"), models.SOURCE
    )
    view = warehouse.scan_table(models.STAGING)
    assert (len(view.columns), view.first().company_name) == (34, "New")

    warehouse.materialize_table(new_df.drop("currency"), models.SOURCE)
    with pytest.raises(AnalysisException):
        models.publish_staging(warehouse)


def test_declarative_checks_run_on_arbitrary_tables(spark):
    df = union_all(spark.sql("SELECT 1 AS id"), spark.sql("SELECT int(null) AS id"))
    tables = {
        "first": df,
        "second": filter_equals(df, "id", 1),
        "tripled": union_all(df, df, df),
    }
    report = quality_report(
        tables,
        [
            Check(name, "id", check)
            for name in tables
            for check in ("unique", "not_null")
        ],
    )
    expected_failures = {
        ("first", "not_null", 1),
        ("tripled", "unique", 1),
        ("tripled", "not_null", 3),
    }
    assert (
        set(
            collect_row_counts(
                report.filter("NOT passed"), "model", "check_name", "failures"
            )
        )
        == expected_failures
    )
    with pytest.raises(ValueError):
        Check("first", "id", "positive")
