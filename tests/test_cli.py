"""End-to-end CLI tests using synthetic company data."""

import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import update, write_tables
from trefoil import cli

INPUT_CSV = "ticker,name,industry,total_score\nsol,Solaris Farms,Energy,1500\nqry,Quarry Works,Mining,700\n"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def stored(path, column):
    return pq.read_table(path, partitioning=None)[column].to_pylist()


def test_builds_marts_dashboard_and_answers_from_source_csv(run, tmp_path):
    source = tmp_path / "ratings.csv"
    lake = tmp_path / "lake"
    source.write_text(INPUT_CSV + "SOL,Solaris Again,Energy,1400\n")
    assert run("refresh", "--source", source, "--target", lake, "--retry-delay", 0) == 1
    assert run("build-models", "--target", lake) == 0
    assert run("check", "--target", lake) == 1
    assert sorted(stored(lake / "marts" / "companies", "overall_rank")) == [1, 2, 3]

    assert (
        run(
            "dashboard",
            "--extract",
            lake / "extract",
            "--target",
            tmp_path / "page",
            "--industry",
            "Mining",
        )
        == 0
    )
    assert stored(tmp_path / "page" / "details", "company") == ["Quarry Works"]
    assert stored(tmp_path / "page" / "scatter", "name") == ["Quarry Works"]
    assert {"Energy", "Mining"} < set(stored(tmp_path / "page" / "facets", "value"))

    index_args = ("--extract", lake / "extract", "--index", tmp_path / "index")
    assert (
        run(
            "ask",
            *index_args,
            "--question",
            "Quarry Works?",
            "--output",
            tmp_path / "answers",
        )
        == 0
    )
    assert stored(tmp_path / "answers", "answer") == [
        "Company: Quarry Works (Ticker: QRY)"
    ]
    assert run("index", *index_args) == 0
    assert [path.name for path in (tmp_path / "index").iterdir()] == ["version=1"]

    (tmp_path / "inbox").mkdir()
    pq.write_table(
        pa.table({"question_id": [1], "question": ["Quarry Works?"]}),
        tmp_path / "inbox" / "a.parquet",
    )
    assert (
        run(
            "follow-questions",
            "--source",
            tmp_path / "inbox",
            *index_args[2:],
            "--target",
            tmp_path / "chat",
        )
        == 0
    )
    assert (
        run(
            "ask",
            *index_args,
            "--questions",
            tmp_path / "inbox",
            "--approximate",
            "--output",
            tmp_path / "many",
        )
        == 0
    )
    assert stored(tmp_path / "chat" / "answers", "answer") == stored(
        tmp_path / "answers", "answer"
    )
    assert stored(tmp_path / "many", "answer") == stored(tmp_path / "answers", "answer")


def test_ingest_applies_custom_rules(run, tmp_path, capsys):
    (tmp_path / "ratings.csv").write_text(INPUT_CSV + "too,many,fields,900,here\n")
    (tmp_path / "rules.json").write_text('{"risk_floors": [10, 5, 1]}')
    options = ("--run-time", "2026-06-02T06:00", "--rules", tmp_path / "rules.json")
    assert (
        run(
            "ingest",
            "--source",
            tmp_path / "ratings.csv",
            "--target",
            tmp_path,
            *options,
        )
        == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert (
        summary["row_count"],
        summary["low_risk_count"],
        summary["rejected_count"],
    ) == (2, 2, 1)
    assert (tmp_path / "snapshots" / "as_of_date=2026-06-02" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "content, options", [("{row}", []), ("[\n{row}\n]", ["--arrays"])]
)
def test_builds_models_from_external_json_export(run, tmp_path, content, options):
    row = '{"ticker": "SOL", "industry": NaN, "total_score_normalized": 96.15, "last_processing_date": "NaT"}'
    (tmp_path / "export.json").write_text(content.format(row=row))
    target_args = ("--target", tmp_path / "lake", "--prefix", "exported")
    assert (
        run(
            "load",
            "--source",
            tmp_path / "export.json",
            "--table",
            "ratings",
            *target_args,
            *options,
        )
        == 0
    )
    assert run("build-models", *target_args) == 0
    assert stored(tmp_path / "lake" / "marts" / "industries", "avg_esg_score") == [
        96.15
    ]


def test_restore_reports_snapshot_date(run, tmp_path, capsys):
    (tmp_path / "snapshots").mkdir()
    command = (
        "restore",
        "--snapshots",
        tmp_path / "snapshots",
        "--target",
        tmp_path / "lake",
        "--prefix",
        "restored",
    )
    assert run(*command) == 1
    (tmp_path / "snapshots" / "2026-05-19.json").write_text('[{"ticker": "SOL"}]')
    assert run(*command) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "day": "2026-05-19",
        "passed_over": [],
    }


def test_merge_backfill_and_streaming_commands_consume_update_feed(run, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", rating_updates=[update(1, "sol", "2026-06-05", 1500.0)]
    )
    (tmp_path / "feed").mkdir()
    updates_path = shutil.copy(
        f"{tables_dir}/rating_updates.parquet", tmp_path / "feed"
    )

    assert (
        run(
            "merge",
            "--updates",
            updates_path,
            "--target",
            tmp_path,
            "--start-from",
            f"{tables_dir}/ratings.parquet",
        )
        == 0
    )
    assert stored(tmp_path / "current_ratings" / "version=2", "action") == ["inserted"]
    assert (
        run("backfill", "--updates", updates_path, "--target", tmp_path / "month_ends")
        == 0
    )
    assert (tmp_path / "month_ends" / "as_of_date=2026-06-30" / "_SUCCESS").exists()
    assert (
        run(
            "follow-updates",
            "latest-ratings",
            "--source",
            tmp_path / "feed",
            "--target",
            tmp_path / "live",
        )
        == 0
    )
    assert stored(tmp_path / "live" / "latest_ratings", "ticker") == ["SOL"]


def test_runs_named_query_and_rejects_unknown_name(run, awkward_dir, tmp_path):
    assert (
        run(
            "query",
            "models.unique_failures",
            "--tables",
            awkward_dir,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert "HOT" in stored(tmp_path / "out", "ticker")
    with pytest.raises(SystemExit):
        run("query", "models.no_such_query", "--tables", awkward_dir)
