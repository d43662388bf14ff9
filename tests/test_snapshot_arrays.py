"""Tests for snapshots stored as JSON arrays. All input files, including the corrupt ones, are synthetic."""

import json
from collections import Counter
from datetime import date

import pytest

from tests import brute_force
from tests.helpers import collect_row_counts
from trefoil.jobs import models
from trefoil.jobs.restore import restore
from trefoil.operators.marts import COMPANY_MART_COLUMNS
from trefoil.plans import ingestion
from trefoil.schemas import ENRICHED_RATINGS, SCORE_COLUMN
from trefoil.sources.json_arrays import read_json_arrays
from trefoil.sources.warehouse import Warehouse


def write_input_files(input_dir, files):
    input_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (input_dir / name).write_bytes(content.encode())
    return str(input_dir)


def test_read_snapshot_arrays_matches_stdlib_parser(spark, any_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows_by_file = brute_force.parse_snapshot_files(any_dir)
    expected = Counter(
        (name, *row.values())
        for name, rows in rows_by_file.items()
        for row in rows or []
    )
    assert (
        collect_row_counts(ingestion.read_snapshot_arrays(spark, any_dir)) == expected
    )


@pytest.mark.parametrize("split_bytes", ["128m", "60"])
def test_accepts_only_single_complete_object_arrays_at_any_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    rows = [
        {"name": name, "more": {"name": [{}, [1]]}}
        for name in ('}, {"x": [', "\\", 'NaN \\"', "é\n") * 2
    ]
    indented = json.dumps(rows, indent=2)
    valid = {
        "a b+%20.json": indented,
        "crlf.json": indented.replace("\n", "\r\n"),
        "flat.json": json.dumps(rows),
    }
    invalid = [
        "",
        " \n",
        "{}",
        "[{}",
        "[{},]",
        "[{} {}]",
        "[{}] []",
        "[{}]x",
        "[1]",
        "[{}, null]",
        "[[{}]]",
        "[{]}",
    ]
    invalid += [
        indented[:-40],
        indented.replace("],", "", 1) + "]",
        indented.replace('"name":', '"name"', 3),
    ]
    invalid += [json.dumps([{"name": "too long", "more": list(range(200))}], indent=0)]
    invalid = {f"broken{i}.json": text for i, text in enumerate(invalid)}
    input_dir = write_input_files(tmp_path, valid | invalid | {"empty.json": " [\n]\n"})

    parsed = read_json_arrays(spark, input_dir, ENRICHED_RATINGS, max_object_bytes=500)
    assert collect_row_counts(parsed.rows, "file_name", "name") == Counter(
        (name, row["name"]) for name in valid for row in rows
    )
    assert collect_row_counts(parsed.rejected) == Counter((name,) for name in invalid)


def test_restored_mart_matches_latest_valid_snapshot(spark, any_dir):
    files_by_date = {}
    for name, rows in brute_force.parse_snapshot_files(any_dir).items():
        files_by_date.setdefault(name[9:19], []).append(rows)
    valid_dates = [
        day for day, files in files_by_date.items() if None not in files and any(files)
    ]
    rows = sum(files_by_date[max(valid_dates)], []) if valid_dates else []

    def rank(row, partition_rows):
        scores = [
            other[SCORE_COLUMN]
            for other in partition_rows
            if other[SCORE_COLUMN] is not None
        ]
        return 1 + sum(
            row[SCORE_COLUMN] is None or score > row[SCORE_COLUMN] for score in scores
        )

    for row in rows:
        peers = [other for other in rows if other["industry"] == row["industry"]]
        row |= {
            "company_name": row["name"],
            "overall_rank": rank(row, rows),
            "industry_rank_recalc": rank(row, peers),
        }
    expected = Counter(
        tuple(row[name] for name in COMPANY_MART_COLUMNS) for row in rows
    )
    assert (
        collect_row_counts(ingestion.restore_from_snapshot(spark, any_dir)) == expected
    )


def test_restore_skips_corrupt_and_empty_snapshots_and_is_noop_if_none_are_valid(
    spark, tmp_path
):
    content = '[{"ticker": " as stored"}]'
    invalid = {
        "s_2026-05-22_1": content,
        "s_2026-05-22_2": "",
        "s_2026-05-21": "[]",
        "s_2026-06-31": content,
        "undated": content,
    }
    input_dir = write_input_files(
        tmp_path / "all",
        invalid
        | {"2026-05-20 [a]": content, "2026-05-20 b": content, "2026-05-19": "["},
    )
    warehouse = Warehouse.temporary(spark)
    skipped_dates = [date(2026, 5, 22), date(2026, 5, 21)]
    assert restore(input_dir, warehouse) == (date(2026, 5, 20), skipped_dates)
    assert restore(write_input_files(tmp_path / "unusable", invalid), warehouse) == (
        None,
        skipped_dates,
    )
    assert collect_row_counts(warehouse.scan_table(models.COMPANY_MART), "ticker") == {
        (" as stored",): 2
    }
