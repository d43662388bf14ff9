"""Tests for JSON extracts, snapshots and loads. The malformed lines are synthetic test data."""

import json
import math
from collections import Counter
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.helpers import (
    assert_same_rows,
    failing,
    ratings,
    records,
    collect_row_counts,
)
from trefoil.jobs import loads
from trefoil.operators.enrich import Run, enrich_ratings, stamp_run
from trefoil.schemas import ENRICHED_RATINGS
from trefoil.sources import extracts, files
from trefoil.sources.files import IncompleteDatasetError
from trefoil.sources.json_arrays import read_json_arrays
from trefoil.sources.scratch import materialize
from trefoil.sources.warehouse import Warehouse

MONDAY = Run.at(datetime(2026, 6, 1, 6))
TUESDAY = Run.at(datetime(2026, 6, 2, 6))


@pytest.fixture(scope="module")
def enriched(spark):
    special_chars_row = {
        "ticker": "a",
        "name": 'É "x"\ny',
        "industry": "",
        "total_score": 900.0,
    }
    raw_df = ratings(spark, special_chars_row, {"total_score": math.nan})
    return materialize(enrich_ratings(raw_df, MONDAY))


def write_json_input(tmp_path, *lines):
    (tmp_path / "in").mkdir(exist_ok=True)
    (tmp_path / "in" / "a.json").write_text("\n".join(lines))
    return str(tmp_path / "in")


def test_extract_is_strict_json_with_all_fields(enriched, tmp_path):
    extracts.publish_extract(enriched, str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    rows = [json.loads(line, parse_constant=pytest.fail) for line in lines]
    assert [list(row) for row in rows] == [ENRICHED_RATINGS.names] * 2
    assert {row["ingested_at"] for row in rows} == {"2026-06-01T06:00:00.000000"}
    assert {row["as_of_date"] for row in rows} == {"2026-06-01"}


def test_publish_fully_overwrites_previous_extract(spark, enriched, tmp_path):
    extracts.publish_extract(stamp_run(enriched, TUESDAY).repartition(2), str(tmp_path))
    extracts.publish_extract(enriched, str(tmp_path))
    assert_same_rows(extracts.read_ratings_json(spark, str(tmp_path)), enriched)


def test_publish_does_not_overwrite_unrelated_files(enriched, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            extracts.publish_extract(enriched, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_fails_on_malformed_line(spark, enriched, tmp_path):
    extracts.publish_extract(enriched, str(tmp_path))
    (tmp_path / "more.json").write_text('{"ticker": "cut')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        extracts.read_ratings_json(spark, str(tmp_path)).collect()


def test_read_fails_on_incomplete_extract(spark, tmp_path):
    with pytest.raises(IncompleteDatasetError):
        extracts.read_ratings_json(spark, write_json_input(tmp_path, '{"ticker": "A"}'))


def test_rerun_overwrites_only_its_snapshot_partition(spark, enriched, tmp_path):
    root = str(tmp_path)
    extracts.write_snapshot(enriched, root, MONDAY.as_of_date)
    monday_files = set(tmp_path.glob("as_of_date=2026-06-01/*"))
    extracts.write_snapshot(stamp_run(enriched, TUESDAY), root, TUESDAY.as_of_date)
    extracts.write_snapshot(
        stamp_run(enriched.dropna(subset=["ticker"]), TUESDAY), root, TUESDAY.as_of_date
    )
    (tmp_path / "as_of_date=2026-06-03").mkdir()
    (tmp_path / "as_of_date=2026-06-03" / "part-0.json").write_text(
        '{"ticker": "UNFINISHED"}'
    )

    assert set(tmp_path.glob("as_of_date=2026-06-01/*")) == monday_files
    rows_per_date = collect_row_counts(
        extracts.read_snapshots(spark, root), "as_of_date"
    )
    assert rows_per_date == {(MONDAY.as_of_date,): 2, (TUESDAY.as_of_date,): 1}
    with pytest.raises(IncompleteDatasetError):
        extracts.read_snapshots(spark, root, day=date(2026, 6, 3))


def test_failed_rerun_preserves_committed_snapshot_and_extract(
    spark, enriched, tmp_path
):
    root = f"{tmp_path}/snapshots"
    extract_path = f"{tmp_path}/extract"
    as_of_date = MONDAY.as_of_date
    extracts.write_snapshot(enriched, root, as_of_date)
    extracts.publish_extract(enriched, extract_path)
    with pytest.raises(Exception, match="made to fail"):
        extracts.write_snapshot(
            stamp_run(failing(enriched.limit(1)), MONDAY), root, as_of_date
        )
    with pytest.raises(Exception, match="made to fail"):
        extracts.publish_extract(failing(enriched.limit(1)), extract_path)
    assert_same_rows(extracts.read_snapshots(spark, root), enriched)
    assert_same_rows(extracts.read_ratings_json(spark, extract_path), enriched)


def test_next_read_recovers_from_crash_between_renames(
    spark, enriched, tmp_path, monkeypatch
):
    extracts.write_snapshot(enriched, str(tmp_path), MONDAY.as_of_date)
    original_rename = files._rename

    def rename_then_fail(*args):
        original_rename(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "_rename", rename_then_fail)
        extracts.write_snapshot(enriched.limit(1), str(tmp_path), MONDAY.as_of_date)
    assert extracts.read_snapshots(spark, str(tmp_path)).count() == 1
    (replaced_path,) = files.list_replaced_datasets(
        spark, f"{tmp_path}/as_of_date=2026-06-01"
    )
    assert extracts.read_ratings_json(spark, replaced_path).count() == 2


def test_read_json_arrays_parses_missing_values_as_null(spark, tmp_path):
    exported_rows = [
        {
            "ticker": "A",
            "total_score": 900,
            "industry_rank": 3,
            "above_industry_avg": True,
            "as_of_date": "2026-06-01",
        },
        {
            "ticker": math.nan,
            "total_score": math.nan,
            "industry_rank": "<NA>",
            "as_of_date": "NaT",
        },
    ]
    df = read_json_arrays(
        spark,
        write_json_input(tmp_path, json.dumps(exported_rows, indent=2)),
        ENRICHED_RATINGS,
    ).rows
    assert set(collect_row_counts(df, *exported_rows[0])) == {
        ("A", 900.0, 3, True, date(2026, 6, 1)),
        (None,) * 5,
    }


def test_load_rejects_only_lines_that_are_not_a_single_json_object(spark, tmp_path):
    invalid_lines = [
        '{"ticker": "A"',
        '{"ticker": "A"},',
        '{"ticker": "A"}]',
        '{"ticker": "A"},{}',
        "[{}]",
        "null",
        '"text"',
    ]
    invalid_lines += [
        '{"ticker": "A",}',
        '{"total_score": Infinity}',
        '{"total_score": -NaN}',
    ]
    invalid_lines += ['{"x": {"y": tru}}', '{"x": "\\q"}']
    invalid_lines += ['{"ticker":"B"}],"x":[1', '{"ticker":"A"}],"closed":true}']
    invalid_lines += ['{}],"objects":[{},{}', '{},{"ticker":"0"}]}']
    valid_lines = [
        '{"ticker": "\\"NaN\\\\", "name": NaN, "total_score": [1], "TICKER": "no"}'
    ]
    valid_lines += [' {"total_score": "7.5"}\r', "{}"]
    result = loads.load_overwrite(
        Warehouse.temporary(spark),
        write_json_input(tmp_path, *invalid_lines, "", " ", *valid_lines),
    )
    assert collect_row_counts(result.rejected) == Counter(
        ("a.json", line) for line in invalid_lines
    )
    loaded_rows = collect_row_counts(result.table, "ticker", "name", "total_score")
    assert loaded_rows == Counter(
        [('"NaN\\', None, None), (None, None, 7.5), (None, None, None)]
    )


def test_numeric_overflow_nulls_value_without_rejecting_line(spark, tmp_path):
    sevens, zeros = "7" * 1200, "0" * 1200
    line = f'{{"ticker": "{sevens}", "x": [-1e5, true], "total_score": {sevens}, "social_score": 1.{zeros}}}'
    input_dir = write_json_input(tmp_path, line)
    warehouse = Warehouse.temporary(spark)
    loaded_df = loads.load_overwrite(warehouse, input_dir).table
    assert collect_row_counts(loaded_df, "ticker", "total_score", "social_score") == {
        (sevens, None, 1.0): 1
    }
    inferred_types = dict(
        collect_row_counts(
            loads.load_with_inferred_schema(warehouse, input_dir).fields,
            "field",
            "detected_type",
        ).keys()
    )
    assert inferred_types == {
        "ticker": "string",
        "x": "nested",
        "total_score": "integer",
        "social_score": "float",
    }


def test_all_fields_of_wide_record_are_reported_and_loaded(spark, tmp_path):
    wide_record = {f"key{i}": i for i in range(10_001)}
    result = loads.load_with_inferred_schema(
        Warehouse.temporary(spark),
        write_json_input(tmp_path, json.dumps(wide_record), '{"key9999": 1}'),
    )
    assert result.fields.count() == len(wide_record)
    (row,) = records(result.table.filter("key9999 > 1"))
    other_fields = {key: int(value) for key, value in row.pop("other_fields")}
    assert row | other_fields == {"file_name": "a.json"} | wide_record


def test_load_with_inferred_schema_overwrites_table_and_schema(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    loads.load_overwrite(warehouse, write_json_input(tmp_path, '{"ticker": "OLD"}'))
    lines = [
        '{"n": 1, "N": 1e3, "huge": 123456789012345678901, "flag": true, "a.b `c`": {"k": "v"}, "digits": "12"}',
        '{"n": NaN, "N": 2, "huge": 1, "none": null, "": "x", "file_name": 1.0}',
        "broken",
    ]
    result = loads.load_with_inferred_schema(
        warehouse, write_json_input(tmp_path, *lines)
    )
    assert dict(collect_row_counts(result.fields, "field", "detected_type").keys()) == {
        "n": "integer",
        "N": "float",
        "huge": "integer",
        "flag": "boolean",
        "a.b `c`": "nested",
        "digits": "string",
        "none": "string",
        "": "string",
        "file_name": "float",
    }
    first, second = sorted(
        records(warehouse.scan_table(loads.LOADED_EXTRACT)), key=lambda row: -row["N"]
    )
    assert (first["N"], first["n_"], first["huge"], first["flag"]) == (
        1000.0,
        1,
        "123456789012345678901",
        True,
    )
    assert (first["a.b `c`"], second["_"]) == ('{"k":"v"}', "x")
    assert (second["file_name"], second["file_name_"]) == ("a.json", 1.0)
