"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import gzip
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import records, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    with_conflicting_columns,
)
from trefoil.llm.warc import quarantined_gaps, read_warc, resolve_revisits, write_warc
from trefoil.llm.warc_format import (
    BufferedFileView,
    Gap,
    Record,
    encode_record,
    scan_records,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def resource(record_id, gzip_level, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2030-01-01T00:00:00Z",
    }
    return encode_record(
        headers,
        random_text(record_id, 40).encode() if block is None else block,
        gzip_level,
    )


def salvage_from_bytes(content, max_bytes=1 << 20):
    return list(
        scan_records(
            BufferedFileView(pa.BufferReader(content), window_bytes=100), max_bytes
        )
    )


@given(
    st.sampled_from([None, 6]),
    st.integers(0, 4),
    st.tuples(st.floats(0, 1), st.floats(0, 1)),
    st.binary(),
)
@settings(deadline=None, max_examples=400)
def test_scan_isolates_corrupt_record_and_covers_all_bytes(
    gzip_level, corrupt_index, splice_fractions, replacement
):
    parts = [resource(record_id, gzip_level) for record_id in range(5)]
    start, end = sorted(
        int(fraction * len(parts[corrupt_index])) for fraction in splice_fractions
    )
    parts[corrupt_index] = (
        parts[corrupt_index][:start] + replacement + parts[corrupt_index][end:]
    )
    entries = salvage_from_bytes(b"".join(parts))

    payloads = [
        entry.payload.decode() for entry in entries if isinstance(entry, Record)
    ]
    all_payloads = [random_text(record_id, 40) for record_id in range(5)]
    assert payloads in (
        all_payloads,
        all_payloads[:corrupt_index] + all_payloads[corrupt_index + 1 :],
    )
    assert [entry.offset for entry in entries] + [len(b"".join(parts))] == [0] + [
        e.offset + e.length for e in entries
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (resource(0, None, b"good").replace(b"good", b"evil"), "digest does not match"),
        (
            resource(0, None, b"good").replace(b"Length: 4", b"Length: 400"),
            "block does not end at its length",
        ),
        (
            resource(0, None).replace(b"WARC-Date", b"WARC-Gone"),
            "header lacks a mandatory field",
        ),
        (resource(0, None)[:40], "header is malformed"),
        (resource(0, 6)[:-8] + bytes(8), "gzip member is corrupt"),
        (resource(0, 6, bytes(2 << 20)), "gzip member is too large"),
        (gzip.compress(b"no record"), "no version line"),
        (random.Random(0).randbytes(40_000), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_validation_error_and_recovers_next_record(damaged, problem):
    gap, record = salvage_from_bytes(damaged + resource(1, None))
    assert gap == Gap(0, len(damaged), problem)
    assert record.headers["warc-record-id"] == "<urn:test:1>"


def test_reads_third_party_warc_layouts():
    folded_header_record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:a>\r\nWARC-Date: 2030\r\n"
    folded_header_record += b"content-length: 2\r\n\r\nhi\r\n\r\n"
    nested_record = resource(0, None, resource(1, None))
    assert [
        entry.payload
        for entry in salvage_from_bytes(
            gzip.compress(folded_header_record + nested_record)
        )
    ] == [b"hi", resource(1, None)]
    assert salvage_from_bytes(b"") == []


@pytest.mark.parametrize("level", [None, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, level):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        resource(1, None).decode(),
        "\r\n\r\n",
        random_text(0, 900_000),
    ]
    rows = [(n, f"https://example.org/{n}", text) for n, text in enumerate(texts)]
    rows += [
        (None, None, "no id"),
        (50, "https://example.org/a b\r\nPage-ID: 1", "twice"),
        (-1, "", None),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[-2]], PAGES_SCHEMA)
    )
    output_dir = str(tmp_path / "crawl [1] 100%")
    assert (
        write_warc(
            pages, output_dir, datetime(2030, 1, 2, tzinfo=UTC), gzip_level=level
        )
        == len(rows) + 1
    )

    entries = read_warc(spark, output_dir)
    expected = {(page_id, url, text.encode()): 1 for page_id, url, text in rows[:-3]}
    expected |= {(None, "about:blank", b"no id"): 1, (-1, "", b""): 1}
    expected |= {(50, "https://example.org/a%20b%0D%0APage-ID:%201", b"twice"): 2}
    assert collect_row_counts(entries, "page_id", "url", "payload") == expected
    assert set(collect_row_counts(entries, "date", "problem")) == {
        ("2030-01-02T00:00:00Z", None)
    }


def test_duplicates_become_revisits_of_last_page_unless_below_min_size(spark, tmp_path):
    rows = [(n, f"u{n}", "tiny" if n < 3 else "a common page") for n in range(300)]
    write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=5
    )
    results = collect_by_id(
        resolve_revisits(read_warc(spark, str(tmp_path))), "page_id"
    )
    assert {n for n, row in results.items() if row["record_type"] == "response"} == {
        0,
        1,
        2,
        299,
    }
    revisit, response = results[3], results[299]
    assert (
        revisit["payload"],
        revisit["payload_bytes"],
        revisit["refers_to_page_id"],
    ) == (b"", 13, 299)
    assert (revisit["refers_to"], revisit["payload_digest"]) == (
        response["record_id"],
        response["payload_digest"],
    )


def test_quarantines_corrupt_response_and_leaves_its_revisit_unresolved(
    spark, tmp_path
):
    rows = [(n, f"u{n}", random_text(n % 9, 200)) for n in range(10)]
    write_warc(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path))
    response = collect_by_id(read_warc(spark, str(tmp_path)), "page_id")[9]
    with open(response["file"].removeprefix("file:"), "r+b") as archive:
        archive.seek(response["offset"] + response["length"] // 2)
        archive.write(b"damage")

    entries = read_warc(spark, str(tmp_path))
    expected_gap = {name: response[name] for name in ("file", "offset", "length")}
    assert records(quarantined_gaps(entries).drop("problem")) == [expected_gap]
    results = collect_by_id(resolve_revisits(entries), "page_id")
    assert set(results) == set(range(9)) and results[0]["payload_digest"] is None


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)) == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []


def test_splitting_large_archives_across_tasks_preserves_records_and_gaps(
    spark, tmp_path
):
    rng = random.Random(0)
    nested_archive = b"".join(
        resource(record_id, rng.choice([None, 6])) for record_id in range(100, 120)
    )
    for name, gzip_level in (
        ("plain.warc", None),
        ("stored.warc.gz", 0),
        ("packed.warc.gz", 6),
    ):
        parts = [resource(record_id, gzip_level) for record_id in range(12)]
        parts += [
            resource(12, gzip_level, nested_archive),
            resource(13, gzip_level)[:-30],
            rng.randbytes(7000),
        ]
        rng.shuffle(parts)
        (tmp_path / name).write_bytes(b"".join(parts) + b"cut off")
    (tmp_path / "small.warc").write_bytes(resource(0, None))

    unsplit_df = read_warc(spark, str(tmp_path))
    split_rows = (
        read_warc(spark, str(tmp_path), split_bytes=3000)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row[:-1] for row in split_rows) == collect_row_counts(unsplit_df)
    assert sum(row["problem"] is None for row in split_rows) == 3 * 13 + 1
    assert (
        len({row["task"] for row in split_rows if row["file"].endswith("plain.warc")})
        > 1
    )
