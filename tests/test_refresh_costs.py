"""Tests for the I/O cost of a refresh, using synthetic deliveries."""

import gzip
import json
from datetime import datetime
from unittest import mock

import pytest

from tests.helpers import assert_same_rows, ratings, collect_row_counts
from trefoil.jobs import ingest
from trefoil.jobs.refresh import Refresh
from trefoil.operators.enrich import Run, enrich_ratings
from trefoil.schemas import ENRICHED_RATINGS
from trefoil.sources import extracts
from trefoil.sources.warehouse import Warehouse

MONDAY_RUN = Run.at(datetime(2026, 6, 1, 6))


def test_retry_reparses_delivery_only_if_changed(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("ticker\nold\n")
    refresh = Refresh(
        str(tmp_path),
        Warehouse.temporary(spark),
        MONDAY_RUN,
        retries=1,
        retry_delay_seconds=0,
    )
    side_effects = [OSError("the disk is full")] * 3 + [mock.DEFAULT]
    with (
        mock.patch.object(
            ingest, "read_ratings_csv", wraps=ingest.read_ratings_csv
        ) as read_csv_spy,
        mock.patch.object(
            ingest,
            "write_snapshot",
            wraps=ingest.write_snapshot,
            side_effect=side_effects,
        ),
    ):
        with pytest.raises(OSError):
            refresh.execute(until="ingest")
        assert read_csv_spy.call_count == 1
        (tmp_path / "ratings.csv").write_text("ticker\nnewer\n")
        refresh.execute(until="ingest")
        assert read_csv_spy.call_count == 2
    assert collect_row_counts(
        extracts.read_snapshots(spark, refresh.snapshots), "ticker"
    ) == {("NEWER",): 1}


def test_snapshot_and_extract_are_compressed_strict_json(spark, tmp_path):
    raw_df = ratings(
        spark, *({"ticker": f"é{i}", "total_score": 600.0 + i} for i in range(500))
    )
    enriched_df = enrich_ratings(raw_df, MONDAY_RUN)
    as_of_date = MONDAY_RUN.as_of_date
    extracts.write_snapshot(enriched_df, f"{tmp_path}/snapshots", as_of_date)
    extracts.publish_snapshot(
        spark, f"{tmp_path}/snapshots", as_of_date, f"{tmp_path}/extract"
    )
    for output_dir in (f"snapshots/as_of_date={as_of_date}", "extract"):
        compressed = b"".join(
            file.read_bytes() for file in tmp_path.glob(f"{output_dir}/part-*")
        )
        decompressed = gzip.decompress(compressed)
        assert [list(json.loads(line)) for line in decompressed.splitlines()] == [
            ENRICHED_RATINGS.names
        ] * 500
        assert len(compressed) < len(decompressed) / 5
    assert_same_rows(
        extracts.read_ratings_json(spark, f"{tmp_path}/extract"), enriched_df
    )
