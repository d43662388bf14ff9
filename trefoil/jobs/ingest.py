"""Ingestion job: enrich a batch of raw ratings and write the daily snapshot."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trefoil.operators import dashboard
from trefoil.operators.enrich import (
    Run,
    enrich_ratings,
    normalize_headers,
    score_ratings,
)
from trefoil.rules import DEFAULT_RULES, ScoringRules
from trefoil.sources import files
from trefoil.sources.deliveries import Landing
from trefoil.sources.extracts import write_snapshot
from trefoil.sources.ratings_csv import read_ratings_csv
from trefoil.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)


def snapshot_root(target: str) -> str:
    """Return the root directory of the dated snapshots under `target`."""
    return f"{target}/snapshots"


def report_path(target: str, run: Run, name: str) -> str:
    """Return the path of a run's named JSON report under `target`."""
    return f"{target}/reports/{run.as_of_date}/{name}.json"


@scratch_scope()
def ingest(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    run: Run,
    rules: ScoringRules = DEFAULT_RULES,
    source_fingerprint: str | None = None,
) -> dict[str, Any]:
    """Enrich raw ratings from a CSV directory or a DataFrame and overwrite the run date's snapshot.

    Parsed records are retained under `landing/`, with rejected ones quarantined. Returns the run summary,
    which is also logged and written under `reports/`. If an attempt staged the records but wrote no
    snapshot, a retry with the same `source_fingerprint` resumes from the staged records.
    """
    if isinstance(source, DataFrame):
        raw_ratings = normalize_headers(source)
        rejected_count = 0
        write_snapshot(
            enrich_ratings(raw_ratings, run, rules),
            snapshot_root(target),
            run.as_of_date,
        )
    else:
        with _stage_source(
            spark, source, f"{target}/landing/{run.as_of_date}", source_fingerprint
        ) as landing:
            raw_ratings, rejected_count = landing.accepted, landing.rejected.count()
            write_snapshot(
                enrich_ratings(raw_ratings, run, rules),
                snapshot_root(target),
                run.as_of_date,
            )

    summary = {
        "rejected_count": rejected_count,
        **summarize_ratings(score_ratings(raw_ratings, rules)),
    }
    files.write_json_file(spark, report_path(target, run, "ingest"), summary)
    logger.info("ingested %s: %s", run.as_of_date, summary)
    return summary


@contextmanager
def _stage_source(
    spark: SparkSession, source: str, folder: str, fingerprint: str | None
) -> Iterator[Landing]:
    """Yield the staged records. A marker file holds the source fingerprint for retries until the block succeeds."""
    marker_path = f"{folder}/_pending.json"
    marker = files.read_json_file(spark, marker_path)
    if (
        fingerprint
        and marker
        and marker["source"] == fingerprint
        and files.is_complete(spark, folder)
    ):
        landing = Landing(
            spark.read.schema(StructType.fromJson(marker["schema"])).parquet(folder)
        )
    else:
        landing = read_ratings_csv(spark, source, folder)
        files.write_json_file(
            spark,
            marker_path,
            {"source": fingerprint, "schema": landing.records.schema.jsonValue()},
        )
    yield landing
    files.write_json_file(spark, marker_path, {})


def summarize_ratings(ratings: DataFrame) -> dict[str, Any]:
    """Return row and industry counts, row counts for the five risk bands, and the top ten companies."""
    overview = dashboard.overview(ratings).first().asDict()
    return {
        **overview,
        "top_companies": [
            row.asDict() for row in dashboard.best_companies(ratings).collect()
        ],
    }
