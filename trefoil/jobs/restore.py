"""Restore the extract, source table and marts from dated JSON array snapshots."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql.functions import collect_list, lit, regexp_substr

from trefoil.functions.dates import parse_iso_date
from trefoil.jobs import models
from trefoil.jobs.refresh import extract_folder, reset_progress
from trefoil.schemas import ENRICHED_RATINGS
from trefoil.sources import files
from trefoil.sources.deliveries import delivered_files
from trefoil.sources.extracts import publish_extract, read_ratings_json
from trefoil.sources.json_arrays import read_json_arrays
from trefoil.sources.scratch import scratch_scope
from trefoil.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class RestoreResult(NamedTuple):
    """The restored snapshot date (None if no snapshot is valid) and the skipped newer dates, newest first."""

    day: date | None
    passed_over: list[date]


@scratch_scope()
def restore(snapshots: str, warehouse: Warehouse) -> RestoreResult:
    """Publish the latest valid snapshot in the `snapshots` folder as is, and rebuild the models.

    Files are grouped by the first `yyyy-MM-dd` in their name; those without a valid date are ignored. A snapshot
    is valid if it has no rejected files and at least one row. Older snapshots are not read, and nothing is
    replaced if none is valid. The result is also written to `reports/`.
    """
    spark = warehouse.spark
    restored_date = None
    skipped = {}
    file_date = parse_iso_date(
        regexp_substr("file_name", lit(r"\d{4}-\d\d-\d\d"))
    ).alias("day")
    paths_by_date_df = (
        delivered_files(spark, snapshots)
        .groupBy(file_date)
        .agg(collect_list("path"))
        .dropna()
    )
    for day, paths in sorted(paths_by_date_df.collect(), reverse=True):
        snapshot = read_json_arrays(
            spark,
            snapshots,
            ENRICHED_RATINGS,
            only=list(map(files.literal_path, paths)),
        )
        rejected = sorted(name for (name,) in snapshot.rejected.collect())
        if rejected or snapshot.rows.isEmpty():
            logger.warning(
                "passing over %s: %s",
                day,
                f"rejected {rejected}" if rejected else "no rows",
            )
            skipped[day] = rejected
            continue
        reset_progress(warehouse)
        publish_extract(snapshot.rows.drop("file_name"), extract_folder(warehouse))
        warehouse.materialize_table(
            read_ratings_json(spark, extract_folder(warehouse)), models.SOURCE
        )
        models.build_models(warehouse)
        restored_date = day
        break
    rejected_files = {str(day): names for day, names in skipped.items()}
    report = {
        "restored": restored_date and str(restored_date),
        "passed_over": rejected_files,
    }
    files.write_json_file(spark, f"{warehouse.root}/reports/restore.json", report)
    return RestoreResult(restored_date, list(skipped))
