"""Ratings ingestion queries: source files, snapshots, extracts and the daily refresh."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trefoil.jobs import loads, models
from trefoil.jobs.ingest import ingest, snapshot_root
from trefoil.jobs.refresh import Refresh
from trefoil.jobs.restore import restore
from trefoil.operators import marts, updates
from trefoil.operators.dashboard import overview
from trefoil.operators.enrich import Run
from trefoil.plans import inputs
from trefoil.schemas import ENRICHED_RATINGS
from trefoil.sources import extracts
from trefoil.sources.json_arrays import read_json_arrays
from trefoil.sources.scratch import new_scratch_path
from trefoil.sources.tables import read_table
from trefoil.sources.warehouse import Warehouse


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV delivery into the 21 typed raw columns, mapping columns by each file's header."""
    return inputs.load_delivered_records(spark, data_dir)


def enrich_ratings(
    spark: SparkSession, data_dir: str, run: Run = inputs.RUN_CONTEXT
) -> DataFrame:
    """Clean every raw rating and add 0-100 scores, numeric grades, risk band and industry comparisons."""
    return inputs.load_enriched_ratings(spark, data_dir, run)


def ingest_ratings(
    spark: SparkSession, data_dir: str, run: Run = inputs.RUN_CONTEXT
) -> DataFrame:
    """Ingest the CSV delivery and read back the snapshot for the run date."""
    output_path = new_scratch_path(spark, "ingest")
    ingest(spark, inputs.restore_csv_folder(spark, data_dir), output_path, run)
    return extracts.read_snapshots(
        spark, snapshot_root(output_path), day=run.as_of_date
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion metrics for the ratings table: row count, industry count and rows per risk band."""
    return overview(inputs.scored(spark, data_dir))


def publish_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extract twice to exercise the overwrite, then read it back."""
    enriched_df = inputs.load_enriched_ratings(spark, data_dir)
    extract_path = f"{new_scratch_path(spark, 'lake')}/extract"
    for _ in range(2):
        extracts.publish_extract(enriched_df, extract_path)
    return extracts.read_ratings_json(spark, extract_path)


def load_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived JSON extracts into a table, quarantining malformed lines."""
    return loads.load_overwrite(
        Warehouse.temporary(spark), inputs.restore_json_folder(spark, data_dir)
    ).table


def detect_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of the archived JSON extracts."""
    load_result = loads.load_with_inferred_schema(
        Warehouse.temporary(spark), inputs.restore_json_folder(spark, data_dir)
    )
    return load_result.fields.drop("column_type")


def union_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ratings table and the update feed into one raw archive."""
    updates_df = read_table(spark, data_dir, "rating_updates")
    return updates.union_deliveries(read_table(spark, data_dir, "ratings"), updates_df)


def daily_refresh(
    spark: SparkSession, data_dir: str, run: Run = inputs.RUN_CONTEXT
) -> DataFrame:
    """Run a full refresh from the CSV delivery and return the industry mart with a `checks_passed` flag."""
    job = Refresh(
        inputs.restore_csv_folder(spark, data_dir), Warehouse.temporary(spark), run
    )
    job.execute()
    return job.warehouse.scan_table(models.INDUSTRY_MART).withColumn(
        "checks_passed", lit(job.passed)
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, run: Run = inputs.RUN_CONTEXT
) -> DataFrame:
    """Run two daily refreshes, stopping and restarting the second, and return control totals for all datasets."""
    warehouse = Warehouse.temporary(spark)
    Refresh(read_table(spark, data_dir, "ratings"), warehouse, run).execute()

    next_day_job = Refresh(
        inputs.restore_csv_folder(spark, data_dir),
        warehouse,
        Run.at(run.ingested_at + timedelta(days=1)),
    )
    next_day_job.execute(until="publish")
    next_day_job.execute()
    return next_day_job.control_totals()


def read_snapshot_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings as stored, with source file names, from archived snapshots that are valid JSON arrays."""
    return read_json_arrays(
        spark, inputs.restore_snapshot_folder(spark, data_dir), ENRICHED_RATINGS
    ).rows


def restore_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest valid archived snapshot and return the company mart (empty if there is no such snapshot)."""
    warehouse = Warehouse.temporary(spark)
    if restore(inputs.restore_snapshot_folder(spark, data_dir), warehouse).day is None:
        return marts.company_leaderboard(
            marts.build_staging_model(
                spark.createDataFrame([], ENRICHED_RATINGS).limit(0)
            )
        )
    return warehouse.scan_table(models.COMPANY_MART)
