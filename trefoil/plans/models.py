"""Queries for the staging view, the marts and data quality checks on their inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trefoil.jobs import loads, models
from trefoil.operators import audits, marts, quality
from trefoil.operators.enrich import clean_ratings, with_row_level_columns
from trefoil.operators.relational import union_all
from trefoil.plans import inputs
from trefoil.sources.tables import read_table
from trefoil.sources.warehouse import Warehouse

_REPORT_COLUMNS = ("ticker", "name", "industry", "total_score", "last_processing_date")


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source table and publish the staging view over it."""
    return models.publish_staging(_load_warehouse(spark, data_dir))


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the company mart and return it ordered by overall rank."""
    leaderboard_df = marts.leaderboard_from_ratings(
        with_row_level_columns(
            read_table(spark, data_dir, "ratings"), inputs.RUN_CONTEXT
        )
    )
    return marts.list_companies(
        Warehouse.temporary(spark).materialize_table(
            leaderboard_df, models.COMPANY_MART
        )
    )


def industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the industry mart and return industries ranked by mean score, with their risk distribution."""
    summary_df = marts.industry_summary_from_ratings(inputs.scored(spark, data_dir))
    return marts.list_industries(
        Warehouse.temporary(spark).materialize_table(summary_df, models.INDUSTRY_MART)
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three models and reconcile them per industry."""
    return marts.reconcile_models(
        *models.build_models(_load_warehouse(spark, data_dir))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the result of each declared data quality check."""
    warehouse = _load_warehouse(spark, data_dir)
    models.build_models(warehouse)
    return models.check_models(warehouse, f"{warehouse.root}/outcome.json").report


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers that are duplicated after cleaning."""
    return quality.check_unique(inputs.load_cleaned_ratings(spark, data_dir), "ticker")


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings with a null ticker, industry, total score or processing date after cleaning."""
    required_columns = [column for column in _REPORT_COLUMNS if column != "name"]
    return quality.null_failures(
        inputs.load_cleaned_ratings(spark, data_dir).select(*_REPORT_COLUMNS),
        required_columns,
    )


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ratings and read back both accepted and quarantined rows, with rejection reasons."""
    load_result = loads.screen_ratings(
        Warehouse.temporary(spark), read_table(spark, data_dir, "ratings")
    )
    validation_df = clean_ratings(
        union_all(
            load_result.table.withColumn("reasons", lit("")), load_result.rejected
        )
    )
    return validation_df.selectExpr(
        "ticker", "name", "industry", "reasons", "reasons = '' AS accepted"
    )


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by ticker, keeping the most recently processed rating, so that the ticker checks pass."""
    return quality.dedupe_ratings(
        inputs.load_cleaned_ratings(spark, data_dir).select(*_REPORT_COLUMNS)
    )


def score_bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed raw scores with the normalization bounds to detect when the bounds need recalibrating."""
    return audits.score_bounds_audit(inputs.load_cleaned_ratings(spark, data_dir))


def grade_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score range and median per letter grade to reveal mismatches between grades and scores."""
    return audits.grade_score_ranges(inputs.scored(spark, data_dir))


def rank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings whose industry rank differs between ingestion and the company mart, with the reason."""
    return audits.rank_reconciliation(inputs.scored(spark, data_dir))


def rating_freshness(
    spark: SparkSession, data_dir: str, run_date: date = inputs.RUN_CONTEXT.as_of_date
) -> DataFrame:
    """Summarize rating age per industry, including counts of missing and future processing dates."""
    return audits.rating_freshness(
        inputs.load_cleaned_ratings(spark, data_dir), run_date
    )


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.materialize_table(
        inputs.load_enriched_ratings(spark, data_dir), models.SOURCE
    )
    return warehouse
