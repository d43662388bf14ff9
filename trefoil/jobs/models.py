"""Build the staging view and both marts from the source table, and run their data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from trefoil.operators import marts
from trefoil.operators.quality import Check, quality_report
from trefoil.sources import files
from trefoil.sources.scratch import scratch_scope
from trefoil.sources.warehouse import Relation, Warehouse

logger = logging.getLogger(__name__)

SOURCE = Relation("raw", "ratings")
STAGING = Relation("staging", "ratings")
COMPANY_MART = Relation("marts", "companies")
INDUSTRY_MART = Relation("marts", "industries")
CHECK_RESULTS = Relation("marts", "check_results")

CHECKS = (
    Check("staging", "ticker", "unique"),
    Check("staging", "ticker", "not_null"),
    Check("company_mart", "ticker", "unique"),
    Check("company_mart", "ticker", "not_null"),
    Check("industry_mart", "industry", "unique"),
)


class Models(NamedTuple):
    """The built models, read from the catalog. A `Check` refers to them by these field names."""

    staging: DataFrame
    company_mart: DataFrame
    industry_mart: DataFrame


class CheckOutcome(NamedTuple):
    """The stored report with one row per check, and whether all checks passed."""

    report: DataFrame
    passed: bool


def publish_staging(warehouse: Warehouse) -> DataFrame:
    """Create or replace the staging view. It stores no data, so it reflects changes to the source table."""
    warehouse.scan_table(SOURCE)
    query = f"SELECT {', '.join(marts.STAGING_SELECT)} FROM {warehouse.qualified_name(SOURCE)}"
    return warehouse.materialize_view(query, STAGING)


@scratch_scope()
def build_models(warehouse: Warehouse) -> Models:
    """Build the staging view over the source table, then both marts. If either mart fails, neither is replaced."""
    staged_ratings = publish_staging(warehouse)
    mart_tables = {
        COMPANY_MART: marts.company_leaderboard(staged_ratings),
        INDUSTRY_MART: marts.industry_summary(staged_ratings),
    }
    return Models(staged_ratings, *warehouse.materialize_tables(mart_tables))


def load_models(warehouse: Warehouse) -> Models:
    """Load previously built models. Recreate the staging view if missing, as in a new session with no metastore."""
    has_view = warehouse.spark.catalog.tableExists(warehouse.qualified_name(STAGING))
    staged_ratings = (
        warehouse.scan_table(STAGING) if has_view else publish_staging(warehouse)
    )
    return Models(
        staged_ratings,
        warehouse.scan_table(COMPANY_MART),
        warehouse.scan_table(INDUSTRY_MART),
    )


def check_models(
    warehouse: Warehouse, outcome_path: str, checks: Sequence[Check] = CHECKS
) -> CheckOutcome:
    """Run the checks on the built models and record the outcome. Any violation marks the run as failed."""
    report = warehouse.materialize_table(
        quality_report(load_models(warehouse)._asdict(), checks), CHECK_RESULTS
    )
    failed_checks = [row.asDict() for row in report.filter("NOT passed").collect()]
    outcome = {
        "status": "failed" if failed_checks else "passed",
        "failed_checks": failed_checks,
    }
    files.write_json_file(warehouse.spark, outcome_path, outcome)
    for check in failed_checks:
        logger.warning(
            "%(check_name)s on %(model)s.%(column_name)s: %(failures)d failures", check
        )
    return CheckOutcome(report, not failed_checks)
