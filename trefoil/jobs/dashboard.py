"""Dashboard job: build the front end's serving tables from the current extract."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import dashboard
from trefoil.operators.dashboard import NO_FILTERS, Selection
from trefoil.schemas import NORMALIZED_COLUMNS, RISK_COLUMN
from trefoil.sources.extracts import read_ratings_json
from trefoil.sources.scratch import materialize
from trefoil.sources.versions import VersionedTable
from trefoil.sources.warehouse import Relation, Warehouse

KPI_CUBE = Relation("marts", "kpi_cube")


class DashboardPage(NamedTuple):
    """Facet values, summary panels for all saved selections, and scatter and detail rows for the active one."""

    facets: DataFrame
    panels: DataFrame
    scatter: DataFrame
    details: DataFrame


def build_page(
    spark: SparkSession,
    extract_path: str,
    selections: DataFrame,
    active_selection: Selection = NO_FILTERS,
) -> DashboardPage:
    """Build all dashboard datasets. The extract is read once, so a concurrent refresh cannot mix versions."""
    display_columns = (
        "ticker",
        "name",
        "industry",
        "total_grade",
        RISK_COLUMN,
        *NORMALIZED_COLUMNS,
    )
    ratings = materialize(
        read_ratings_json(spark, extract_path).select(*display_columns)
    )
    cells = materialize(dashboard.summarize_cells(ratings))
    details = dashboard.company_details(
        dashboard.filter_ratings(ratings, active_selection),
        active_selection.as_table(spark),
    )
    return DashboardPage(
        facets=dashboard.facet_values(cells),
        panels=dashboard.summary_panels(ratings, cells, selections),
        scatter=dashboard.pillar_scatter(ratings, active_selection),
        details=details.drop("selection_id"),
    )


def publish_page(page: DashboardPage, target: str) -> DashboardPage:
    """Publish each dataset of a page to its own versioned table under `target` and return the published page."""
    datasets = page._asdict().items()
    return DashboardPage(
        *(
            VersionedTable(df.sparkSession, f"{target}/{name}").publish(df).rows
            for name, df in datasets
        )
    )


def build_kpi_cube(warehouse: Warehouse, ratings: DataFrame) -> DataFrame:
    """Overwrite the KPI cube table, which covers every filter combination."""
    return warehouse.materialize_table(
        dashboard.kpi_cube(dashboard.summarize_cells(ratings)), KPI_CUBE
    )
