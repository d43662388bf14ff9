"""Dashboard queries. Most evaluate all saved filter selections at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trefoil.jobs.dashboard import build_kpi_cube, build_page, publish_page
from trefoil.operators import dashboard
from trefoil.operators.dashboard import NO_FILTERS, Selection
from trefoil.operators.enrich import score_ratings
from trefoil.plans import inputs
from trefoil.rules import LOW_RISK
from trefoil.sources.extracts import publish_extract
from trefoil.sources.scratch import new_scratch_path
from trefoil.sources.tables import read_table
from trefoil.sources.warehouse import Warehouse

LOW_RISK_SCREEN = Selection(risk=LOW_RISK)


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all summary panels for every saved selection from a single published extract."""
    output_dir = new_scratch_path(spark, "dashboard")
    publish_extract(
        inputs.load_enriched_ratings(spark, data_dir), f"{output_dir}/extract"
    )
    return publish_page(
        build_page(spark, f"{output_dir}/extract", _read_selections(spark, data_dir)),
        output_dir,
    ).panels


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the industry, risk band and grade filters, in display order."""
    return dashboard.facet_values(inputs.scored(spark, data_dir))


def filter_ratings(
    spark: SparkSession, data_dir: str, selection: Selection = LOW_RISK_SCREEN
) -> DataFrame:
    """Filter the enriched ratings by a selection (low risk by default). Ranks are computed before filtering."""
    return dashboard.filter_ratings(
        inputs.load_enriched_ratings(spark, data_dir), selection
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company count, mean score, low-risk count and industry count per selection."""
    return dashboard.selection_kpis(_selected_cells(spark, data_dir))


def portfolio_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the four dashboard KPIs for an ad hoc selection. All of its filters are pushed down to the scan."""
    candidates = dashboard.prefilter_raw_ratings(
        read_table(spark, data_dir, "ratings"), selection
    )
    return dashboard.portfolio_kpis(score_ratings(candidates), selection)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the KPI cube covering every filter combination."""
    return build_kpi_cube(Warehouse.temporary(spark), inputs.scored(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of companies across risk bands, per selection."""
    return dashboard.risk_distribution(_selected_cells(spark, data_dir))


def industry_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score of each industry, per selection."""
    return dashboard.industry_means(_selected_cells(spark, data_dir))


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten industries by mean score, per selection."""
    return dashboard.top_industries(_selected_cells(spark, data_dir))


def pillar_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean environment, social and governance scores, per selection."""
    return dashboard.pillar_averages(_selected_cells(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by score, per selection."""
    return dashboard.top_companies(
        inputs.scored(spark, data_dir), _read_selections(spark, data_dir)
    )


def company_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every matching company with its scores, grade and risk band, per selection."""
    return dashboard.company_details(
        inputs.scored(spark, data_dir), _read_selections(spark, data_dir)
    )


def pillar_scatter(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the points for the environment vs. governance scatter plot."""
    return dashboard.pillar_scatter(inputs.scored(spark, data_dir), selection)


def pillar_density(spark: SparkSession, data_dir: str, bin_width: int = 5) -> DataFrame:
    """Bin environment vs. governance scores into a grid and count the companies per bin and risk band."""
    return dashboard.pillar_density(inputs.scored(spark, data_dir), bin_width)


def scatter_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of up to 200 scatter plot points per risk band, with sampling weights."""
    return dashboard.scatter_sample(inputs.scored(spark, data_dir), seed=seed)


def _read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filter_selections")


def _selected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = dashboard.summarize_cells(inputs.scored(spark, data_dir))
    return dashboard.select_cells(cells, _read_selections(spark, data_dir))
