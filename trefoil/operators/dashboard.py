"""Dashboard metrics, computed for any number of filter selections at once.

The dashboard filters by industry, risk band and total grade. Ratings are pre-aggregated into one
cube *cell* per combination of those dimensions, and each cell matches at most eight filter combinations
(its own value or `All` per dimension). Selections can therefore be equi-joined to their cells, and a
single pass over the ratings serves them all. Every function takes scored or enriched ratings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lit,
    row_number,
    try_multiply,
    when,
)

from trefoil.functions.numbers import (
    format_score,
    mean_from_sum,
    percent_of,
    sum_hundredths,
)
from trefoil.functions.scores import PILLAR_LABELS
from trefoil.operators.marts import band_count
from trefoil.operators.relational import filter_equals, top_k_per_group, union_all
from trefoil.operators.sampling import stratified_sample
from trefoil.rules import (
    DEFAULT_RULES,
    LOW_RISK,
    MEASURES,
    PILLARS,
    RISK_BANDS,
    UNKNOWN_RISK,
    ScoringRules,
)
from trefoil.schemas import RISK_COLUMN, SCORE_COLUMN

ALL = "All"
TOP_K = 10
FACETS = {"industry": "industry", "risk": RISK_COLUMN, "grade": "total_grade"}
KPI_NAMES = ("company_count", "avg_score", "low_risk_count", "industry_count")

_FILTER_COLUMNS = [f"chosen_{facet}" for facet in FACETS]
_COMPANY_COLUMNS = ("ticker", "name", "industry", "total_grade")


@dataclass(frozen=True)
class Selection:
    """Selected values of the three dashboard filters. `All` or None disables a filter."""

    industry: str | None = ALL
    risk: str | None = ALL
    grade: str | None = ALL

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this selection as a single-row DataFrame with `selection_id` 0."""
        values = (
            lit(value).cast("string").alias(facet)
            for facet, value in asdict(self).items()
        )
        return spark.range(0, 1, numPartitions=1).select(
            col("id").alias("selection_id"), *values
        )


NO_FILTERS = Selection()


def filter_ratings(ratings: DataFrame, selection: Selection) -> DataFrame:
    """Return the ratings that exactly match every active filter."""
    for facet, value in asdict(selection).items():
        if value not in (None, ALL):
            ratings = filter_equals(ratings, FACETS[facet], value)
    return ratings


def prefilter_raw_ratings(
    raw: DataFrame, selection: Selection, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Filter out most raw ratings that cannot match the selection after scoring.

    Predicates on the trimmed industry or the derived risk band cannot be pushed down to the scan. Instead, use a
    substring match on the raw industry and a range check on the raw total, widened to allow for rounding.
    """
    if selection.industry not in (None, ALL):
        raw = raw.filter(col("industry").contains(selection.industry))
    if selection.risk in RISK_BANDS and selection.risk != rules.missing_label:
        (low, high), band_index = rules.bounds["total"], RISK_BANDS.index(
            selection.risk
        )
        band_max, band_min = (math.inf, *rules.risk_floors, -math.inf)[
            band_index : band_index + 2
        ]
        raw_bounds = (
            low + score * (high - low) / 100
            for score in (band_min - 0.01, band_max + 0.01)
        )
        raw = raw.filter(col("total_score").between(*raw_bounds))
    return raw


def facet_values(ratings: DataFrame) -> DataFrame:
    """Return each filter's distinct values, numbered in display order: alphabetical, but descending for grades."""
    facet_map = create_map(
        *(expr for facet, name in FACETS.items() for expr in (lit(facet), col(name)))
    )
    values = (
        ratings.select(explode(facet_map).alias("facet", "value")).dropna().distinct()
    )
    grade = when(col("facet") == "grade", col("value"))
    display_window = Window.partitionBy("facet").orderBy(grade.desc(), "value")
    return values.withColumn("position", row_number().over(display_window).cast("long"))


def summarize_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per cell, with additive counts and sums that roll up to any selection."""
    aggregates = [count("*").alias("companies")]
    for measure in MEASURES:
        score_col = f"{measure}_score_normalized"
        aggregates += [
            sum_hundredths(score_col).alias(f"{measure}_sum"),
            count(score_col).alias(f"{measure}_count"),
        ]
    return ratings.groupBy(*FACETS.values()).agg(*aggregates)


def select_cells(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Left-join selections to their matching cells. An unmatched selection yields a single row of nulls."""
    return (
        _to_filter_keys(selections)
        .join(_explode_filter_combinations(cells), _FILTER_COLUMNS, "left")
        .drop(*_FILTER_COLUMNS)
    )


def selection_kpis(selected_cells: DataFrame) -> DataFrame:
    """Compute the four KPIs for each selection, plus the mean score formatted as text."""
    kpis = selected_cells.groupBy("selection_id").agg(*_kpi_aggregates())
    avg_score_text = format_score(col("avg_score")).alias("avg_score_text")
    return kpis.select("selection_id", *KPI_NAMES[:2], avg_score_text, *KPI_NAMES[2:])


def portfolio_kpis(ratings: DataFrame, selection: Selection = NO_FILTERS) -> DataFrame:
    """Return one row with the four KPIs for a single selection."""
    return summarize_cells(filter_ratings(ratings, selection)).agg(*_kpi_aggregates())


def kpi_cube(cells: DataFrame) -> DataFrame:
    """Compute the four KPIs for every filter combination that matches at least one rating."""
    return (
        _explode_filter_combinations(cells)
        .groupBy(*_FILTER_COLUMNS)
        .agg(*_kpi_aggregates())
        .toDF(*FACETS, *KPI_NAMES)
    )


def risk_distribution(selected_cells: DataFrame) -> DataFrame:
    """Compute the count and percentage of each risk band present in a selection, ranked by descending count."""
    band_counts = (
        selected_cells.filter(col("companies").isNotNull())
        .groupBy("selection_id", col(RISK_COLUMN).alias("risk"))
        .agg(F.sum("companies").alias("company_count"))
    )
    window = Window.partitionBy("selection_id")
    return band_counts.withColumns(
        {
            "pct": percent_of("company_count", F.sum("company_count").over(window)),
            "position": row_number()
            .over(window.orderBy(desc("company_count"), "risk"))
            .cast("long"),
        }
    )


def industry_means(selected_cells: DataFrame) -> DataFrame:
    """Compute the unrounded mean score of each non-null industry in a selection."""
    cells_with_industry = selected_cells.filter(col("industry").isNotNull())
    return cells_with_industry.groupBy("selection_id", "industry").agg(
        _mean("total").alias("avg_score")
    )


def top_industries(selected_cells: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each selection's top `k` industries by mean score, numbered in bar chart order (best last)."""
    sort_order = [desc_nulls_last("avg_score"), "industry"]
    top_k = top_k_per_group(
        industry_means(selected_cells), ["selection_id"], sort_order, k
    )
    industry_count = count("*").over(Window.partitionBy("selection_id"))
    return top_k.withColumn("position", industry_count - col("position") + 1)


def pillar_averages(selected_cells: DataFrame) -> DataFrame:
    """Return three rows per selection with each pillar's unrounded mean, or null if it has no scores."""
    means = (
        _mean(pillar).alias(label) for pillar, label in zip(PILLARS, PILLAR_LABELS)
    )
    wide_means = selected_cells.groupBy("selection_id").agg(*means)
    return wide_means.unpivot(
        "selection_id", list(PILLAR_LABELS), "pillar", "avg_score"
    )


def overview(ratings: DataFrame) -> DataFrame:
    """Summarize all ratings in one row: `row_count`, `industry_count` and a count per risk band."""
    band_counts = map(band_count, (*RISK_BANDS, UNKNOWN_RISK))
    return ratings.agg(
        count("*").alias("row_count"),
        count_distinct("industry").alias("industry_count"),
        *band_counts,
    )


def best_companies(ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` rows overall, sorted by descending score."""
    return (
        ratings.select(*_COMPANY_COLUMNS, SCORE_COLUMN, RISK_COLUMN)
        .orderBy(*_score_desc_order())
        .limit(k)
    )


def top_companies(
    ratings: DataFrame, selections: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each selection's top `k` rows by score, using the top `k` of each matching cell as candidates."""
    sort_order = _score_desc_order()
    candidates = top_k_per_group(
        ratings.select(*_COMPANY_COLUMNS, SCORE_COLUMN, RISK_COLUMN),
        list(FACETS.values()),
        sort_order,
        k,
    )
    return top_k_per_group(
        _join_selections(candidates, selections), ["selection_id"], sort_order, k
    ).selectExpr(
        "selection_id",
        "position",
        "ticker",
        "name",
        "industry",
        f"{SCORE_COLUMN} AS score",
        "total_grade",
        f"{RISK_COLUMN} AS risk",
    )


def summary_panels(
    ratings: DataFrame, cells: DataFrame, selections: DataFrame
) -> DataFrame:
    """Build all five summary panels per selection in long format: `panel`, `position`, `label` and `value`."""
    selected = select_cells(cells, selections)
    kpis = selection_kpis(selected).unpivot(
        "selection_id", list(KPI_NAMES), "kpi", "figure"
    )
    return union_all(
        _to_panel_rows("kpi", _with_position(kpis, "kpi", KPI_NAMES), "kpi", "figure"),
        _to_panel_rows("risk", risk_distribution(selected), "risk", "company_count"),
        _to_panel_rows("industries", top_industries(selected), "industry", "avg_score"),
        _to_panel_rows(
            "pillars",
            _with_position(pillar_averages(selected), "pillar", PILLAR_LABELS),
            "pillar",
            "avg_score",
        ),
        _to_panel_rows(
            "companies", top_companies(ratings, selections), "name", "score"
        ),
    )


def company_details(ratings: DataFrame, selections: DataFrame) -> DataFrame:
    """Build each selection's detail table: every matching row with its scores, grade and risk band."""
    return _join_selections(ratings, selections).selectExpr(
        "selection_id",
        "ticker",
        "name AS company",
        "industry",
        f"{SCORE_COLUMN} AS esg_score",
        *(f"{pillar}_score_normalized AS {pillar}" for pillar in PILLARS),
        "total_grade AS grade",
        f"{RISK_COLUMN} AS risk",
    )


def pillar_scatter(ratings: DataFrame, selection: Selection = NO_FILTERS) -> DataFrame:
    """Return one point per rating for the environment vs. governance scatter plot, with tooltip columns."""
    return _select_scatter_points(
        filter_ratings(ratings, selection), "name", "industry", "total_grade"
    )


def pillar_density(ratings: DataFrame, bin_width: int = 5) -> DataFrame:
    """Count scatter plot points per 2D bin and risk band, for datasets too large to plot point by point."""
    axes = ("environment", "governance")
    bin_indices = (floor(col(axis) / bin_width) for axis in axes)
    bin_starts = [
        try_multiply(index, lit(bin_width)).alias(f"{axis}_from")
        for axis, index in zip(axes, bin_indices)
    ]
    return (
        _select_scatter_points(ratings)
        .dropna(subset=axes)
        .groupBy(*bin_starts, "risk")
        .agg(count("*").alias("company_count"))
    )


def scatter_sample(ratings: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample `size` points per risk band. `weight` is the number of points each one represents."""
    points = _select_scatter_points(ratings, "ticker").select(
        "risk", "ticker", "environment", "governance"
    )
    return stratified_sample(
        points.dropna(subset=("environment", "governance")), "risk", size, seed
    )


def _score_desc_order() -> list[Column]:
    return [desc_nulls_last(SCORE_COLUMN), *map(asc_nulls_last, _COMPANY_COLUMNS)]


def _select_scatter_points(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    return ratings.selectExpr(
        "environment_score_normalized AS environment",
        "governance_score_normalized AS governance",
        f"{RISK_COLUMN} AS risk",
        *extra_cols,
    )


def _explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into one row per filter combination that matches it."""
    for filter_col, source_col in zip(_FILTER_COLUMNS, FACETS.values()):
        filter_values = when(
            col(source_col) != ALL, array(lit(ALL), source_col)
        ).otherwise(array(lit(ALL)))
        df = df.withColumn(filter_col, explode(filter_values))
    return df


def _to_filter_keys(selections: DataFrame) -> DataFrame:
    join_keys = (
        coalesce(facet, lit(ALL)).alias(filter_col)
        for facet, filter_col in zip(FACETS, _FILTER_COLUMNS)
    )
    return selections.select("selection_id", *join_keys)


def _join_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    return (
        _explode_filter_combinations(df)
        .join(_to_filter_keys(selections), _FILTER_COLUMNS)
        .drop(*_FILTER_COLUMNS)
    )


def _mean(measure: str) -> Column:
    return mean_from_sum(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def _kpi_aggregates() -> list[Column]:
    low_risk_count = when(col(RISK_COLUMN) == LOW_RISK, col("companies"))
    aggregates = (
        coalesce(F.sum("companies"), lit(0)),
        _mean("total"),
        coalesce(F.sum(low_risk_count), lit(0)),
        count_distinct("industry"),
    )
    return [expr.alias(name) for expr, name in zip(aggregates, KPI_NAMES)]


def _with_position(
    df: DataFrame, label_col: str, label_order: Sequence[str]
) -> DataFrame:
    return df.withColumn(
        "position", array_position(lit(list(label_order)), col(label_col))
    )


def _to_panel_rows(
    panel: str, df: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    return df.selectExpr(
        "selection_id",
        f"'{panel}' AS panel",
        "position",
        f"{label_col} AS label",
        f"double({value_col}) AS value",
    )
