"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, run_sql
from trefoil.plans import (
    dashboard,
    dashboard_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    insights,
    insights_sql,
    models,
    models_sql,
    retrieval,
    retrieval_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    ingestion.read_ratings_csv: ingestion_sql.DELIVERED_RECORDS_SQL,
    ingestion.enrich_ratings: ingestion_sql.ENRICHED_RATINGS_SQL,
    ingestion.ingest_ratings: ingestion_sql.INGESTED_SNAPSHOT_SQL,
    ingestion.ingest_summary: ingestion_sql.INGEST_SUMMARY_SQL,
    ingestion.publish_extract: ingestion_sql.ENRICHED_RATINGS_SQL,
    ingestion.load_extract: ingestion_sql.LOADED_EXTRACT_SQL,
    ingestion.detect_extract_schema: ingestion_sql.DETECTED_SCHEMA_SQL,
    ingestion.union_deliveries: ingestion_sql.RAW_ARCHIVE_SQL,
    ingestion.daily_refresh: ingestion_sql.REFRESHED_INDUSTRY_MART_SQL,
    ingestion.refresh_restart: ingestion_sql.CONTROL_TOTALS_SQL,
    models.staging_view: models_sql.STAGING_VIEW_SQL,
    models.company_leaderboard: models_sql.COMPANY_LEADERBOARD_SQL,
    models.industry_summary: models_sql.INDUSTRY_SUMMARY_SQL,
    models.build_models: models_sql.MODEL_AGREEMENT_SQL,
    models.quality_report: models_sql.QUALITY_REPORT_SQL,
    models.unique_failures: models_sql.UNIQUE_FAILURES_SQL,
    models.not_null_failures: models_sql.NOT_NULL_FAILURES_SQL,
    models.validate_ratings: models_sql.REJECTION_REASONS_SQL,
    models.dedupe_ratings: models_sql.DEDUPED_RATINGS_SQL,
    models.score_bounds_audit: models_sql.SCORE_BOUNDS_AUDIT_SQL,
    models.grade_score_ranges: models_sql.GRADE_SCORE_RANGES_SQL,
    models.rank_reconciliation: models_sql.RANK_RECONCILIATION_SQL,
    models.rating_freshness: models_sql.RATING_FRESHNESS_SQL,
    dashboard.dashboard_page: dashboard_sql.DASHBOARD_PANELS_SQL,
    dashboard.facet_values: dashboard_sql.FACET_VALUES_SQL,
    dashboard.filter_ratings: dashboard_sql.LOW_RISK_RATINGS_SQL,
    dashboard.dashboard_kpis: dashboard_sql.DASHBOARD_KPIS_SQL,
    dashboard.portfolio_kpis: dashboard_sql.PORTFOLIO_KPIS_SQL,
    dashboard.dashboard_cube: dashboard_sql.DASHBOARD_CUBE_SQL,
    dashboard.risk_distribution: dashboard_sql.RISK_DISTRIBUTION_SQL,
    dashboard.industry_means: dashboard_sql.INDUSTRY_MEANS_SQL,
    dashboard.top_industries: dashboard_sql.TOP_INDUSTRIES_SQL,
    dashboard.pillar_averages: dashboard_sql.PILLAR_AVERAGES_SQL,
    dashboard.top_companies: dashboard_sql.TOP_COMPANIES_SQL,
    dashboard.company_details: dashboard_sql.COMPANY_DETAILS_SQL,
    dashboard.pillar_scatter: dashboard_sql.PILLAR_SCATTER_SQL,
    dashboard.pillar_density: dashboard_sql.PILLAR_DENSITY_SQL,
    insights.industry_leaders: insights_sql.INDUSTRY_LEADERS_SQL,
    insights.weakest_governance: insights_sql.WEAKEST_GOVERNANCE_SQL,
    insights.low_risk_industries: insights_sql.LOW_RISK_INDUSTRIES_SQL,
    insights.above_average_companies: insights_sql.ABOVE_AVERAGE_COMPANIES_SQL,
    insights.pillar_strength_mix: insights_sql.PILLAR_STRENGTH_MIX_SQL,
    insights.exchange_industry_rollup: insights_sql.EXCHANGE_INDUSTRY_ROLLUP_SQL,
    insights.question_company_lookup: insights_sql.QUESTION_COMPANY_LOOKUP_SQL,
    insights.clipped_industry_means: insights_sql.CLIPPED_INDUSTRY_MEANS_SQL,
    insights.link_company_listings: insights_sql.ISSUER_LISTINGS_SQL,
    history.merge_rating_updates: history_sql.MERGED_RATINGS_SQL,
    history.backfill_snapshots: history_sql.MONTH_END_SNAPSHOTS_SQL,
    history.delivery_diff: history_sql.DELIVERY_DIFF_SQL,
    history.rank_movers: history_sql.RANK_MOVERS_SQL,
    history.score_changes: history_sql.SCORE_CHANGES_SQL,
    history.rating_periods: history_sql.RATING_PERIODS_SQL,
    history.ratings_when_asked: history_sql.RATINGS_WHEN_ASKED_SQL,
    history.rolling_scores: history_sql.ROLLING_SCORES_SQL,
    history.monthly_industry_trend: history_sql.MONTHLY_INDUSTRY_TREND_SQL,
    history.risk_migration: history_sql.RISK_MIGRATION_SQL,
    retrieval.stale_index_entries: retrieval_sql.INDEX_ENTRY_STATUS_SQL,
    retrieval.nearest_chunks: retrieval_sql.NEAREST_CHUNKS_SQL,
    retrieval.nearest_companies: retrieval_sql.NEAREST_COMPANIES_SQL,
    retrieval.retrieval_audit: retrieval_sql.RETRIEVAL_AUDIT_SQL,
    streams.stream_score_updates: streams_sql.SCORED_UPDATES_SQL,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS_SQL,
    streams.stream_industry_summary: streams_sql.LIVE_INDUSTRY_SUMMARY_SQL,
    streams.stream_daily_risk_counts: streams_sql.DAILY_RISK_COUNTS_SQL,
    streams.stream_downgrade_alerts: streams_sql.DOWNGRADE_ALERTS_SQL,
    streams.stream_csv_arrivals: streams_sql.LOAD_LOG_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_case(query, data_dir):
        return query(spark, data_dir).toArrow(), run_sql(data_dir, REFERENCE_SQL[query])

    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_case, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, query, tables):
    assert_same_rows(*results[query, tables].result())
