"""DuckDB reference SQL for the queries in `models`."""

from trefoil.plans.inputs_sql import (
    ENRICHED,
    SCORED,
    grade_number,
    percent,
    rounded_mean,
)


def industry_mart(enriched_source: str) -> str:
    """Return a subquery that aggregates enriched ratings into the industry mart."""
    return f"""(
    SELECT industry, count(*) AS company_count,
        {rounded_mean("round(total_score_normalized * 100)")} AS avg_esg_score,
        {rounded_mean("round(environment_score_normalized * 100)")} AS avg_environment_score,
        {rounded_mean("round(social_score_normalized * 100)")} AS avg_social_score,
        {rounded_mean("round(governance_score_normalized * 100)")} AS avg_governance_score,
        min(total_score_normalized) AS min_esg_score,
        max(total_score_normalized) AS max_esg_score,
        count(*) FILTER (esg_risk_label = 'Low Risk') AS low_risk_count,
        count(*) FILTER (esg_risk_label = 'Medium Risk') AS medium_risk_count,
        count(*) FILTER (esg_risk_label = 'High Risk') AS high_risk_count,
        count(*) FILTER (esg_risk_label = 'Very High Risk') AS very_high_risk_count,
        count(*) FILTER (above_industry_avg) AS above_avg_count,
        {percent("low_risk_count", "company_count")} AS pct_low_risk,
        {percent("above_avg_count", "company_count")} AS pct_above_avg
    FROM {enriched_source} GROUP BY industry)"""


STAGING_VIEW_SQL = f"SELECT * RENAME (name AS company_name) FROM {ENRICHED}"

COMPANY_LEADERBOARD_SQL = f"""
SELECT ticker, name AS company_name, industry, exchange,
    total_score_normalized, environment_score_normalized, social_score_normalized, governance_score_normalized,
    total_grade, environment_grade, social_grade, governance_grade,
    esg_risk_label, strongest_pillar, weakest_pillar, industry_rank, industry_avg_score, above_industry_avg,
    rank() OVER (ORDER BY total_score_normalized DESC NULLS LAST) AS overall_rank,
    rank() OVER (PARTITION BY industry ORDER BY total_score_normalized DESC NULLS LAST) AS industry_rank_recalc,
    as_of_date
FROM {ENRICHED}
"""

INDUSTRY_SUMMARY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY avg_esg_score DESC NULLS LAST, industry NULLS LAST) AS position
FROM {industry_mart(ENRICHED)}
"""

MODEL_AGREEMENT_SQL = f"""
SELECT industry, count(*) AS staged_rows, count(*) AS company_mart_rows, count(*) AS company_count,
    {rounded_mean("round(total_score_normalized * 100)")} AS avg_esg_score,
    min(overall_rank) AS best_overall_rank,
    min(ticker) FILTER (industry_rank_recalc = 1) AS leader_ticker
FROM ({COMPANY_LEADERBOARD_SQL}) GROUP BY industry
"""

UNIQUE_FAILURES_SQL = f"""
SELECT ticker, count(*) AS n_records FROM {SCORED} WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1
"""

QUALITY_REPORT_SQL = f"""
WITH outcomes (model, column_name, check_name, failures) AS (
    SELECT unnest(['staging', 'company_mart']), 'ticker', 'unique', count(*) FROM ({UNIQUE_FAILURES_SQL})
    UNION ALL
    SELECT unnest(['staging', 'company_mart']), 'ticker', 'not_null', count(*) FROM ratings WHERE ticker IS NULL
    UNION ALL
    SELECT 'industry_mart', 'industry', 'unique', 0)
SELECT *, failures = 0 AS passed FROM outcomes
"""

NOT_NULL_FAILURES_SQL = f"""
WITH facts AS (SELECT ticker, name, industry, total_score, last_processing_date FROM {SCORED})
SELECT 'ticker' AS column_name, * FROM facts WHERE ticker IS NULL
UNION ALL SELECT 'industry', * FROM facts WHERE industry IS NULL
UNION ALL SELECT 'total_score', * FROM facts WHERE total_score IS NULL
UNION ALL SELECT 'last_processing_date', * FROM facts WHERE last_processing_date IS NULL
"""

REJECTION_REASONS_SQL = f"""
SELECT ticker, name, industry,
    concat_ws(',',
        if(coalesce(ticker, '') = '', 'no_ticker', NULL),
        if(ticker <> '' AND count(*) OVER (PARTITION BY ticker) > 1, 'repeated_ticker', NULL),
        if(coalesce(industry, '') = '', 'no_industry', NULL),
        if(total_score IS NULL, 'no_total', NULL),
        if(environment_score NOT BETWEEN 200 AND 719 OR social_score NOT BETWEEN 160 AND 667
           OR governance_score NOT BETWEEN 75 AND 475 OR total_score NOT BETWEEN 600 AND 1536, 'out_of_range', NULL),
        if(list_contains([grade IS NOT NULL AND {grade_number("grade")} = 0
                          FOR grade IN [environment_grade, social_grade, governance_grade, total_grade]], true),
           'unknown_grade', NULL),
        if(last_processing_date IS NULL, 'bad_date', NULL)) AS reasons,
    reasons = '' AS accepted
FROM {SCORED}
"""

DEDUPED_RATINGS_SQL = f"""
SELECT ticker, name, industry, total_score, last_processing_date, count(*) OVER (PARTITION BY ticker) AS n_records
FROM {SCORED} WHERE ticker <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY ticker
    ORDER BY last_processing_date DESC NULLS LAST, total_score DESC NULLS LAST, name NULLS LAST, industry NULLS LAST)
"""

PILLAR_ROWS = f"""(
    SELECT industry, unnest(['environment', 'social', 'governance', 'total']) AS pillar,
        unnest([environment_score, social_score, governance_score, total_score]) AS raw,
        unnest([environment_cents, social_cents, governance_cents, cents]) AS cents,
        unnest([environment_grade, social_grade, governance_grade, total_grade]) AS grade
    FROM {SCORED})"""

SCORE_BOUNDS_AUDIT_SQL = f"""
WITH bounds (pillar, low, high) AS (
    VALUES ('environment', 200, 719), ('social', 160, 667), ('governance', 75, 475), ('total', 600, 1536))
SELECT bounds.pillar, low::DOUBLE AS low, high::DOUBLE AS high,
    count(raw) AS scored_count, count(seen.pillar) - count(raw) AS missing_count,
    count(*) FILTER (raw < bounds.low) AS below_count, count(*) FILTER (raw > bounds.high) AS above_count,
    min(raw) AS observed_min, max(raw) AS observed_max
FROM bounds LEFT JOIN {PILLAR_ROWS} seen ON seen.pillar = bounds.pillar GROUP BY ALL
"""

GRADE_SCORE_RANGES_SQL = f"""
SELECT pillar, {grade_number("grade")} AS grade_numeric, count(*) AS company_count,
    min(cents) / 100 AS min_score, median(cents) / 100 AS median_score, max(cents) / 100 AS max_score
FROM {PILLAR_ROWS} GROUP BY ALL
"""

RANK_RECONCILIATION_SQL = f"""
SELECT ticker, industry, total_score_normalized AS score, industry_rank, industry_rank_recalc,
    CASE WHEN industry IS NULL THEN 'no_industry' WHEN score IS NULL THEN 'no_score' ELSE 'rounding' END AS reason
FROM ({COMPANY_LEADERBOARD_SQL}) WHERE industry_rank IS DISTINCT FROM industry_rank_recalc
"""

RATING_FRESHNESS_SQL = f"""
SELECT industry, count(*) FILTER (age IS NULL) AS undated_count, count(*) FILTER (age < 0) AS future_count,
    count(*) FILTER (age BETWEEN 0 AND 365) AS recent_count, count(*) FILTER (age > 365) AS stale_count,
    avg(age) FILTER (age >= 0) AS avg_age_days, min(last_processing_date) AS oldest_date
FROM (SELECT *, DATE '2026-06-01' - last_processing_date AS age FROM {SCORED}) GROUP BY industry
"""
