"""DuckDB SQL equivalents of the queries in `dashboard`."""

from trefoil.plans.inputs_sql import ENRICHED, SCORED, percent

# Left join each selection to its matching ratings. With no match, the rating columns (including `kept`) are null.
_SELECTED_RATINGS = f"""(
    SELECT selection_id, rating.*
    FROM filter_selections chosen LEFT JOIN (SELECT *, true AS kept FROM {SCORED}) rating
        ON coalesce(chosen.industry, 'All') IN ('All', rating.industry)
        AND coalesce(chosen.risk, 'All') IN ('All', rating.risk)
        AND coalesce(chosen.grade, 'All') IN ('All', rating.total_grade))"""

FACET_VALUES_SQL = f"""
WITH present AS (
    SELECT DISTINCT unnest(['industry', 'risk', 'grade']) AS facet, unnest([industry, risk, total_grade]) AS value
    FROM {SCORED})
SELECT facet, value,
    if(facet = 'grade', rank() OVER (PARTITION BY facet ORDER BY value DESC),
       rank() OVER (PARTITION BY facet ORDER BY value)) AS position
FROM present WHERE value IS NOT NULL
"""

LOW_RISK_RATINGS_SQL = f"SELECT * FROM {ENRICHED} WHERE total_score_normalized >= 75"

DASHBOARD_KPIS_SQL = f"""
SELECT selection_id, count(kept) AS company_count, sum(cents) / (100 * count(cents)) AS avg_score,
    printf('%.1f/100', round(sum(cents) / (10 * count(cents)))::BIGINT / 10) AS avg_score_text,
    count(*) FILTER (risk = 'Low Risk') AS low_risk_count, count(DISTINCT industry) AS industry_count
FROM {_SELECTED_RATINGS} GROUP BY selection_id
"""

PORTFOLIO_KPIS_SQL = f"""
SELECT count(*) AS company_count, sum(cents) / (100 * count(cents)) AS avg_score,
    count(*) FILTER (risk = 'Low Risk') AS low_risk_count, count(DISTINCT industry) AS industry_count
FROM {SCORED}
"""

DASHBOARD_CUBE_SQL = f"""
SELECT coalesce(i, 'All') AS industry, coalesce(r, 'All') AS risk, coalesce(g, 'All') AS grade,
    count(*) AS company_count, sum(cents) / (100 * count(cents)) AS avg_score,
    count(*) FILTER (cents >= 7500) AS low_risk_count, count(DISTINCT own_industry) AS industry_count
FROM (SELECT industry AS i, risk AS r, total_grade AS g, industry AS own_industry, cents FROM {SCORED})
GROUP BY CUBE (i, r, g)
HAVING count(*) > 0 AND (grouping(i) = 1 OR i <> 'All') AND (grouping(g) = 1 OR g <> 'All')
"""

RISK_DISTRIBUTION_SQL = f"""
SELECT selection_id, risk, count(*) AS company_count,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY selection_id)")} AS pct,
    row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, risk) AS position
FROM {_SELECTED_RATINGS} WHERE kept GROUP BY selection_id, risk
"""

INDUSTRY_MEANS_SQL = f"""
SELECT selection_id, industry, sum(cents) / (100 * count(cents)) AS avg_score
FROM {_SELECTED_RATINGS} WHERE industry IS NOT NULL GROUP BY selection_id, industry
"""

TOP_INDUSTRIES_SQL = f"""
WITH best AS (
    SELECT * FROM ({INDUSTRY_MEANS_SQL})
    QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY avg_score DESC NULLS LAST, industry) <= 10)
SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY avg_score NULLS FIRST, industry DESC) AS position
FROM best
"""

PILLAR_AVERAGES_SQL = f"""
SELECT selection_id, unnest(['Environment', 'Social', 'Governance']) AS pillar,
    unnest([sum(environment_cents) / (100 * count(environment_cents)),
            sum(social_cents) / (100 * count(social_cents)),
            sum(governance_cents) / (100 * count(governance_cents))]) AS avg_score
FROM {_SELECTED_RATINGS} GROUP BY selection_id
"""

TOP_COMPANIES_SQL = f"""
SELECT selection_id,
    row_number() OVER (PARTITION BY selection_id ORDER BY score DESC NULLS LAST, ticker NULLS LAST,
                       name NULLS LAST, industry NULLS LAST, total_grade NULLS LAST) AS position,
    ticker, name, industry, score, total_grade, risk
FROM {_SELECTED_RATINGS} WHERE kept QUALIFY position <= 10
"""

DASHBOARD_PANELS_SQL = f"""
SELECT selection_id, 'kpi' AS panel, unnest(range(1, 5)) AS position,
    unnest(['company_count', 'avg_score', 'low_risk_count', 'industry_count']) AS label,
    unnest([company_count, avg_score, low_risk_count, industry_count]) AS value
FROM ({DASHBOARD_KPIS_SQL})
UNION ALL SELECT selection_id, 'risk', position, risk, company_count FROM ({RISK_DISTRIBUTION_SQL})
UNION ALL SELECT selection_id, 'industries', position, industry, avg_score FROM ({TOP_INDUSTRIES_SQL})
UNION ALL SELECT selection_id, 'companies', position, name, score FROM ({TOP_COMPANIES_SQL})
UNION ALL
SELECT selection_id, 'pillars', list_position(['Environment', 'Social', 'Governance'], pillar), pillar, avg_score
FROM ({PILLAR_AVERAGES_SQL})
"""

COMPANY_DETAILS_SQL = f"""
SELECT selection_id, ticker, name AS company, industry, score AS esg_score, environment, social, governance,
    total_grade AS grade, risk
FROM {_SELECTED_RATINGS} WHERE kept
"""

PILLAR_SCATTER_SQL = (
    f"SELECT environment, governance, risk, name, industry, total_grade FROM {SCORED}"
)

PILLAR_DENSITY_SQL = f"""
SELECT floor(environment / 5)::BIGINT * 5 AS environment_from, floor(governance / 5)::BIGINT * 5 AS governance_from,
    risk, count(*) AS company_count
FROM {SCORED} WHERE environment IS NOT NULL AND governance IS NOT NULL GROUP BY ALL
"""
