"""DuckDB reference SQL for the queries in `insights`."""

from trefoil.plans.inputs_sql import SCORED, percent, rounded_mean, strip_whitespace

INDUSTRY_LEADERS_SQL = f"""
SELECT industry, rank() OVER (PARTITION BY industry ORDER BY total_score DESC) AS industry_rank, ticker, name, score,
    (max(cents) OVER (PARTITION BY industry) - cents) / 100 AS gap_to_leader
FROM {SCORED} WHERE industry IS NOT NULL AND score IS NOT NULL QUALIFY industry_rank <= 10
"""

WEAKEST_GOVERNANCE_SQL = f"""
SELECT row_number() OVER (ORDER BY governance, ticker NULLS LAST, name NULLS LAST, industry NULLS LAST) AS position,
    ticker, name, industry, governance,
    if(industry IS NULL, NULL,
       {rounded_mean("governance_cents", "OVER (PARTITION BY industry)")}) AS industry_governance
FROM {SCORED} WHERE governance IS NOT NULL QUALIFY position <= 10
"""

LOW_RISK_INDUSTRIES_SQL = f"""
WITH counts AS (
    SELECT industry, count(*) FILTER (score >= 75) AS low_risk_count, count(*) AS company_count
    FROM {SCORED} GROUP BY industry)
SELECT *, {percent("low_risk_count", "company_count")} AS pct_low_risk,
    {percent("low_risk_count", "sum(low_risk_count) OVER ()")} AS pct_of_all_low_risk,
    rank() OVER (ORDER BY low_risk_count DESC) AS rank
FROM counts WHERE low_risk_count > 0
"""

ABOVE_AVERAGE_COMPANIES_SQL = f"""
SELECT ticker, name, industry, score, mean_cents / 100 AS industry_avg_score, (cents - mean_cents) / 100 AS margin,
    {percent("outscored", "peers")} AS pct_outscored
FROM (
    SELECT *, round_even(avg(cents) OVER (PARTITION BY industry), 0)::BIGINT AS mean_cents,
        rank() OVER (PARTITION BY industry ORDER BY score) - 1 AS outscored,
        count(*) OVER (PARTITION BY industry) AS peers
    FROM {SCORED} WHERE industry IS NOT NULL AND score IS NOT NULL)
WHERE cents > mean_cents
"""

PILLAR_STRENGTH_MIX_SQL = f"""
SELECT industry, pillar, count(*) FILTER (strongest_pillar = pillar) AS strongest_count,
    count(*) FILTER (weakest_pillar = pillar) AS weakest_count
FROM (SELECT *, unnest(['Environment', 'Social', 'Governance']) AS pillar FROM {SCORED})
WHERE strongest_pillar IS NOT NULL GROUP BY industry, pillar
"""

EXCHANGE_INDUSTRY_ROLLUP_SQL = f"""
SELECT CASE grouping(exchange, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'exchange' ELSE 'total' END AS grain,
    exchange, industry, count(*) AS company_count, {rounded_mean()} AS avg_score,
    count(*) FILTER (score >= 75) AS low_risk_count
FROM {SCORED} GROUP BY ROLLUP (exchange, industry) HAVING count(*) > 0
"""

QUESTION_COMPANY_LOOKUP_SQL = f"""
WITH mentions AS (
    SELECT DISTINCT question_id, upper(unnest(regexp_extract_all(question, '[A-Za-z0-9]+'))) AS ticker
    FROM chat_questions)
SELECT question_id, ticker, name, score, risk FROM mentions JOIN {SCORED} USING (ticker)
QUALIFY row_number() OVER (PARTITION BY question_id, ticker ORDER BY score DESC NULLS LAST, name NULLS LAST) = 1
"""

CLIPPED_INDUSTRY_MEANS_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT industry, 0 AS step, list(cents::HUGEINT) AS kept
    FROM {SCORED} WHERE industry IS NOT NULL AND score IS NOT NULL GROUP BY industry
    UNION ALL
    SELECT industry, step + 1, inliers
    FROM (
        SELECT *, [x FOR x IN kept IF (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)] AS inliers
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total, list_sum([x * x FOR x IN kept]) AS squares FROM steps))
    WHERE len(inliers) < n)
SELECT industry, max(len(kept)) AS scored_count, min(len(kept)) AS kept_count,
    round(arg_min(list_sum(kept) / len(kept), step))::BIGINT / 100 AS plain_mean,
    round(arg_max(list_sum(kept) / len(kept), step))::BIGINT / 100 AS clipped_mean,
    max(step) AS rounds
FROM steps GROUP BY industry
"""

ISSUER_LISTINGS_SQL = f"""
WITH RECURSIVE listings AS (
    SELECT ticker, nullif({strip_whitespace("cik")}, '') AS cik, nullif({strip_whitespace("weburl")}, '') AS weburl
    FROM {SCORED} WHERE ticker <> ''),
links AS (
    SELECT a.ticker, b.ticker AS other FROM listings a JOIN listings b USING (cik)
    UNION ALL
    SELECT a.ticker, b.ticker FROM listings a JOIN listings b USING (weburl)),
reached AS (
    SELECT ticker, ticker AS other FROM listings
    UNION
    SELECT reached.ticker, links.other FROM reached JOIN links ON links.ticker = reached.other)
SELECT ticker, min(other) AS issuer, count(DISTINCT other) AS listing_count FROM reached GROUP BY ticker
"""
