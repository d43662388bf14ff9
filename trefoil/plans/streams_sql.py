"""DuckDB reference SQL for the results of the queries in `streams` after all input is processed."""

from trefoil.plans.inputs_sql import (
    CSV_RECORDS,
    DISTINCT_UPDATES,
    LATEST_UPDATES,
    VALID_UPDATES,
    rounded_mean,
    scored_rows,
)

SCORED_UPDATES_SQL = f"""
SELECT update_id, make_timestamp(epoch_us(published_at)) AS published_at,
    make_timestamp(epoch_us(received_at))::DATE AS received_date, ticker, industry,
    environment AS environment_score_normalized, social AS social_score_normalized,
    governance AS governance_score_normalized, score AS total_score_normalized,
    risk AS esg_risk_label, strongest_pillar, weakest_pillar
FROM {DISTINCT_UPDATES}
"""

LATEST_RATINGS_SQL = f"""
SELECT ticker, update_id, published_at, name, industry, total_grade, score, risk FROM {LATEST_UPDATES}
"""

LIVE_INDUSTRY_SUMMARY_SQL = f"""
SELECT industry, count(*) AS company_count, {rounded_mean()} AS avg_score, min(score) AS min_score,
    max(score) AS max_score, count(*) FILTER (score >= 75) AS low_risk_count
FROM {LATEST_UPDATES} GROUP BY industry
"""

DAILY_RISK_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(published_at))::DATE AS day, risk, count(*) AS update_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400000000) AS late_count,
    sum(cents) / (100 * count(cents)) AS avg_score
FROM {DISTINCT_UPDATES} WHERE published_at IS NOT NULL GROUP BY ALL
"""

DOWNGRADE_ALERTS_SQL = f"""
SELECT update_id, ticker, published_at, lag(score) OVER history AS previous_score, score,
    lag(risk) OVER history AS previous_risk, risk
FROM (SELECT *, list_position(['Low Risk', 'Medium Risk', 'High Risk', 'Very High Risk'], risk) AS severity
      FROM {VALID_UPDATES} WHERE score IS NOT NULL)
WINDOW history AS (PARTITION BY ticker ORDER BY published_at, update_id)
QUALIFY severity > lag(severity) OVER history
"""

LOAD_LOG_SQL = f"""
SELECT file_name, count(*) FILTER (accepted) AS accepted_count, count(*) FILTER (NOT accepted) AS rejected_count,
    count(score) FILTER (accepted) AS scored_count, sum(cents) FILTER (accepted) / (100 * scored_count) AS avg_score
FROM (SELECT DISTINCT file_name FROM rating_csv_lines) LEFT JOIN {scored_rows(CSV_RECORDS)} USING (file_name)
GROUP BY file_name
"""
