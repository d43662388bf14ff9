"""DuckDB reference SQL for the queries in `history`."""

from trefoil.plans.inputs_sql import (
    ACCEPTED_CSV_RECORDS,
    LATEST_UPDATES,
    RATING_COLUMNS,
    SCORED,
    VALID_UPDATES,
    finite_rows,
    rounded_mean,
    scored_rows,
    strip_whitespace,
)

_MONTH_END_RATINGS = f"""(
    WITH months AS (
        SELECT DISTINCT date_trunc('month', published_at)::DATE AS month,
            dense_rank() OVER (ORDER BY date_trunc('month', published_at)) AS month_no
        FROM {VALID_UPDATES})
    SELECT * FROM months JOIN {VALID_UPDATES} ON published_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, ticker ORDER BY published_at DESC, update_id DESC) = 1)"""

MERGED_RATINGS_SQL = f"""
WITH listed AS (SELECT * REPLACE (upper({strip_whitespace("ticker")}) AS ticker) FROM {finite_rows("ratings")}),
feed AS (SELECT * REPLACE (upper({strip_whitespace("ticker")}) AS ticker) FROM {finite_rows("rating_updates")}),
winners AS (
    SELECT * FROM feed WHERE ticker <> '' AND published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, update_id DESC) = 1)
SELECT {RATING_COLUMNS}, if(ticker IN (SELECT ticker FROM listed), 'updated', 'inserted') AS action,
    update_id, make_timestamp(epoch_us(published_at)) AS published_at
FROM winners
UNION ALL
SELECT {RATING_COLUMNS}, 'kept', NULL, NULL FROM listed ANTI JOIN winners USING (ticker)
"""

MONTH_END_SNAPSHOTS_SQL = f"""
SELECT last_day(month) AS as_of_date, ticker, update_id, industry, score,
    if(industry IS NULL OR score IS NULL, NULL,
       rank() OVER (PARTITION BY month, industry ORDER BY total_score DESC NULLS LAST)) AS industry_rank,
    if(industry IS NULL, NULL,
       round_even(avg(cents) OVER (PARTITION BY month, industry), 0)::BIGINT / 100) AS industry_avg_score
FROM {_MONTH_END_RATINGS}
"""

DELIVERY_DIFF_SQL = f"""
WITH listed AS (SELECT ticker, max(cents) AS cents FROM {SCORED} WHERE ticker <> '' GROUP BY ticker),
delivered AS (SELECT ticker, max(cents) AS cents FROM {scored_rows(ACCEPTED_CSV_RECORDS)} WHERE ticker <> '' GROUP BY ticker)
SELECT coalesce(listed.ticker, delivered.ticker) AS ticker,
    CASE WHEN listed.ticker IS NULL THEN 'added' WHEN delivered.ticker IS NULL THEN 'missing'
         ELSE 'changed' END AS status,
    listed.cents / 100 AS old_score, delivered.cents / 100 AS new_score,
    (delivered.cents - listed.cents) / 100 AS score_change
FROM listed FULL JOIN delivered ON listed.ticker = delivered.ticker
WHERE status <> 'changed' OR old_score IS DISTINCT FROM new_score
"""

RANK_MOVERS_SQL = f"""
WITH listed AS (SELECT ticker, max(score) AS old_score FROM {SCORED} WHERE ticker <> '' GROUP BY ticker),
companies AS (
    SELECT ticker, old_score, if(update_id IS NULL, old_score, score) AS new_score
    FROM listed FULL JOIN {LATEST_UPDATES} USING (ticker))
SELECT *, rank() OVER (ORDER BY old_score DESC NULLS LAST) AS old_rank,
    rank() OVER (ORDER BY new_score DESC NULLS LAST) AS new_rank, old_rank - new_rank AS places_gained
FROM companies QUALIFY old_score IS NOT NULL AND new_score IS NOT NULL
"""

SCORE_CHANGES_SQL = f"""
SELECT update_id, ticker, published_at, lag(published_at) OVER history AS previous_at,
    score, lag(score) OVER history AS previous_score, (cents - lag(cents) OVER history) / 100 AS score_change
FROM {VALID_UPDATES} WHERE score IS NOT NULL
WINDOW history AS (PARTITION BY ticker ORDER BY published_at, update_id)
QUALIFY score_change <> 0
"""

RATING_PERIODS_SQL = f"""
WITH marked AS (
    SELECT *, lag([industry, risk]) OVER (PARTITION BY ticker ORDER BY published_at, update_id)
        IS DISTINCT FROM [industry, risk] AS begins
    FROM {VALID_UPDATES}),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY ticker ORDER BY published_at, update_id) AS period_no
    FROM marked)
SELECT ticker, period_no, industry, risk, min(published_at) AS valid_from,
    lead(min(published_at)) OVER (PARTITION BY ticker ORDER BY period_no) AS valid_to, count(*) AS update_count
FROM numbered GROUP BY ticker, period_no, industry, risk
"""

RATINGS_WHEN_ASKED_SQL = f"""
WITH mentions AS (
    SELECT DISTINCT question_id, make_timestamp(epoch_us(asked_at)) AS asked_at,
        upper(unnest(regexp_extract_all(question, '[A-Za-z0-9]+'))) AS ticker
    FROM chat_questions)
SELECT question_id, asked_at, ticker, published_at, update_id, score, risk
FROM mentions JOIN {VALID_UPDATES} USING (ticker) WHERE published_at <= asked_at
QUALIFY row_number() OVER (PARTITION BY question_id, ticker ORDER BY published_at DESC, update_id DESC) = 1
"""

ROLLING_SCORES_SQL = f"""
SELECT ticker, day, score AS closing_score, count(*) OVER span AS update_count,
    min(score) OVER span AS min_score, max(score) OVER span AS max_score,
    {rounded_mean("cents", "OVER span")} AS avg_score
FROM (SELECT *, published_at::DATE AS day FROM {VALID_UPDATES} WHERE score IS NOT NULL)
WINDOW span AS (PARTITION BY ticker ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY published_at DESC, update_id DESC) = 1
"""

MONTHLY_INDUSTRY_TREND_SQL = f"""
WITH means AS (
    SELECT month_no, month, industry, count(*) AS company_count, round(avg(cents))::BIGINT AS cents
    FROM {_MONTH_END_RATINGS} GROUP BY ALL)
SELECT this.month, this.industry, this.company_count, this.cents / 100 AS avg_score,
    (this.cents - earlier.cents) / 100 AS score_change
FROM means this LEFT JOIN means earlier
    ON earlier.month_no = this.month_no - 1 AND earlier.industry IS NOT DISTINCT FROM this.industry
"""

RISK_MIGRATION_SQL = f"""
WITH month_ends AS {_MONTH_END_RATINGS}
SELECT earlier.risk AS from_risk, later.risk AS to_risk, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.risk) AS share
FROM month_ends earlier JOIN month_ends later ON later.ticker = earlier.ticker AND later.month_no = earlier.month_no + 1
GROUP BY earlier.risk, later.risk
"""
