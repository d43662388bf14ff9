"""DuckDB reference SQL for the queries in `ingestion`."""

from trefoil.plans.inputs_sql import (
    ACCEPTED_CSV_RECORDS,
    ENRICHED,
    RATING_COLUMNS,
    SCORED,
    enriched_rows,
    finite_rows,
    number,
    scored_rows,
)
from trefoil.plans.models_sql import industry_mart
from trefoil.schemas import (
    GRADE_COLUMNS,
    IDENTITY_COLUMNS,
    LEVEL_COLUMNS,
    SCORE_COLUMNS,
)

_JSON_OBJECTS = "(SELECT line FROM extract_lines WHERE if(json_valid(line), json_type(line), '') = 'OBJECT')"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = rf"{_ISO_DATE}T\d\d:\d\d:\d\d(\.\d+)?"


def _json_value(key: str) -> str:
    return f"nullif(line ->> '{key}', 'NaN')"


def _typed_json_value(key: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({_json_value(key)}, '{pattern}'), try_cast({_json_value(key)} AS {sql_type}), NULL) AS {key}"


DELIVERED_RECORDS_SQL = f"SELECT * FROM {ACCEPTED_CSV_RECORDS}"

ENRICHED_RATINGS_SQL = f"SELECT * FROM {ENRICHED}"

INGESTED_SNAPSHOT_SQL = f"SELECT * FROM {enriched_rows(ACCEPTED_CSV_RECORDS)}"

INGEST_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT industry) AS industry_count,
    count(*) FILTER (score >= 75) AS low_risk_count,
    count(*) FILTER (score >= 50 AND score < 75) AS medium_risk_count,
    count(*) FILTER (score >= 25 AND score < 50) AS high_risk_count,
    count(*) FILTER (score < 25) AS very_high_risk_count,
    count(*) FILTER (score IS NULL) AS unknown_count
FROM {SCORED}
"""

LOADED_EXTRACT_SQL = f"""
SELECT {", ".join(f"{_json_value(key)} AS {key}" for key in IDENTITY_COLUMNS)},
    {", ".join(f"{number(_json_value(key))} AS {key}" for key in SCORE_COLUMNS)},
    {", ".join(f"{_json_value(key)} AS {key}" for key in GRADE_COLUMNS + LEVEL_COLUMNS)},
    {_typed_json_value("last_processing_date", _ISO_DATE, "DATE")},
    {_typed_json_value("ingested_at", _ISO_TIME, "TIMESTAMP")},
    {_typed_json_value("as_of_date", _ISO_DATE, "DATE")}
FROM {_JSON_OBJECTS}
"""

DETECTED_SCHEMA_SQL = f"""
WITH entries AS (SELECT unnest(json_keys(line)) AS field, line FROM {_JSON_OBJECTS}),
kinds AS (
    SELECT field, if((line -> field)::VARCHAR IN ('null', 'NaN'), NULL, json_type(line -> field)) AS kind
    FROM entries)
SELECT field,
    CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
         WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'integer'
         WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'float'
         WHEN bool_and(kind IN ('OBJECT', 'ARRAY')) THEN 'nested'
         ELSE 'string' END AS detected_type,
    count(kind) AS value_count,
    (SELECT count(*) FROM {_JSON_OBJECTS}) - count(kind) AS missing_count
FROM kinds GROUP BY field
"""

RAW_ARCHIVE_SQL = f"""
SELECT 'ratings' AS origin, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS published_at, {RATING_COLUMNS}
FROM {finite_rows("ratings")}
UNION ALL
SELECT 'rating_updates', update_id, make_timestamp(epoch_us(published_at)), {RATING_COLUMNS}
FROM {finite_rows("rating_updates")}
"""

REFRESHED_INDUSTRY_MART_SQL = f"""
WITH ingested AS {enriched_rows(ACCEPTED_CSV_RECORDS)}
SELECT *, (SELECT count(DISTINCT ticker) = count(*) FROM ingested) AS checks_passed
FROM {industry_mart("ingested")}
"""

CONTROL_TOTALS_SQL = f"""
WITH stored AS (
    SELECT 'snapshot' AS dataset, DATE '2026-06-01' AS as_of_date, ticker, cents FROM {SCORED}
    UNION ALL
    SELECT unnest(['snapshot', 'extract', 'source', 'staging', 'company_mart']), DATE '2026-06-02', ticker, cents
    FROM {scored_rows(ACCEPTED_CSV_RECORDS)})
SELECT dataset, as_of_date, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count, sum(cents) / 100 AS score_sum
FROM stored GROUP BY ALL
"""
