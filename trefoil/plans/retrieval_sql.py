"""DuckDB reference SQL for the queries in `retrieval`."""

from trefoil.plans.inputs_sql import SCORED

_IS_VALID_EMBEDDING = "len(embedding) = 384 AND len([value FOR value IN embedding IF isfinite(value)]) = 384"

# Cross join the standing questions and chunks that have valid embeddings, and rank each question's chunks by distance.
_SEARCH_RESULTS = f"""(
    SELECT question_id, question, industry, chunk_id, text, metadata,
        list_sum([(pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2
                  FOR pair IN list_zip(asked.embedding, stored.embedding)]) AS distance,
        row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id) AS place
    FROM (FROM standing_questions WHERE {_IS_VALID_EMBEDDING}) asked, (FROM stored_chunks WHERE {_IS_VALID_EMBEDDING}) stored)"""

NEAREST_CHUNKS_SQL = f"""
SELECT question_id, place AS rank, chunk_id, distance, text, metadata FROM {_SEARCH_RESULTS} WHERE place <= 5
"""

NEAREST_COMPANIES_SQL = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY min(place)) AS rank,
    metadata.ticker AS ticker, arg_min(chunk_id, place) AS chunk_id, min(distance) AS distance
FROM {_SEARCH_RESULTS} WHERE metadata.ticker <> '' AND (industry IS NULL OR industry = metadata.industry)
GROUP BY question_id, metadata.ticker QUALIFY rank <= 5
"""

RETRIEVAL_AUDIT_SQL = f"""
SELECT question_id, metadata.ticker AS ticker, min(place) AS best_rank, count(*) FILTER (place <= 5) AS hits,
    hits > 0 AS found
FROM {_SEARCH_RESULTS}
WHERE list_contains([upper(token) FOR token IN regexp_extract_all(question, '[A-Za-z0-9]+')], metadata.ticker)
GROUP BY question_id, metadata.ticker
"""

INDEX_ENTRY_STATUS_SQL = f"""
WITH rating AS {SCORED}
SELECT chunk_id, metadata.ticker AS ticker,
    CASE WHEN coalesce(metadata.ticker, '') = '' THEN 'unlabelled'
         WHEN NOT EXISTS (FROM rating WHERE rating.ticker = metadata.ticker) THEN 'orphan'
         WHEN EXISTS (FROM rating WHERE rating.ticker = metadata.ticker AND rating.risk = metadata.risk
                      AND coalesce(rating.industry, '') = coalesce(metadata.industry, '')
                      AND coalesce(rating.total_grade, '') = coalesce(metadata.grade, '')) THEN 'current'
         ELSE 'stale' END AS status
FROM stored_chunks
"""
