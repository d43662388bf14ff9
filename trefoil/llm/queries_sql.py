"""Plain DuckDB SQL for the corpus queries that SQL can state. The tests compare the two."""

CHAT_TRANSCRIPTS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), numbered AS (
    SELECT conv_id, role, text,
        row_number() OVER (
            PARTITION BY conv_id
            ORDER BY turn NULLS LAST, role <> 'system', role = 'assistant',
                sha256(concat_ws(':', length(role), role, text))
        ) AS place,
        '<|im_start|>' || role || chr(10) AS head,
        regexp_replace(text, '<(\\|im_(start|end)\\|>)', '< \\1', 'g') || '<|im_end|>' || chr(10) AS body
    FROM turns
), prefixes AS (
    SELECT *, list([role, text]) OVER so_far AS prefix, sum(length(head || body)) OVER so_far AS upto,
        place = count(*) OVER (PARTITION BY conv_id) AS is_last
    FROM numbered WINDOW so_far AS (PARTITION BY conv_id ORDER BY place)
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies
    FROM prefixes WHERE is_last AND prefix NOT IN (SELECT prefix FROM prefixes WHERE NOT is_last) GROUP BY prefix
)
SELECT conv_id, 0::BIGINT AS part, count(*) AS n_turns, n_copies, string_agg(head || body, '' ORDER BY place) AS text,
    coalesce(
        list({'start': (upto - length(body))::BIGINT, 'end': (upto - 1)::BIGINT} ORDER BY place)
            FILTER (WHERE role = 'assistant'),
        []
    ) AS reply_spans
FROM prefixes JOIN maximal USING (conv_id) GROUP BY conv_id, n_copies
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * n + 1, 5))::INTEGER + 1] FOR n IN range(32)], ''
    ) AS payload_digest,
    CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, generate_subscripts(list, 1) AS place, unnest(list) AS word, len(list) AS n_words
    FROM (
        SELECT *, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS list
        FROM texts
    )
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), heads AS (
    SELECT id, place, run[1:unnest((SELECT list(DISTINCT len(run)) FROM windows))] AS run FROM runs WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + len(run))) AS word_no FROM heads JOIN windows USING (run))
    GROUP BY id
), sizes AS (
    SELECT id, count(*) AS n_words FROM words WHERE NOT is_item GROUP BY id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM documents LEFT JOIN sizes ON sizes.id = doc_id LEFT JOIN hits ON hits.id = doc_id
"""
