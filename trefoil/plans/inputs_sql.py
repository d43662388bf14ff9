"""Shared pieces of the DuckDB statements in the `*_sql` modules.

Those statements say what a named query returns in the plainest SQL, with no regard for scale. The
jobs never run them; the tests compare each query with its statement. `cents` is a score in hundredths.
"""

OUTER_WHITESPACE_PATTERN = r"^[\s\p{Z}\x0b\x85]+|[\s\p{Z}\x0b\x85]+$"
DECIMAL_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

RATING_COLUMNS = """
    ticker, name, industry, exchange, currency,
    environment_score, social_score, governance_score, total_score,
    environment_grade, social_grade, governance_grade, total_grade,
    environment_level, social_level, governance_level, total_level, last_processing_date"""


def strip_whitespace(text: str) -> str:
    """An expression without its outer Unicode white space."""
    return f"regexp_replace({text}, '{OUTER_WHITESPACE_PATTERN}', '', 'g')"


def finite_rows(source: str) -> str:
    """Raw ratings whose non-finite scores are null."""
    return f"""(
    SELECT * REPLACE (
        if(isfinite(environment_score), environment_score, NULL) AS environment_score,
        if(isfinite(social_score), social_score, NULL) AS social_score,
        if(isfinite(governance_score), governance_score, NULL) AS governance_score,
        if(isfinite(total_score), total_score, NULL) AS total_score)
    FROM {source})"""


def scored_rows(source: str) -> str:
    """Raw ratings cleaned, with normalized scores, risk band and strongest and weakest pillar."""
    return f"""(
    SELECT * REPLACE (
            upper({strip_whitespace("ticker")}) AS ticker,
            {strip_whitespace("name")} AS name,
            {strip_whitespace("industry")} AS industry,
            replace({strip_whitespace("exchange")}, '"', '') AS exchange,
            if(regexp_full_match(last_processing_date, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                   AND NOT ends_with(last_processing_date, '0000'),
               try_strptime(last_processing_date, '%d-%m-%Y')::DATE, NULL) AS last_processing_date),
        round_even((environment_score - 200) * 10000 / 519, 0)::BIGINT AS environment_cents,
        round_even((social_score - 160) * 10000 / 507, 0)::BIGINT AS social_cents,
        round_even((governance_score - 75) * 10000 / 400, 0)::BIGINT AS governance_cents,
        round_even((total_score - 600) * 10000 / 936, 0)::BIGINT AS cents,
        environment_cents / 100 AS environment,
        social_cents / 100 AS social,
        governance_cents / 100 AS governance,
        cents / 100 AS score,
        CASE WHEN score IS NULL THEN 'Unknown' WHEN score >= 75 THEN 'Low Risk'
             WHEN score >= 50 THEN 'Medium Risk' WHEN score >= 25 THEN 'High Risk'
             ELSE 'Very High Risk' END AS risk,
        CASE greatest(environment, social, governance) WHEN environment THEN 'Environment'
             WHEN social THEN 'Social' WHEN governance THEN 'Governance' END AS strongest_pillar,
        CASE least(environment, social, governance) WHEN environment THEN 'Environment'
             WHEN social THEN 'Social' WHEN governance THEN 'Governance' END AS weakest_pillar
    FROM {finite_rows(source)})"""


def grade_number(grade: str) -> str:
    """The number of a letter grade, or 0."""
    letters = "['CCC', 'B', 'BB', 'BBB', 'A', 'AA', 'AAA']"
    return f"coalesce(list_position({letters}, upper({strip_whitespace(grade)})), 0)"


def enriched_rows(source: str) -> str:
    """Raw ratings in the 34 enriched columns."""
    return f"""(
    SELECT ticker, name, industry, exchange, currency,
        environment_score, social_score, governance_score, total_score,
        environment AS environment_score_normalized, social AS social_score_normalized,
        governance AS governance_score_normalized, score AS total_score_normalized,
        environment_grade, social_grade, governance_grade, total_grade,
        environment_level, social_level, governance_level, total_level,
        risk AS esg_risk_label, strongest_pillar, weakest_pillar,
        if(industry IS NULL OR score IS NULL, NULL,
           rank() OVER (PARTITION BY industry ORDER BY total_score DESC NULLS LAST)) AS industry_rank,
        if(industry IS NULL, NULL,
           round_even(avg(cents) OVER (PARTITION BY industry), 0)::BIGINT / 100) AS industry_avg_score,
        coalesce(score > industry_avg_score, false) AS above_industry_avg,
        {grade_number("total_grade")} AS total_grade_numeric,
        {grade_number("environment_grade")} AS environment_grade_numeric,
        {grade_number("social_grade")} AS social_grade_numeric,
        {grade_number("governance_grade")} AS governance_grade_numeric,
        last_processing_date, TIMESTAMP '2026-06-01 06:00:00' AS ingested_at, DATE '2026-06-01' AS as_of_date
    FROM {scored_rows(source)})"""


def rounded_mean(cents: str = "cents", over: str = "") -> str:
    """The mean score to two decimals, halves away from zero."""
    return f"round(avg({cents}) {over})::BIGINT / 100"


def percent(part: str, whole: str) -> str:
    """A percentage to one decimal, halves up."""
    return f"round(({part}) * 1000 / ({whole})) / 10"


def number(text: str) -> str:
    """Text as a finite decimal number, or null."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{DECIMAL_PATTERN}') AND isfinite({value}), {value}, NULL)"


def _csv_column(name: str) -> str:
    field = f"fields[list_position(header, '{name}')]"
    if name.endswith("_score"):
        return f"{number(field)} AS {name}"
    missing = (
        "''"
        if name == "ticker"
        else "'', 'N/A', 'n/a', 'NA', 'NaN', 'nan', 'NULL', 'null', 'None'"
    )
    return f"if({field} IN ({missing}), NULL, {field}) AS {name}"


SCORED = scored_rows("ratings")
ENRICHED = enriched_rows("ratings")

DISTINCT_UPDATES = scored_rows("(SELECT DISTINCT ON (update_id) * FROM rating_updates)")
VALID_UPDATES = f"""(
    SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at)
    FROM {DISTINCT_UPDATES} WHERE ticker <> '' AND published_at IS NOT NULL)"""
LATEST_UPDATES = f"""(
    SELECT * FROM {VALID_UPDATES}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, update_id DESC) = 1)"""

CSV_RECORDS = f"""(
    WITH split AS (
        SELECT file_name, line_id,
            [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM rating_csv_lines WHERE {strip_whitespace("line")} <> ''),
    headers AS (
        SELECT file_name, min(line_id) AS header_id,
            [lower({strip_whitespace("trim(field, chr(65279) || chr(34))")}) FOR field IN arg_min(fields, line_id)] AS header
        FROM split GROUP BY file_name)
    SELECT file_name, len(fields) <= len(header) AS accepted,
        {", ".join(_csv_column(name.strip()) for name in f"{RATING_COLUMNS}, logo, weburl, cik".split(","))}
    FROM split JOIN headers USING (file_name) WHERE line_id <> header_id)"""
ACCEPTED_CSV_RECORDS = (
    f"(SELECT * EXCLUDE (accepted) FROM {CSV_RECORDS} WHERE accepted)"
)
