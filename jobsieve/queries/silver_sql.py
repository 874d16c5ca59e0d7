"""DuckDB SQL equivalents of the Silver queries."""

from jobsieve.queries.common_sql import parse_timestamp
from jobsieve.queries.rules_sql import rule_scores


def cleaned_postings_sql(raw_table: str) -> str:
    """Build SQL that cleans and classifies raw postings, keeping all columns and adding a rejection reason."""
    return f"""
    SELECT *,
        CASE WHEN regexp_matches(title, '(?i)senior|sr|lead|principal') THEN 'senior'
            WHEN regexp_matches(title, '(?i)junior|jr|intern|entry[^\\r\\n]level') THEN 'junior'
            ELSE 'mid' END AS seniority,
        coalesce(country = 'REMOTE' OR regexp_matches(lower(location), 'remote|anywhere'), false) AS is_remote,
        CASE WHEN coalesce(title, '') = '' THEN 'MISSING_TITLE'
            WHEN coalesce(trim(description, ' '), '') = '' THEN 'MISSING_DESCRIPTION'
            WHEN isnan(salary_max) OR salary_max > 500000 THEN 'EXTREME_SALARY_OUTLIER' END AS rejection_reason
    FROM (
        SELECT * REPLACE (
                trim(title, ' ') AS title,
                trim(company, ' ') AS company,
                regexp_replace(description, '<[^>]*>', '', 'g') AS description
            ),
            upper(trim(_country, ' ')) AS country, {parse_timestamp("_ingested_at")} AS ingested_at
        FROM {raw_table}
    )"""


def _valid_postings_sql(bronze_table: str) -> str:
    return f"""
    SELECT row_id, run_date AS batch_date, id, title, company, description, location, city, salary_min,
        salary_max, redirect_url, _source, country, ingested_at, seniority, is_remote
    FROM ({cleaned_postings_sql(bronze_table)}) WHERE rejection_reason IS NULL"""


def silver(bronze_table: str) -> str:
    return f"""
    SELECT * FROM ({_valid_postings_sql(bronze_table)})
    QUALIFY row_number()
        OVER (PARTITION BY batch_date, id, country ORDER BY ingested_at DESC NULLS LAST, row_id DESC) = 1"""


CLEANED_POSTINGS = cleaned_postings_sql("bronze_postings")
VALID_POSTINGS = _valid_postings_sql("bronze_postings")
SILVER_POSTINGS = silver("bronze_postings")

NORMALIZED_FIELDS = (
    f"SELECT row_id, title, company, country, ingested_at FROM ({CLEANED_POSTINGS})"
)
PLAIN_DESCRIPTIONS = f"SELECT row_id, description FROM ({CLEANED_POSTINGS})"
SENIORITY_LEVELS = f"SELECT row_id, title, seniority FROM ({CLEANED_POSTINGS})"
REMOTE_FLAGS = f"SELECT row_id, country, location, is_remote FROM ({CLEANED_POSTINGS})"
LATEST_VERSIONS = (
    f"SELECT row_id, batch_date, id, country, ingested_at FROM ({SILVER_POSTINGS})"
)

REJECTION_COUNTS = """
    count(*) FILTER (rejection_reason = 'MISSING_TITLE') AS missing_title,
    count(*) FILTER (rejection_reason = 'MISSING_DESCRIPTION') AS missing_description,
    count(*) FILTER (rejection_reason = 'EXTREME_SALARY_OUTLIER') AS extreme_salary"""

QUARANTINE = f"""
SELECT row_id, run_date AS batch_date, id, _source AS source, country, title, description, salary_max,
    rejection_reason
FROM ({CLEANED_POSTINGS}) WHERE rejection_reason IS NOT NULL"""

BATCH_GATES = f"""
SELECT run_date AS batch_date, count(*) AS bronze_rows, count(rejection_reason) AS quarantined,
    count(DISTINCT (id, country)) FILTER (rejection_reason IS NULL) AS valid, valid > 0 AS gate_passed
FROM ({CLEANED_POSTINGS}) GROUP BY run_date"""

STAGE_COUNTS = f"""
SELECT *, if(records_out = 0, 'failed', 'success') AS status
FROM (
    SELECT batch_date AS run_date,
        unnest(['clean', 'validate', 'deduplicate']) AS stage,
        unnest([bronze_rows, bronze_rows, bronze_rows - quarantined]) AS records_in,
        unnest([bronze_rows, bronze_rows - quarantined, valid]) AS records_out,
        unnest([0, quarantined, 0]) AS records_failed
    FROM ({BATCH_GATES})
)"""

BACKFILLED_STORE = f"""
SELECT batch_date, country, count(*) AS postings, min(row_id) AS min_row_id, max(row_id) AS max_row_id,
    backfilled
FROM (
    SELECT batch_date, country, row_id, true AS backfilled FROM ({SILVER_POSTINGS})
    UNION ALL
    SELECT batch_date, country, row_id, false FROM silver_postings
    WHERE batch_date NOT IN (SELECT run_date FROM bronze_postings)
) GROUP BY ALL"""

CURRENT_POSTINGS = f"""
SELECT id, country, row_id, title, company, salary_max, ingested_at,
    min(batch_date) OVER posting AS first_batch, max(batch_date) OVER posting AS last_batch,
    count(DISTINCT batch_date) OVER posting AS batches_seen
FROM (
    SELECT *, true AS incoming FROM ({SILVER_POSTINGS})
    UNION ALL BY NAME
    SELECT *, false AS incoming FROM silver_postings
)
WINDOW posting AS (PARTITION BY id, country)
QUALIFY row_number() OVER (
    PARTITION BY id, country ORDER BY ingested_at DESC NULLS LAST, batch_date DESC, incoming DESC, row_id DESC
) = 1"""

SOURCE_SCORECARD = f"""
WITH kept AS ({SILVER_POSTINGS})
SELECT _source AS source, count(*) AS raw_rows, {REJECTION_COUNTS},
    count(*) FILTER (rejection_reason IS NULL AND heuristic_score IS NULL) AS duplicates_dropped,
    count(heuristic_score) AS scored, avg(heuristic_score) AS avg_heuristic,
    count(*) FILTER (heuristic_score < 60) AS below_threshold
FROM ({CLEANED_POSTINGS}) LEFT JOIN (SELECT row_id, heuristic_score FROM ({rule_scores("kept")})) USING (row_id)
GROUP BY _source"""

COMPANY_PROFILE = f"""
SELECT company, count(*) AS raw_rows, count(DISTINCT id) AS distinct_ids, count(DISTINCT run_date) AS days_seen,
    count(rejection_reason) AS rejected,
    median(salary_min::DOUBLE) FILTER (rejection_reason IS NULL AND isfinite(salary_min)) AS median_salary_min
FROM ({CLEANED_POSTINGS}) GROUP BY company"""

EXACT_DISTINCT_COUNTS = """
SELECT _source AS source, grain, period_start, count(*) AS raw_rows,
    count(DISTINCT trim(company, ' ')) AS companies, count(DISTINCT id) AS postings
FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS grain,
        unnest([run_date, date_trunc('week', run_date)::DATE, NULL]) AS period_start
    FROM bronze_postings
) GROUP BY ALL"""
