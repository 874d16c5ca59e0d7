"""Gold and profiling queries in DuckDB SQL."""

from jobsieve.queries.common_sql import divide_half_up, parse_timestamp, utc_date
from jobsieve.queries.ingestion_sql import FETCHED_RECORDS, IMPORTED_RECORDS
from jobsieve.queries.silver_sql import (
    BATCH_GATES,
    SILVER_POSTINGS,
    cleaned_postings_sql,
    silver,
)
from jobsieve.settings import SKILLS


def skill_mentions(silver_table: str) -> str:
    """Build SQL that explodes postings into one row per skill in the title, keeping all columns."""
    tokens_sql = r"regexp_split_to_array(lower(title), '[^\p{L}\p{Nd}_]+')"
    return f"SELECT *, unnest(list_intersect({tokens_sql}, {list(SKILLS)})) AS skill FROM {silver_table}"


def _skill_counts_sql(silver_table: str) -> str:
    return f"""
    SELECT batch_date, country, _source AS source, skill, count(*) AS mention_count
    FROM ({skill_mentions(silver_table)}) GROUP BY ALL"""


def _metrics_sql(silver_table: str) -> str:
    return f"""
    SELECT batch_date, _source AS source, country, {utc_date("ingested_at")} AS ingestion_date,
        count(*) AS job_count, count(DISTINCT company) AS company_count,
        round(avg(salary_min::DOUBLE) FILTER (isfinite(salary_min)), 2) AS avg_salary_min,
        round(avg(salary_max::DOUBLE) FILTER (isfinite(salary_max)), 2) AS avg_salary_max,
        round(stddev_samp(salary_min::DOUBLE) FILTER (isfinite(salary_min)), 2) AS stddev_salary,
        count(*) FILTER (is_remote) AS remote_count,
        {divide_half_up("100 * count(*) FILTER (is_remote)", "count(*)", scale=1)} AS remote_pct
    FROM {silver_table} GROUP BY 1, 2, 3, 4"""


def _percentage_sql(condition: str) -> str:
    return divide_half_up(f"100 * count(*) FILTER ({condition})", "count(*)")


METRICS_BY_SOURCE = _metrics_sql("silver_postings")
SKILL_COUNTS = _skill_counts_sql("silver_postings")

RESTATED_METRICS = _metrics_sql(f"({silver(f'({IMPORTED_RECORDS})')})")

FRESH_INGESTION_COUNTS = f"""
WITH aged AS MATERIALIZED (
    SELECT * EXCLUDE (ingested_at), row_number() OVER (ORDER BY request_id, position) AS row_id,
        make_timestamp(epoch_us(ingested_at))::VARCHAR AS _ingested_at,
        run_date - {utc_date(parse_timestamp("created"))} AS age
    FROM ({FETCHED_RECORDS})
), fresh AS (FROM aged WHERE age <= 21), kept AS ({silver("fresh")}), events AS (
    SELECT run_date, country, '' AS kind FROM api_pages
    UNION ALL SELECT run_date, _country, if(age IS NULL, 'undated', if(age > 21, 'stale', 'landed')) FROM aged
    UNION ALL SELECT run_date, country, 'quarantined' FROM ({cleaned_postings_sql("fresh")}) WHERE rejection_reason IS NOT NULL
    UNION ALL SELECT batch_date, country, 'valid' FROM kept
    UNION ALL SELECT batch_date, country, 'mention' FROM ({skill_mentions("kept")})
)
SELECT run_date, upper(trim(country, ' ')) AS country,
    count(*) FILTER (kind IN ('undated', 'stale', 'landed')) AS fetched, count(*) FILTER (kind = 'undated') AS undated,
    count(*) FILTER (kind = 'stale') AS stale, count(*) FILTER (kind = 'landed') AS landed,
    count(*) FILTER (kind = 'quarantined') AS quarantined, count(*) FILTER (kind = 'valid') AS valid,
    count(*) FILTER (kind = 'mention') AS skill_mentions
FROM events GROUP BY 1, 2"""

MART_SKILLS = f"""
{SKILL_COUNTS}
UNION ALL
SELECT batch_date, country, source, skill, mention_count FROM mart_top_skills
WHERE batch_date NOT IN (SELECT batch_date FROM silver_postings)"""

PROCESSING_COUNTS = f"""
WITH kept AS ({SILVER_POSTINGS}), metrics AS ({_metrics_sql("kept")}), skills AS ({_skill_counts_sql("kept")})
SELECT *,
    (SELECT count(*) FROM metrics WHERE metrics.batch_date = gates.batch_date) AS metrics_rows,
    (SELECT count(*) FROM skills WHERE skills.batch_date = gates.batch_date) AS skills_rows,
    gate_passed::BIGINT AS quality_rows
FROM ({BATCH_GATES}) AS gates"""

BATCH_PROFILE = f"""
SELECT batch_date, count(*) AS total_records,
    {_percentage_sql("title IS NOT NULL")} AS pct_has_title,
    {_percentage_sql("company IS NOT NULL")} AS pct_has_company,
    {_percentage_sql("description IS NOT NULL")} AS pct_has_description,
    {_percentage_sql("salary_min IS NOT NULL")} AS pct_has_salary,
    {_percentage_sql("location IS NOT NULL")} AS pct_has_location,
    {_percentage_sql("seniority = 'senior'")} AS pct_senior,
    {_percentage_sql("seniority = 'mid'")} AS pct_mid,
    {_percentage_sql("seniority = 'junior'")} AS pct_junior,
    {_percentage_sql("is_remote")} AS pct_remote
FROM silver_postings GROUP BY batch_date"""

COMPLETENESS_OUTLIERS = """
WITH gaps AS (
    SELECT row_id, batch_date, id, [x FOR x IN [
        if(title IS NULL, 'title', ''), if(company IS NULL, 'company', ''),
        if(description IS NULL, 'description', ''), if(salary_min IS NULL, 'salary_min', ''),
        if(location IS NULL, 'location', '')
    ] IF x <> ''] AS missing_fields, (100 - 20 * len(missing_fields))::INTEGER AS field_pct
    FROM silver_postings
)
SELECT row_id, batch_date, id, field_pct, avg(field_pct) OVER batch AS batch_pct, missing_fields
FROM gaps WINDOW batch AS (PARTITION BY batch_date)
QUALIFY (field_pct + 30) * count(*) OVER batch <= sum(field_pct) OVER batch"""

FILL_RATE_DRIFT = """
WITH daily AS (
    SELECT batch_date, count(*) AS total, unnest(['company', 'salary_min', 'location']) AS field,
        unnest([count(company), count(salary_min), count(location)]) AS filled
    FROM silver_postings GROUP BY batch_date
)
SELECT now.batch_date, now.field, 100 * now.filled / now.total AS filled_pct,
    100 * sum(past.filled) / sum(past.total) AS baseline_pct,
    coalesce(
        10 * abs(now.filled * sum(past.total) - sum(past.filled) * now.total) > now.total * sum(past.total), false
    ) AS drifted
FROM daily AS now
LEFT JOIN daily AS past ON past.field = now.field AND now.batch_date - past.batch_date BETWEEN 1 AND 7
GROUP BY now.batch_date, now.field, now.filled, now.total"""

SORTED_SALARIES = """
SELECT country, seniority, list(salary_max ORDER BY salary_max) AS salaries
FROM silver_postings WHERE isfinite(salary_max) GROUP BY ALL"""
