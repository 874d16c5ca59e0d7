"""Rule-based scoring queries in DuckDB SQL."""

from jobsieve.queries.common_sql import (
    divide_half_up,
    json_number,
    json_text,
    mean_half_up,
    strict_json,
    strip_whitespace,
)

_COMPLETENESS_WEIGHTS = {
    "title": 30,
    "company": 20,
    "description": 25,
    "location": 15,
    "country": 10,
}


def field_scores(postings_table: str) -> str:
    """Build SQL that adds completeness and consistency scores and their issue lists to each posting."""
    is_missing = {
        name: f"coalesce({strip_whitespace(name)}, '') IN ('', 'nan', 'None')"
        for name in _COMPLETENESS_WEIGHTS
    }
    return f"""
    SELECT *,
        {" + ".join(f"if({is_missing[name]}, 0, {weight})" for name, weight in _COMPLETENESS_WEIGHTS.items())} AS completeness,
        [x FOR x IN [{", ".join(f"if({is_missing[name]}, 'missing_{name}', '')" for name in _COMPLETENESS_WEIGHTS)}] IF x <> '']
            AS completeness_issues,
        list_count(findings)::INTEGER AS checks,
        [x FOR x IN findings IF x <> ''] AS consistency_issues,
        coalesce({divide_half_up("100 * (list_count(findings) - penalties)", "list_count(findings)")}, 100)
            AS consistency
    FROM (
        SELECT *, list_sum([CASE
            WHEN x = '' THEN 0 WHEN x = 'title_too_long' THEN 0.3
            WHEN x = 'invalid_url_format' OR x LIKE 'unknown_country%' THEN 0.5
            ELSE 1 END FOR x IN findings IF x IS NOT NULL]) AS penalties
        FROM (
            SELECT *, [
                CASE WHEN NOT isnan(salary_min) AND NOT isnan(salary_max) THEN CASE
                    WHEN salary_min < 0 OR salary_max < 0 THEN 'negative_salary'
                    WHEN salary_min > salary_max THEN 'salary_min_exceeds_max' ELSE '' END END,
                CASE WHEN {strip_whitespace("redirect_url")} <> ''
                    THEN if(starts_with(redirect_url, 'http'), '', 'invalid_url_format') END,
                CASE WHEN length({strip_whitespace("title")}) IN (1, 2) THEN 'title_too_short'
                    WHEN length({strip_whitespace("title")}) > 200 THEN 'title_too_long'
                    WHEN {strip_whitespace("title")} <> '' THEN '' END,
                CASE WHEN upper(country) IN ('US', 'GB', 'BR', 'AT', 'REMOTE', 'XX') THEN ''
                    WHEN {strip_whitespace("country")} <> '' THEN 'unknown_country_' || country END
            ] AS findings
            FROM {postings_table}
        )
    )"""


def rule_scores(silver_table: str) -> str:
    return f"""
    SELECT row_id, batch_date, id AS record_id, _source AS source, country, completeness, consistency,
        if(is_first, 100, 0) AS uniqueness,
        round(0.5 * completeness + 0.3 * consistency::DECIMAL(5, 2) + 0.2 * uniqueness, 2) AS heuristic_score,
        completeness_issues || consistency_issues || if(is_first, [], ['duplicate_id_in_batch'])
            AS rejection_reasons
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY batch_date, id ORDER BY country NULLS FIRST, row_id) = 1 AS is_first
        FROM ({field_scores(silver_table)})
    )"""


COMPLETENESS = f"""
SELECT row_id, completeness::DOUBLE AS completeness, completeness_issues AS issues
FROM ({field_scores("silver_postings")})"""

CONSISTENCY = f"""
SELECT row_id, checks, consistency, consistency_issues AS issues FROM ({field_scores("silver_postings")})"""

RULE_DIMENSIONS = f"""
SELECT row_id, completeness::DOUBLE AS completeness, consistency, uniqueness::DOUBLE AS uniqueness,
    heuristic_score::DOUBLE AS heuristic_score
FROM ({rule_scores("silver_postings")})"""

UNIQUENESS = f"SELECT row_id, uniqueness FROM ({RULE_DIMENSIONS})"

RULE_RESULTS = f"""
SELECT row_id, batch_date, record_id, source, country, heuristic_score::DOUBLE AS heuristic_score,
    heuristic_score::DOUBLE AS composite_score, rejection_reasons
FROM ({rule_scores("silver_postings")})"""

RULE_SUMMARY = f"""
SELECT batch_date, count(*) AS scored, {mean_half_up("heuristic_score")} AS avg_score,
    count(*) FILTER (heuristic_score < 60) AS below_threshold,
    count(*) FILTER (heuristic_score < 50) AS low,
    count(*) FILTER (heuristic_score >= 50 AND heuristic_score < 80) AS medium,
    count(*) FILTER (heuristic_score >= 80) AS high
FROM ({rule_scores("silver_postings")}) GROUP BY batch_date"""

SUBMISSION_SCORES = f"""
WITH submitted AS (
    SELECT submission_id, json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS sound,
        {", ".join(f"{json_text('document', name)} AS {name}" for name in (*_COMPLETENESS_WEIGHTS, "redirect_url"))},
        {json_number("document", "salary_min")} AS salary_min,
        {json_number("document", "salary_max")} AS salary_max
    FROM (SELECT *, {strict_json("body")} AS document FROM submitted_postings)
)
SELECT submission_id,
    if(sound, round(0.5 * completeness + 0.3 * consistency::DECIMAL(5, 2) + 20, 2), NULL)::DOUBLE AS score,
    if(sound, completeness_issues || consistency_issues, ['invalid_body']) AS issues,
    coalesce(score >= 60, false) AS passed
FROM ({field_scores("submitted")})"""
