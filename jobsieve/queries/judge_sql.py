"""LLM judge queries in DuckDB SQL."""

from jobsieve.queries.common_sql import mean_half_up, strict_json, strip_whitespace
from jobsieve.queries.rules_sql import rule_scores


def posting_join_condition(left_alias: str, right_alias: str) -> str:
    """Build a null-safe join condition on batch date, record id and country."""
    join_keys = ("batch_date", "record_id", "country")
    return " AND ".join(
        f"{left_alias}.{key} IS NOT DISTINCT FROM {right_alias}.{key}"
        for key in join_keys
    )


def composite(llm_score: str) -> str:
    weighted_sum = f"0.40 * coalesce(heuristic_score, 50) + 0.25 * coalesce(similarity_score, 100) + 0.35 * {llm_score}"
    return f"round({weighted_sum}, 2)"


def _text_list_sql(key: str) -> str:
    return f"""CASE WHEN NOT json_exists(document, '$.{key}') THEN []
        WHEN json_type(document, '$.{key}') = 'VARCHAR' THEN [document ->> '$.{key}']
        WHEN json_type(document, '$.{key}') = 'ARRAY'
            AND len([1 FOR kind IN json_type(document, '$.{key}[*]') IF kind <> 'VARCHAR']) = 0
        THEN json_extract_string(document, '$.{key}[*]') END"""


def _format_salary_sql(salary: str) -> str:
    return f"'$' || format('{{:,}}', round_even(if(isfinite({salary}), {salary}, NULL)::DOUBLE, 0)::BIGINT)"


CALL_VERDICTS = rf"""
WITH texts AS (
    SELECT DISTINCT call_id, if(
        contains(reply, '```') AND contains(reply, '{{'), regexp_extract(reply, '(?s)\{{.*\}}'), {strip_whitespace("reply")}
    ) AS text
    FROM judge_replies WHERE http_status = 200
), fields AS (
    SELECT call_id, json_type(document) AS kind,
        CASE WHEN NOT json_exists(document, '$.score') THEN 50
            WHEN json_type(document, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(document ->> '$.score', '[+-]?[0-9]+')
            THEN trunc(TRY_CAST(document ->> '$.score' AS DOUBLE)) END AS number,
        {_text_list_sql("issues")} AS issue_list, {_text_list_sql("suggestions")} AS suggestion_list
    FROM (SELECT call_id, {strict_json("text")} AS document FROM texts)
)
SELECT call_id,
    coalesce(kind = 'OBJECT' AND abs(number) <= 999, false)
        AND issue_list IS NOT NULL AND suggestion_list IS NOT NULL AS parsed,
    if(parsed, number, 50)::INTEGER AS score,
    if(parsed, issue_list, ['llm_parse_error']) AS issues,
    if(parsed, suggestion_list, []) AS suggestions
FROM fields"""


def judged(postings_sql: str) -> str:
    """Build SQL that adds the selected judge call and its verdict to each posting. Requires a ``record_id`` column."""
    return f"""
    SELECT posting.*, coalesce(provider, 'none') AS provider, call_id, coalesce(parsed, false) AS parsed,
        coalesce(score, 50) AS llm_score, coalesce(issues, ['llm_unavailable']) AS llm_issues,
        coalesce(suggestions, []) AS llm_suggestions
    FROM ({postings_sql}) AS posting
    LEFT JOIN (
        SELECT * FROM judge_replies JOIN ({CALL_VERDICTS}) USING (call_id) WHERE provider IN ('local', 'hosted')
        QUALIFY row_number()
            OVER (PARTITION BY batch_date, record_id, country ORDER BY provider <> 'local', call_id) = 1
    ) AS answer ON {posting_join_condition("posting", "answer")}"""


def sample(silver_table: str) -> str:
    return f"""
    SELECT row_id, batch_date, id AS record_id, country FROM {silver_table}
    QUALIFY row_number()
        OVER (PARTITION BY batch_date ORDER BY md5(concat('42|', id, '|', country)), row_id) <= 50"""


PROMPTS = f"""
SELECT row_id, concat_ws(
    chr(10), 'Evaluate this job posting:', '',
    'Title: ' || coalesce(left(title, 200), 'N/A'),
    'Company: ' || coalesce(left(company, 100), 'N/A'),
    'Country: ' || coalesce(country, 'N/A'),
    'Seniority: ' || coalesce(seniority, 'N/A'),
    'Salary: ' || coalesce(
        {_format_salary_sql("salary_min")} || ' - ' || {_format_salary_sql("salary_max")}, 'From ' || {_format_salary_sql("salary_min")},
        'Not provided'
    ),
    'Description: ' || coalesce(left(description, 500), 'N/A')
) AS prompt
FROM silver_postings"""

SAMPLE = sample("silver_postings")
SAMPLE_VERDICTS = f"SELECT * EXCLUDE (call_id, parsed) FROM ({judged(SAMPLE)})"

POSTING_VERDICTS = f"""
SELECT row_id, provider, call_id, llm_score, llm_issues, llm_suggestions
FROM ({judged("SELECT *, id AS record_id FROM silver_postings")})"""

RESULTS_WITH_VERDICTS = f"""
SELECT result_id, stored.record_id, stored.batch_date, stored.country,
    coalesce(fresh.llm_score, stored.llm_score)::DOUBLE AS llm_score,
    coalesce({composite("fresh.llm_score")}, stored.composite_score)::DOUBLE AS composite_score,
    coalesce(fresh.llm_issues, stored.llm_issues) AS llm_issues,
    coalesce(fresh.llm_suggestions, stored.llm_suggestions) AS llm_suggestions,
    fresh.llm_score IS NOT NULL AS updated
FROM evaluation_results AS stored
LEFT JOIN ({judged("SELECT DISTINCT batch_date, record_id, country FROM judge_replies")}) AS fresh
    ON {posting_join_condition("stored", "fresh")}"""

SAMPLE_SUMMARY = f"""
SELECT batch_date, count(*) AS evaluated, {mean_half_up("llm_score")} AS avg_score,
    count(*) FILTER (llm_score < 60) AS below_threshold, count(*) FILTER (provider = 'none') AS unavailable,
    'local' AS model
FROM ({SAMPLE_VERDICTS}) GROUP BY batch_date"""

BORDERLINE_QUEUE = f"""
SELECT row_id, batch_date, record_id, country, scores.heuristic_score::DOUBLE AS heuristic_score,
    row_number() OVER (PARTITION BY batch_date ORDER BY abs(scores.heuristic_score - 60), row_id) AS priority
FROM ({rule_scores("silver_postings")}) AS scores
WHERE scores.heuristic_score >= 50 AND scores.heuristic_score < 80"""

PROVIDER_HEALTH = f"""
SELECT batch_date, provider, count(*) AS calls, count(*) FILTER (parsed IS NULL) AS failed,
    count(*) FILTER (NOT parsed) AS parse_errors, avg(score) FILTER (parsed) AS avg_score,
    list_sort(list(latency_ms))[(50 * count(*) + 99) // 100] AS p50_latency_ms,
    list_sort(list(latency_ms))[(95 * count(*) + 99) // 100] AS p95_latency_ms
FROM (SELECT DISTINCT * FROM judge_replies) LEFT JOIN ({CALL_VERDICTS}) USING (call_id)
GROUP BY batch_date, provider"""

EXACT_ISSUE_COUNTS = f"""
SELECT lower(trim(entry, ' ')) AS issue, count(*) AS occurrences
FROM (SELECT unnest(issues) AS entry FROM ({CALL_VERDICTS}) WHERE parsed) WHERE issue <> '' GROUP BY issue"""
