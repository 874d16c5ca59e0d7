"""DuckDB SQL equivalents of the serving queries."""

from jobsieve.queries.common_sql import mean_half_up
from jobsieve.queries.silver_sql import CLEANED_POSTINGS

_LAST_WEEK = """
FROM evaluation_results WHERE batch_date >= (SELECT max(batch_date) - 7 FROM evaluation_results)
GROUP BY ROLLUP (source) HAVING grouping(source) = 1 OR source IS NOT NULL"""

QUALITY_METRICS = f"""
SELECT source, {mean_half_up("heuristic_score")} AS avg_heuristic,
    {mean_half_up("similarity_score")} AS avg_similarity, {mean_half_up("llm_score")} AS avg_llm,
    {mean_half_up("composite_score")} AS avg_composite, count(*) AS total_evaluated,
    count(*) FILTER (composite_score < 60) AS below_threshold
{_LAST_WEEK}"""

SCORE_DISTRIBUTION = f"""
SELECT source, count(*) FILTER (composite_score >= 80) AS high,
    count(*) FILTER (composite_score >= 60 AND composite_score < 80) AS medium,
    count(*) FILTER (composite_score < 60) AS low
{_LAST_WEEK}"""

SKILLS_RANKING = """
WITH totals AS (
    SELECT country, skill, sum(mention_count)::BIGINT AS total_mentions FROM mart_top_skills GROUP BY ALL
)
SELECT 'all' AS scope, *,
    (row_number() OVER (ORDER BY total_mentions DESC, skill, country NULLS FIRST))::INTEGER AS position
FROM totals QUALIFY position <= 10
UNION ALL
SELECT 'country', *,
    (row_number() OVER (PARTITION BY country ORDER BY total_mentions DESC, skill))::INTEGER AS position
FROM totals WHERE country <> '' QUALIFY position <= 10"""

RECENT_FEEDBACK = """
SELECT history_id, (row_number() OVER (ORDER BY feedback_run_date DESC, history_id DESC))::INTEGER AS position,
    feedback_run_date, total_evaluated, total_reprocessed, avg_score_before::DOUBLE AS avg_score_before, top_reason
FROM feedback_history QUALIFY position <= 5"""

FIRST_PAGE = """
SELECT row_id, batch_date, id, _source AS source, country, title, company, location, salary_min, salary_max,
    seniority, is_remote
FROM silver_postings WHERE _source = 'jobs_api' AND country = 'US' ORDER BY row_id LIMIT 50"""

MONITORING_COUNTERS = f"""
WITH raw AS ({CLEANED_POSTINGS})
SELECT metric_date,
    (SELECT count(*) FROM raw WHERE run_date <= metric_date) AS processed_total,
    (SELECT count(rejection_reason) FROM raw WHERE run_date <= metric_date) AS failed_total,
    (
        SELECT count(*) FROM evaluation_results
        WHERE batch_date <= metric_date AND composite_score < 60 AND record_id IN (SELECT id FROM raw)
    ) AS reprocessed_total,
    (SELECT avg(llm_score) FROM evaluation_results WHERE metric_date - batch_date BETWEEN 0 AND 7)
        AS llm_score_avg
FROM (SELECT run_date AS metric_date FROM raw UNION SELECT batch_date FROM evaluation_results)"""
