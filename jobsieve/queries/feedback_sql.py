"""Feedback queries in DuckDB SQL."""

from jobsieve.queries.common_sql import mean_half_up
from jobsieve.queries.silver_sql import cleaned_postings_sql
from jobsieve.schemas import LAYER_SCORES

_SCORES = ", ".join(f"stored.{name}::DOUBLE AS {name}" for name in LAYER_SCORES)

LOW_QUALITY_RECORDS = f"""
SELECT result_id, batch_date,
    row_number() OVER (PARTITION BY batch_date ORDER BY stored.composite_score, result_id) AS position,
    record_id, source, country, {_SCORES}, rejection_reasons, llm_issues
FROM evaluation_results AS stored WHERE stored.composite_score < 60"""

QUEUE_RECORDS = f"""
SELECT result_id, row_id, id, title, company, description, coalesce(_source, 'unknown') AS source,
    bronze_key AS original_bronze_key, batch_date AS feedback_date, {_SCORES}, rejection_reasons,
    'pending' AS status
FROM evaluation_results AS stored
JOIN (
    SELECT * FROM bronze_postings QUALIFY row_number() OVER (PARTITION BY id ORDER BY bronze_key, row_id) = 1
) ON id = record_id
WHERE stored.composite_score < 60"""

TOP_REASONS = """
SELECT batch_date, reason AS top_reason, count(*) AS occurrences
FROM (SELECT batch_date, unnest(rejection_reasons) AS reason FROM evaluation_results WHERE composite_score < 60)
WHERE reason IS NOT NULL GROUP BY batch_date, reason
QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY count(*) DESC, reason) = 1"""

FEEDBACK_REPORTS = f"""
SELECT batch_date AS feedback_run_date, count(*) AS total_evaluated, count(low_score) AS total_low_quality,
    count(low_score) FILTER (record_id IN (SELECT id FROM bronze_postings)) AS total_reprocessed,
    {mean_half_up("low_score")} AS avg_score_before,
    CASE WHEN count(low_score) > 0 THEN coalesce(any_value(reasons.top_reason), 'unknown') END AS top_reason,
    2 * count(low_score) FILTER (record_id IN (SELECT id FROM bronze_postings)) > count(*) AS alert
FROM (SELECT *, if(composite_score < 60, composite_score, NULL) AS low_score FROM evaluation_results)
LEFT JOIN ({TOP_REASONS}) AS reasons USING (batch_date)
GROUP BY batch_date"""

REROUTED_SHARES = f"""
SELECT feedback_run_date, total_reprocessed / total_evaluated AS rerouted_share, alert FROM ({FEEDBACK_REPORTS})"""

EXTENDED_HISTORY = f"""
SELECT history_id, feedback_run_date, total_evaluated, total_reprocessed, avg_score_before, top_reason
FROM feedback_history
UNION ALL
SELECT (SELECT coalesce(max(history_id), 0) FROM feedback_history) + row_number() OVER (ORDER BY feedback_run_date),
    feedback_run_date, total_evaluated, total_reprocessed, avg_score_before, top_reason
FROM ({FEEDBACK_REPORTS}) WHERE total_low_quality > 0"""

PASS_MARK_SWEEP = """
SELECT batch_date, threshold, count(*) AS evaluated, count(*) FILTER (composite_score < threshold) AS low_quality,
    low_quality / evaluated AS low_share,
    avg(composite_score) FILTER (composite_score < threshold) AS avg_low_score
FROM (SELECT *, unnest([50, 60, 70, 80, 85]) AS threshold FROM evaluation_results)
GROUP BY batch_date, threshold"""

MERGED_POSTINGS = f"""
SELECT id, country, origin, queue_key, row_id, title, company, description, salary_max, ingested_at, seniority,
    is_remote
FROM (
    SELECT *, 'queue' AS origin FROM ({cleaned_postings_sql("reprocessing_queue")})
    WHERE _reprocessing_status = 'pending' AND rejection_reason IS NULL
    UNION ALL BY NAME
    SELECT *, 'silver' AS origin FROM silver_postings
)
QUALIFY row_number() OVER (
    PARTITION BY id, country ORDER BY ingested_at DESC NULLS LAST, origin, queue_key DESC, row_id DESC
) = 1"""

REPROCESSING_OUTCOMES = r"""
SELECT queue_key, id, _failure_scores.composite AS score_before, result_id, batch_date AS next_batch_date,
    composite_score::DOUBLE AS score_after,
    CASE WHEN composite_score >= 60 THEN 'recovered' WHEN composite_score < 60 THEN 'still_low'
        ELSE 'not_seen' END AS outcome
FROM (
    SELECT *, TRY_CAST(regexp_extract(_feedback_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS queued_on
    FROM reprocessing_queue
)
LEFT JOIN (SELECT * FROM evaluation_results WHERE composite_score IS NOT NULL)
    ON record_id = id AND country IS NOT DISTINCT FROM upper(trim(_country, ' ')) AND batch_date > queued_on
QUALIFY row_number() OVER (PARTITION BY queue_key ORDER BY batch_date, result_id DESC) = 1"""
