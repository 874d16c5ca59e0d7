"""DuckDB SQL for the expected contents of each streaming sink table after all input is processed."""

from jobsieve.queries.feedback_sql import QUEUE_RECORDS
from jobsieve.queries.ingestion_sql import DELIVERED_FILES, SCANNED_RECORDS
from jobsieve.queries.judge_sql import RESULTS_WITH_VERDICTS
from jobsieve.queries.rules_sql import RULE_RESULTS
from jobsieve.queries.silver_sql import (
    CLEANED_POSTINGS,
    REJECTION_COUNTS,
    cleaned_postings_sql,
)

FILE_LEDGER = f"""
WITH {DELIVERED_FILES}, scanned AS (SELECT * EXCLUDE (corrupt) FROM ({SCANNED_RECORDS}) WHERE NOT corrupt)
SELECT object_key, corrupt, count(seniority) AS records, records - count(rejection_reason) AS valid,
    count(rejection_reason) AS quarantined
FROM files LEFT JOIN ({cleaned_postings_sql("scanned")}) USING (object_key) GROUP BY object_key, corrupt"""

HOURLY_REJECTIONS = f"""
SELECT to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS window_start, _source AS source,
    count(*) AS received, {REJECTION_COUNTS}
FROM ({CLEANED_POSTINGS}) GROUP BY ALL"""

RULE_SCORES = f"SELECT * EXCLUDE (source, composite_score) FROM ({RULE_RESULTS})"

JUDGED_RESULTS = f"""
SELECT result_id, llm_score, composite_score, llm_issues, llm_suggestions
FROM ({RESULTS_WITH_VERDICTS}) WHERE updated"""

ROUTED_RESULTS = f"""
SELECT result_id, id AS record_id, feedback_date, composite_score, row_id, source, original_bronze_key, status
FROM ({QUEUE_RECORDS})"""

QUALITY_WINDOWS = """
SELECT batch_date + days_ahead::INTEGER AS window_end, source, count(*) AS total_evaluated,
    count(*) FILTER (composite_score < 60) AS below_threshold, avg(composite_score) AS avg_composite,
    avg(llm_score) AS avg_llm
FROM (SELECT *, unnest(range(8)) AS days_ahead FROM evaluation_results) GROUP BY ALL"""
