"""DuckDB SQL equivalents of the three-layer evaluation queries."""

from jobsieve.queries.common_sql import divide_half_up, mean_half_up
from jobsieve.queries.gold_sql import skill_mentions
from jobsieve.queries.ingestion_sql import LANDED_RECORDS
from jobsieve.queries.judge_sql import composite, judged, posting_join_condition, sample
from jobsieve.queries.rules_sql import rule_scores
from jobsieve.queries.silver_sql import cleaned_postings_sql, silver
from jobsieve.queries.similarity_sql import similarity_scores


def _three_layer_scores_sql(postings: str) -> str:
    return f"""
    SELECT * REPLACE (
        heuristic_score::DOUBLE AS heuristic_score, similarity_score::DOUBLE AS similarity_score,
        llm_score::DOUBLE AS llm_score, composite_score::DOUBLE AS composite_score
    )
    FROM (
        SELECT row_id, rules.batch_date, rules.record_id, source, rules.country, heuristic_score,
            similarity_score, llm_score, coalesce({composite("llm_score")}, heuristic_score) AS composite_score,
            rejection_reasons, coalesce(verdicts.llm_issues, []) AS llm_issues,
            coalesce(verdicts.llm_suggestions, []) AS llm_suggestions
        FROM ({rule_scores(postings)}) AS rules
        JOIN ({similarity_scores(postings)}) USING (row_id)
        LEFT JOIN ({judged(sample(postings))}) AS verdicts USING (row_id)
    )"""


THREE_LAYER_RESULTS = _three_layer_scores_sql("silver_postings")

DAILY_REPORT = f"""
WITH landed AS MATERIALIZED (
    SELECT * EXCLUDE (ingested_at), row_number() OVER (ORDER BY request_id, position) AS row_id,
        make_timestamp(epoch_us(ingested_at))::VARCHAR AS _ingested_at
    FROM ({LANDED_RECORDS})
), kept AS MATERIALIZED ({silver("landed")})
SELECT run_date, coalesce(landed_rows, 0) AS landed, coalesce(rejected_rows, 0) AS quarantined,
    count(row_id) AS valid, coalesce(mentions, 0) AS skill_mentions,
    count(*) FILTER (similarity_score < 100) AS flagged, count(llm_score) AS judged,
    count(record_id) FILTER (composite_score < 60) AS rerouted,
    avg(heuristic_score) AS avg_heuristic, avg(composite_score) AS avg_composite
FROM (SELECT DISTINCT run_date, run_date AS batch_date FROM api_pages)
LEFT JOIN (
    SELECT run_date, count(*) AS landed_rows, count(rejection_reason) AS rejected_rows
    FROM ({cleaned_postings_sql("landed")}) GROUP BY run_date
) USING (run_date)
LEFT JOIN (SELECT batch_date, count(*) AS mentions FROM ({skill_mentions("kept")}) GROUP BY ALL) USING (batch_date)
LEFT JOIN ({_three_layer_scores_sql("kept")}) USING (batch_date)
GROUP BY run_date, landed_rows, rejected_rows, mentions"""

RELEASE_DECISIONS = """
SELECT row_id, posting.batch_date, id, _source AS source, posting.country, title, description, result_id,
    composite_score::DOUBLE AS composite_score, rejection_reasons,
    if(composite_score IS NULL, 'unscored', if(composite_score < 60, 'failed', 'released')) AS decision
FROM silver_postings AS posting LEFT JOIN evaluation_results AS result ON posting.batch_date = result.batch_date
    AND id IS NOT DISTINCT FROM record_id AND posting.country IS NOT DISTINCT FROM result.country
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY evaluated_at DESC, result_id DESC) = 1"""

EVALUATION_SUMMARY = f"""
SELECT batch_date, count(heuristic_score) AS records_scored,
    count(*) FILTER (similarity_score < 100) AS duplicates_flagged,
    coalesce({mean_half_up("llm_score")}, 0) AS llm_avg_score
FROM evaluation_results GROUP BY batch_date"""

RECOMPUTED_COMPOSITES = f"""
SELECT result_id, {composite("llm_score")}::DOUBLE AS composite_score,
    {composite("llm_score")} IS DISTINCT FROM stored.composite_score AS stale
FROM evaluation_results AS stored WHERE llm_score IS NOT NULL"""

BLENDED_SCORES = f"""
WITH layers AS (
    SELECT result_id, composite_score, unnest([40, 25, 35]) AS weight, unnest([
        heuristic_score, similarity_score, if(list_contains(llm_issues, 'llm_unavailable'), NULL, llm_score)
    ]) AS score
    FROM evaluation_results
)
SELECT result_id, count(score)::INTEGER AS layers,
    {divide_half_up("sum(weight * score)", "sum(weight) FILTER (score IS NOT NULL)")} AS blended_score,
    coalesce(blended_score < 60, false) <> coalesce(composite_score < 60, false) AS routing_changes
FROM layers GROUP BY result_id, composite_score"""

COVERAGE = f"""
WITH postings AS (SELECT *, id AS record_id FROM silver_postings), matched AS (
    SELECT row_id, postings.batch_date, count(result_id) AS results, count(similarity_score) AS similarities,
        count(llm_score) AS verdicts
    FROM postings LEFT JOIN evaluation_results AS stored ON {posting_join_condition("postings", "stored")} GROUP BY ALL
), orphans AS (
    SELECT batch_date FROM evaluation_results AS stored ANTI JOIN postings ON {posting_join_condition("postings", "stored")}
)
SELECT batch_date, count(*) AS postings, count(*) FILTER (results = 0) AS unscored,
    count(*) FILTER (results > 1) AS scored_repeatedly,
    count(*) FILTER (results > 0 AND similarities = 0) AS without_similarity,
    count(*) FILTER (verdicts > 0) AS judged,
    (SELECT count(*) FROM orphans WHERE orphans.batch_date = matched.batch_date) AS orphan_results
FROM matched GROUP BY batch_date"""

LAYER_AGREEMENT = """
SELECT source, count(*) AS compared,
    count(*) FILTER (heuristic_score >= 60 AND llm_score >= 60) AS both_pass,
    count(*) FILTER (heuristic_score >= 60 AND llm_score < 60) AS only_rules_pass,
    count(*) FILTER (heuristic_score < 60 AND llm_score >= 60) AS only_judge_pass,
    count(*) FILTER (heuristic_score < 60 AND llm_score < 60) AS both_fail,
    avg(abs(heuristic_score - llm_score)) AS mean_abs_gap,
    CASE WHEN count(DISTINCT heuristic_score) > 1 AND count(DISTINCT llm_score) > 1
        THEN corr(heuristic_score, llm_score) END AS correlation
FROM evaluation_results
WHERE heuristic_score IS NOT NULL AND llm_score IS NOT NULL
    AND NOT list_has_any(coalesce(llm_issues, []), ['llm_unavailable', 'llm_parse_error'])
GROUP BY source"""

FAILING_LAYERS = """
SELECT source,
    CASE WHEN heuristic_score < 60 THEN 'failed' WHEN heuristic_score >= 60 THEN 'passed' ELSE 'absent' END
        AS rules,
    CASE WHEN similarity_score < 60 THEN 'failed' WHEN similarity_score >= 60 THEN 'passed' ELSE 'absent' END
        AS similarity,
    CASE WHEN llm_score < 60 THEN 'failed' WHEN llm_score >= 60 THEN 'passed' ELSE 'absent' END AS judge,
    count(*) AS records, avg(composite_score) AS avg_composite
FROM evaluation_results WHERE composite_score < 60 GROUP BY ALL"""

REASON_RANKING = """
SELECT source, layer, reason, count(*) AS occurrences,
    row_number() OVER (PARTITION BY source, layer ORDER BY count(*) DESC, reason) AS position
FROM (
    SELECT source, composite_score, 'rules' AS layer, unnest(rejection_reasons) AS reason FROM evaluation_results
    UNION ALL
    SELECT source, composite_score, 'judge', unnest(llm_issues) FROM evaluation_results
)
WHERE composite_score < 60 AND reason IS NOT NULL GROUP BY source, layer, reason"""

DEGRADED_PERIODS = """
WITH degraded AS (
    SELECT source, batch_date, count(*) AS results, count(*) FILTER (composite_score < 60) AS failures
    FROM evaluation_results GROUP BY ALL HAVING 2 * failures > results
)
SELECT source, min(batch_date) AS first_date, max(batch_date) AS last_date, count(*)::INTEGER AS days,
    sum(results)::BIGINT AS evaluated, sum(failures)::BIGINT AS low_quality
FROM (
    SELECT *, batch_date - (row_number() OVER (PARTITION BY source ORDER BY batch_date))::INTEGER AS stretch
    FROM degraded
) GROUP BY source, stretch"""
