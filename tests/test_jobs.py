"""Tests for batch job idempotency and failure recovery."""

import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from jobsieve import schemas
from jobsieve.plans import daily, feedback, gold
from jobsieve.plans.batches import DateRange, MissingBatchError
from jobsieve.plans.release import release_postings
from jobsieve.plans.silver import backfill, build_silver, upsert_current
from jobsieve.queries import evaluation_sql
from jobsieve.queries.stand_ins import load_precomputed_vectors, load_recorded_providers
from jobsieve.session import create_local_df
from jobsieve.sources import api
from jobsieve.sources.dataset import load
from tests.awkward import DAYS
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    Stopped,
    assert_same_rows,
    bronze,
    collect_column,
    silver,
    run_duckdb_query,
)


def test_silver_rerun_overwrites_batch_and_quarantine_even_with_empty_output(
    spark, lake
):
    build_silver(bronze(spark, {}, {"title": None}, {"run_date": DAY_2}), lake)
    build_silver(bronze(spark, {"row_id": 7}), lake, DAY_1)
    assert (
        collect_column(lake.silver.read(), "row_id") == [3, 7]
        and lake.quarantine.read().isEmpty()
    )

    (batch,) = build_silver(bronze(spark, {"title": None}), lake, DAY_1)
    assert not batch.gate_passed and collect_column(lake.silver.read(), "row_id") == [3]
    assert lake.quarantine.read().first().quarantined_at is not None
    assert lake.audit.read().count() == 3 * 4


def test_backfill_skips_completed_dates_and_retries_interrupted_date(
    spark, lake, stop_before_commit
):
    bronze_df = bronze(
        spark,
        {},
        {"run_date": DAY_2},
        {"run_date": DAY_2, "title": None},
        {"run_date": DAY_3},
    )
    stop_before_commit(lake.silver, after_writes=1)
    with pytest.raises(Stopped):
        backfill(bronze_df, lake, "may", dates_per_step=1)
    (error,) = lake.audit.read().where("status = 'error'").collect()
    assert (error.run_date, error.stage) == (
        DAY_2,
        "deduplicate",
    ) and error.error_msg.startswith("Stopped")

    assert [batch.batch_date for batch in backfill(bronze_df, lake, "may")] == [
        DAY_2,
        DAY_3,
    ]
    assert collect_column(lake.silver.read(), "row_id") == [1, 2, 4] and collect_column(
        lake.quarantine.read(), "row_id"
    ) == [3]
    assert backfill(bronze_df, lake, "may") == []
    assert [
        batch.batch_date
        for batch in backfill(bronze_df, lake, "new rules", DateRange(DAY_2, DAY_2))
    ] == [DAY_2]


def test_failed_quality_gate_blocks_only_its_batch_and_retry_is_idempotent(
    spark, lake, stop_before_commit
):
    bronze_df = bronze(
        spark, {"title": "Python and SQL"}, {"run_date": DAY_2, "title": None}
    )
    stop_before_commit(lake.gold_skills)
    with pytest.raises(Stopped):
        daily.process_batches(bronze_df, lake)
    assert sorted(daily.process_batches(bronze_df, lake).collect()) == [
        (DAY_1, 1, 0, 1, True, 1, 2, 1),
        (DAY_2, 1, 1, 0, False, 0, 0, 0),
    ]
    daily.process_batches(bronze(spark, {"title": None}), lake)
    assert lake.gold_skills.dates() == []


@pytest.mark.parametrize("job", [gold.build_gold])
def test_missing_silver_batch_raises(spark, lake, job):
    with pytest.raises(MissingBatchError, match=str(DAY_2)):
        job(silver(spark, {}), lake, DAY_2)


def test_load_mart_casts_to_mart_types_and_removes_stale_skills(spark, lake):
    gold.load_mart(
        lake,
        gold.build_gold(
            silver(spark, {"title": "Java"}, {"title": "AWS", "batch_date": DAY_2}),
            lake,
        ),
    )
    gold.load_mart(lake, gold.build_gold(silver(spark, {}), lake))
    assert collect_column(lake.mart_skills.read(), "skill", "batch_date") == ["aws"]
    assert (
        collect_column(lake.mart_metrics.read(), "avg_salary_min", "batch_date")
        == [90_000] * 2
    )
    with pytest.raises(MissingBatchError):
        gold.load_mart(lake, DAY_3)


def test_load_mart_stores_large_salaries_without_overflow(spark, lake):
    gold.load_mart(
        lake,
        gold.build_gold(
            silver(
                spark,
                {"salary_min": 2.0**36},
                {"salary_min": 2.0**127, "country": "ZZ"},
            ),
            lake,
        ),
    )
    assert collect_column(lake.mart_metrics.read(), "avg_salary_min", "country") == [
        2.0**36,
        2.0**127,
    ]


def test_only_released_postings_are_served_and_rescoring_can_retract_them(spark, lake):
    def make_results_df(*scores):
        rows = (
            {"result_id": n, "record_id": str(n), "composite_score": Decimal(score)}
            for n, score in enumerate(scores, 1)
        )
        return create_local_df(
            spark,
            ({**row, "batch_date": DAY_1, "country": "US"} for row in rows),
            schemas.RESULTS,
        )

    postings_df = silver(spark, {"title": "Java"}, {"title": "AWS"}, {"title": "SQL"})
    release_postings(postings_df, make_results_df("60", "59.99"), lake)
    assert collect_column(lake.held.read(), "decision") == ["failed", "unscored"]
    assert collect_column(lake.mart_skills.read(), "skill", "skill") == ["java"]
    release_postings(postings_df, make_results_df("0"), lake, DAY_1)
    assert not any(
        table.dates()
        for table in (
            lake.released,
            lake.mart_skills,
            lake.mart_metrics,
            lake.mart_quality,
        )
    )


def test_load_mart_rejects_gold_schema_mismatch(spark, lake):
    gold.build_gold(silver(spark, {}), lake)
    renamed_df = lake.gold_metrics.read().withColumnRenamed(
        "ingestion_date", "posted_date"
    )
    replace(lake.gold_metrics, schema=dict(renamed_df.dtypes)).replace(renamed_df)
    with pytest.raises(schemas.SchemaMismatchError, match="posted_date"):
        gold.load_mart(lake)
    assert lake.mart_metrics.dates() == []


def test_upsert_is_order_independent_and_idempotent(spark, lake):
    newer_df = silver(spark, {"title": "new"})
    late_df = silver(spark, {"ingested_at": None, "batch_date": DAY_2}, {})
    for increment_df in (late_df, newer_df, late_df):
        upsert_current(increment_df, lake)
    current_df = lake.current_postings.read()
    assert collect_column(current_df, "title") == ["new", "Data Engineer"]
    assert collect_column(current_df, "batches") == [[DAY_1, DAY_2], [DAY_1]]


def test_feedback_writes_before_alerting_and_rerun_queues_no_duplicates(spark, lake):
    failing_result = {
        "batch_date": DAY_2,
        "composite_score": 10,
        "rejection_reasons": ["missing_company"],
    }
    rows = [
        {**failing_result, "result_id": result_id, "record_id": record_id}
        for result_id, record_id in enumerate(["1", "1", "gone"])
    ]
    results_df = create_local_df(spark, rows, schemas.RESULTS)
    bronze_df = bronze(spark, {"extra": '{"perk": "tea"}'})

    def raise_on_alert(run):
        raise Stopped(run.feedback_run_date)

    with pytest.raises(Stopped):
        feedback.run_feedback(results_df, bronze_df, lake, on_alert=raise_on_alert)
    feedback.run_feedback(results_df, bronze_df, lake, [DAY_2])

    assert lake.queue.read().count() == 2
    first_run, second_run = lake.feedback_history.read().orderBy("history_id").collect()
    assert first_run[1:6] == second_run[1:6] == (DAY_2, 3, 2, 10, "missing_company")
    (file,) = Path(second_run.reprocessing_bucket).glob("*=jobs_api/part-*")
    record = json.loads(file.read_text().splitlines()[0])
    assert (
        record["perk"],
        record["_feedback_date"],
        record["_reprocessing_status"],
    ) == ("tea", str(DAY_2), "pending")
    assert record["_failure_scores"] == {
        "heuristic": None,
        "similarity": None,
        "llm": None,
        "composite": 10,
    }


def test_daily_run_resumes_from_first_incomplete_stage(
    spark, lake, awkward, stop_before_commit
):
    searches = api.build_replay_searches(load(spark, awkward, "api_pages"))
    models = load_precomputed_vectors(spark, awkward), load_recorded_providers(
        spark, awkward
    )
    stop_before_commit(lake.results)
    with pytest.raises(Stopped):
        daily.DailyRun(lake, searches, api.replay_transport, *models).run()

    # Referencing the module inside the transport would serialize the injected failure hook and its session to tasks.
    empty_date = DAYS[2]
    replay_transport = api.replay_transport

    def transport(search, page, attempt):
        assert search["run_date"] == empty_date
        return replay_transport(search, page, attempt)

    report_df = daily.DailyRun(lake, searches, transport, *models).run()
    assert_same_rows(
        report_df.toArrow(), run_duckdb_query(evaluation_sql.DAILY_REPORT, awkward)
    )
    repeated_stages_df = (
        lake.audit.read()
        .groupBy("run_date", "stage")
        .count()
        .where("count > 1")
        .drop("count")
    )
    empty_date_retries = {
        (empty_date, stage) for stage in ("ingest", "clean", "validate", "deduplicate")
    }
    assert set(repeated_stages_df.collect()) == {
        (DAYS[0], "evaluate"),
        (DAYS[1], "evaluate"),
        *empty_date_retries,
    }
