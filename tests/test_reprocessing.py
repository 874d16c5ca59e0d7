from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from jobsieve.judge.providers import LiveProvider, ReplayProvider
from jobsieve.plans import reprocessing
from jobsieve.plans.feedback import import_queue
from jobsieve.queries import feedback, feedback_sql
from jobsieve.similarity.encoders import vectors_from_feature_hashing
from jobsieve.sources.dataset import load
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    Stopped,
    bronze,
    collect_column,
    silver,
    run_duckdb_query,
)

# Fake LLM judge with canned replies.
JUDGE = LiveProvider(
    "local",
    lambda prompt: '{"score": 0}' if "Spam" in prompt else '{"score": 70}',
    tasks=1,
)
BAKER_POSTING = {"title": "Baker", "description": "Knead dough"}


@pytest.fixture
def queued(spark, lake):
    """Return a lake with one queued record per reprocessing scenario and ``BAKER_POSTING`` in Silver."""
    bronze_df = bronze(
        spark,
        {"title": None},
        {"id": "stale"},
        {"title": "Senior SQL Cook", "description": "Soup", "extra": '{"perk":"tea"}'},
        {},
        {"company": None, "location": None},
        BAKER_POSTING,
        {"title": "Spam", "description": "Buy now", "company": None, "location": None},
        {"id": "closed"},
    )
    queue_metadata = {
        "queue_key": F.col("row_id").cast("string"),
        "_feedback_date": F.lit("2026-05-01"),
        "_reprocessing_status": F.when(F.col("id") != "closed", "pending"),
        **{
            name: F.lit(None)
            for name in (
                "_failure_scores",
                "_rejection_reasons",
                "_original_bronze_key",
            )
        },
    }
    import_queue(bronze_df.withColumns(queue_metadata), lake)
    lake.silver.replace(
        silver(
            spark,
            {
                **BAKER_POSTING,
                "id": "stale",
                "ingested_at": datetime(2026, 5, 2, tzinfo=UTC),
            },
        )
    )
    return lake


def test_duplicates_within_queue_or_of_silver_postings_stay_rerouted(queued):
    models = vectors_from_feature_hashing(queued.embeddings), [JUDGE]
    assert reprocessing.reprocess_until_stable(
        queued.silver.read(), queued, *models, DAY_3
    ) == [5, 4, 4]
    outcomes_df = reprocessing.get_final_outcomes(queued.reprocessing_trail.read())
    assert collect_column(outcomes_df, "outcome", "queue_key") == [
        "quarantined",
        "superseded",
        "recovered",
        *["rerouted"] * 4,
    ]
    assert collect_column(outcomes_df, "cycle", "queue_key") == [0, 0, 1, 2, 2, 2, 2]
    assert collect_column(outcomes_df, "similarity_score", "queue_key") == [
        None,
        None,
        100,
        0,
        0,
        0,
        100,
    ]
    assert [
        table.read().count()
        for table in (queued.reprocessing_trail, queued.verdicts, queued.queue)
    ] == [11, 5, 8]


def test_call_log_is_scanned_once_across_all_cycles(spark, queued):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # Posting 6 has no recorded reply, so its verdict is requested again in every cycle.
    ids_df = spark.range(0, 1001, numPartitions=2).where("id != 6")
    calls_df = ids_df.selectExpr(
        "id AS call_id",
        "string(id) AS record_id",
        "'US' AS country",
        "'local' AS provider",
        "200 AS http_status",
        "to_json(named_struct('score', 70 + id % 10)) AS reply",
    )
    judge = ReplayProvider(
        "local",
        calls_df.mapInArrow(count_rows, calls_df.schema),
        ("record_id", "country"),
    )
    models = vectors_from_feature_hashing(queued.embeddings), [judge]
    assert reprocessing.reprocess_until_stable(
        queued.silver.read(), queued, *models, DAY_3
    ) == [5, 3, 3]
    outcomes_df = reprocessing.get_final_outcomes(queued.reprocessing_trail.read())
    assert collect_column(outcomes_df, "llm_score", "queue_key") == [
        None,
        None,
        73,
        74,
        75,
        50,
        77,
    ]
    assert rows_read.value == 1000


def test_recovered_record_is_published_exactly_once_after_failure_and_rerun(
    queued, stop_before_commit
):
    def run_reprocessing():
        return reprocessing.reprocess_and_publish(
            queued, vectors_from_feature_hashing(queued.embeddings), [JUDGE]
        )

    stop_before_commit(queued.queue)
    with pytest.raises(Stopped):
        run_reprocessing()
    assert [run_reprocessing(), run_reprocessing()] == [DAY_2, DAY_3]

    assert sorted(queued.silver.read().select("batch_date", "title").collect()) == [
        (DAY_1, "Baker"),
        (DAY_2, "Senior SQL Cook"),
    ]
    assert queued.results.read().select(
        "batch_date", "record_id", "composite_score"
    ).collect() == [(DAY_2, "3", 89.5)]
    assert queued.mart_skills.read().select("batch_date", "skill").collect() == [
        (DAY_2, "sql")
    ]
    queue_df = queued.queue.read_whole()
    assert collect_column(queue_df, "_reprocessing_status") == [
        "pending",
        "done",
        "done",
        *["pending"] * 4,
        None,
    ]
    assert (
        collect_column(queue_df, "extra")[2]
        == queued.bronze.read_whole().first().extra
        == '{"perk":"tea"}'
    )
    assert dict(
        queued.reprocessing_trail.read().groupBy("batch_date").count().collect()
    ) == {DAY_2: 11, DAY_3: 5}


def test_each_pending_record_gets_one_outcome_consistent_with_score_and_queue_state(
    spark, tables
):
    outcomes = feedback.reprocess_until_stable(spark, tables).collect()
    pending_df = load(spark, tables, "reprocessing_queue").where(
        "_reprocessing_status = 'pending'"
    )
    assert sorted(row.queue_key for row in outcomes) == collect_column(
        pending_df, "queue_key", "queue_key"
    )
    scored_rows = [row for row in outcomes if row.cycle > 0]
    latest_keys = run_duckdb_query(feedback_sql.MERGED_POSTINGS, tables)[
        "queue_key"
    ].drop_null()
    assert {row.queue_key for row in scored_rows} == set(latest_keys.to_pylist())
    for row in scored_rows:
        passes = row.composite_score >= 60 and row.similarity_score in (None, 100)
        assert row.outcome == ("recovered" if passes else "rerouted")

    queue_by_key = {
        row.queue_key: row
        for row in feedback.close_feedback_loop(spark, tables).collect()
    }
    initial_statuses = dict(
        load(spark, tables, "reprocessing_queue")
        .select("queue_key", "_reprocessing_status")
        .collect()
    )
    rerouted_keys = {
        (row.record_id, row.country) for row in outcomes if row.outcome == "rerouted"
    }
    valid_rows = (row for row in outcomes if row.outcome != "quarantined")
    status_updates = {
        row.queue_key: "done"
        for row in valid_rows
        if (row.record_id, row.country) not in rerouted_keys
    }
    assert {
        key: row.status for key, row in queue_by_key.items()
    } == initial_statuses | status_updates
    recovered_scores = {
        row.queue_key: row.composite_score
        for row in outcomes
        if row.outcome == "recovered"
    }
    assert (
        {key: row.composite_score for key, row in queue_by_key.items() if row.published}
        == recovered_scores
        != {}
    )
    assert all(
        row.job_count > 0 if row.published else row[4:] == (None,) * 6
        for row in queue_by_key.values()
    )
