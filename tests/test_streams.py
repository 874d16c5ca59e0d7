"""Tests that a stream interrupted between two writes of a micro-batch recovers to match an uninterrupted run."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobsieve.plans.ingestion import import_postings
from jobsieve.queries import streams_sql
from jobsieve.queries.stand_ins import load_precomputed_vectors
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity.encoders import vectors_by_id
from jobsieve.sources import bronze_files
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake
from jobsieve.streaming import intake, reposts, scoring
from jobsieve.streaming.replay import replay_in_order, split
from jobsieve.streaming.runner import session_for_state
from tests.support import DAY_2, assert_same_rows, bronze, silver, run_duckdb_query


def with_restart(start_query):
    """Wrap `start_query` to run the query and restart it from its checkpoint, counting injected failures."""

    def run(stream_df):
        try:
            start_query(stream_df).awaitTermination()
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
            run.stops += 1
        return start_query(stream_df)

    run.stops = 0
    return run


@pytest.fixture
def check_restart(spark, lake, tmp_path, stop_before_commit):
    """Return a check that two micro-batches, interrupted at the last table's commit, match a single-batch run."""

    def check(micro_batches, start_query, *table_names, prepare=lambda lake: None):
        baseline_lake = Lake(spark, str(tmp_path / "undisturbed"))
        prepare(lake)
        prepare(baseline_lake)
        replay_in_order(
            [micro_batches[0].union(micro_batches[1])],
            partial(start_query, lake=baseline_lake),
        )
        stop_before_commit(getattr(lake, table_names[-1]), after_writes=1)
        replay_in_order(
            micro_batches, run_query := with_restart(partial(start_query, lake=lake))
        )
        assert run_query.stops == 1
        for name in table_names:
            table_dfs = (
                getattr(output_lake, name).read()
                for output_lake in (lake, baseline_lake)
            )
            actual, expected = (
                df.drop("processed_at", "quarantined_at").toArrow() for df in table_dfs
            )
            assert expected.num_rows > 0
            assert_same_rows(actual, expected)

    return check


def test_silver_recovers_after_restart(spark, awkward, check_restart):
    micro_batches = split(load(spark, awkward, "bronze_postings"), "row_id", 2)
    check_restart(micro_batches, intake.maintain_silver, "quarantine", "silver")


def test_state_partitions_are_set_in_isolated_session(spark):
    parent_session = spark.newSession()
    parent_session.conf.set("spark.sql.session.timeZone", "Europe/Vienna")
    state_session = session_for_state(parent_session, 2)
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (state_session, parent_session)
    ] == ["2", "4"]
    assert state_session.conf.get("spark.sql.session.timeZone") == "Europe/Vienna"


def test_rejection_windows_recover_after_restart(spark, awkward, check_restart):
    micro_batches = split(load(spark, awkward, "bronze_postings"), "row_id", 2)
    check_restart(micro_batches, intake.count_rejections, "hourly_rejections")


def test_quality_windows_recover_after_restart(spark, awkward, check_restart):
    micro_batches = split(load(spark, awkward, "evaluation_results"), "result_id", 2)
    check_restart(micro_batches, scoring.maintain_quality_windows, "quality_windows")


def test_gold_metrics_recover_after_restart(spark, awkward, check_restart):
    micro_batches = split(load(spark, awkward, "silver_postings"), "row_id", 2)
    check_restart(micro_batches, scoring.maintain_gold_metrics, "gold_metrics")


def test_rule_scores_recover_after_restart(spark, awkward, check_restart):
    micro_batches = split(load(spark, awkward, "silver_postings"), "row_id", 2)
    check_restart(micro_batches, scoring.maintain_rule_scores, "rule_scores")


def test_judge_call_merge_recovers_after_restart(spark, awkward, check_restart):
    micro_batches = split(load(spark, awkward, "judge_replies"), "call_id", 2)
    results_df = load(spark, awkward, "evaluation_results")
    check_restart(
        micro_batches,
        scoring.merge_judge_calls,
        "results",
        prepare=lambda lake: lake.results.replace(results_df),
    )


def test_feedback_routing_recovers_after_restart(spark, awkward, check_restart):
    micro_batches = split(load(spark, awkward, "evaluation_results"), "result_id", 2)
    ingest_postings = partial(import_postings, load(spark, awkward, "bronze_postings"))
    check_restart(
        micro_batches, scoring.route_low_scorers, "queue", prepare=ingest_postings
    )


def test_repost_detection_recovers_after_restart_with_all_buckets_oversized(
    spark, awkward, check_restart
):
    postings_df = load(spark, awkward, "silver_postings")
    # The second micro-batch starts partway through a batch date.
    is_early = F.struct("batch_date", "row_id") < F.struct(
        F.lit(date(2026, 3, 1)), F.lit(100).cast("bigint")
    )
    settings = SimilaritySettings(crowded_bucket=1, block_size=16)
    detect = partial(
        reposts.detect_reposts,
        vectors=load_precomputed_vectors(spark, awkward),
        settings=settings,
    )
    check_restart(
        [postings_df.where(is_early), postings_df.where(~is_early)],
        detect,
        "reposts",
        "seen_vectors",
    )


def test_late_duplicate_with_same_batch_date_is_also_flagged_as_repost(spark, lake):
    embeddings = {"old": [24.0, 7.0], "a": [1.0, 0.0], "b": [2.0, 0.0]}
    vectors = vectors_by_id(
        spark.createDataFrame(
            list(embeddings.items()), "id string, embedding array<float>"
        )
    )
    micro_batches = [silver(spark, {"id": "old"}, {"id": "a", "batch_date": DAY_2})]
    micro_batches.append(silver(spark, {"id": "b", "batch_date": DAY_2}))
    detect = partial(
        reposts.detect_reposts,
        vectors=vectors,
        lake=lake,
        settings=SimilaritySettings(dimensions=2),
    )
    replay_in_order(micro_batches, detect)
    assert sorted(lake.reposts.read().collect()) == [
        ("a", DAY_2, "old", 0.96),
        ("b", DAY_2, "old", 0.96),
    ]


def test_stream_with_new_checkpoint_is_not_treated_as_retry(
    spark, lake, tmp_path, monkeypatch
):
    for checkpoint in ("first", "second"):
        monkeypatch.setattr(
            lake,
            "stream_checkpoint",
            lambda _, folder=tmp_path / checkpoint: str(folder),
        )
        replay_in_order(
            [bronze(spark, {"title": None})], partial(intake.maintain_silver, lake=lake)
        )
    assert lake.quarantine.read().count() == 2


def test_file_discovery_uses_few_tasks_regardless_of_session_config(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.set(conf_key, "10000")
    (input_dir := tmp_path / "in").mkdir()
    for i in range(num_files := 40 * spark.sparkContext.defaultParallelism):
        (input_dir / f"{i}.json").write_text("[]")
    writer = (
        bronze_files.stream_objects(session, str(input_dir))
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    (
        query := writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    ).awaitTermination()

    status = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job in status.getJobIdsForGroup(str(query.runId))
        for stage in status.getJobInfo(job).stageIds
    ]
    assert (
        0 < sum(status.getStageInfo(stage).numTasks for stage in stages) < num_files / 4
    )
    assert (
        query.lastProgress.numInputRows == num_files
        and session.conf.get(conf_key) == "10000"
    )


def test_files_are_ingested_exactly_once(
    spark, awkward, lake, tmp_path, stop_before_commit
):
    input_dir = str(tmp_path / "in box")
    validate = with_restart(partial(intake.validate_files, lake=lake))
    stop_before_commit(lake.file_ledger, after_writes=1)
    for batch_df in split(load(spark, awkward, "bronze_files"), "object_key", 2):
        bronze_files.write_objects(batch_df, input_dir)
        validate(bronze_files.stream_objects(spark, input_dir)).awaitTermination()

    expected_ledger = run_duckdb_query(streams_sql.FILE_LEDGER, awkward)
    assert validate.stops == 1
    assert_same_rows(lake.file_ledger.read().toArrow(), expected_ledger)
    assert lake.file_records.read().count() == sum(expected_ledger["valid"].to_pylist())
    assert lake.file_quarantine.read().count() == sum(
        expected_ledger["quarantined"].to_pylist()
    )
