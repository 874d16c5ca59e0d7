"""Queries that replay a full table through a streaming job in micro-batches and return the final sink table."""

import math
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from jobsieve.operators import feedback, results
from jobsieve.plans.batches import distinct_dates
from jobsieve.plans.ingestion import import_postings
from jobsieve.queries.output import format_output
from jobsieve.queries.stand_ins import load_precomputed_vectors
from jobsieve.sources import bronze_files
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake
from jobsieve.sources.scratch import create_scratch_folder
from jobsieve.sources.table import date_filter
from jobsieve.streaming import intake, reposts, scoring
from jobsieve.streaming.replay import replay, replay_in_order, split
from jobsieve.streaming.runner import session_for_state


def stream_bronze_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archived Bronze files to a watched landing directory in two batches, and return the file ledger."""
    lake = Lake.scratch(spark)
    landing_dir = create_scratch_folder(spark, "deliveries")
    for batch_df in split(load(spark, sf_dir, "bronze_files"), "object_key", 2):
        bronze_files.write_objects(batch_df, landing_dir)
        intake.validate_files(
            bronze_files.stream_objects(spark, landing_dir), lake
        ).awaitTermination()
    return lake.file_ledger.read()


def stream_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the Silver table from a stream of raw postings."""
    lake = Lake.scratch(spark)
    replay(
        load(spark, sf_dir, "bronze_postings"),
        "row_id",
        partial(intake.maintain_silver, lake=lake),
    )
    return lake.silver.read().drop("processed_at")


def stream_rejection_windows(
    spark: SparkSession, sf_dir: str, state_partitions: int = 4
) -> DataFrame:
    """Count received and rejected records per source in hourly windows over a stream of raw postings."""
    lake = Lake.scratch(spark)
    stream_session = session_for_state(spark, state_partitions)
    replay(
        load(stream_session, sf_dir, "bronze_postings"),
        "row_id",
        partial(intake.count_rejections, lake=lake),
    )
    return lake.hourly_rejections.read()


def stream_gold_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gold metrics by source from a stream of Silver postings."""
    lake = Lake.scratch(spark)
    replay(
        load(spark, sf_dir, "silver_postings"),
        "row_id",
        partial(scoring.maintain_gold_metrics, lake=lake),
    )
    return lake.gold_metrics.read()


def stream_rule_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rule scores from a stream of Silver postings, detecting duplicate ids across micro-batches."""
    lake = Lake.scratch(spark)
    replay(
        load(spark, sf_dir, "silver_postings"),
        "row_id",
        partial(scoring.maintain_rule_scores, lake=lake),
    )
    key_cols = "row_id", "batch_date", "record_id", "country"
    return format_output(
        lake.rule_scores.read(), *key_cols, "heuristic_score", "rejection_reasons"
    )


def stream_duplicate_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream Silver postings in batch order and return the ids that duplicate a posting from an earlier batch."""
    lake = Lake.scratch(spark)
    silver_df = load(spark, sf_dir, "silver_postings")
    dates = distinct_dates(silver_df)
    micro_batches = (
        silver_df.where(date_filter("batch_date", chunk))
        for chunk in batched(dates, math.ceil(len(dates) / 3) or 1)
    )
    replay_in_order(
        micro_batches,
        partial(
            reposts.detect_reposts,
            vectors=load_precomputed_vectors(spark, sf_dir),
            lake=lake,
        ),
    )
    return lake.reposts.read()


def stream_judge_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a stream of judge calls into the stored results and return the updated rows."""
    lake = Lake.scratch(spark)
    lake.results.replace(load(spark, sf_dir, "evaluation_results"))
    replay(
        load(spark, sf_dir, "judge_replies"),
        "call_id",
        partial(scoring.merge_judge_calls, lake=lake),
    )
    updated_df = results.mark_updated(
        lake.results.read(), lake.chosen_calls.read()
    ).where("updated")
    return format_output(
        updated_df,
        "result_id",
        "llm_score",
        "composite_score",
        "llm_issues",
        "llm_suggestions",
    )


def stream_feedback_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route low-scoring records from a stream of results to the reprocessing queue."""
    lake = Lake.scratch(spark)
    import_postings(load(spark, sf_dir, "bronze_postings"), lake)
    replay(
        load(spark, sf_dir, "evaluation_results"),
        "result_id",
        partial(scoring.route_low_scorers, lake=lake),
    )
    queued_df = feedback.flatten_queue_records(lake.queue.read()).withColumnRenamed(
        "id", "record_id"
    )
    result_cols = "result_id", "record_id", "feedback_date", "composite_score"
    return queued_df.select(
        *result_cols, "row_id", "source", "original_bronze_key", "status"
    )


def stream_quality_window(
    spark: SparkSession, sf_dir: str, state_partitions: int = 4
) -> DataFrame:
    """Compute trailing-week quality metrics per source and date from a stream of results."""
    lake = Lake.scratch(spark)
    stream_session = session_for_state(spark, state_partitions)
    start_query = partial(scoring.maintain_quality_windows, lake=lake)
    replay(load(stream_session, sf_dir, "evaluation_results"), "result_id", start_query)
    return lake.quality_windows.read()
