"""Queries for the feedback loop and its reprocessing queue."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions.instants import utc_date
from jobsieve.judge.providers import Provider, build_replay_providers
from jobsieve.operators import diagnostics, feedback
from jobsieve.operators.grouping import lookup_join
from jobsieve.plans import reprocessing
from jobsieve.plans.batches import distinct_dates
from jobsieve.plans.feedback import import_queue, reingest_queue, run_feedback
from jobsieve.queries.output import format_output
from jobsieve.queries.stand_ins import load_precomputed_vectors
from jobsieve.schemas import FEEDBACK_REPORT, LAYER_SCORES, METRICS_GROUP
from jobsieve.session import run_concurrently, create_local_df
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake


def low_quality_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each batch's failing results, ranked by ascending composite score."""
    ranked_df = feedback.rank_low_scorers(
        load(spark, sf_dir, "evaluation_results").drop(
            "llm_suggestions", "evaluated_at"
        )
    )
    id_columns = "result_id", "batch_date", "position", "record_id", "source", "country"
    return format_output(
        ranked_df, *id_columns, *LAYER_SCORES, "rejection_reasons", "llm_issues"
    )


def feedback_loop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run feedback on every batch of results and return the stored reprocessing queue."""
    lake = Lake.scratch(spark)
    run_feedback(
        load(spark, sf_dir, "evaluation_results"),
        load(spark, sf_dir, "bronze_postings"),
        lake,
    )
    bronze_columns = (
        "row_id",
        "id",
        "title",
        "company",
        "description",
        "source",
        "original_bronze_key",
    )
    return feedback.flatten_queue_records(lake.queue.read()).select(
        "result_id",
        *bronze_columns,
        "feedback_date",
        *LAYER_SCORES,
        "rejection_reasons",
        "status"
    )


def feedback_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run feedback on every batch of results and return one report row per run."""
    inputs = load(spark, sf_dir, "evaluation_results"), load(
        spark, sf_dir, "bronze_postings"
    )
    runs = run_feedback(*inputs, Lake.scratch(spark))
    return create_local_df(spark, (run.asDict() for run in runs), FEEDBACK_REPORT)


def feedback_history_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run feedback on every batch of results and return the history with the new runs appended."""
    lake = Lake.scratch(spark)
    lake.feedback_history.append(load(spark, sf_dir, "feedback_history"))
    run_feedback(
        load(spark, sf_dir, "evaluation_results"),
        load(spark, sf_dir, "bronze_postings"),
        lake,
    )
    return format_output(
        lake.feedback_history.read().drop("reprocessing_bucket", "created_at")
    )


def feedback_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run feedback and return the fraction of each batch that would be rerouted, with an alert flag."""
    results_df = load(spark, sf_dir, "evaluation_results")
    runs_df = feedback.summarize_feedback_runs(
        results_df,
        feedback.build_queue_records(
            results_df, load(spark, sf_dir, "bronze_postings")
        ),
    )
    rerouted_share = F.col("total_reprocessed") / F.col("total_evaluated")
    return runs_df.select(
        "feedback_run_date", rerouted_share.alias("rerouted_share"), "alert"
    )


def top_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent rejection reason among each batch's failing results, with its count."""
    return feedback.top_reasons(load(spark, sf_dir, "evaluation_results"))


def feedback_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of each batch that would be rerouted at each candidate pass threshold."""
    return diagnostics.pass_mark_sweep(load(spark, sf_dir, "evaluation_results"))


def reingest_pending(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-clean pending queue records and merge them with Silver, keeping the latest version of each posting."""
    lake = Lake.scratch(spark)
    import_queue(load(spark, sf_dir, "reprocessing_queue"), lake)
    reingest_queue(load(spark, sf_dir, "silver_postings"), lake)
    id_columns = "id", "country", "origin", "queue_key", "row_id"
    return lake.merged_postings.read().select(
        *id_columns,
        "title",
        "company",
        "description",
        "salary_max",
        "ingested_at",
        "seniority",
        "is_remote"
    )


def reprocess_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess the pending queue until stable, as of the day after the latest batch, and return the final outcomes."""
    lake = Lake.scratch(spark)
    silver_df = load(spark, sf_dir, "silver_postings")
    import_queue(load(spark, sf_dir, "reprocessing_queue"), lake)
    run_date = max(distinct_dates(silver_df), default=date(1970, 1, 1)) + timedelta(
        days=1
    )
    reprocessing.reprocess_until_stable(
        silver_df,
        lake,
        load_precomputed_vectors(spark, sf_dir),
        _load_replay_providers(spark, sf_dir),
        run_date,
    )
    return format_output(
        reprocessing.get_final_outcomes(lake.reprocessing_trail.read()).drop(
            "batch_date"
        )
    )


def close_feedback_loop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish queue records that pass reprocessing and return the updated queue joined to the published data."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: import_queue(load(spark, sf_dir, "reprocessing_queue"), lake),
        lambda: lake.silver.replace(load(spark, sf_dir, "silver_postings")),
        lambda: lake.results.replace(load(spark, sf_dir, "evaluation_results")),
    )
    batch_date = reprocessing.reprocess_and_publish(
        lake,
        load_precomputed_vectors(spark, sf_dir),
        _load_replay_providers(spark, sf_dir),
    )

    postings_df = lake.silver.read([batch_date]).withColumns(
        {"source": F.col("_source"), "ingestion_date": utc_date(F.col("ingested_at"))}
    )
    output_columns = (
        "batch_date",
        "country",
        "title",
        "seniority",
        "composite_score",
        "job_count",
    )
    published_df = (
        lookup_join(
            postings_df, lake.gold_metrics.read([batch_date]), list(METRICS_GROUP)
        )
        .join(
            lake.results.read([batch_date]).select("row_id", "composite_score"),
            "row_id",
        )
        .join(reprocessing.get_published_rows(lake, batch_date), "row_id")
        .select("queue_key", F.lit(True).alias("published"), *output_columns)
    )
    queue_df = lake.queue.read().select(
        "queue_key", "id", F.col("_reprocessing_status").alias("status")
    )
    return format_output(
        queue_df.join(published_df, "queue_key", "left").fillna(False, "published")
    )


def reprocessing_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each queued posting's next score and whether it recovered after rerouting."""
    inputs = load(spark, sf_dir, "reprocessing_queue"), load(
        spark, sf_dir, "evaluation_results"
    )
    return format_output(feedback.reroute_outcomes(*inputs))


def _load_replay_providers(spark: SparkSession, sf_dir: str) -> list[Provider]:
    """Load providers that replay judge replies from any batch, since reprocessed postings have no logged batch."""
    return build_replay_providers(
        load(spark, sf_dir, "judge_replies"), match_on=("record_id", "country")
    )
