"""Feedback loop that queues the original Bronze records of low-scoring postings for reprocessing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.instants import parse_date
from jobsieve.functions.numbers import rounded_mean
from jobsieve.operators import cleaning
from jobsieve.operators.grouping import (
    keep_highest,
    keep_lowest,
    lookup_join,
    prefilter_by_key_hash,
    number_rows,
    join_summaries,
    union_by_name,
)
from jobsieve.operators.results import is_failing_score
from jobsieve.schemas import LAYER_SCORES, MERGED_POSTINGS, QUEUE
from jobsieve.settings import PASS_THRESHOLD

PENDING = "pending"
DONE = "done"
UNKNOWN = "unknown"


def low_scorers(results: DataFrame, pass_mark: float = PASS_THRESHOLD) -> DataFrame:
    """Return the results whose composite score is strictly below ``pass_mark``."""
    return results.where(F.col("composite_score") < pass_mark)


def failing_ids(results: DataFrame, pass_mark: float = PASS_THRESHOLD) -> DataFrame:
    """Return the posting ``id`` of each low-scoring result, excluding nulls."""
    return (
        low_scorers(results, pass_mark).select(F.col("record_id").alias("id")).dropna()
    )


def rank_low_scorers(
    results: DataFrame, pass_mark: float = PASS_THRESHOLD
) -> DataFrame:
    """Return low-scoring results with their rank within the batch in ``position``, lowest score first."""
    return number_rows(
        low_scorers(results, pass_mark),
        ["batch_date"],
        ["composite_score", "result_id"],
    )


def build_queue_records(
    results: DataFrame, bronze: DataFrame, pass_mark: float = PASS_THRESHOLD
) -> DataFrame:
    """Build one queue record per low-scoring result: the original raw record plus its scores and rejection reasons.

    The original is the first Bronze row with the same id, across all dates. Results with no match are skipped.
    """
    scores = [
        F.col(name).cast("double").alias(name.removesuffix("_score"))
        for name in LAYER_SCORES
    ]
    failures = low_scorers(results, pass_mark).where(F.col("record_id").isNotNull())
    failures = failures.select(
        F.col("record_id").alias("id"),
        F.col("result_id").alias("_result_id"),
        F.col("batch_date").alias("feedback_date"),
        F.struct(*scores).alias("_failure_scores"),
        F.col("rejection_reasons").alias("_rejection_reasons"),
    )
    originals = keep_lowest(
        prefilter_by_key_hash(bronze, failures, ["id"]),
        ["id"],
        ["bronze_key", "row_id"],
    )
    feedback_date = F.col("feedback_date").cast("string")
    source = F.coalesce("_source", F.lit(UNKNOWN))
    queue_records = lookup_join(failures, originals, ["id"], "inner").withColumns(
        {
            "queue_key": F.format_string(
                "%s/%s/%s.%d.json", feedback_date, source, "id", "_result_id"
            ),
            "_queue_source": source,
            "_feedback_date": feedback_date,
            "_original_bronze_key": F.col("bronze_key"),
            "_reprocessing_status": F.lit(PENDING),
        }
    )
    return queue_records.select(*QUEUE, "extra")


def flatten_queue_records(queue: DataFrame) -> DataFrame:
    """Flatten the queue's feedback fields into top-level columns named to match the results schema."""
    scores = {
        name: F.col("_failure_scores")[name.removesuffix("_score")]
        for name in LAYER_SCORES
    }
    return queue.withColumns(scores).withColumnsRenamed(
        {
            "_result_id": "result_id",
            "_queue_source": "source",
            "_rejection_reasons": "rejection_reasons",
            "_original_bronze_key": "original_bronze_key",
            "_reprocessing_status": "status",
        }
    )


def top_reasons(results: DataFrame, pass_mark: float = PASS_THRESHOLD) -> DataFrame:
    """Return the most frequent rejection reason among each batch's low scorers, breaking ties alphabetically."""
    counts = (
        low_scorers(results, pass_mark)
        .select(
            "batch_date",
            F.explode(F.array_compact("rejection_reasons")).alias("top_reason"),
        )
        .groupBy("batch_date", "top_reason")
        .agg(F.count("*").alias("occurrences"))
    )
    return keep_lowest(counts, ["batch_date"], [-F.col("occurrences"), "top_reason"])


def summarize_feedback_runs(
    results: DataFrame,
    queued: DataFrame,
    pass_mark: float = PASS_THRESHOLD,
    alert_ratio: float = 0.5,
) -> DataFrame:
    """Return one summary row per feedback run. ``alert`` is set if the requeued fraction exceeds ``alert_ratio``."""
    low_score = F.when(
        is_failing_score(F.col("composite_score"), pass_mark), F.col("composite_score")
    )
    totals = results.groupBy("batch_date").agg(
        F.count("*").alias("total_evaluated"),
        F.count(low_score).alias("total_low_quality"),
        rounded_mean(low_score).alias("avg_score_before"),
    )
    requeued = queued.groupBy(F.col("feedback_date").alias("batch_date")).agg(
        F.count("*").alias("total_reprocessed")
    )
    runs = join_summaries(
        ["batch_date"], totals, requeued, top_reasons(results, pass_mark)
    )
    return runs.fillna(0, "total_reprocessed").select(
        F.col("batch_date").alias("feedback_run_date"),
        "total_evaluated",
        "total_low_quality",
        "total_reprocessed",
        "avg_score_before",
        F.when(
            F.col("total_low_quality") > 0, F.coalesce("top_reason", F.lit(UNKNOWN))
        ).alias("top_reason"),
        (F.col("total_reprocessed") > alert_ratio * F.col("total_evaluated")).alias(
            "alert"
        ),
    )


def pending(queue: DataFrame) -> DataFrame:
    """Return the queue records that are pending reprocessing."""
    return queue.where(F.col("_reprocessing_status") == PENDING)


def mark_done(queue: DataFrame) -> DataFrame:
    """Mark queue records as done, leaving all other fields unchanged."""
    return queue.withColumn("_reprocessing_status", F.lit(DONE))


def merge_with_silver(requeued: DataFrame, silver: DataFrame) -> DataFrame:
    """Merge valid queue records with Silver, keeping the latest version of each posting. Queue records win ties."""
    merged = union_by_name(
        requeued.withColumn("origin", F.lit("queue")),
        silver.withColumn("origin", F.lit("silver")),
    )
    is_from_queue = F.col("origin") == "queue"
    versions = merged.withColumn(
        "row_id", F.when(~is_from_queue, F.col("row_id"))
    ).select(*MERGED_POSTINGS)
    return keep_highest(
        versions,
        cleaning.POSTING_KEY,
        ["ingested_at", is_from_queue, "queue_key", "row_id"],
    )


def reroute_outcomes(
    queue: DataFrame, results: DataFrame, pass_mark: float = PASS_THRESHOLD
) -> DataFrame:
    """Join each queue record to its posting's first score after the feedback date and report whether it recovered."""
    scored = results.where(
        F.col("composite_score").isNotNull() & F.col("record_id").isNotNull()
    ).select(
        F.col("record_id").alias("id"),
        "country",
        "batch_date",
        "result_id",
        "composite_score",
    )
    # Deduplicate to one result per day so the history array stays bounded however often a posting is scored.
    daily_results = keep_highest(scored, cleaning.BATCH_POSTING_KEY, ["result_id"])
    history_entry = F.struct("batch_date", "result_id", "composite_score")
    histories = daily_results.groupBy(*cleaning.POSTING_KEY).agg(
        F.collect_list(history_entry).alias("history")
    )

    queued = queue.select(
        "queue_key",
        "id",
        cleaning.country_code(F.col("_country")).alias("country"),
        parse_date(F.col("_feedback_date")).alias("queued_on"),
        F.col("_failure_scores.composite").alias("score_before"),
    )
    later_results = F.filter(
        "history", lambda result: result["batch_date"] > F.col("queued_on")
    )
    joined = lookup_join(queued, histories, cleaning.POSTING_KEY).withColumn(
        "next", F.array_min(later_results)
    )
    score = F.col("next.composite_score")
    outcome = (
        F.when(score.isNull(), "not_seen")
        .when(score < pass_mark, "still_low")
        .otherwise("recovered")
    )
    return joined.select(
        "queue_key",
        "id",
        "score_before",
        "next.result_id",
        F.col("next.batch_date").alias("next_batch_date"),
        score.alias("score_after"),
        outcome.alias("outcome"),
    )
