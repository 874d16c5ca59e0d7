"""Route low-quality postings to the reprocessing queue and re-ingest queued records."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from jobsieve.functions.instants import parse_date
from jobsieve.operators import cleaning, feedback
from jobsieve.plans.batches import ALL_DATES, Dates, log_summary, select_batches
from jobsieve.schemas import FEEDBACK_HISTORY
from jobsieve.session import run_concurrently, create_local_df
from jobsieve.settings import PASS_THRESHOLD, CleaningRules
from jobsieve.sources.lake import Lake

log = logging.getLogger(__name__)


def log_alert(run: Row) -> None:
    log.error(
        "Feedback alert for %s: %d of %d results were rerouted",
        run.feedback_run_date,
        run.total_reprocessed,
        run.total_evaluated,
    )


def run_feedback(
    results: DataFrame,
    bronze: DataFrame,
    lake: Lake,
    dates: Dates = ALL_DATES,
    pass_threshold: float = PASS_THRESHOLD,
    alert_ratio: float = 0.5,
    on_alert: Callable[[Row], None] = log_alert,
) -> list[Row]:
    """Enqueue the Bronze records of low-scoring postings and return a summary per batch.

    A rerun overwrites the batch's queue records; Bronze is never modified. ``on_alert`` is called after the queue
    and history are written, so it may raise to fail a scheduled task.
    """
    batches, batch_dates = select_batches(results, dates)
    lake.queue.replace(
        feedback.build_queue_records(batches, bronze, pass_threshold), batch_dates
    )
    runs = log_summary(
        "Feedback",
        feedback.summarize_feedback_runs(
            batches, lake.queue.read(batch_dates), pass_threshold, alert_ratio
        ),
    )
    _append_history(lake, [run for run in runs if run.total_low_quality])
    for run in runs:
        if run.alert:
            on_alert(run)
    return runs


def import_queue(records: DataFrame, lake: Lake) -> None:
    """Import queue records from a table, overwriting the matching date and source partitions."""
    missing_columns = {"_result_id", "row_id", "run_date", "extra"}.difference(
        records.columns
    )
    queue_records = records.withColumns(
        {
            "feedback_date": parse_date(F.col("_feedback_date")),
            "_queue_source": F.coalesce("_source", F.lit(feedback.UNKNOWN)),
            **{name: F.lit(None) for name in missing_columns},
        }
    )
    lake.queue.replace_folders(queue_records)


def reingest_queue(
    silver: DataFrame, lake: Lake, rules: CleaningRules = CleaningRules()
) -> None:
    """Merge valid pending queue records with Silver and quarantine the invalid ones. The queue is not modified."""
    cleaned = cleaning.clean(feedback.pending(lake.queue.read()), rules)
    run_concurrently(
        lake.spark,
        partial(lake.queue_quarantine.replace, cleaning.rejected(cleaned)),
        partial(
            lake.merged_postings.replace,
            feedback.merge_with_silver(cleaning.valid(cleaned), silver),
        ),
    )


def _append_history(lake: Lake, runs: Sequence[Row]) -> None:
    if not runs:
        return
    last_id = lake.feedback_history.read().agg(F.max("history_id")).first()[0] or 0
    entries = (
        {
            **run.asDict(),
            "history_id": history_id,
            "avg_score_before": Decimal(f"{run.avg_score_before:.2f}"),
            "reprocessing_bucket": f"{lake.queue.path}/{lake.queue.date_folder(run.feedback_run_date)}",
            "created_at": datetime.now(UTC),
        }
        for history_id, run in enumerate(runs, start=last_id + 1)
    )
    lake.feedback_history.append(
        create_local_df(lake.spark, entries, FEEDBACK_HISTORY).coalesce(1)
    )
