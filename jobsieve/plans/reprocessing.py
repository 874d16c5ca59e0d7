"""Drain the reprocessing queue and publish recovered records to the serving tables."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.judge.providers import Provider, to_requests
from jobsieve.operators import cleaning, feedback, results, rules
from jobsieve.operators.grouping import keep_highest, lookup_join
from jobsieve.plans import gold, ingestion
from jobsieve.plans.audit import Audit
from jobsieve.plans.evaluation import judge_postings, store_results
from jobsieve.plans.feedback import reingest_queue
from jobsieve.schemas import FINDINGS, LAYER_SCORES, SILVER
from jobsieve.session import run_concurrently
from jobsieve.settings import Settings
from jobsieve.similarity import scores
from jobsieve.similarity.encoders import VectorSource
from jobsieve.sources.lake import Lake
from jobsieve.sources.scratch import stage

log = logging.getLogger(__name__)

QUARANTINED = "quarantined"
SUPERSEDED = "superseded"
RECOVERED = "recovered"
REROUTED = "rerouted"

# Used as both the run name in the audit log and the Bronze feed for published records.
REPROCESSING_STAGE = "reprocessing"


def reprocess_until_stable(
    silver: DataFrame,
    lake: Lake,
    vectors: VectorSource,
    providers: Sequence[Provider],
    run_date: date,
    settings: Settings = Settings(),
) -> list[int]:
    """Reprocess the pending queue until it stops shrinking. Returns its size before each cycle and at the end.

    Cycle 0 (re-ingestion) excludes records that are still invalid or are superseded by a newer version. Each later
    cycle scores the rest on all three layers. A record recovers if it meets the pass threshold and duplicates neither
    a Silver posting nor another record in the run, recovered or not. A failed record can pass later, e.g. once the
    judge is available again. Every outcome is written to the reprocessing trail under ``run_date``; the queue itself
    is not modified.
    """
    reingest_queue(silver, lake, settings.cleaning)
    latest_postings = lake.merged_postings.read()
    is_from_queue = F.col("queue_key").isNotNull()
    batch_columns = {
        "row_id": F.monotonically_increasing_id(),
        "batch_date": F.lit(run_date),
    }
    pending = stage(latest_postings.where(is_from_queue).withColumns(batch_columns))
    trail = lake.reprocessing_trail
    _, similarity = run_concurrently(
        lake.spark,
        lambda: trail.replace(
            _build_excluded_outcomes(lake, pending).withColumn(
                "batch_date", F.lit(run_date)
            ),
            [run_date],
        ),
        lambda: stage(
            scores.score_against(
                pending,
                latest_postings.where(~is_from_queue),
                vectors,
                settings.similarity,
            )
        ),
    )

    # Prefilter recorded judge logs; otherwise every cycle shuffles the full log, even with few postings pending.
    providers = [provider.limited_to(to_requests(pending)) for provider in providers]
    queue_sizes = [pending.count()]
    judge_settings = replace(settings.judge, sample_size=None, retry_unavailable=True)
    for cycle in count(1):
        if not queue_sizes[-1]:
            break
        judged = judge_postings(pending, lake, providers, [run_date], judge_settings)
        trail.append(
            _classify_outcomes(pending, similarity, judged, settings).withColumn(
                "cycle", F.lit(cycle)
            )
        )
        failed = trail.read([run_date]).where(
            (F.col("cycle") == cycle) & (F.col("outcome") == REROUTED)
        )
        queue_sizes.append(failed.count())
        log.info(
            "Reprocessing cycle %d: %d of %d postings rerouted",
            cycle,
            queue_sizes[-1],
            queue_sizes[-2],
        )
        if queue_sizes[-1] == queue_sizes[-2]:
            break
        pending = stage(pending.join(failed, "queue_key", "left_semi"))
    return queue_sizes


def reprocess_and_publish(
    lake: Lake,
    vectors: VectorSource,
    providers: Sequence[Provider],
    settings: Settings = Settings(),
) -> date:
    """Reprocess the queue, publish recovered records as a separate batch, and mark resolved records done.

    Returns the batch date, which is the day after the latest batch or previous run. An interrupted run resumes with
    the same date. Recovered and superseded records count as resolved. Invalid records stay pending, as do all versions
    of a posting whose latest version still fails.
    """
    with Audit(lake, REPROCESSING_STAGE) as audit:
        batch_dates = [batch_date := _get_publish_date(lake, audit)]
        if audit.unfinished("rescore", batch_dates):
            with audit.stage("rescore", batch_dates, needs_output=False) as metrics:
                queue_sizes = reprocess_until_stable(
                    lake.silver.read(), lake, vectors, providers, batch_date, settings
                )
                metrics.records_in[batch_date], metrics.records_failed[batch_date] = (
                    queue_sizes[0],
                    queue_sizes[-1],
                )
                metrics.records_out = metrics.records_in - metrics.records_failed

    with Audit(lake, REPROCESSING_STAGE) as audit, audit.stage(
        "publish", batch_dates, needs_output=False
    ) as metrics:
        trail = lake.reprocessing_trail.read(batch_dates)
        recovered = trail.where(F.col("outcome") == RECOVERED)
        if recovered_count := recovered.count():
            _publish_recovered_records(recovered, lake, batch_date, settings)
        lake.queue.upsert(stage(_get_resolved_queue_keys(trail)), feedback.mark_done)
        metrics.records_in[batch_date] = metrics.records_out[batch_date] = (
            recovered_count
        )
    return batch_date


def get_published_rows(lake: Lake, batch_date: date) -> DataFrame:
    """Return the ``row_id`` and ``queue_key`` of each record that ``reprocess_and_publish`` published for a date."""
    published = lake.bronze.read([batch_date]).where(
        F.col("_feed") == REPROCESSING_STAGE
    )
    return published.select(
        "row_id",
        F.substr("bronze_key", F.lit(len(f"{REPROCESSING_STAGE}/") + 1)).alias(
            "queue_key"
        ),
    )


def get_final_outcomes(trail: DataFrame) -> DataFrame:
    """Return the latest trail entry for each queue record in each run."""
    return keep_highest(trail, ["batch_date", "queue_key"], ["cycle"])


def _get_publish_date(lake: Lake, audit: Audit) -> date:
    run_dates = lake.reprocessing_trail.dates()
    if run_dates and audit.unfinished("publish", run_dates[-1:]):
        return run_dates[-1]
    existing_dates = [
        *lake.silver.dates(),
        *lake.results.dates(),
        *run_dates,
    ] or lake.queue.dates()
    return max(existing_dates, default=date(1970, 1, 1)) + timedelta(days=1)


def _get_resolved_queue_keys(trail: DataFrame) -> DataFrame:
    final_outcomes = get_final_outcomes(trail)
    outcome = F.col("outcome")
    join_keys = ["record_id", "country"]
    resolved = final_outcomes.where(outcome.isin(RECOVERED, SUPERSEDED))
    failed = final_outcomes.where(outcome == REROUTED)
    return lookup_join(
        resolved, failed.select(*join_keys), join_keys, "left_anti"
    ).select("queue_key")


def _publish_recovered_records(
    recovered: DataFrame, lake: Lake, batch_date: date, settings: Settings
) -> None:
    """Write recovered records to Silver, store their results, and rebuild Gold and the mart for the date.

    The records are also written to Bronze so that a later rebuild of the date retains them.
    """
    bronze_columns = {
        "run_date": F.lit(batch_date),
        "_feed": F.lit(REPROCESSING_STAGE),
        "bronze_key": F.concat(F.lit(f"{REPROCESSING_STAGE}/"), "queue_key"),
    }
    records = stage(
        lake.queue.read_whole()
        .join(recovered.drop("batch_date"), "queue_key")
        .withColumns(bronze_columns)
    )
    records_with_ids = ingestion.with_first_row_id(
        records, ["bronze_key"], F.lit(1), lake, "_feed"
    )
    raw = stage(records_with_ids.withColumn("row_id", F.col("first_row_id")))
    cleaned = cleaning.clean(raw, settings.cleaning)
    scored = cleaned.withColumns(
        {
            "record_id": F.col("id"),
            "source": F.col("_source"),
            "evaluated_at": F.current_timestamp(),
        }
    )
    run_concurrently(
        lake.spark,
        lambda: ingestion.import_postings(raw, lake, REPROCESSING_STAGE),
        lambda: lake.silver.upsert(
            cleaned.select(*cleaning.POSTING_KEY),
            lambda _: cleaned.select(*SILVER),
            [batch_date],
        ),
        lambda: store_results(
            scored,
            lake,
            [batch_date],
            keep=lambda existing: existing.join(raw, "row_id", "left_anti"),
        ),
    )
    gold.load_mart(
        lake,
        gold.build_gold(
            lake.silver.read([batch_date]), lake, batch_date, settings.skills
        ),
    )


def _build_excluded_outcomes(lake: Lake, pending: DataFrame) -> DataFrame:
    excluded = feedback.pending(lake.queue.read()).join(
        pending, "queue_key", "left_anti"
    )
    reasons = lake.queue_quarantine.read().select("queue_key", "rejection_reason")
    reason = F.col("rejection_reason")
    return excluded.join(reasons, "queue_key", "left").withColumns(
        {
            **{name: F.lit(None) for name in (*LAYER_SCORES, *FINDINGS)},
            "record_id": F.col("id"),
            "country": cleaning.country_code(F.col("_country")),
            "cycle": F.lit(0),
            "outcome": F.when(reason.isNull(), SUPERSEDED).otherwise(QUARANTINED),
            "rejection_reasons": F.array_compact(F.array(reason)),
        }
    )


def _classify_outcomes(
    pending: DataFrame, similarity: DataFrame, judged: DataFrame, settings: Settings
) -> DataFrame:
    scored = results.from_layers(
        rules.score_postings(pending, settings.scoring),
        similarity,
        judged,
        settings.weights,
    )
    is_failing = (F.col("composite_score") < settings.pass_mark) | (
        F.col("similarity_score") < 100
    )
    scored_with_keys = scored.join(pending.select("row_id", "queue_key"), "row_id")
    return scored_with_keys.withColumn(
        "outcome", F.when(is_failing, REROUTED).otherwise(RECOVERED)
    )
