"""Build Silver, run resumable backfills and maintain the current postings table."""

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.operators import cleaning
from jobsieve.plans.audit import FAILED, SUCCESS, Audit
from jobsieve.plans.batches import (
    ALL_DATES,
    Dates,
    count_by_date,
    distinct_dates,
    resolve_dates,
)
from jobsieve.schemas import SILVER
from jobsieve.settings import CleaningRules
from jobsieve.sources.lake import Lake
from jobsieve.sources.table import date_filter

log = logging.getLogger(__name__)

LAST_STAGE = "deduplicate"


class SilverBatch(NamedTuple):
    batch_date: date
    bronze_rows: int
    quarantined: int
    valid: int

    @property
    def gate_passed(self) -> bool:
        """Whether the batch has valid rows. Having none suggests a broken source and blocks downstream processing."""
        return self.valid > 0


def build_silver(
    bronze: DataFrame,
    lake: Lake,
    dates: Dates = ALL_DATES,
    rules: CleaningRules = CleaningRules(),
    run_name: str | None = None,
) -> list[SilverBatch]:
    """Overwrite each date's Silver and quarantine partitions, even if the output is empty, and audit every stage."""
    batch_dates = resolve_dates(dates, lambda: distinct_dates(bronze, "run_date"))
    columns = dict.fromkeys([*SILVER, *rules.row_order, "rejection_reason"])
    cleaned = (
        cleaning.clean(bronze.where(date_filter("run_date", batch_dates)), rules)
        .select(*columns)
        .persist()
    )
    try:
        with Audit(lake, run_name) as audit:
            with audit.stage("clean", batch_dates) as metrics:
                raw_counts, rejected_counts = _count_outcomes(cleaned)
                metrics.records_in = metrics.records_out = raw_counts
            with audit.stage("validate", batch_dates) as metrics:
                metrics.records_in = raw_counts
                store_quarantine(cleaned, lake, batch_dates)
                metrics.records_out, metrics.records_failed = (
                    raw_counts - rejected_counts,
                    rejected_counts,
                )
            with audit.stage(LAST_STAGE, batch_dates) as metrics:
                metrics.records_in = raw_counts - rejected_counts
                max_batch_size = max(raw_counts.values(), default=0)
                deduplicated = cleaning.deduplicate_by_partition(
                    cleaning.valid(cleaned), rules.row_order, max_batch_size
                )
                lake.silver.without_shuffle().replace(deduplicated, batch_dates)
                metrics.records_out = silver_counts = count_by_date(
                    lake.silver.read(batch_dates)
                )
    finally:
        cleaned.unpersist()

    batches = [
        SilverBatch(day, raw_counts[day], rejected_counts[day], silver_counts[day])
        for day in batch_dates
    ]
    for batch in batches:
        if not batch.gate_passed:
            log.error(
                "Batch %s failed: none of its %d rows is valid",
                batch.batch_date,
                batch.bronze_rows,
            )
    return batches


def store_quarantine(cleaned: DataFrame, lake: Lake, dates: Sequence[date]) -> None:
    """Overwrite the quarantine partitions for the given dates. Dates with no rejected rows are cleared."""
    lake.quarantine.replace(cleaning.rejected(cleaned), dates)


def backfill(
    bronze: DataFrame,
    lake: Lake,
    run_name: str,
    dates: Dates = ALL_DATES,
    dates_per_step: int = 14,
    rules: CleaningRules = CleaningRules(),
) -> list[SilverBatch]:
    """Rebuild Silver from Bronze, ``dates_per_step`` dates at a time. Returns the batches built by this call.

    Rerunning with the same ``run_name`` skips finished dates and retries interrupted ones. Use a new name to
    rebuild all dates, e.g. after the rules change.
    """
    batch_dates = resolve_dates(dates, lambda: distinct_dates(bronze, "run_date"))
    date_chunks = batched(
        Audit(lake, run_name).unfinished(
            LAST_STAGE, batch_dates, final=(SUCCESS, FAILED)
        ),
        dates_per_step,
    )
    return [
        batch
        for chunk in date_chunks
        for batch in build_silver(bronze, lake, chunk, rules, run_name)
    ]


def upsert_current(silver: DataFrame, lake: Lake) -> None:
    """Upsert Silver rows into the current postings table, which holds the latest version of every posting seen."""
    lake.current_postings.upsert(
        silver.select(*cleaning.POSTING_KEY),
        lambda existing: cleaning.merge_current(existing, silver),
    )


def _count_outcomes(cleaned: DataFrame) -> tuple[Counter[date], Counter[date]]:
    counts = (
        cleaned.groupBy("batch_date")
        .agg(F.count("*"), F.count("rejection_reason"))
        .collect()
    )
    return Counter({day: total for day, total, _ in counts}), Counter(
        {day: rejected for day, _, rejected in counts}
    )
