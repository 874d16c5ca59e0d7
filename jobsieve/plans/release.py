"""Quality gate that decides which scored postings are released to downstream consumers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.operators import gold, results
from jobsieve.plans.batches import ALL_DATES, Dates, select_batches
from jobsieve.plans.gold import load_into
from jobsieve.session import run_concurrently
from jobsieve.settings import Settings
from jobsieve.sources.lake import Lake
from jobsieve.sources.scratch import stage
from jobsieve.sources.table import date_filter


def release_postings(
    silver: DataFrame,
    scored: DataFrame,
    lake: Lake,
    dates: Dates = ALL_DATES,
    settings: Settings = Settings(),
) -> list[date]:
    """Release postings whose latest result meets the pass threshold and hold the rest.

    The mart is built from released postings only. A rerun overwrites each batch in the released, held and mart
    tables, even if the new output is empty. Returns the batch dates.
    """
    postings, batch_dates = select_batches(silver, dates)
    decisions = stage(
        results.decide_release(
            postings,
            scored.where(date_filter("batch_date", batch_dates)),
            settings.pass_mark,
        ),
        "decision",
    )
    is_released = F.col("decision") == results.RELEASED
    released = decisions.where(is_released)
    run_concurrently(
        lake.spark,
        partial(lake.released.replace, released, batch_dates),
        partial(lake.held.replace, decisions.where(~is_released), batch_dates),
        partial(
            load_into, lake.mart_metrics, gold.metrics_by_source(released), batch_dates
        ),
        partial(
            load_into,
            lake.mart_skills,
            gold.top_skills(released, settings.skills),
            batch_dates,
        ),
        partial(
            load_into, lake.mart_quality, gold.quality_summary(released), batch_dates
        ),
    )
    return batch_dates
