"""Build the Gold tables and load them into the mart."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.operators import gold
from jobsieve.operators.grouping import union_by_name
from jobsieve.plans.batches import ALL_DATES, Dates, require_dates, select_batches
from jobsieve.schemas import conform_to_schema
from jobsieve.session import run_concurrently
from jobsieve.settings import SKILLS
from jobsieve.sources.lake import Lake
from jobsieve.sources.table import Table


def build_gold(
    silver: DataFrame,
    lake: Lake,
    dates: Dates = ALL_DATES,
    skills: Sequence[str] = SKILLS,
) -> list[date]:
    """Overwrite each date in the three Gold tables and return the dates. Every date must have Silver rows."""
    postings, batch_dates = select_batches(silver, dates)
    # The aggregates read different columns, so three column-pruned scans cost less than caching the batch.
    run_concurrently(
        lake.spark,
        partial(
            lake.gold_metrics.replace, gold.metrics_by_source(postings), batch_dates
        ),
        partial(
            lake.gold_skills.replace, gold.top_skills(postings, skills), batch_dates
        ),
        partial(lake.gold_quality.replace, gold.quality_summary(postings), batch_dates),
    )
    return batch_dates


def delete_gold_and_mart_partitions(lake: Lake, dates: Sequence[date]) -> None:
    """Delete the Gold and serving table partitions for dates that no longer have Silver rows."""
    serving_tables = (
        lake.mart_metrics,
        lake.mart_skills,
        lake.mart_quality,
        lake.results,
        lake.released,
        lake.held,
    )
    for table in (
        lake.gold_metrics,
        lake.gold_skills,
        lake.gold_quality,
        *serving_tables,
    ):
        if table.listing(dates).files:
            table.replace(table.read([]), dates)


def load_mart(lake: Lake, dates: Dates = ALL_DATES) -> list[date]:
    """Overwrite each date in the three mart tables with its stored Gold rows and return the dates."""
    batch_dates = require_dates(dates, lake.gold_quality.dates())

    def load_table(source: Table, target: Table) -> None:
        load_into(target, source.read_as_written(batch_dates), batch_dates)

    run_concurrently(
        lake.spark,
        partial(load_table, lake.gold_metrics, lake.mart_metrics),
        partial(load_table, lake.gold_skills, lake.mart_skills),
        partial(load_table, lake.gold_quality, lake.mart_quality),
    )
    return batch_dates


def load_into(target: Table, rows: DataFrame, dates: Sequence[date]) -> None:
    """Overwrite the dates in a mart table, adding ``loaded_at`` and conforming the rows to its schema."""
    target.replace(
        conform_to_schema(
            rows.withColumn("loaded_at", F.current_timestamp()), target.schema
        ),
        dates,
    )


def count_gold_rows(lake: Lake, dates: Sequence[date]) -> DataFrame:
    """Return ``metrics_rows``, ``skills_rows`` and ``quality_rows`` counts for each batch with stored Gold rows."""
    tables = {
        "metrics_rows": lake.gold_metrics,
        "skills_rows": lake.gold_skills,
        "quality_rows": lake.gold_quality,
    }
    indicator_dfs = [
        table.read(dates).select("batch_date", F.lit(1).alias(name))
        for name, table in tables.items()
    ]
    return (
        union_by_name(*indicator_dfs)
        .groupBy("batch_date")
        .agg(*(F.count(name).alias(name) for name in tables))
    )
