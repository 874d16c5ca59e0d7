"""Queries for Gold aggregates, Silver profiling and data mart loads."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.operators import gold, profiling, sketches
from jobsieve.plans.daily import process_batches, backfill_late_files
from jobsieve.plans.gold import build_gold, load_mart
from jobsieve.queries.output import format_output
from jobsieve.sources.dataset import load
from jobsieve.sources.lake import Lake
from jobsieve.streaming.replay import split


def silver_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write Silver, build the three Gold tables from it, and return the stored metrics by source."""
    lake = Lake.scratch(spark)
    lake.silver.replace(load(spark, sf_dir, "silver_postings"))
    build_gold(lake.silver.read(), lake)
    return lake.gold_metrics.read()


def gold_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load newly built Gold tables into a prepopulated mart and return its updated skills table."""
    lake = Lake.scratch(spark)
    lake.mart_skills.replace(load(spark, sf_dir, "mart_top_skills"))
    load_mart(lake, build_gold(load(spark, sf_dir, "silver_postings"), lake))
    return lake.mart_skills.read().drop("loaded_at")


def daily_processing_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process every batch from Bronze through Gold and return its row counts and quality gate result."""
    return process_batches(load(spark, sf_dir, "bronze_postings"), Lake.scratch(spark))


def restate_late_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest files in two groups with overlapping dates, backfill after each, and return the mart metrics."""
    lake = Lake.scratch(spark)
    for files_df in split(load(spark, sf_dir, "bronze_files"), "object_key", 2):
        backfill_late_files(files_df, lake)
    return format_output(lake.mart_metrics.read().drop("loaded_at"))


def metrics_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume, salary and remote metrics by source from Silver without storing them."""
    return gold.metrics_by_source(load(spark, sf_dir, "silver_postings"))


def top_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the titles that mention each skill, per batch, country and source."""
    return gold.top_skills(load(spark, sf_dir, "silver_postings"))


def quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fill rates, seniority distribution and remote percentage per batch."""
    return gold.quality_summary(load(spark, sf_dir, "silver_postings"))


def completeness_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return postings whose completeness is far below their batch average."""
    return profiling.completeness_outliers(load(spark, sf_dir, "silver_postings"))


def quality_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag fill rate drift per batch and field, using the previous week as the baseline."""
    return profiling.fill_rate_drift(load(spark, sf_dir, "silver_postings"))


def salary_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate salary percentiles per country and seniority to sanity-check the means and the salary cap."""
    return sketches.salary_percentiles(load(spark, sf_dir, "silver_postings"))
