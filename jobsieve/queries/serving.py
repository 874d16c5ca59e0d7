"""Serving queries for dashboards and API endpoints."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.operators import cleaning, serving
from jobsieve.queries.output import format_output
from jobsieve.settings import API_SOURCE
from jobsieve.sources.dataset import load


def quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return average layer scores and failure counts for the trailing week, overall and per source."""
    return serving.quality_metrics(
        serving.filter_trailing_period(load(spark, sf_dir, "evaluation_results"))
    )


def score_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count high, medium and low composite scores for the trailing week, overall and per source."""
    return serving.score_distribution(
        serving.filter_trailing_period(load(spark, sf_dir, "evaluation_results"))
    )


def skills_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten skills by mention count, overall and per country."""
    return serving.skills_ranking(load(spark, sf_dir, "mart_top_skills"))


def recent_feedback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most recent feedback runs."""
    recent_runs_df = serving.recent_feedback(load(spark, sf_dir, "feedback_history"))
    metric_cols = (
        "total_evaluated",
        "total_reprocessed",
        "avg_score_before",
        "top_reason",
    )
    return format_output(
        recent_runs_df, "history_id", "position", "feedback_run_date", *metric_cols
    )


def browse_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first page of US postings from the API source."""
    page_df = serving.browse(
        load(spark, sf_dir, "silver_postings"), source=API_SOURCE, country="US"
    )
    detail_cols = (
        "title",
        "company",
        "location",
        "salary_min",
        "salary_max",
        "seniority",
        "is_remote",
    )
    return page_df.select(
        "row_id", "batch_date", "id", "source", "country", *detail_cols
    )


def monitoring_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily running totals of processed, quarantined and rerouted records, and the rolling judge score."""
    cleaned_df = cleaning.clean(load(spark, sf_dir, "bronze_postings"))
    return serving.monitoring_counters(
        cleaned_df, load(spark, sf_dir, "evaluation_results")
    )
