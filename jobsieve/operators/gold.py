"""Gold aggregations over Silver postings: source metrics, top skills and the quality summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.instants import utc_date
from jobsieve.functions.numbers import finite_or_null, percentage
from jobsieve.functions.text import find_whole_words
from jobsieve.operators.grouping import lookup_join
from jobsieve.schemas import METRICS_GROUP
from jobsieve.settings import SKILLS


def metrics_by_source(silver: DataFrame) -> DataFrame:
    """Compute job, company, salary and remote metrics per batch, source, country and ingestion date."""
    grouped = _metric_inputs(silver).groupBy(*METRICS_GROUP)
    return _rounded_metrics(
        grouped.agg(
            F.count("*").alias("job_count"),
            F.count_distinct("company").alias("company_count"),
            F.avg("salary_min").alias("avg_salary_min"),
            F.avg("salary_max").alias("avg_salary_max"),
            F.stddev_samp("salary_min").alias("stddev_salary"),
            F.count_if("is_remote").alias("remote_count"),
        )
    )


def metric_parts(silver: DataFrame) -> DataFrame:
    """Compute partial aggregates per metrics group and company, which ``merge_partial_metrics`` can merge exactly."""
    return (
        _metric_inputs(silver)
        .groupBy(*METRICS_GROUP, "company")
        .agg(
            F.count("*").alias("job_count"),
            F.count_if("is_remote").alias("remote_count"),
            F.count("salary_min").alias("min_count"),
            F.sum("salary_min").alias("min_sum"),
            F.var_pop("salary_min").alias("min_variance"),
            F.count("salary_max").alias("max_count"),
            F.sum("salary_max").alias("max_sum"),
        )
    )


def merge_partial_metrics(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into the ``metrics_by_source`` result, regardless of how the postings were split."""
    totals = partials.groupBy(*METRICS_GROUP).agg(
        F.sum("job_count").alias("job_count"),
        F.count_distinct("company").alias("company_count"),
        F.try_divide(F.sum("min_sum"), F.sum("min_count")).alias("avg_salary_min"),
        F.try_divide(F.sum("max_sum"), F.sum("max_count")).alias("avg_salary_max"),
        F.sum("remote_count").alias("remote_count"),
    )
    # Sum the squared deviations within and between partials; a raw sum of squares risks catastrophic cancellation.
    mean_delta = F.try_divide("min_sum", "min_count") - F.col("avg_salary_min")
    squared_deviations = F.sum(
        F.col("min_count") * (F.col("min_variance") + mean_delta * mean_delta)
    )
    stddevs = (
        lookup_join(
            partials,
            totals.select(*METRICS_GROUP, "avg_salary_min"),
            list(METRICS_GROUP),
        )
        .groupBy(*METRICS_GROUP)
        .agg(
            F.sqrt(F.try_divide(squared_deviations, F.sum("min_count") - 1)).alias(
                "stddev_salary"
            )
        )
    )
    return _rounded_metrics(lookup_join(totals, stddevs, list(METRICS_GROUP)))


def skill_mentions(postings: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Explode each posting into one row per ``skill`` that appears as a whole word in its title."""
    return postings.withColumn(
        "skill", F.explode(find_whole_words(F.col("title"), skills))
    )


def top_skills(silver: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Count the titles that mention each skill, per batch, country and source, in a single scan."""
    return (
        skill_mentions(silver, skills)
        .groupBy("batch_date", "country", F.col("_source").alias("source"), "skill")
        .agg(F.count("*").alias("mention_count"))
    )


def quality_summary(silver: DataFrame) -> DataFrame:
    """Compute non-null rates, the seniority distribution and the remote rate per batch, as percentages."""
    conditions = {
        "pct_has_title": F.col("title").isNotNull(),
        "pct_has_company": F.col("company").isNotNull(),
        "pct_has_description": F.col("description").isNotNull(),
        "pct_has_salary": F.col("salary_min").isNotNull(),
        "pct_has_location": F.col("location").isNotNull(),
        "pct_senior": F.col("seniority") == "senior",
        "pct_mid": F.col("seniority") == "mid",
        "pct_junior": F.col("seniority") == "junior",
        "pct_remote": F.col("is_remote"),
    }
    return silver.groupBy("batch_date").agg(
        F.count("*").alias("total_records"),
        *(
            percentage(F.count_if(condition), F.count("*")).alias(name)
            for name, condition in conditions.items()
        ),
    )


def _metric_inputs(silver: DataFrame) -> DataFrame:
    return silver.withColumns(
        {
            "source": F.col("_source"),
            "ingestion_date": utc_date(F.col("ingested_at")),
            "salary_min": finite_or_null(F.col("salary_min")),
            "salary_max": finite_or_null(F.col("salary_max")),
        }
    )


def _rounded_metrics(metrics: DataFrame) -> DataFrame:
    def round_currency(name: str) -> Column:
        return F.round(name, 2).alias(name)

    return metrics.select(
        *METRICS_GROUP,
        "job_count",
        "company_count",
        round_currency("avg_salary_min"),
        round_currency("avg_salary_max"),
        round_currency("stddev_salary"),
        "remote_count",
        percentage(F.col("remote_count"), F.col("job_count"), scale=1).alias(
            "remote_pct"
        ),
    )
