"""Mart queries for dashboards and API endpoints."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.numbers import rounded_ratio, score_sum
from jobsieve.operators.feedback import low_scorers
from jobsieve.operators.grouping import top_n_per_group, join_summaries, union_by_name
from jobsieve.schemas import LAYER_SCORES
from jobsieve.settings import HIGH_QUALITY_THRESHOLD, PASS_THRESHOLD


def filter_trailing_period(
    results: DataFrame,
    lookback_days: int = 7,
    as_of_date: date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Keep results from ``lookback_days`` before ``as_of_date`` (default: the latest batch date) onward."""
    # A literal date enables partition pruning and row group skipping.
    as_of_date = as_of_date or results.agg(F.max("batch_date")).first()[0]
    recent_df = results.where(
        F.col("batch_date") >= F.date_sub(F.lit(as_of_date), lookback_days)
    )
    return recent_df if source is None else recent_df.where(F.col("source") == source)


def quality_metrics(results: DataFrame, pass_mark: float = PASS_THRESHOLD) -> DataFrame:
    """Compute mean layer scores and failure counts per source, plus a grand total row with a null source."""
    sums = {f"{name}_sum": score_sum(name) for name in LAYER_SCORES}
    counts = {f"{name}_count": F.count(name) for name in LAYER_SCORES}
    row_counts = {
        "total_evaluated": F.count("*"),
        "below_threshold": F.count_if(F.col("composite_score") < pass_mark),
    }
    means = [
        rounded_ratio(F.col(f"{name}_sum"), F.col(f"{name}_count"))
        .cast("double")
        .alias(f"avg_{name.removesuffix('_score')}")
        for name in LAYER_SCORES
    ]
    return _per_source_and_overall(results, {**sums, **counts, **row_counts}).select(
        "source", *means, *row_counts
    )


def score_distribution(
    results: DataFrame, pass_mark: float = PASS_THRESHOLD
) -> DataFrame:
    """Count high, medium and low composite scores per source, plus a grand total row with a null source."""
    score = F.col("composite_score")
    bucket_counts = {
        "high": F.count_if(score >= HIGH_QUALITY_THRESHOLD),
        "medium": F.count_if((score >= pass_mark) & (score < HIGH_QUALITY_THRESHOLD)),
        "low": F.count_if(score < pass_mark),
    }
    return _per_source_and_overall(results, bucket_counts)


def skills_ranking(
    skills: DataFrame, limit: int = 10, country: str | None = None
) -> DataFrame:
    """Rank the top skills by all-time mentions, both overall (``scope`` 'all') and per country.

    If ``country`` is given (case-insensitive), only that country's ranking is returned.
    """
    totals = skills.groupBy("country", "skill").agg(
        F.sum("mention_count").alias("total_mentions")
    )
    by_country = totals.where(F.col("country") != "").withColumns(
        {"scope": F.lit("country"), "list": totals.country}
    )
    if country is None:
        candidates = union_by_name(totals.withColumn("scope", F.lit("all")), by_country)
    else:
        candidates = by_country.where(F.col("country") == country.upper())
    ranked_df = top_n_per_group(
        candidates, ["list"], [F.desc("total_mentions"), "skill", "country"], limit
    )
    return ranked_df.select("scope", "country", "skill", "total_mentions", "position")


def recent_feedback(history: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest feedback runs, with ``position`` 1 for the most recent."""
    sort_order = [F.desc("feedback_run_date"), F.desc("history_id")]
    latest_runs = history.orderBy(*sort_order).limit(limit)
    return latest_runs.withColumn(
        "position", F.row_number().over(Window.orderBy(*sort_order))
    )


def browse(
    silver: DataFrame,
    source: str | None = None,
    country: str | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """Return a page of cleaned postings ordered by ``row_id``, optionally filtered by source and country."""
    postings = silver.withColumnRenamed("_source", "source")
    for name, value in (("source", source), ("country", country)):
        if value is not None:
            postings = postings.where(F.col(name) == value)
    return postings.orderBy("row_id", "batch_date").offset(offset).limit(limit)


def monitoring_counters(
    cleaned_df: DataFrame,
    results: DataFrame,
    lookback_days: int = 7,
    pass_mark: float = PASS_THRESHOLD,
) -> DataFrame:
    """Compute daily running totals of processed, quarantined and reprocessed records, and the rolling judge score."""
    input_counts = cleaned_df.groupBy("batch_date").agg(
        F.count("*").alias("processed"), F.count("rejection_reason").alias("failed")
    )
    # Pre-aggregate failures by id and date, and deduplicate the cleaned ids, so a hot key cannot skew the join.
    failures = (
        low_scorers(results, pass_mark)
        .groupBy(F.col("record_id").alias("id"), "batch_date")
        .count()
    )
    reprocessed_counts = (
        failures.join(cleaned_df.select("id").distinct(), "id")
        .groupBy("batch_date")
        .agg(F.sum("count").alias("reprocessed"))
    )
    judge_totals = results.groupBy("batch_date").agg(
        score_sum("llm_score").alias("judge_sum"),
        F.count("llm_score").alias("judge_count"),
    )
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    by_day = Window.orderBy(F.unix_date("batch_date"))
    cumulative = by_day.rangeBetween(Window.unboundedPreceding, 0)
    rolling = by_day.rangeBetween(-lookback_days, 0)
    judge_mean = F.try_divide(
        F.sum("judge_sum").over(rolling).cast("double"),
        F.sum("judge_count").over(rolling),
    )
    return join_summaries(
        ["batch_date"], input_counts, reprocessed_counts, judge_totals
    ).select(
        F.col("batch_date").alias("metric_date"),
        *(
            F.coalesce(F.sum(name).over(cumulative), F.lit(0)).alias(f"{name}_total")
            for name in ("processed", "failed", "reprocessed")
        ),
        judge_mean.alias("llm_score_avg"),
    )


def stage_durations(
    audit: DataFrame, bounds: Sequence[float] = (1, 10, 60, 600, 3_600, 86_400)
) -> DataFrame:
    """Build a cumulative histogram per stage, counting the audited ``runs`` that took at most ``seconds``."""
    bucketed_df = audit.withColumn(
        "seconds", F.explode(F.lit([float(bound) for bound in bounds]))
    )
    run_count = F.count_if(F.col("duration_secs") <= F.col("seconds")).alias("runs")
    return (
        bucketed_df.groupBy("stage", "seconds")
        .agg(run_count)
        .orderBy("stage", "seconds")
    )


def _per_source_and_overall(
    results: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute additive aggregates per non-null source, plus a grand total row that is present even for empty input."""
    per_source = results.groupBy("source").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    zero_row = results.sparkSession.range(1).select(
        *(F.lit(0).alias(name) for name in aggregates)
    )
    rollup_keys = F.array_distinct(F.array("source", F.lit(None)))
    return (
        union_by_name(per_source.withColumn("source", F.explode(rollup_keys)), zero_row)
        .groupBy("source")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
