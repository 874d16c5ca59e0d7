"""Data profiling for postings: completeness outliers, fill-rate drift, and source and company summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.numbers import finite_or_null, score_mean
from jobsieve.operators import cleaning, rules
from jobsieve.operators.grouping import keep_highest, join_summaries
from jobsieve.operators.quantiles import median, rank_values
from jobsieve.settings import PASS_THRESHOLD, ScoringRules
from jobsieve.sources.scratch import materialize

PROFILED_FIELDS = ("title", "company", "description", "salary_min", "location")
OPTIONAL_FIELDS = ("company", "salary_min", "location")


def completeness_outliers(
    silver: DataFrame, fields: Sequence[str] = PROFILED_FIELDS, min_gap: int = 30
) -> DataFrame:
    """Return postings whose non-null field rate is at least ``min_gap`` percentage points below the batch mean."""
    filled_count = sum(F.col(name).isNotNull().cast("int") for name in fields)
    batch_totals = silver.groupBy("batch_date").agg(
        F.count("*").alias("_rows"), F.sum(filled_count).alias("_filled")
    )
    batch_size = F.col("_rows")
    batch_filled_count = F.col("_filled")
    # The broadcast has only one row per day. Integer arithmetic keeps the gap comparison exact.
    return (
        silver.join(F.broadcast(batch_totals), "batch_date")
        .where(
            100 * (batch_filled_count - filled_count * batch_size)
            >= min_gap * len(fields) * batch_size
        )
        .select(
            "row_id",
            "batch_date",
            "id",
            F.round(100 * filled_count / len(fields)).cast("int").alias("field_pct"),
            (100 * batch_filled_count / (len(fields) * batch_size)).alias("batch_pct"),
            F.array_compact(
                F.array(*(F.when(F.isnull(name), name) for name in fields))
            ).alias("missing_fields"),
        )
    )


def fill_rate_drift(
    silver: DataFrame,
    fields: Sequence[str] = OPTIONAL_FIELDS,
    lookback_days: int = 7,
    tolerance: int = 10,
) -> DataFrame:
    """Compare each field's fill rate per batch with its baseline over the preceding ``lookback_days``.

    ``drifted`` is set when the two differ by more than ``tolerance`` percentage points.
    """
    counts = silver.groupBy("batch_date").agg(
        F.count("*").alias("rows"), *(F.count(name).alias(name) for name in fields)
    )
    daily_counts = counts.unpivot(
        ["batch_date", "rows"], list(fields), "field", "filled"
    )
    baseline_window = (
        Window.partitionBy("field")
        .orderBy(F.unix_date("batch_date"))
        .rangeBetween(-lookback_days, -1)
    )
    rows, filled = F.col("rows"), F.col("filled")
    baseline_rows = F.sum(rows).over(baseline_window)
    baseline_filled = F.sum(filled).over(baseline_window)
    # Cross-multiply as decimals to keep the comparison exact and avoid overflow on large counts.
    rows_decimal = rows.cast("decimal(16,0)")
    baseline_rows_decimal = baseline_rows.cast("decimal(16,0)")
    scaled_gap = F.abs(filled * baseline_rows_decimal - baseline_filled * rows_decimal)
    return daily_counts.select(
        "batch_date",
        "field",
        (100 * filled / rows).alias("filled_pct"),
        (100 * baseline_filled / baseline_rows).alias("baseline_pct"),
        F.coalesce(
            100 * scaled_gap > tolerance * rows_decimal * baseline_rows_decimal,
            F.lit(False),
        ).alias("drifted"),
    )


def source_scorecard(
    cleaned: DataFrame,
    scoring_rules: ScoringRules = ScoringRules(),
    pass_mark: float = PASS_THRESHOLD,
) -> DataFrame:
    """Count each source's raw, rejected, duplicate and scored rows, and summarize its heuristic scores."""
    # Score the fields in a single pass over the text, so that downstream shuffles exclude the text columns.
    field_scores = materialize(
        rules.with_field_scores(cleaned, scoring_rules).select(
            "row_id",
            "batch_date",
            F.col("id").alias("record_id"),
            F.col("_source").alias("source"),
            "country",
            "ingested_at",
            "rejection_reason",
            "completeness",
            "consistency",
            "field_issues",
        )
    )
    ingestion_counts = field_scores.groupBy("source").agg(
        F.count("*").alias("raw_rows"),
        *cleaning.rejection_counts(),
        F.count("rejection_reason").alias("rejected")
    )
    latest = keep_highest(
        cleaning.valid(field_scores),
        ["batch_date", "record_id", "country"],
        ["ingested_at", "row_id"],
    )
    scores = rules.with_rule_score(rules.with_uniqueness(latest), scoring_rules)
    quality_metrics = scores.groupBy("source").agg(
        F.count("*").alias("scored"),
        score_mean("heuristic_score").alias("avg_heuristic"),
        F.count_if(F.col("heuristic_score") < pass_mark).alias("below_threshold"),
    )
    return (
        join_summaries(["source"], ingestion_counts, quality_metrics)
        .fillna(0, ["scored", "below_threshold"])
        .select(
            "source",
            "raw_rows",
            "missing_title",
            "missing_description",
            "extreme_salary",
            (F.col("raw_rows") - F.col("rejected") - F.col("scored")).alias(
                "duplicates_dropped"
            ),
            "scored",
            "avg_heuristic",
            "below_threshold",
        )
    )


def company_profile(cleaned: DataFrame) -> DataFrame:
    """Summarize each company's raw rows, distinct ids, active days, rejections and exact median ``salary_min``."""
    counts = cleaned.groupBy("company").agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("batch_date").alias("days_seen"),
        F.count("rejection_reason").alias("rejected"),
    )
    id_counts = cleaned.groupBy("company").agg(
        F.count_distinct("id").alias("distinct_ids")
    )
    ranked_salaries = rank_values(
        cleaning.valid(cleaned), ["company"], finite_or_null(F.col("salary_min"))
    )
    median_salaries = ranked_salaries.groupBy("company").agg(
        median().alias("median_salary_min")
    )
    return join_summaries(["company"], counts, id_counts, median_salaries).select(
        "company",
        "raw_rows",
        "distinct_ids",
        "days_seen",
        "rejected",
        "median_salary_min",
    )
