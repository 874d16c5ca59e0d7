"""Approximate aggregations using mergeable sketches, whose size is fixed regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.numbers import finite_or_null

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct companies and posting ids per source, by day, by week and overall.

    Raw rows are aggregated into daily sketches once. Weekly and overall counts merge those sketches,
    since distinct counts are not additive.
    """

    def build_sketch(value: Column) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
        )

    daily_sketches = bronze.groupBy(F.col("_source").alias("source"), "run_date").agg(
        F.count("*").alias("raw_rows"),
        build_sketch(F.trim("company")).alias("companies"),
        build_sketch(F.col("id")).alias("postings"),
    )
    starts = {
        "day": F.col("run_date"),
        "week": F.trunc("run_date", "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("source", "grain", "period_start")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies"),
            F.hll_sketch_estimate(F.hll_union_agg("postings")).alias("postings"),
        )
    )


def salary_percentiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate ``salary_max`` percentiles per country and seniority, each within ``rank_error`` of its true rank."""
    salaries = silver.withColumn("salary", finite_or_null(F.col("salary_max"))).where(
        F.col("salary").isNotNull()
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("salary", quantiles, round(1 / rank_error))
    return salaries.groupBy("country", "seniority").agg(
        F.count("*").alias("salaries"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def frequent_issues(verdicts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find judge issues that make up at least ``min_share`` of all issues, ignoring case and surrounding spaces.

    Free text has a long tail, so it is counted with a frequent-items sketch to avoid shuffling it. The count
    error is below ``min_share / 20`` of the total, and no issue with a share below ``min_share / 2`` is reported.
    """
    entries = verdicts.where("parsed").select(F.explode("issues").alias("entry"))
    issues = entries.select(F.lower(F.trim("entry")).alias("issue")).where(
        F.col("issue") != ""
    )
    k = F.lit(round(2 / min_share))
    max_items_tracked = F.lit(round(100 / min_share))
    top_k_df = issues.agg(
        F.count("*").alias("entries"),
        F.call_function("approx_top_k", F.col("issue"), k, max_items_tracked).alias(
            "top"
        ),
    )
    return (
        top_k_df.select("entries", F.inline("top").alias("issue", "occurrences"))
        .where(F.col("occurrences") >= 0.75 * min_share * F.col("entries"))
        .drop("entries")
    )
