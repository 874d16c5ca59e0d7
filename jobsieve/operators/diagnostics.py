"""Root-cause reports over stored evaluation results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.numbers import score_mean
from jobsieve.judge.verdicts import PARSE_ERROR, UNAVAILABLE
from jobsieve.operators.feedback import low_scorers
from jobsieve.operators.grouping import number_rows, union_by_name
from jobsieve.operators.results import RESULT_KEY, has_issue
from jobsieve.settings import PASS_THRESHOLD


def degraded_stretches(
    results: DataFrame, pass_mark: float = PASS_THRESHOLD
) -> DataFrame:
    """Find periods of consecutive days on which more than half of a source's results failed."""
    daily_counts = results.groupBy("source", "batch_date").agg(
        F.count("*").alias("evaluated"),
        F.count_if(F.col("composite_score") < pass_mark).alias("low_quality"),
    )
    # Gaps and islands: each window partition has one row per day, so the date minus its row number
    # is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("source").orderBy("batch_date"))
    return (
        daily_counts.where(2 * F.col("low_quality") > F.col("evaluated"))
        .withColumn("stretch", F.date_sub("batch_date", row_number))
        .groupBy("source", "stretch")
        .agg(
            F.min("batch_date").alias("first_date"),
            F.max("batch_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("evaluated").alias("evaluated"),
            F.sum("low_quality").alias("low_quality"),
        )
        .drop("stretch")
    )


def reason_ranking(results: DataFrame, pass_mark: float = PASS_THRESHOLD) -> DataFrame:
    """Rank each source's failure reasons by frequency, separately for the rules and the LLM judge."""
    reasons_by_layer = F.create_map(
        F.lit("rules"), "rejection_reasons", F.lit("judge"), "llm_issues"
    )
    counts = (
        low_scorers(results, pass_mark)
        .select("source", F.explode(reasons_by_layer).alias("layer", "reasons"))
        .select("source", "layer", F.explode("reasons").alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("source", "layer", "reason")
        .agg(F.count("*").alias("occurrences"))
    )
    return number_rows(counts, ["source", "layer"], [F.desc("occurrences"), "reason"])


def failing_layers(results: DataFrame, pass_mark: float = PASS_THRESHOLD) -> DataFrame:
    """Summarize low-scoring results by source and the status of each scoring layer (passed, failed or absent)."""

    def layer_status(score_col: str) -> Column:
        score = F.col(score_col)
        return (
            F.when(score.isNull(), "absent")
            .when(score < pass_mark, "failed")
            .otherwise("passed")
        )

    return (
        low_scorers(results, pass_mark)
        .groupBy(
            "source",
            layer_status("heuristic_score").alias("rules"),
            layer_status("similarity_score").alias("similarity"),
            layer_status("llm_score").alias("judge"),
        )
        .agg(
            F.count("*").alias("records"),
            score_mean("composite_score").alias("avg_composite"),
        )
    )


def layer_agreement(results: DataFrame, pass_mark: float = PASS_THRESHOLD) -> DataFrame:
    """Measure agreement between rule and LLM scores per source, excluding unavailable or unparseable verdicts."""
    rule_score = F.col("heuristic_score")
    llm_score = F.col("llm_score")
    is_comparable = (
        rule_score.isNotNull()
        & llm_score.isNotNull()
        & ~has_issue(UNAVAILABLE)
        & ~has_issue(PARSE_ERROR)
    )
    rules_pass = rule_score >= pass_mark
    judge_pass = llm_score >= pass_mark
    # Compute the correlation manually because ``corr`` fails on a constant score in ANSI mode.
    both_vary = (F.min(rule_score) < F.max(rule_score)) & (
        F.min(llm_score) < F.max(llm_score)
    )
    correlation = F.try_divide(
        F.covar_pop(rule_score, llm_score),
        F.stddev_pop(rule_score) * F.stddev_pop(llm_score),
    )
    return (
        results.where(is_comparable)
        .groupBy("source")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(rules_pass & judge_pass).alias("both_pass"),
            F.count_if(rules_pass & ~judge_pass).alias("only_rules_pass"),
            F.count_if(~rules_pass & judge_pass).alias("only_judge_pass"),
            F.count_if(~rules_pass & ~judge_pass).alias("both_fail"),
            score_mean(F.abs(rule_score - llm_score)).alias("mean_abs_gap"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )


def pass_mark_sweep(
    results: DataFrame, pass_marks: Sequence[int] = (50, 60, 70, 80, 85)
) -> DataFrame:
    """Compute each batch's failure rate at every threshold in ``pass_marks``, in a single aggregation."""

    def threshold_metrics(pass_mark: int) -> Column:
        low_score = F.when(
            F.col("composite_score") < pass_mark, F.col("composite_score")
        )
        return F.struct(
            F.lit(pass_mark).alias("threshold"),
            F.count("*").alias("evaluated"),
            F.count(low_score).alias("low_quality"),
            (F.count(low_score) / F.count("*")).alias("low_share"),
            score_mean(low_score).alias("avg_low_score"),
        )

    batch_metrics = results.groupBy("batch_date").agg(
        F.array(*map(threshold_metrics, pass_marks)).alias("figures")
    )
    return batch_metrics.select("batch_date", F.inline("figures"))


def reconcile_scoring_coverage(silver: DataFrame, results: DataFrame) -> DataFrame:
    """Reconcile Silver batches with their results, counting postings unscored, scored repeatedly or missing a layer."""
    # Union both sides and count per key in one aggregation, to avoid join fan-out on duplicate keys.
    postings = silver.select(
        "batch_date", F.col("id").alias("record_id"), "country", "row_id"
    )
    # Safe to broadcast: there is at most one row per day.
    batch_results = results.join(
        F.broadcast(silver.select("batch_date").distinct()), "batch_date", "left_semi"
    )
    key_counts = (
        union_by_name(
            postings,
            batch_results.select(
                *RESULT_KEY, "result_id", "similarity_score", "llm_score"
            ),
        )
        .groupBy(*RESULT_KEY)
        .agg(
            F.count("row_id").alias("rows"),
            F.count("result_id").alias("results"),
            F.count("similarity_score").alias("similarity_scores"),
            F.count("llm_score").alias("verdicts"),
        )
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    result_count = F.col("results")
    return key_counts.groupBy("batch_date").agg(
        F.sum("rows").alias("postings"),
        sum_if("rows", result_count == 0).alias("unscored"),
        sum_if("rows", result_count > 1).alias("scored_repeatedly"),
        sum_if("rows", (result_count > 0) & (F.col("similarity_scores") == 0)).alias(
            "without_similarity"
        ),
        sum_if("rows", F.col("verdicts") > 0).alias("judged"),
        sum_if("results", F.col("rows") == 0).alias("orphan_results"),
    )
