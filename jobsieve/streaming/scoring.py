"""Streaming queries over Silver postings, judge calls and evaluation results.

State that grows with the number of postings is kept in date-partitioned tables instead of the state store. This
allows arbitrarily late data, and partitions that receive no new rows add no processing cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsieve.functions.numbers import score_mean
from jobsieve.judge import verdicts
from jobsieve.operators import feedback, gold, results, rules
from jobsieve.operators.grouping import lookup_join
from jobsieve.plans.batches import distinct_dates
from jobsieve.plans.ingestion import find_bronze_records
from jobsieve.schemas import JUDGE_CALLS
from jobsieve.settings import PASS_THRESHOLD, LayerWeights, ScoringRules
from jobsieve.sources.lake import Lake
from jobsieve.streaming import runner


def maintain_gold_metrics(
    silver: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain exact ``metrics_by_source`` values from partial aggregates, without rescanning postings."""

    def update_metrics(postings: DataFrame, label: str) -> None:
        dates = distinct_dates(postings)
        lake.gold_metric_parts.append(gold.metric_parts(postings), label)
        lake.gold_metrics.replace(
            gold.merge_partial_metrics(lake.gold_metric_parts.read(dates)), dates, label
        )

    input_columns = (
        "batch_date",
        "_source",
        "country",
        "ingested_at",
        "company",
        "salary_min",
        "salary_max",
        "is_remote",
    )
    return runner.start(
        silver.select(*input_columns), lake, "gold_metrics", update_metrics, every
    )


def maintain_rule_scores(
    silver: DataFrame,
    lake: Lake,
    scoring: ScoringRules = ScoringRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming postings, and correct stored scores when a new row becomes the first occurrence of its id."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        def merge_and_rescore(existing: DataFrame) -> DataFrame:
            retained_df = existing.select(*batch_df.columns).join(
                batch_df, ["batch_date", "row_id"], "left_anti"
            )
            return rules.with_rule_score(
                rules.with_uniqueness(retained_df.unionByName(batch_df)), scoring
            )

        lake.rule_scores.upsert(
            batch_df.select("batch_date", "record_id"),
            merge_and_rescore,
            distinct_dates(batch_df),
            label,
        )

    return runner.start(
        rules.field_scores(silver, scoring), lake, "rule_scores", upsert_batch, every
    )


def merge_judge_calls(
    calls: DataFrame,
    lake: Lake,
    weights: LayerWeights = LayerWeights(),
    every: str | None = None,
) -> StreamingQuery:
    """Apply verdicts to stored results as judge calls are logged. A preferred call supersedes an earlier one."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        dates = distinct_dates(batch_df)
        keys = batch_df.select(*verdicts.CALL_POSTING_KEY).distinct()
        lake.chosen_calls.upsert(
            keys,
            lambda existing: verdicts.select_preferred_calls(
                existing.unionByName(batch_df)
            ),
            dates,
            label,
        )
        verdicts_df = verdicts.to_posting_verdicts(
            lookup_join(lake.chosen_calls.read(dates), keys, keys.columns, "left_semi")
        )
        lake.results.upsert(
            keys,
            lambda existing: results.apply_verdicts(existing, verdicts_df, weights),
            dates,
            label,
        )

    return runner.start(
        calls.select(*JUDGE_CALLS), lake, "judge_calls", upsert_batch, every
    )


def route_low_scorers(
    scored: DataFrame,
    lake: Lake,
    pass_mark: float = PASS_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Enqueue the original Bronze record for reprocessing as soon as a result scores below ``pass_mark``."""

    def enqueue_batch(failing_df: DataFrame, label: str) -> None:
        if not failing_df.isEmpty():
            bronze_records = find_bronze_records(
                lake, feedback.failing_ids(failing_df, pass_mark)
            )
            lake.queue.append(
                feedback.build_queue_records(failing_df, bronze_records, pass_mark),
                label,
            )

    return runner.start(
        feedback.low_scorers(scored, pass_mark),
        lake,
        "low_scorers",
        enqueue_batch,
        every,
    )


def maintain_quality_windows(
    scored: DataFrame,
    lake: Lake,
    period: int = 7,
    pass_mark: float = PASS_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain sliding-window quality metrics per source, with one state row per window and source.

    Each window covers its end date and the preceding ``period`` days.
    """
    window_ends = F.sequence("batch_date", F.date_add("batch_date", period))
    window_metrics = (
        scored.withColumn("window_end", F.explode(window_ends))
        .groupBy("window_end", "source")
        .agg(
            F.count("*").alias("total_evaluated"),
            F.count_if(F.col("composite_score") < pass_mark).alias("below_threshold"),
            score_mean("composite_score").alias("avg_composite"),
            score_mean("llm_score").alias("avg_llm"),
        )
    )
    return runner.start_upsert_stream(
        window_metrics,
        ["window_end", "source"],
        lake.quality_windows,
        lake,
        "quality",
        every,
    )
