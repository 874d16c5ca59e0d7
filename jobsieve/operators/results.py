"""Build and update evaluation results: the three layer scores and the composite score of each posting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.numbers import rounded_mean, rounded_ratio
from jobsieve.functions.text import string_array_literal
from jobsieve.judge.verdicts import UNAVAILABLE, VERDICT_FIELDS
from jobsieve.operators.grouping import keep_highest, keep_lowest, lookup_join
from jobsieve.schemas import FINDINGS, LAYER_SCORES, RESULTS, SCORE, STORED_RESULTS
from jobsieve.settings import NEUTRAL_SCORE, PASS_THRESHOLD, LayerWeights

RESULT_KEY = ("batch_date", "record_id", "country")
RELEASED = "released"

_ROW_KEY = ["batch_date", "row_id"]
_COLUMNS_WITHOUT_ID = [name for name in STORED_RESULTS if name != "result_id"]
# Result ids are unique for up to this many tasks in a write.
_MAX_PARTITIONS = 2**20


def is_failing_score(score: Column, pass_mark: float = PASS_THRESHOLD) -> Column:
    """Return whether a score is below ``pass_mark``. Null scores return false."""
    return F.coalesce(score < pass_mark, F.lit(False))


def has_issue(issue: str) -> Column:
    """Return whether ``llm_issues`` contains an exact match for ``issue``. Never returns null."""
    return F.coalesce(F.array_contains("llm_issues", issue), F.lit(False))


def composite_score(weights: LayerWeights = LayerWeights()) -> Column:
    """Compute the weighted sum of all three layers. A null rule score defaults to neutral, a null similarity to 100."""
    weighted_sum = (
        F.coalesce("heuristic_score", F.lit(NEUTRAL_SCORE)) * weights.heuristic
        + F.coalesce("similarity_score", F.lit(100)) * weights.similarity
        + F.col("llm_score") * weights.judge
    )
    return F.round(weighted_sum, 2).cast(SCORE)


def from_rule_scores(rule_scores: DataFrame) -> DataFrame:
    """Build results from the rule layer only. ``result_id`` is assigned on write."""
    return rule_scores.withColumns(
        {
            "similarity_score": F.lit(None).cast(SCORE),
            "llm_score": F.lit(None).cast(SCORE),
            "composite_score": F.col("heuristic_score"),
            "llm_issues": string_array_literal(),
            "llm_suggestions": string_array_literal(),
            "evaluated_at": F.current_timestamp(),
        }
    ).select(*_COLUMNS_WITHOUT_ID)


def from_layers(
    rule_scores: DataFrame,
    similarity: DataFrame,
    verdicts: DataFrame,
    weights: LayerWeights = LayerWeights(),
) -> DataFrame:
    """Join the three layers into one result per posting. Unjudged postings fall back to their rule score."""
    joined_df = rule_scores.join(
        similarity.select(*_ROW_KEY, "similarity_score"), _ROW_KEY, "left"
    ).join(verdicts.select(*_ROW_KEY, *VERDICT_FIELDS), _ROW_KEY, "left")
    return joined_df.withColumns(
        {
            "llm_score": F.col("llm_score").cast(SCORE),
            "composite_score": F.coalesce(composite_score(weights), "heuristic_score"),
            "llm_issues": F.coalesce("llm_issues", string_array_literal()),
            "llm_suggestions": F.coalesce("llm_suggestions", string_array_literal()),
            "evaluated_at": F.current_timestamp(),
        }
    ).select(*_COLUMNS_WITHOUT_ID)


def with_result_ids(results: DataFrame, above: int) -> DataFrame:
    """Assign each result a unique ``result_id`` greater than ``above`` without a shuffle. Ids are not consecutive."""
    # Sort so that a retried task generates the same ids.
    indexed_df = results.sortWithinPartitions(*_ROW_KEY).withColumn(
        "result_id", F.monotonically_increasing_id()
    )
    partition_id = F.shiftright("result_id", 33)
    row_offset = F.col("result_id") % 2**33
    return indexed_df.withColumn(
        "result_id", above + 1 + row_offset * _MAX_PARTITIONS + partition_id
    )


def decide_release(
    silver: DataFrame, results: DataFrame, pass_mark: float = PASS_THRESHOLD
) -> DataFrame:
    """Join each posting to its latest result, if any, and add ``decision``: released, failed or unscored."""
    scores = results.select(
        *RESULT_KEY, "result_id", "evaluated_at", *LAYER_SCORES, *FINDINGS
    )
    latest_df = keep_highest(
        scores, RESULT_KEY, ["evaluated_at", "result_id"]
    ).withColumnRenamed("record_id", "id")
    score = F.col("composite_score")
    decision = (
        F.when(score.isNull(), "unscored")
        .when(score < pass_mark, "failed")
        .otherwise(RELEASED)
    )
    return lookup_join(silver, latest_df, ["batch_date", "id", "country"]).withColumn(
        "decision", decision
    )


def apply_similarity(results: DataFrame, similarity: DataFrame) -> DataFrame:
    """Update ``similarity_score`` on matching results, leaving all other columns unchanged."""
    updates = (
        similarity.where(F.col("similarity_score").isNotNull())
        .groupBy("batch_date", F.col("id").alias("record_id"), "country")
        .agg(F.min("similarity_score").alias("_fresh"))
    )
    joined_df = lookup_join(results, updates, RESULT_KEY)
    return joined_df.withColumn(
        "similarity_score", F.coalesce("_fresh", "similarity_score")
    ).drop("_fresh")


def apply_verdicts(
    results: DataFrame, verdicts: DataFrame, weights: LayerWeights = LayerWeights()
) -> DataFrame:
    """Update the verdict columns on matching results and recompute their composite score."""
    lowest_verdicts = keep_lowest(
        verdicts.select(*RESULT_KEY, *VERDICT_FIELDS), RESULT_KEY, VERDICT_FIELDS
    )
    updates = lowest_verdicts.select(
        *RESULT_KEY, F.struct(*VERDICT_FIELDS).alias("_fresh")
    )
    has_update = F.col("_fresh").isNotNull()

    def update_if_matched(name: str, value: Column) -> Column:
        return F.when(has_update, value.cast(RESULTS[name])).otherwise(F.col(name))

    return (
        lookup_join(results, updates, RESULT_KEY)
        .withColumns(
            {
                name: update_if_matched(name, F.col("_fresh")[name])
                for name in VERDICT_FIELDS
            }
        )
        .withColumn(
            "composite_score",
            update_if_matched("composite_score", composite_score(weights)),
        )
        .drop("_fresh")
    )


def mark_updated(results: DataFrame, postings: DataFrame) -> DataFrame:
    """Add an ``updated`` flag that is true for results matching one of the merged ``postings``."""
    updated_keys = postings.select(*RESULT_KEY, F.lit(True).alias("updated")).distinct()
    return lookup_join(results, updated_keys, RESULT_KEY).fillna(False, "updated")


def with_blended_score(
    results: DataFrame, weights: LayerWeights = LayerWeights()
) -> DataFrame:
    """Add ``blended_score``, the weighted mean of the layers that scored the posting, and their count as ``layers``.

    Unlike the composite score, it excludes the neutral fallback score used when the judge is unavailable.
    """
    scores = [
        (F.col("heuristic_score"), weights.heuristic),
        (F.col("similarity_score"), weights.similarity),
        (F.when(~has_issue(UNAVAILABLE), F.col("llm_score")), weights.judge),
    ]
    weighted_sum = sum(F.coalesce(score, F.lit(0)) * weight for score, weight in scores)
    total_weight = sum(
        score.isNotNull().cast("int") * weight for score, weight in scores
    )
    return results.withColumns(
        {
            "layers": sum(score.isNotNull().cast("int") for score, _ in scores),
            "blended_score": rounded_ratio(weighted_sum, total_weight).cast(SCORE),
        }
    )


def summarize(results: DataFrame) -> DataFrame:
    """Aggregate records scored, semantic duplicates flagged and the mean judge score per batch."""
    return results.groupBy("batch_date").agg(
        F.count("heuristic_score").alias("records_scored"),
        F.count_if(F.col("similarity_score") < 100).alias("duplicates_flagged"),
        F.coalesce(rounded_mean("llm_score"), F.lit(0.0)).alias("llm_avg_score"),
    )
