"""Scoring layer 1: completeness, consistency and uniqueness, as column expressions using exact decimal arithmetic."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.json_text import is_object, read_fields
from jobsieve.functions.numbers import rounded_mean, rounded_ratio
from jobsieve.functions.text import is_blank, strip, string_array_literal
from jobsieve.operators.grouping import keep_lowest
from jobsieve.schemas import POSTING_FIELDS, RULE_SCORES, SCORE
from jobsieve.settings import (
    HIGH_QUALITY_THRESHOLD,
    NEUTRAL_SCORE,
    PASS_THRESHOLD,
    ScoringRules,
)

# Strings that upstream tools write in place of null.
PLACEHOLDERS = ("", "nan", "None")
DUPLICATE_ID = "duplicate_id_in_batch"
INVALID_BODY = "invalid_body"


class Violation(NamedTuple):
    found: Column
    issue: Column
    penalty: Decimal


class ConsistencyCheck(NamedTuple):
    """A consistency check that reports the first matching violation for each row it applies to."""

    applies: Column
    violations: list[Violation]

    def outcome(self) -> Column:
        """Return an ``(issue, penalty)`` struct, or null if the check does not apply. A pass has a null issue."""

        def build_outcome(issue: Column, penalty: Decimal) -> Column:
            return F.struct(
                issue.alias("issue"),
                F.lit(penalty).cast("decimal(6,4)").alias("penalty"),
            )

        outcomes = [
            F.when(v.found, build_outcome(v.issue, v.penalty)) for v in self.violations
        ]
        return F.when(
            self.applies,
            F.coalesce(
                *outcomes, build_outcome(F.lit(None).cast("string"), Decimal(0))
            ),
        )


def consistency_checks(rules: ScoringRules = ScoringRules()) -> list[ConsistencyCheck]:
    """Build the salary range, URL, title length and country code checks, in the order their issues are reported."""
    salary_min, salary_max, url, title, country = map(
        F.col, ("salary_min", "salary_max", "redirect_url", "title", "country")
    )
    title_length = F.length(strip(title))
    is_unknown_country = ~F.upper(country).isin(*rules.known_countries)
    return [
        ConsistencyCheck(
            salary_min.isNotNull()
            & salary_max.isNotNull()
            & ~F.isnan(salary_min)
            & ~F.isnan(salary_max),
            [
                Violation(
                    F.least(salary_min, salary_max) < 0,
                    F.lit("negative_salary"),
                    rules.salary_penalty,
                ),
                Violation(
                    salary_min > salary_max,
                    F.lit("salary_min_exceeds_max"),
                    rules.salary_penalty,
                ),
            ],
        ),
        ConsistencyCheck(
            ~is_blank(url),
            [
                Violation(
                    ~url.startswith("http"),
                    F.lit("invalid_url_format"),
                    rules.url_penalty,
                )
            ],
        ),
        ConsistencyCheck(
            title_length > 0,
            [
                Violation(
                    title_length < rules.min_title_length,
                    F.lit("title_too_short"),
                    rules.short_title_penalty,
                ),
                Violation(
                    title_length > rules.max_title_length,
                    F.lit("title_too_long"),
                    rules.long_title_penalty,
                ),
            ],
        ),
        ConsistencyCheck(
            ~is_blank(country),
            [
                Violation(
                    is_unknown_country,
                    F.concat(F.lit("unknown_country_"), country),
                    rules.country_penalty,
                )
            ],
        ),
    ]


def with_completeness(
    postings: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add ``completeness``, the total points for non-null, non-placeholder fields, and ``completeness_issues``."""
    fields_by_issue = {
        f"missing_{name}": (name, points) for name, points in rules.field_points
    }
    issue_exprs = [
        F.when(F.col(name).isNull() | strip(F.col(name)).isin(*PLACEHOLDERS), issue)
        for issue, (name, _) in fields_by_issue.items()
    ]
    point_exprs = [
        F.when(F.array_contains("completeness_issues", issue), 0).otherwise(points)
        for issue, (_, points) in fields_by_issue.items()
    ]
    checked_df = postings.withColumn(
        "completeness_issues", _compact_issues(*issue_exprs)
    )
    return checked_df.withColumn("completeness", sum(point_exprs).cast(SCORE))


def with_consistency(
    postings: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add ``consistency``, the unpenalized percentage of the applicable ``checks``, and ``consistency_issues``."""
    outcomes = {
        f"_check_{index}": check.outcome()
        for index, check in enumerate(consistency_checks(rules))
    }
    check_count = sum(F.col(name).isNotNull().cast("int") for name in outcomes)
    total_penalty = sum(
        F.coalesce(F.col(name)["penalty"], F.lit(Decimal(0))) for name in outcomes
    )
    penalized_score = F.greatest(
        rounded_ratio((check_count - total_penalty) * 100, check_count), F.lit(0)
    )
    scored_df = postings.withColumns(outcomes).withColumns(
        {
            "checks": check_count,
            "consistency": F.when(total_penalty == 0, 100)
            .otherwise(penalized_score)
            .cast(SCORE),
            "consistency_issues": _compact_issues(
                *(F.col(name)["issue"] for name in outcomes)
            ),
        }
    )
    return scored_df.drop(*outcomes)


def with_field_scores(
    postings: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add the row-level scores (completeness and consistency) and their combined issues as ``field_issues``."""
    scored_df = with_consistency(with_completeness(postings, rules), rules)
    return scored_df.withColumn(
        "field_issues", F.concat("completeness_issues", "consistency_issues")
    )


def with_uniqueness(scores: DataFrame) -> DataFrame:
    """Add ``uniqueness``: 100 for the first row per batch and ``record_id``, ordered by country; 0 for duplicates."""
    keys_df = scores.select("batch_date", "record_id", "country", "row_id")
    deduped_df = keep_lowest(
        keys_df, ["batch_date", "record_id"], ["country", "row_id"]
    )
    # Join on row_id rather than record_id to avoid skew from hot or null ids.
    first_row_scores = deduped_df.select(
        "batch_date", "row_id", F.lit(100).alias("_first")
    )
    joined_df = scores.join(first_row_scores, ["batch_date", "row_id"], "left")
    return joined_df.withColumn(
        "uniqueness", F.coalesce("_first", F.lit(0)).cast(SCORE)
    ).drop("_first")


def with_rule_score(
    scores: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add ``heuristic_score``, the weighted sum of the three dimensions, and all issues as ``rejection_reasons``."""
    weighted_sum = (
        F.col("completeness") * rules.completeness_weight
        + F.col("consistency") * rules.consistency_weight
        + F.col("uniqueness") * rules.uniqueness_weight
    )
    uniqueness_issues = F.when(
        F.col("uniqueness") == 0, string_array_literal(DUPLICATE_ID)
    ).otherwise(string_array_literal())
    return scores.withColumns(
        {
            "heuristic_score": F.round(weighted_sum, 2).cast(SCORE),
            "rejection_reasons": F.concat("field_issues", uniqueness_issues),
        }
    )


def field_scores(silver: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Return the identifiers and field scores of each Silver posting, without its text columns."""
    return with_field_scores(silver, rules).select(
        "row_id",
        "batch_date",
        F.col("id").alias("record_id"),
        F.col("_source").alias("source"),
        "country",
        "completeness",
        "consistency",
        "field_issues",
    )


def score_postings(
    silver: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Compute the rule score, the three dimension scores and the issues for each Silver posting."""
    return with_rule_score(with_uniqueness(field_scores(silver, rules)), rules).select(
        *RULE_SCORES
    )


def score_submissions(
    submissions: DataFrame,
    rules: ScoringRules = ScoringRules(),
    pass_mark: float = PASS_THRESHOLD,
) -> DataFrame:
    """Add ``score``, ``issues`` and ``passed`` to rows whose ``body`` is a JSON posting.

    Fields are scored without cleaning, and absent fields count as missing. Every submission is treated as unique.
    """
    body = F.col("body")
    checked_df = submissions.select(
        F.struct("*").alias("_submission"), "body", is_object(body).alias("_sound")
    )
    posting = F.when(
        F.col("_sound"), read_fields(body, {**POSTING_FIELDS, "country": "string"})
    )
    parsed_df = checked_df.select(
        "_submission",
        "_sound",
        F.inline(F.array(posting)),
        F.lit(100).alias("uniqueness"),
    )
    score = F.when(F.col("_sound"), F.col("heuristic_score"))
    return with_rule_score(with_field_scores(parsed_df, rules), rules).select(
        "_submission.*",
        score.alias("score"),
        F.when(F.col("_sound"), F.col("rejection_reasons"))
        .otherwise(string_array_literal(INVALID_BODY))
        .alias("issues"),
        F.coalesce(score >= pass_mark, F.lit(False)).alias("passed"),
    )


def summarize(scores: DataFrame, pass_mark: float = PASS_THRESHOLD) -> DataFrame:
    """Aggregate the posting count, mean score, failure count and score buckets (split at 50 and 80) per batch."""
    score = F.col("heuristic_score")
    return scores.groupBy("batch_date").agg(
        F.count("*").alias("scored"),
        rounded_mean(score).alias("avg_score"),
        F.count_if(score < pass_mark).alias("below_threshold"),
        F.count_if(score < NEUTRAL_SCORE).alias("low"),
        F.count_if(is_borderline(score)).alias("medium"),
        F.count_if(score >= HIGH_QUALITY_THRESHOLD).alias("high"),
    )


def is_borderline(score: Column) -> Column:
    """Return whether a rule score is at least neutral but below the high-quality threshold."""
    return (score >= NEUTRAL_SCORE) & (score < HIGH_QUALITY_THRESHOLD)


def _compact_issues(*issues: Column) -> Column:
    # Unlike array_compact, array_except supports whole-stage codegen. It also deduplicates, which is safe
    # because a row's issues are distinct.
    return F.array_except(F.array(*issues), F.array(F.lit(None).cast("string")))
