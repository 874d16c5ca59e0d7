"""Parse raw LLM judge replies into scores, issues and suggestions."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions.json_text import parse_document
from jobsieve.functions.numbers import rounded_mean
from jobsieve.functions.sharing import prevent_pushdown, bind_once
from jobsieve.functions.text import strip, string_array_literal
from jobsieve.operators.grouping import keep_lowest, join_summaries
from jobsieve.operators.quantiles import percentile, rank_values
from jobsieve.schemas import JUDGE_CALLS
from jobsieve.settings import NEUTRAL_SCORE
from jobsieve.sources.scratch import materialize

PARSE_ERROR = "llm_parse_error"
UNAVAILABLE = "llm_unavailable"
NO_PROVIDER = "none"
PROVIDER_ORDER = ("local", "hosted")

VERDICT_FIELDS = ("llm_score", "llm_issues", "llm_suggestions")
CALL_POSTING_KEY = ("batch_date", "record_id", "country")
# Scores outside 0 to 100 are not clamped, as long as they fit the stored score type.
_SCORE_LIMIT = 999


def parse_reply(reply: Column) -> Column:
    """Parse a reply into a ``(score, issues, suggestions)`` struct, or null if it is invalid.

    A reply must be one strict JSON object, optionally in a code fence with surrounding prose. Missing keys default to
    a neutral score and empty arrays. Fractional scores are truncated, and a single string becomes a one-element array.
    """
    is_fenced = reply.contains("```") & reply.contains("{")
    text = F.when(
        is_fenced, F.regexp_extract(reply, r"(?s)\A[^{]*+(\{.*\})", 1)
    ).otherwise(strip(reply))
    raw_fields = parse_document(
        text, "struct<score:variant,issues:variant,suggestions:variant>"
    )

    def cast_fields(fields: Column) -> Column:
        verdict = F.struct(
            _score(fields["score"]).alias("score"),
            _to_string_array(fields["issues"]).alias("issues"),
            _to_string_array(fields["suggestions"]).alias("suggestions"),
        )
        return F.when(fields.isNotNull(), verdict)

    def null_if_invalid(verdict: Column) -> Column:
        entries = F.concat(verdict["issues"], verdict["suggestions"])
        in_range = verdict["score"].between(-_SCORE_LIMIT, _SCORE_LIMIT)
        return F.when(
            in_range & F.forall(entries, lambda entry: entry.isNotNull()), verdict
        )

    return bind_once(bind_once(raw_fields, cast_fields), null_if_invalid)


def with_verdicts(replies: DataFrame) -> DataFrame:
    """Replace ``reply`` with ``parsed`` and the verdict fields. A null ``provider`` means no provider responded.

    Parse errors and missing responses both get the neutral score and an issue identifying the failure type.
    """
    verdict, fields = _verdict_columns(replies.sparkSession)
    return (
        replies.withColumn("_verdict", verdict)
        .withColumns(fields)
        .drop("_verdict", "reply")
    )


def call_verdicts(calls: DataFrame) -> DataFrame:
    """Return the verdict for each successful call, deduplicating repeated log entries."""
    successful_calls = (
        calls.where(F.col("http_status") == 200)
        .select("call_id", "provider", "reply")
        .distinct()
    )
    return with_verdicts(successful_calls).select(
        "call_id",
        "parsed",
        *(F.col(name).alias(name.removeprefix("llm_")) for name in VERDICT_FIELDS)
    )


def select_preferred_calls(
    calls: DataFrame, providers: Sequence[str] = PROVIDER_ORDER
) -> DataFrame:
    """Select each posting's first successful call by provider priority, falling back to a failed call.

    Safe to apply incrementally: rerunning on previously selected calls plus new ones matches a full recompute.
    """
    priority = F.coalesce(_provider_priority(providers), F.lit(len(providers) + 1))
    return keep_lowest(
        calls.select(*JUDGE_CALLS), CALL_POSTING_KEY, [priority, "call_id"]
    )


def to_posting_verdicts(
    preferred_calls: DataFrame, providers: Sequence[str] = PROVIDER_ORDER
) -> DataFrame:
    """Derive each posting's verdict from its preferred call."""
    is_success = _provider_priority(providers).isNotNull()
    return with_verdicts(
        preferred_calls.withColumn("provider", F.when(is_success, F.col("provider")))
    )


def summarize(verdicts: DataFrame, model: str, pass_threshold: float) -> DataFrame:
    """Compute the mean score and the counts of evaluated, below-threshold and unanswered postings per batch."""
    return verdicts.groupBy("batch_date").agg(
        F.count("*").alias("evaluated"),
        rounded_mean("llm_score").alias("avg_score"),
        F.count_if(F.col("llm_score") < pass_threshold).alias("below_threshold"),
        F.count_if(F.col("provider") == NO_PROVIDER).alias("unavailable"),
        F.lit(model).alias("model"),
    )


def provider_health(calls: DataFrame) -> DataFrame:
    """Compute failed calls, parse errors, mean score and exact latency percentiles per batch and provider."""
    keys = ["batch_date", "provider"]
    is_success = F.col("http_status").eqNullSafe(200)
    # Parse replies before deduplicating to avoid shuffling the reply text.
    score = F.when(is_success, parse_reply(F.col("reply"))["score"])
    outcomes = materialize(
        calls.select(
            "call_id",
            *keys,
            "latency_ms",
            is_success.alias("answered"),
            score.alias("score")
        ).distinct()
    )
    totals = outcomes.groupBy(*keys).agg(
        F.count("*").alias("calls"),
        F.count_if(~F.col("answered")).alias("failed"),
        F.count_if(F.col("answered") & F.col("score").isNull()).alias("parse_errors"),
        F.avg("score").alias("avg_score"),
    )
    latencies = (
        rank_values(outcomes, keys, F.col("latency_ms"))
        .groupBy(*keys)
        .agg(
            percentile(50).alias("p50_latency_ms"),
            percentile(95).alias("p95_latency_ms"),
        )
    )
    return join_summaries(keys, totals, latencies)


@lru_cache(maxsize=1)
def _verdict_columns(session: SparkSession) -> tuple[Column, dict[str, Column]]:
    """Build ``_verdict`` and its derived columns. Cached per session because this takes many JVM calls."""
    has_response = F.col("provider").isNotNull()
    verdict = F.col("_verdict")
    fallback = F.when(has_response, string_array_literal(PARSE_ERROR)).otherwise(
        string_array_literal(UNAVAILABLE)
    )
    return prevent_pushdown(F.when(has_response, parse_reply(F.col("reply")))), {
        "provider": F.coalesce("provider", F.lit(NO_PROVIDER)),
        "parsed": verdict.isNotNull(),
        "llm_score": F.coalesce(verdict["score"], F.lit(NEUTRAL_SCORE)),
        "llm_issues": F.coalesce(verdict["issues"], fallback),
        "llm_suggestions": F.coalesce(verdict["suggestions"], string_array_literal()),
    }


def _provider_priority(providers: Sequence[str]) -> Column:
    """Return the provider's 1-based position in ``providers``, or null for a failed call or an unlisted provider."""
    is_success = (F.col("http_status") == 200) & F.col("provider").isin(*providers)
    return F.when(
        is_success,
        F.array_position(string_array_literal(*providers), F.col("provider")),
    )


def _score(value: Column) -> Column:
    dtype = F.schema_of_variant(value)
    text = value.try_cast("string")
    is_number = dtype.isin("BIGINT", "DOUBLE") | dtype.startswith("DECIMAL")
    is_digits = (dtype == "STRING") & text.rlike(r"\A[+-]?[0-9]+\z")
    return F.when(value.isNull(), NEUTRAL_SCORE).when(
        is_number | is_digits, text.try_cast("double").try_cast("int")
    )


def _to_string_array(value: Column) -> Column:
    dtype = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), string_array_literal())
        .when(
            dtype.isin("ARRAY<STRING>", "ARRAY<VOID>"), value.try_cast("array<string>")
        )
        .when(dtype == "STRING", F.array(value.try_cast("string")))
    )
