"""Audit the search request log for each fetch's pagination progress and record count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.json_text import objects_in_array
from jobsieve.functions.sharing import bind_once
from jobsieve.functions.text import string_array_literal
from jobsieve.operators.grouping import (
    top_n_per_group,
    keep_lowest,
    join_summaries,
    union_by_name,
)
from jobsieve.settings import API_COUNTRIES, PagingPolicy

FETCH_KEY = ("run_date", "country", "search_id")


def allowed_attempts(request_log: DataFrame, policy: PagingPolicy) -> DataFrame:
    """Return the requests within the policy's page and attempt limits, with a 1-based ``attempt`` number per page."""
    within_page_limit = request_log.where(F.col("page").between(1, policy.max_pages))
    return top_n_per_group(
        within_page_limit,
        [*FETCH_KEY, "page"],
        ["request_id"],
        policy.attempts,
        "attempt",
    )


def summarize_fetches(
    request_log: DataFrame, policy: PagingPolicy = PagingPolicy()
) -> DataFrame:
    """Return one row per fetch with ``pages_accepted``, their total ``records`` and the ``stop_reason``.

    A page's outcome is determined by its first non-retryable response. Pagination stops at the first page that
    is ``empty``, ``failed`` or ``missing`` from the log, or otherwise at the ``page_limit``.
    """
    status = F.col("http_status")
    retryable = status.isNull() | status.isin(*policy.retry_statuses)
    results = F.when(status == 200, objects_in_array(F.col("body"), "results"))
    # Parse response bodies map-side so that only a few bytes per request are shuffled.
    responses = request_log.select(
        *FETCH_KEY,
        "page",
        "request_id",
        retryable.alias("retryable"),
        bind_once(results, _response_outcome).alias("answer"),
    )
    pages = keep_lowest(
        allowed_attempts(responses, policy),
        [*FETCH_KEY, "page"],
        ["retryable", "request_id"],
    )

    page_entry = F.when(F.col("page").isNotNull(), F.struct("page", "answer"))
    fetches = union_by_name(pages, request_log.select(*FETCH_KEY)).groupBy(*FETCH_KEY)
    responses_by_page = fetches.agg(
        F.map_from_entries(F.collect_list(page_entry)).alias("answers")
    )

    def get_response(page: Column) -> Column:
        return F.try_element_at("answers", page)

    page_numbers = F.sequence(F.lit(1), F.lit(policy.max_pages + 1))
    stop_page = F.filter(
        page_numbers, lambda page: ~get_response(page)["outcome"].eqNullSafe("accepted")
    )[0]
    record_count = F.aggregate(
        F.slice(page_numbers, 1, stop_page - 1),
        F.lit(0).cast("bigint"),
        lambda total, page: total + get_response(page)["records"],
    )
    fallback_reason = F.when(stop_page > policy.max_pages, "page_limit").otherwise(
        "missing"
    )
    return responses_by_page.select(
        *FETCH_KEY,
        (stop_page - 1).alias("pages_accepted"),
        record_count.alias("records"),
        F.coalesce(get_response(stop_page)["outcome"], fallback_reason).alias(
            "stop_reason"
        ),
    )


def count_intake(
    fetches: DataFrame, countries: Sequence[str] = API_COUNTRIES
) -> DataFrame:
    """Count fetches and records per day for each requested country, zero-filling countries with no fetches."""
    totals = fetches.groupBy("run_date", "country").agg(
        F.count("*").alias("fetches"), F.sum("records").alias("records")
    )
    # Explode each total across all requested countries, so those with no fetches that day get zero counts.
    exploded = totals.withColumn(
        "requested", F.explode(string_array_literal(*countries))
    )
    is_same_country = F.col("country") == F.col("requested")
    count_cols = [
        F.when(is_same_country, F.col(name)).otherwise(0).alias(name)
        for name in ("fetches", "records")
    ]
    return join_summaries(
        ["run_date", "country"],
        exploded.select("run_date", F.col("requested").alias("country"), *count_cols),
    )


def _response_outcome(results: Column) -> Column:
    outcome = (
        F.when(results.isNull(), "failed")
        .when(F.size(results) == 0, "empty")
        .otherwise("accepted")
    )
    return F.struct(
        outcome.alias("outcome"), F.size(F.array_compact(results)).alias("records")
    )
