"""Fetch paginated search results on the executors using a caller-supplied transport."""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http.client import HTTPException
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsieve.operators.grouping import union_by_name
from jobsieve.operators.paging import FETCH_KEY, allowed_attempts
from jobsieve.schemas import API_REQUESTS, ddl
from jobsieve.session import create_local_df
from jobsieve.settings import API_COUNTRIES, PagingPolicy

_REQUESTS_PER_BATCH = 256


class Response(NamedTuple):
    """The result of one request. ``status`` is None if no response arrived; request IDs increase within a search."""

    request_id: int
    status: int | None
    body: str | None


# Takes a search row, a 1-based page and a 0-based attempt. Returns None if no request can be made.
Transport = Callable[[Mapping[str, Any], int, int], Response | None]


@dataclass(frozen=True)
class HttpTransport:
    """Send GET requests to the ``url`` template, substituting ``{page}`` and search columns such as ``{country}``."""

    url: str
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    backoff_seconds: float = 1

    def __call__(self, search: Mapping[str, Any], page: int, attempt: int) -> Response:
        if attempt:
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        encoded_fields = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in search.items()
        }
        url = self.url.format(page=page, **encoded_fields)
        if self.parameters:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(
                self.parameters
            )
        request_id = time.time_ns()
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return Response(
                    request_id,
                    response.status,
                    response.read().decode(errors="replace"),
                )
        except urllib.error.HTTPError as error:
            return Response(request_id, error.code, None)
        except (OSError, HTTPException):
            return Response(request_id, None, None)


def build_daily_searches(
    spark: SparkSession,
    run_date: date,
    terms: Sequence[str],
    countries: Sequence[str] = API_COUNTRIES,
) -> DataFrame:
    """Build one search row per country and term, with ``started_at`` set to the current time."""
    now = datetime.now(UTC)
    searches = (
        {
            "run_date": run_date,
            "country": country,
            "search_id": search_id,
            "started_at": now,
            "term": term,
        }
        for country in countries
        for search_id, term in enumerate(terms)
    )
    schema = {name: API_REQUESTS[name] for name in (*FETCH_KEY, "started_at")}
    return create_local_df(spark, searches, {**schema, "term": "string"})


def build_replay_searches(
    request_log_df: DataFrame, policy: PagingPolicy = PagingPolicy()
) -> DataFrame:
    """Rebuild the searches in a request log, each with its recorded responses for ``replay_transport``.

    Each search holds at most ``max_pages * attempts`` responses, since the policy never requests the rest.
    """
    responses_df = allowed_attempts(request_log_df, policy).select(
        *FETCH_KEY,
        F.struct("page", "attempt", "request_id", "http_status", "body").alias(
            "answer"
        ),
    )
    return (
        union_by_name(responses_df, request_log_df.select(*FETCH_KEY, "fetched_at"))
        .groupBy(*FETCH_KEY)
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.collect_list("answer").alias("recorded"),
        )
    )


def replay_transport(
    search: Mapping[str, Any], page: int, attempt: int
) -> Response | None:
    """Return the recorded response instead of calling the API, so that a past day can be re-ingested."""
    for response in search["recorded"]:
        if (response["page"], response["attempt"]) == (page, attempt + 1):
            return Response(
                response["request_id"], response["http_status"], response["body"]
            )
    return None


def fetch_pages(
    searches_df: DataFrame, transport: Transport, policy: PagingPolicy = PagingPolicy()
) -> DataFrame:
    """Page through every search and return one row per request made.

    ``entries`` counts the results of an accepted page and ``records`` counts those that are JSON objects; both are 0
    for any other request. Each partition of ``searches_df`` has one request in flight at a time. Materialize the
    result before reusing it, or the requests will be sent again.
    """
    schema = StructType.fromDDL(ddl(API_REQUESTS))
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = (search for batch in batches for search in batch.to_pylist())
        requests = (
            request
            for search in searches
            for request in _paginate(search, transport, policy)
        )
        for chunk in batched(requests, _REQUESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return searches_df.mapInArrow(fetch_partition, schema)


def _paginate(
    search: Mapping[str, Any], transport: Transport, policy: PagingPolicy
) -> Iterator[dict]:
    page, attempt = 1, 0
    while page <= policy.max_pages and (response := transport(search, page, attempt)):
        results = _parse_results(response)
        yield {
            **search,
            "request_id": response.request_id,
            "page": page,
            "http_status": response.status,
            "body": response.body,
            "entries": len(results),
            "records": sum(isinstance(entry, dict) for entry in results),
        }
        if results:
            page, attempt = page + 1, 0
        elif (
            response.status in (None, *policy.retry_statuses)
            and attempt < policy.retries
        ):
            attempt += 1
        else:
            return


def _parse_results(response: Response) -> list:
    if response.status != 200 or response.body is None:
        return []
    try:
        # NaN and Infinity are not valid JSON; parsing them with ``int`` raises a ValueError.
        payload = json.loads(response.body, parse_constant=int)
    except (ValueError, RecursionError):
        return []
    results = payload.get("results") if isinstance(payload, dict) else None
    return results if isinstance(results, list) else []
