"""Who answers the judge's prompts: live models, or a log of their earlier replies."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.judge.prompts import prompt
from jobsieve.judge.verdicts import CALL_POSTING_KEY, PROVIDER_ORDER, with_verdicts
from jobsieve.operators.grouping import keep_lowest, lookup_join, prefilter_by_key_hash
from jobsieve.sources.scratch import materialize, stage

log = logging.getLogger(__name__)


class Provider(Protocol):
    name: str

    def limited_to(self, requests: DataFrame) -> "Provider":
        """The provider without whatever only other requests need, for asking about these ones again and again."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Do for all requests at once whatever costs no call, before they are answered in installments."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fill in ``provider`` and ``reply`` on the unanswered requests that this provider can answer."""


def to_requests(silver: DataFrame) -> DataFrame:
    """The request for each posting. Its ``request_key`` changes whenever the prompt does."""
    requests = silver.select(
        "row_id",
        "batch_date",
        F.col("id").alias("record_id"),
        "country",
        prompt().alias("prompt"),
    )
    return requests.withColumn(
        "request_key", F.md5(F.to_json(F.struct("record_id", "country", "prompt")))
    )


def request_verdicts(requests: DataFrame, providers: Sequence[Provider]) -> DataFrame:
    """The verdict on each request from the first provider that answers. An unusable reply is final.

    Each request goes to each provider once at most, and only while it has no answer.
    """
    nothing = {"provider": "string", "call_id": "bigint", "reply": "string"}
    answers = requests.withColumns(
        {name: F.lit(None).cast(kind) for name, kind in nothing.items()}
    )
    for provider in providers:
        answers = provider.answer(answers)
    return with_verdicts(answers).drop("prompt")


@dataclass(frozen=True)
class LiveProvider:
    """Sends prompts through ``complete`` from ``threads`` threads in each of ``tasks``, by default one per core.

    Every request is tried, and a call that raises leaves its request to the next provider. After each ``max_failures``
    in a row a task waits before it goes on: ``first_pause_seconds``, and then twice as long each time, up to
    ``pause_seconds``.
    """

    name: str
    complete: Callable[[str], str | None]
    tasks: int | None = None
    threads: int = 4
    max_failures: int = 20
    first_pause_seconds: float = 1
    pause_seconds: float = 60

    def limited_to(self, requests: DataFrame) -> Provider:
        return self

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests

    def answer(self, requests: DataFrame) -> DataFrame:
        # The checkpoint keeps the replies of earlier providers, which the two branches would otherwise pay for twice.
        requests = materialize(requests)
        is_open = F.col("provider").isNull()
        tasks = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        call_model = partial(
            _call_model,
            **{name: value for name, value in vars(self).items() if name != "tasks"},
        )
        called = (
            requests.where(is_open)
            .repartition(tasks, "request_key")
            .mapInArrow(call_model, requests.schema)
        )
        return requests.where(~is_open).unionByName(called)


@dataclass(frozen=True)
class ReplayProvider:
    """Answers with the first successful reply that a call log holds for the posting from this provider."""

    name: str
    calls: DataFrame
    match_on: tuple[str, ...] = CALL_POSTING_KEY

    def limited_to(self, requests: DataFrame) -> Provider:
        likely = prefilter_by_key_hash(self._answered, requests, self.match_on)
        subjects = requests.select(*self.match_on)
        return replace(
            self,
            calls=stage(
                lookup_join(likely, subjects.distinct(), self.match_on, "left_semi")
            ),
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        if self._column in requests.columns:
            return requests
        replies = self._answered.select(
            *self.match_on, F.struct("call_id", "provider", "reply").alias(self._column)
        )
        return lookup_join(
            requests,
            keep_lowest(replies, self.match_on, [f"{self._column}.call_id"]),
            self.match_on,
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        filled = {
            name: F.when(
                F.col("provider").isNull(), F.col(self._column)[name]
            ).otherwise(F.col(name))
            for name in ("call_id", "provider", "reply")
        }
        return self.prepare(requests).withColumns(filled).drop(self._column)

    @property
    def _answered(self) -> DataFrame:
        return self.calls.where(
            (F.col("provider") == self.name) & (F.col("http_status") == 200)
        )

    @property
    def _column(self) -> str:
        return f"_call_{self.name.encode().hex()}"


def build_replay_providers(
    calls: DataFrame, match_on: tuple[str, ...] = CALL_POSTING_KEY
) -> list[Provider]:
    """The local and then the hosted provider, both played back from one call log."""
    return [ReplayProvider(name, calls, match_on) for name in PROVIDER_ORDER]


def _call_model(
    batches: Iterator[pa.RecordBatch],
    name: str,
    complete: Callable[[str], str | None],
    threads: int,
    max_failures: int,
    first_pause_seconds: float,
    pause_seconds: float,
) -> Iterator[pa.RecordBatch]:
    failures, pause, resume_at, lock = 0, first_pause_seconds, 0.0, threading.Lock()

    def call(request: dict) -> dict:
        nonlocal failures, pause, resume_at
        time.sleep(max(resume_at - time.monotonic(), 0))
        try:
            reply = complete(request["prompt"])
        except Exception as error:
            with lock:
                failures += 1
                if failures % max_failures == 0:
                    log.warning(
                        "Provider %s failed %d times; waiting %g s: %r",
                        name,
                        failures,
                        pause,
                        error,
                    )
                    resume_at, pause = time.monotonic() + pause, min(
                        2 * pause, pause_seconds
                    )
            return request
        with lock:
            failures, pause = 0, first_pause_seconds
        return {
            **request,
            "provider": name,
            "reply": reply if isinstance(reply, str) else None,
        }

    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(pool.map(call, batch.to_pylist())), batch.schema
            )
