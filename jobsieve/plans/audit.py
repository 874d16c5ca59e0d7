"""Append-only audit log of stage runs, also used to skip completed stages when a run is restarted."""

import time
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from jobsieve.plans.batches import distinct_dates
from jobsieve.schemas import AUDIT
from jobsieve.session import create_local_df
from jobsieve.sources.lake import Lake

SUCCESS = "success"
# The stage completed but produced no output rows.
FAILED = "failed"
# The stage was interrupted by an exception and must be rerun.
ERROR = "error"


@dataclass
class StageRowCounts:
    """A stage's row counts by run date."""

    records_in: Counter[date] = field(default_factory=Counter)
    records_out: Counter[date] = field(default_factory=Counter)
    records_failed: Counter[date] = field(default_factory=Counter)


class Audit:
    """Context manager that times stages and appends their entries to the audit log on exit."""

    def __init__(self, lake: Lake, run_name: str | None = None):
        self._lake = lake
        self._run_name = run_name
        self._entries: list[dict] = []

    def __enter__(self) -> "Audit":
        return self

    def __exit__(self, *_: object) -> None:
        entries, self._entries = self._entries, []
        if entries:
            self._lake.audit.append(
                create_local_df(self._lake.spark, entries, AUDIT).coalesce(1)
            )

    @contextmanager
    def stage(
        self, name: str, dates: Sequence[date], needs_output: bool = True
    ) -> Iterator[StageRowCounts]:
        """Record one audit entry per date. Dates processed together each report the whole stage's duration."""
        row_counts = StageRowCounts()
        start_time = time.monotonic()
        error_msg = None
        try:
            yield row_counts
        except BaseException as exc:
            error_msg = f"{type(exc).__name__}: {exc}"
            raise
        finally:
            for day in dates:
                status = (
                    FAILED
                    if needs_output and not row_counts.records_out[day]
                    else SUCCESS
                )
                self._entries.append(
                    {
                        "run_name": self._run_name,
                        "run_date": day,
                        "stage": name,
                        **{
                            metric: counts[day]
                            for metric, counts in vars(row_counts).items()
                        },
                        "duration_secs": round(time.monotonic() - start_time, 2),
                        "status": ERROR if error_msg else status,
                        "error_msg": error_msg,
                        "created_at": datetime.now(UTC),
                    }
                )

    def unfinished(
        self, stage: str, dates: Sequence[date], final: Sequence[str] = (SUCCESS,)
    ) -> list[date]:
        """Return the dates for which the stage has not reached a ``final`` status under this run name."""
        is_finished = (
            (F.col("run_name") == self._run_name)
            & (F.col("stage") == stage)
            & F.col("status").isin(*final)
        )
        finished_dates = set(
            distinct_dates(self._lake.audit.read().where(is_finished), "run_date")
        )
        return [day for day in dates if day not in finished_dates]
