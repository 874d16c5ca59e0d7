"""Helpers for selecting and reporting on a job's batches. Only one row per date is collected to the driver."""

import logging
from collections import Counter
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from jobsieve.sources.table import date_filter

log = logging.getLogger(__name__)


class DateRange(NamedTuple):
    """An inclusive range that selects the available input dates. Either end may be ``None`` (unbounded)."""

    first: date | None = None
    last: date | None = None


# A single run date, a collection of dates, or a range.
Dates = date | Collection[date] | DateRange
ALL_DATES = DateRange()


class MissingBatchError(LookupError):
    """Raised when a job's input has no rows for a requested date."""


def distinct_dates(df: DataFrame, column: str = "batch_date") -> list[date]:
    """Return the sorted distinct dates in a column."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def resolve_dates(
    dates: Dates, get_available_dates: Callable[[], list[date]]
) -> list[date]:
    """Resolve ``dates`` to a list. ``get_available_dates`` is called only for a ``DateRange``."""
    if isinstance(dates, DateRange):
        return [
            day
            for day in get_available_dates()
            if (dates.first or day) <= day <= (dates.last or day)
        ]
    return [dates] if isinstance(dates, date) else sorted(set(dates))


def require_dates(dates: Dates, available_dates: list[date]) -> list[date]:
    """Like ``resolve_dates``, but raise ``MissingBatchError`` if an explicitly requested date is unavailable."""
    requested_dates = resolve_dates(dates, lambda: available_dates)
    if missing := sorted(set(requested_dates) - set(available_dates)):
        raise MissingBatchError(f"no input for {', '.join(map(str, missing))}")
    return requested_dates


def select_batches(df: DataFrame, dates: Dates) -> tuple[DataFrame, list[date]]:
    """Return the rows and dates of the requested batches."""
    batch_dates = resolve_dates(dates, lambda: distinct_dates(df))
    batch_df = df.where(date_filter("batch_date", batch_dates))
    return batch_df, (
        batch_dates
        if isinstance(dates, DateRange)
        else require_dates(batch_dates, distinct_dates(batch_df))
    )


def count_by_date(df: DataFrame, column: str = "batch_date") -> Counter[date]:
    return Counter(dict(df.groupBy(column).count().collect()))


def log_summary(title: str, summary: DataFrame) -> list[Row]:
    """Log a summary whose first column is the batch date, and return its rows in date order."""
    rows = sorted(summary.collect(), key=lambda row: row[0])
    for row in rows:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return rows
