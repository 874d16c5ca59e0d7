"""Numeric expressions whose results are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Cast the value to a double, returning null for NaN and infinite values."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < float("inf"), value.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the exact quotient of two integers or decimals, rounded half up, or null for a zero denominator."""
    # These types give the quotient a scale of 20, enough that intermediate rounding cannot create a tie.
    quotient = F.try_divide(
        numerator.cast("decimal(20,4)"), denominator.cast("decimal(16,2)")
    )
    return F.round(quotient, scale)


def percentage(part: Column, total: Column, scale: int = 2) -> Column:
    """Return ``100 * part / total`` for two counts, rounded half up."""
    return rounded_ratio(part * 100, total, scale).cast("double")


def score_sum(score: str | Column) -> Column:
    """Aggregate a two-decimal score to its exact sum. Supports 10^14 rows without overflow."""
    return F.sum(
        (F.col(score) if isinstance(score, str) else score).cast("decimal(8,2)")
    )


def rounded_mean(score: str | Column) -> Column:
    """Aggregate a score to its exact mean, rounded half up to two decimals, or null if there are no values."""
    return rounded_ratio(score_sum(score), F.count(score)).cast("double")


def score_mean(score: str | Column) -> Column:
    """Aggregate a score to its unrounded mean. Spark's ``avg`` would limit a decimal to six places."""
    return F.try_divide(score_sum(score).cast("double"), F.count(score))
