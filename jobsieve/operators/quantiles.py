"""Exact quantiles per group, avoiding Spark's ``percentile``, which buffers all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.operators.grouping import lookup_join, running_total


def rank_values(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's distinct non-null values with their cumulative count (``up_to``) and the group's ``total``.

    Group the result by the same keys and aggregate it with ``median`` or ``percentile``.
    """
    values = rows.select(*keys, value.alias("value")).where(F.col("value").isNotNull())
    histogram = values.groupBy(*keys, "value").agg(F.count("*").alias("rows"))
    cumulative_counts = running_total(
        histogram, keys, ["value"], F.col("rows"), "up_to"
    )
    return lookup_join(
        cumulative_counts,
        cumulative_counts.groupBy(*keys).agg(F.sum("rows").alias("total")),
        keys,
    )


def percentile(percent: int) -> Column:
    """Return an aggregate expression for the smallest value whose cumulative percentage is at least ``percent``."""
    return F.min(
        F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col("value"))
    )


def median() -> Column:
    """Return an aggregate expression for the median, averaging the two middle values when the count is even."""
    upper_median = F.min(F.when(2 * F.col("up_to") > F.col("total"), F.col("value")))
    return (percentile(50) + upper_median) / 2
