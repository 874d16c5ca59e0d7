"""Helpers for evaluating an expensive expression, such as a JSON parse, only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating ``value`` once no matter how often the expression references it."""
    return F.transform(F.array(value), expression)[0]


def prevent_pushdown(value: Column) -> Column:
    """Wrap the value in a generator so that a later filter on it is not pushed down, which would re-evaluate it."""
    return F.explode(F.array(value))
