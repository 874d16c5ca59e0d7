"""Registry of queries by name, used by the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from jobsieve.queries import (
    evaluation,
    feedback,
    gold,
    ingestion,
    judge,
    models,
    rules,
    serving,
    silver,
    similarity,
    streams,
)

AREAS = (
    ingestion,
    silver,
    gold,
    rules,
    similarity,
    judge,
    evaluation,
    feedback,
    serving,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in AREAS
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
