"""SparkSession creation and related utilities."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsieve.schemas import Schema, ddl

# None of these settings affect query results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writing many small partition directories is bound by file system latency, so avoid coalescing to one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Without this cap, a file stream would launch one listing task per file in each micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The JVM does not JIT-compile larger generated methods (e.g. fused cleaning and scoring), halving their speed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. On a cluster, let spark-submit set ``master``."""
    builder = SparkSession.builder.appName("jobsieve").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, config: Mapping[str, str | int]) -> SparkSession:
    """Clone the session with the given config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_config = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **config}.items():
        if inherited_config.get(name) != value:
            new_session.conf.set(name, value)
    return new_session


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, such as audit entries. Uses Arrow to avoid Python worker tasks."""
    spark_schema = StructType.fromDDL(ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results once all have finished."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
