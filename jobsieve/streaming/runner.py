"""Helpers for starting streaming queries with exactly-once writes to the lake."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobsieve.operators.grouping import lookup_join
from jobsieve.session import clone_session
from jobsieve.sources.lake import Lake
from jobsieve.sources.table import Table

# Receives a micro-batch and its label, an idempotency key that is stable across retries of that micro-batch.
BatchHandler = Callable[[DataFrame, str], None]


def session_for_state(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session with the given number of state store partitions.

    Every state partition writes files on each micro-batch, so use very few when the state is only a few rows per hour
    or day. Read the stream's input through the returned session; the original session is not modified.
    """
    return clone_session(spark, {"spark.sql.shuffle.partitions": num_partitions})


def start(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    handler: BatchHandler,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch.

    The query runs every ``trigger_interval`` (e.g. "10 minutes"); if None, it processes all available data and stops.
    On restart, Spark retries the unfinished micro-batch. Handlers pass the label to each table write, so tables that
    already committed the micro-batch skip it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a query started from a fresh checkpoint gets new labels.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_df.persist()
        try:
            handler(batch_df, f"{name}-{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.start(checkpointLocation=lake.stream_checkpoint(name))


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    table: Table,
    lake: Lake,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the updated groups of a time-based streaming aggregation into a table with one row per group."""

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        # Spark commits aggregation state only when the batch is consumed, so force that even if the write is skipped.
        updates_df.count()
        unchanged_df = lookup_join(
            table.read(), updates_df.select(*keys), keys, "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(updates_df).hint("rebalance"), label=label
        )

    return start(aggregated_df, lake, name, upsert_batch, trigger_interval, "update")
