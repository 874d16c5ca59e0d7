"""Replay stored rows through a streaming query, for backfills or testing."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsieve.sources.scratch import create_scratch_folder

StreamStarter = Callable[[DataFrame], StreamingQuery]


def replay(
    df: DataFrame, key: str, start_stream: StreamStarter, num_batches: int = 3
) -> None:
    """Run a streaming query over ``df``, split into micro-batches by the hash of ``key``."""
    spark = df.sparkSession
    input_dir = f"{create_scratch_folder(spark, 'inbox')}/rows"
    batched_df = df.withColumn("delivery", _micro_batch_index(key, num_batches))
    batched_df.write.partitionBy("delivery").parquet(input_dir)
    num_files = len(
        spark.read.schema(batched_df.schema).parquet(input_dir).inputFiles()
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches) or 1
    )
    start_stream(reader.parquet(input_dir, recursiveFileLookup=True)).awaitTermination()


def replay_in_order(batches: Iterable[DataFrame], start_stream: StreamStarter) -> None:
    """Append each batch to the input directory and restart the query, simulating scheduled runs."""
    input_dir = None
    for batch_df in batches:
        spark = batch_df.sparkSession
        input_dir = input_dir or create_scratch_folder(spark, "inbox")
        batch_df.write.mode("append").parquet(input_dir)
        start_stream(
            spark.readStream.schema(batch_df.schema).parquet(input_dir)
        ).awaitTermination()


def split(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches by the hash of ``key``."""
    return [
        df.where(_micro_batch_index(key, num_batches) == index)
        for index in range(num_batches)
    ]


def _micro_batch_index(key: str, num_batches: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_batches))
