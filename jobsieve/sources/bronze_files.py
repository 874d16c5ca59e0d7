"""Read and write raw bronze files. Each ``.json`` file is expected to contain one array of postings."""

import re
from collections.abc import Iterator
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.session import clone_session
from jobsieve.sources.files import Folder

# Read files whole so that a truncated file is treated as corrupt rather than partially ingested.
_JSON_READ_OPTIONS = {
    "wholetext": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every ``.json`` file under ``folder`` as an ``(object_key, content)`` row."""
    return _with_object_keys(
        spark.read.options(**_JSON_READ_OPTIONS).load(folder, "text"), folder
    )


def stream_objects(
    spark: SparkSession, folder: str, files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream the same rows as ``read_objects``, processing each file once regardless of its modification time.

    By default, Spark launches one listing task per file in a micro-batch, and each task's metadata is far larger
    than its result. The stream therefore uses a cloned session that caps file listing at one task per core.
    """
    listing_parallelism = min(
        int(spark.conf.get(_LISTING_PARALLELISM_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    reader = clone_session(
        spark, {_LISTING_PARALLELISM_KEY: listing_parallelism}
    ).readStream.options(**_JSON_READ_OPTIONS)
    files_df = reader.load(
        folder, "text", maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )
    return _with_object_keys(files_df, folder)


def write_objects(objects_df: DataFrame, folder: str) -> None:
    """Restore archived ``(object_key, content)`` rows as files, writing from the executors.

    Writes are idempotent, so task retries are safe. Keys are percent-encoded to prevent path traversal and
    file names that Spark treats as hidden. ``read_objects`` and ``stream_objects`` decode them again.
    """
    target = Folder(objects_df.sparkSession, folder)
    target.create()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                path = PurePosixPath(root, _relative_path(row["object_key"]))
                file_system.create_dir(str(path.parent))
                with file_system.open_output_stream(
                    str(path), compression=None
                ) as stream:
                    stream.write(row["content"].encode())
            yield batch.select(["object_key"])

    objects_df.select("object_key", "content").mapInArrow(
        write_partition, "object_key string"
    ).count()


def _relative_path(object_key: str) -> str:
    # In addition to standard URL quoting, encode slashes next to empty segments and a segment's leading "." or "_".
    unsafe_pattern = r"^/|/$|/(?=/)|(?:^|(?<=/))[._]"
    return (
        re.sub(unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", quote(object_key))
        or "%"
    )


def _with_object_keys(files_df: DataFrame, folder: str) -> DataFrame:
    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    root = Folder(files_df.sparkSession, folder).absolute_path.rstrip("/")
    path = percent_decode(F.parse_url(F.col("_metadata.file_path"), F.lit("PATH")))
    object_key = percent_decode(F.substr(path, F.lit(len(root) + 2)))
    return files_df.select(
        object_key.alias("object_key"), F.col("value").alias("content")
    )
