"""Storage for intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobsieve.session import clone_session
from jobsieve.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _new_folder(spark, tempfile.gettempdir(), "checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    return _new_folder(spark, checkpoint_root(spark), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, partition_by: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet, so readers benefit from column and partition pruning."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _write_scratch(rows, partition_by, rows_per_file)
    )


def stage_wide(rows: DataFrame) -> DataFrame:
    """Stage rows that are much larger in memory than on disk, using input splits small enough for a task to sort."""
    spark = rows.sparkSession
    path = _write_scratch(rows)
    sessions = spark, clone_session(spark, _SMALL_SPLIT_CONF)
    staged_df, small_split_df = (
        session.read.schema(rows.schema).parquet(path) for session in sessions
    )
    # A scan uses the split size of the session that created it, while a union runs in its first DataFrame's session.
    return staged_df.limit(0).union(small_split_df)


def _write_scratch(
    rows: DataFrame, partition_by: str | None = None, rows_per_file: int | None = None
) -> str:
    path = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    writer = rows.write.option("parquet.enable.dictionary", False).option(
        "maxRecordsPerFile", rows_per_file or 0
    )
    writer.parquet(path, partitionBy=partition_by, compression="zstd")
    return path


def _new_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    name = f"jobsieve-{purpose}-{uuid.uuid4().hex}"
    Folder(spark, parent).create_temporary(name)
    return f"{parent.rstrip('/')}/{name}"
