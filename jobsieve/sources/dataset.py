"""Reader for input tables stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")
