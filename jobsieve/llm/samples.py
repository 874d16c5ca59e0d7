"""Bounded, deterministic sampling of classifier training data. No other module in this package samples rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.llm.frames import checkpoint_and_cleanup


def sample_strata(
    df: DataFrame, stratum_col: str, sizes: Mapping[int, int]
) -> DataFrame:
    """Sample up to the given number of rows per stratum, by smallest ``key``, which must be a 64-bit hash.

    Each row includes its stratum's row count as ``total``. These counts also set a key threshold, so that all tasks
    combined emit only about twice the sample size, regardless of the number of tasks. ``df`` is scanned several times.
    """
    totals = dict(
        df.where(F.col(stratum_col).isin(list(sizes)))
        .groupBy(stratum_col)
        .count()
        .collect()
    )

    def sample_stratum(value: int, size: int) -> DataFrame:
        total = totals.get(value, 0)
        within_threshold = F.col("key") / 2.0**64 + 0.5 <= (2 * size + 100) / max(
            total, 1
        )
        sampled = (
            df.where((F.col(stratum_col) == value) & within_threshold)
            .orderBy("key")
            .limit(size)
        )
        return sampled.withColumn("total", F.lit(total))

    return reduce(
        DataFrame.union, (sample_stratum(value, size) for value, size in sizes.items())
    )


def labelled_sample(
    df: DataFrame, labels: DataFrame, max_rows: int, max_bytes: float
) -> DataFrame:
    """Sample rows (id, text, ...) joined to ``labels`` (id, label), up to ``max_rows`` rows and ``max_bytes`` of text.

    Labels 0 and 1 each get half of both limits. ``weight`` is the number of labelled rows that a sampled row
    represents, and ``key`` is a hash of id and text. Duplicate rows are counted once. Null ids, other label values and
    ids with conflicting labels are excluded.
    """
    mean_labels = (
        labels.where(F.col("label").isin(0, 1))
        .dropna(subset="id")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    consistent_labels = mean_labels.where(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )
    keyed = df.withColumn("key", F.xxhash64("id", "text"))
    sizes = keyed.dropna(subset="id").select(
        "id", "key", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    candidates = checkpoint_and_cleanup(
        sizes.where(F.col("bytes") <= max_bytes / 2)
        .distinct()
        .join(consistent_labels, "id")
    )

    label_window = Window.partitionBy("label")
    sampled = sample_strata(candidates, "label", dict.fromkeys((0, 1), max_rows // 2))
    sampled = sampled.withColumn(
        "used", F.sum("bytes").over(label_window.orderBy("key"))
    ).where(F.col("used") <= max_bytes / 2)
    sampled = sampled.select(
        "key",
        "label",
        (F.col("total") / F.count("*").over(label_window)).alias("weight"),
    )
    return keyed.join(F.broadcast(sampled), "key").dropDuplicates(["key"])
