"""Skew-resistant grouping, ranking and join helpers."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.sources.scratch import materialize

# Maximum number of keys to broadcast as 64-bit hashes (about 60 MB as a hash table).
BROADCAST_KEYS = 2_000_000
# A key with more rows than this is a hot key, and its rows are not all sent to a single task.
ROWS_PER_KEY = 20_000
# Maximum number of hot keys to broadcast with their values.
BROADCAST_HOT_KEYS = 100_000
# Target number of wide rows per sort task. This many vectors take 46 MB, so the sort need not spill to disk.
WIDE_ROWS_PER_TASK = 30_000

Order = Sequence[str | Column]


def keep_highest(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the highest-ranked row per key. Nulls rank lowest, and null keys are treated as equal.

    Map-side partial aggregation means each task shuffles only one row for a hot key.
    """
    return _keep_one_per_key(
        rows, keys, F.max_by(_non_key_struct(rows, keys), F.struct(*order_by))
    )


def keep_lowest(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the lowest-ranked row per key. See ``keep_highest`` for null and skew handling."""
    return _keep_one_per_key(
        rows, keys, F.min_by(_non_key_struct(rows, keys), F.struct(*order_by))
    )


def keep_highest_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Order, most_per_key: int
) -> DataFrame:
    """Like ``keep_highest``, but range-partition by ``keys`` so each partition has few values of the leading keys.

    The result can be written partitioned by those keys without another shuffle. ``rows`` is scanned up to three times:
    lower-ranked rows of hot keys are pruned first, unless the upper bound ``most_per_key`` rules out hot keys.
    """
    sort_key = F.struct(*order_by)
    if most_per_key > ROWS_PER_KEY:
        rows = _prune_hot_keys(rows, keys, sort_key)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(sort_key.desc()))
    return (
        rows.repartitionByRange(*keys)
        .withColumn("_place", row_number)
        .where(F.col("_place") == 1)
        .drop("_place")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    count: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the column ``name``."""
    # Up to this threshold Spark applies the limit in every task before the shuffle.
    pushdown_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count <= pushdown_threshold:
        numbered = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        numbered = number_rows(rows, keys, order_by, name)
    return numbered.where(F.col(name) <= count).withColumn(
        name, F.col(name).cast("int")
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Order, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group. The ordering must have no ties."""
    return running_total(rows, keys, order_by, F.lit(1), name)


def running_total(
    rows: DataFrame, keys: Sequence[str], order_by: Order, weight: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    A window over the whole group would sort it in a single task. Instead, range-partition by ``(keys, order_by)``,
    compute the cumulative sum within each partition, and add the total of the preceding partitions as an offset.
    """
    # Range boundaries are randomly sampled, so materialize to give both branches the same partitioning.
    ranged = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged.groupBy(*range_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(*range_keys, F.sum("_total").over(preceding_ranges).alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first group can continue from an earlier one, so at most one offset per partition is broadcast.
    summed = lookup_join(
        ranged.withColumn(name, F.sum(weight).over(running_window)),
        F.broadcast(offsets),
        range_keys,
    )
    return summed.withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0))).drop(
        "_range", "_carried"
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, using null-safe equality.

    Each side gets its own shuffle, even when ``table`` was just grouped by the same keys. Adaptive query
    execution (AQE) needs this plan shape to split a hot key in ``rows`` across tasks.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def prefilter_by_key_hash(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter wide rows to those whose key hash occurs in ``keys_df``. An exact join must follow.

    The hashes are broadcast, so non-matching rows are never shuffled. Above ``BROADCAST_KEYS`` the filter is skipped.
    """
    # Cast the keys because equal values only have the same hash if their types also match.
    cast_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    hashes = materialize(
        keys_df.select(F.xxhash64(*cast_keys).alias("_hash")).distinct()
    )
    return _semi_join_hashes(rows, keys, hashes, hashes.count())


def attach(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join narrow rows to a wide table (such as vectors) with one row per key, salting hot keys.

    AQE measures skew before the join widens the rows, so it would leave a hot key in a single task. Keys with more
    than ``ROWS_PER_KEY`` rows, including null, are therefore salted with a hash of the ``spread_by`` column.
    """
    counts = materialize(rows.groupBy(F.xxhash64(key).alias("_hash")).count())
    is_hot = F.col("count") > ROWS_PER_KEY
    num_rows, num_keys, num_hot_keys = counts.agg(
        F.sum("count"), F.count("*"), F.count_if(is_hot)
    ).first()
    table = _semi_join_hashes(table, [key], counts.select("_hash"), num_keys)
    if not num_hot_keys:
        return join_wide(rows, table, [key], num_rows or 0, "left")

    salts = counts.where(is_hot).select(
        "_hash", F.ceil(F.col("count") / ROWS_PER_KEY).alias("_parts")
    )
    salts, num_salts = (
        F.broadcast(salts) if num_hot_keys <= BROADCAST_KEYS else salts
    ), F.coalesce("_parts", F.lit(1))
    rows, table = (
        df.join(salts, F.xxhash64(key) == F.col("_hash"), "left")
        for df in (rows, table)
    )
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), num_salts)).drop(
        "_hash", "_parts"
    )
    table = table.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_hash", "_parts")
    return join_wide(rows, table, [key, "_part"], num_rows, "left").drop("_part")


def join_wide(
    rows: DataFrame, table: DataFrame, keys: list[str], size: int, how: str = "inner"
) -> DataFrame:
    """Sort-merge join ``size`` narrow rows to a wide table, using enough partitions to sort in memory.

    ``table`` is expected to be prefiltered, as by ``prefilter_by_key_hash``.
    """
    if size > BROADCAST_KEYS:
        size = max(size, table.count())
    if (num_partitions := num_sort_partitions(size)) > 1:
        rows = deal_out(rows, keys, num_partitions)
        table = deal_out(table, keys, num_partitions)
    # Avoid an automatic broadcast: vectors compress so well that their file size understates their size in memory.
    return rows.join(table.hint("merge"), keys, how)


def split_unique_and_repeated(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split wide rows into those with a guaranteed unique key and potential duplicates. Only key hashes are shuffled.

    If more than ``BROADCAST_KEYS`` keys are duplicated, all rows are treated as potential duplicates.
    """
    counts = rows.groupBy(F.xxhash64(*keys).alias("_hash")).count()
    duplicates = materialize(counts.where(F.col("count") > 1).select("_hash"))
    if duplicates.count() > BROADCAST_KEYS:
        return rows.limit(0), rows
    duplicates = F.broadcast(duplicates)
    join_condition = F.xxhash64(*keys) == F.col("_hash")
    return rows.join(duplicates, join_condition, "left_anti"), rows.join(
        duplicates, join_condition, "left_semi"
    )


def max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def num_sort_partitions(num_rows: int) -> int:
    """Return the number of partitions needed to sort ``num_rows`` wide rows in memory."""
    return math.ceil(num_rows / WIDE_ROWS_PER_TASK)


def deal_out(
    rows: DataFrame, keys: Sequence[str] = (), min_partitions: int = 1
) -> DataFrame:
    """Repartition with an explicit partition count so that AQE does not coalesce the partitions.

    Use this for rows that are more expensive to process than their shuffle size suggests.
    """
    return rows.repartition(
        max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            min_partitions,
        ),
        *keys,
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Compute a null-safe full outer join in a single shuffle. Each summary must have one row per key."""
    combined = union_by_name(*summaries)
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*agg_exprs)


def _semi_join_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, count: int
) -> DataFrame:
    """Semi-join on key hashes if they are few enough to broadcast; otherwise leave filtering to the downstream join."""
    if count > BROADCAST_KEYS:
        return rows
    return rows.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
    )


def _prune_hot_keys(
    rows: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Drop all but the top-ranked rows of each hot key. Finding them shuffles only the grouping and sort keys."""
    key_stats = rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.max(sort_key).alias("_best")
    )
    hot_keys = materialize(key_stats.where(F.col("_rows") > ROWS_PER_KEY).drop("_rows"))
    joined = lookup_join(
        rows,
        F.broadcast(hot_keys) if hot_keys.count() <= BROADCAST_HOT_KEYS else hot_keys,
        keys,
    )
    return joined.where(F.col("_best").isNull() | (sort_key == F.col("_best"))).drop(
        "_best"
    )


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in rows.columns if name not in keys))


def _keep_one_per_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(agg_expr.alias("_kept"))
    return deduplicated.selectExpr(
        *(name if name in keys else f"_kept.{name}" for name in rows.columns)
    )
