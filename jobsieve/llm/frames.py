"""Spark helpers shared by the corpus operators: batched Arrow UDFs, grouped maps and checkpointing."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsieve.llm.arrays import sizes_to_offsets, run_offsets
from jobsieve.sources.scratch import materialize

MEGABYTE = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
_ROW_BYTES = 64


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` bytes. Texts are never split, so the last one may overrun the limit."""
    offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(offsets // slice_bytes).tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``slice_bytes`` bytes in their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], slice_bytes)
    )


def compute_arrow_columns(
    func: Callable[..., Mapping[str, Any]],
    schema_ddl: str,
    *inputs: Column,
    slice_bytes: int = MEGABYTE // 2,
) -> dict[str, Column]:
    """Run ``func`` as an Arrow UDF over ``inputs``, sliced by the first, and return the columns in ``schema_ddl``."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_slices(columns[0], slice_bytes):
                yield pa.record_batch(
                    func(*(column[rows] for column in columns)), arrow_schema
                ).to_struct_array()

    result = process_slices(*inputs)
    return {name: result[name] for name in spark_schema.names}


def as_string(column: str) -> Column:
    """Cast a text column to string, since an all-null column may be untyped."""
    return F.col(column).cast("string")


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str,
) -> DataFrame:
    """Group by the integer column ``key`` and apply ``func`` to each group. The caller must bound the group size.

    Unlike ``applyInArrow`` this sends many groups in one batch, which matters when most have two or three rows.
    """

    def iter_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            groups = [
                batch[start:end]
                for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist())
            ]
            pending = groups[-1:]
            yield groups[:-1]
        yield pending

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in iter_complete_groups(batches):
            if results := [
                result for result in map(func, groups) if result is not None
            ]:
                yield pa.concat_batches(results)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and eagerly delete upstream shuffle files, capping a job's disk usage at its largest step."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def column_to_numpy(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return table[column].to_numpy(zero_copy_only=False)
