"""Vector preparation for similarity search: validation, binary packing and deduplication."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.operators.grouping import lookup_join, split_unique_and_repeated
from jobsieve.sources.scratch import stage_wide

SKETCH_BITS = 2048

_PACKED_SCHEMA = "has_vector boolean, direction binary, vector binary, sketch binary"
# Number of vectors processed per slice. A slice takes 1.5 MB in float64 at 384 dimensions.
_SLICE_ROWS = 512


@dataclass(frozen=True)
class VectorSet:
    """Rows with vectors, compared within the groups defined by the ``scope`` columns.

    Rows whose vectors are equal or positive multiples of each other are deduplicated into one *point*, identified
    by their lowest ``key``. Searches run on points, so any number of duplicates costs the same as a single row.
    """

    rows: DataFrame
    scope: tuple[str, ...]

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        key: str,
        scope: Sequence[str],
        dimensions: int,
        sketched: bool = False,
    ) -> "VectorSet":
        """Build a vector set from rows with an ``embedding``. The ``key`` column must be unique within each scope."""
        return cls(
            stage_wide(
                pack(embeddings_df.withColumn("key", F.col(key)), dimensions, sketched)
            ),
            tuple(scope),
        )

    @property
    def directed(self) -> DataFrame:
        """Rows with a valid nonzero vector. Only these can match another row."""
        return self.rows.where(F.col("direction").isNotNull())

    def points(self, *extra_group_cols: str) -> DataFrame:
        """Return ``(scope, key, copies, vector, sketch, passive)`` per point, optionally split by ``extra_group_cols``.

        A point is passive if the ``passive`` column exists and is true for all of its rows. Only duplicated vectors
        are shuffled.
        """
        is_passive = (
            F.col("passive") if "passive" in self.rows.columns else F.lit(False)
        )
        unique_df, duplicates_df = split_unique_and_repeated(
            self.directed, [*self.scope, "direction", *extra_group_cols]
        )
        vector_aggs = [
            F.min_by(name, "key").alias(name) for name in ("vector", "sketch")
        ]
        deduplicated_df = self._folded(
            duplicates_df,
            extra_group_cols,
            *vector_aggs,
            F.bool_and(is_passive).alias("passive")
        )
        singletons_df = unique_df.withColumns(
            {"point": F.col("key"), "copies": F.lit(1), "passive": is_passive}
        )
        return (
            deduplicated_df.union(singletons_df.select(deduplicated_df.columns))
            .withColumnRenamed("point", "key")
            .drop("direction")
        )

    def members(self, *extra_group_cols: str) -> DataFrame:
        """Return every row with its ``point`` and that point's ``copies``. Rows without a direction are singletons."""
        duplicate_groups_df = self._folded(self.directed, extra_group_cols).where(
            F.col("copies") > 1
        )
        joined_df = lookup_join(
            self.rows.drop("vector", "sketch"),
            duplicate_groups_df,
            [*self.scope, "direction", *extra_group_cols],
        )
        return joined_df.withColumns(
            {
                "point": F.coalesce("point", "key"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
        )

    def _folded(
        self, df: DataFrame, extra_group_cols: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        grouped = df.groupBy(*self.scope, "direction", *extra_group_cols)
        return grouped.agg(
            F.min("key").alias("point"), F.count("*").alias("copies"), *extra_aggs
        )


def pack(
    embeddings_df: DataFrame, dimensions: int, sketched: bool = False
) -> DataFrame:
    """Replace ``embedding`` with ``has_vector``, ``direction``, ``vector`` and, optionally, ``sketch``.

    ``has_vector`` is true if the embedding holds exactly ``dimensions`` finite values. The other three columns are
    null for invalid or zero vectors. ``direction`` is a scale-invariant hash of the vector, and ``sketch``
    records which side of each of 2,048 random hyperplanes it lies on.
    """

    @F.arrow_udf(_PACKED_SCHEMA)
    def pack_embeddings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Sketches are persisted, so use RandomState, whose output is stable across NumPy versions.
        normals = np.random.RandomState(0).normal(
            0, 32, (dimensions, SKETCH_BITS if sketched else 0)
        )
        planes = normals.round().astype(np.float32)
        for embeddings in batches:
            yield from _pack_slices(embeddings, planes)

    size_checked_embedding = F.when(
        F.size("embedding") == dimensions, F.col("embedding").cast("array<float>")
    )
    return (
        embeddings_df.withColumn("embedding", pack_embeddings(size_checked_embedding))
        .select("*", "embedding.*")
        .drop("embedding")
    )


def row_slices(num_rows: int) -> Iterator[slice]:
    """Split ``num_rows`` rows into slices that keep intermediate matrices small."""
    return (
        slice(start, start + _SLICE_ROWS) for start in range(0, num_rows, _SLICE_ROWS)
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type = np.float32) -> np.ndarray:
    """Decode a non-empty array of packed vectors or sketches into the rows of a matrix."""
    matrix = np.empty((len(packed), len(packed[0].as_py())), np.uint8)
    for rows in row_slices(len(packed)):
        matrix[rows].ravel()[:] = np.frombuffer(
            b"".join(packed[rows].to_numpy(zero_copy_only=False)), np.uint8
        )
    return matrix.view(dtype)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in float64. All rows must be nonzero."""
    normalized = vectors.astype(np.float64)
    normalized /= np.sqrt(np.einsum("ij,ij->i", normalized, normalized))[:, None]
    return normalized


def _pack_slices(
    embeddings: pa.ListArray, planes: np.ndarray
) -> Iterator[pa.StructArray]:
    return (
        _pack_batch(embeddings[rows], planes) for rows in row_slices(len(embeddings))
    )


def _pack_batch(embeddings: pa.ListArray, planes: np.ndarray) -> pa.StructArray:
    dimensions = len(planes)
    matrix = np.full((len(embeddings), dimensions), np.nan, np.float32)
    is_not_null = embeddings.is_valid().to_numpy(zero_copy_only=False)
    matrix[is_not_null] = (
        embeddings.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    )
    has_vector = np.isfinite(matrix).all(axis=1)
    has_direction = has_vector & matrix.any(axis=1)

    vectors = matrix[has_direction]
    # Proportional vectors scale to bitwise-identical values. Adding 0.0 normalizes negative zero.
    scaled = (
        vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64) + 0.0
    )
    # Small integers multiply exactly in float32, so sketches are reproducible across machines.
    sketches = np.packbits(
        (255 * scaled).round().astype(np.float32) @ planes > 0, axis=1
    )
    columns = {
        "direction": pa.array(
            [blake2b(row, digest_size=16).digest() for row in scaled], pa.binary()
        ),
        "vector": pa.array([row.tobytes() for row in vectors], pa.binary()),
        "sketch": pa.array([row.tobytes() for row in sketches], pa.binary()),
    }
    take_indices = pa.array(np.cumsum(has_direction) - 1, mask=~has_direction)
    arrays = [
        pa.array(has_vector),
        *(column.take(take_indices) for column in columns.values()),
    ]
    return pa.StructArray.from_arrays(arrays, ["has_vector", *columns])
