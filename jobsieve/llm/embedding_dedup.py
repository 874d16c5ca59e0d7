"""Near-duplicate vector detection using tiled int8 matrix products, with a proven bound on quantisation error.

A unit vector u is stored as int8 codes q, a scale s and the norm e of its residual u - s q. By Cauchy-Schwarz,

    cos(u, w) <= s_u s_w (q_u . q_w) + e_u + e_w + e_u e_w.

Only the codes are shuffled into tiles and multiplied. Pairs whose upper bound reaches the threshold become candidates,
and only those are joined to the full vectors and verified in double precision. Quantisation therefore causes no false
positives or false negatives.

Comparing all pairs of tiles is quadratic, so vectors are first bucketed with random-hyperplane locality-sensitive
hashing (LSH), using enough independent hash tables to meet the requested miss rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.arrays import (
    from_binary,
    from_lists,
    reduce_rows,
    to_binary,
    to_lists,
    unpack_rows,
)
from jobsieve.llm.frames import (
    compute_arrow_columns,
    map_groups,
    column_to_numpy,
    checkpoint_and_cleanup,
)
from jobsieve.llm.links import (
    LINKS_SCHEMA,
    LinkAccumulator,
    assign_components,
    make_node_id,
    sides,
    tile_pairs,
)

_QUANTISED_SCHEMA = "codes binary, scale float, error float"
_CANDIDATE_COLUMNS = ["pair", "side", "table", "node"]
# Covers the single-precision rounding error in evaluating the bound, which is below 1e-6.
_TOLERANCE = 1e-5
_CELLS_PER_CHUNK = 1 << 20
_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Hyperplanes:
    """Random-hyperplane LSH with ``tables`` hash tables of ``bits`` hyperplanes each."""

    tables: int
    bits: int

    @classmethod
    def sized(
        cls, num_buckets: float, threshold: float, error: float, miss_rate: float
    ) -> "Hyperplanes":
        """Choose enough tables to meet ``miss_rate`` at the threshold, given each vector's quantisation ``error``."""
        if miss_rate == 0:
            return cls(tables=1, bits=0)
        bits = math.ceil(math.log2(max(num_buckets, 16)))
        collision_prob = (
            1 - (math.acos(threshold) + 2 * math.asin(error + _TOLERANCE)) / math.pi
        ) ** bits
        return cls(math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), bits)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table. Integer-valued planes keep this deterministic across machines."""
        planes = np.rint(
            1000
            * np.random.default_rng(0).standard_normal(
                (codes.shape[1], self.tables * self.bits)
            )
        )
        return (codes @ planes > 0).reshape(len(codes), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-6,
    tile_vectors: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the
    minimum id in the row's connected component, and ``kept`` flags the row with that id. At any scale, a pair exactly
    at the threshold is missed with probability at most ``miss_rate``; a rate of 0 compares all pairs of tiles.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked. Nor are vectors of
    different dimensions. Duplicate rows link to each other and get the same result. Null ids sort last.
    """
    if not (0 < threshold <= 1 and 0 <= miss_rate < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and miss_rate at least 0 and below 1"
        )
    vector = F.col(vector_col)
    is_valid = F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: F.abs(x) < math.inf
    )
    fingerprint = F.when(
        is_valid, F.struct(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    )
    nodes = vectors.select(
        make_node_id(id_col, vector).alias("node"),
        fingerprint.alias("fingerprint"),
        vector.alias("vector"),
    )

    by_fingerprint = nodes.dropna(subset="fingerprint").groupBy("fingerprint")
    deduped = by_fingerprint.agg(
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    deduped = checkpoint_and_cleanup(
        deduped.select(
            "*", F.inline(F.array(F.arrow_udf(quantise, _QUANTISED_SCHEMA)("vector")))
        )
    )
    num_vectors, max_error = deduped.agg(F.count("*"), F.max("error")).first()
    planes = Hyperplanes.sized(
        num_vectors / tile_vectors, threshold, max_error or 0.0, miss_rate
    )

    pairs = tile_pairs(_memberships(deduped, planes, tile_vectors))
    prefilter, verify = (
        partial(step, planes=planes, threshold=threshold)
        for step in (_filter_candidates, _verify)
    )
    candidates = map_groups(
        pairs, "pair", prefilter, pairs.select(_CANDIDATE_COLUMNS).schema.toNullable()
    )
    links = checkpoint_and_cleanup(
        map_groups(
            candidates.join(deduped.drop("fingerprint"), "node"),
            "pair",
            verify,
            LINKS_SCHEMA,
        )
    )
    return assign_components(nodes, deduped, links).select(
        F.col("node.id").alias(id_col),
        "n_links",
        F.col("root.id").alias("component_id"),
        (F.col("node") == F.col("root")).alias("kept"),
    )


def quantise(vectors: pa.Array) -> pa.Array:
    """Normalise and quantise each vector to int8 ``codes``, with their ``scale`` and the residual norm ``error``."""
    normalized, offsets = _unit_vectors(vectors)
    scale = (reduce_rows(np.maximum, np.abs(normalized), offsets) / 127).astype(
        np.float32
    )
    element_scales = np.repeat(scale, np.diff(offsets))
    codes = np.rint(normalized / element_scales)
    error = np.sqrt(
        reduce_rows(np.add, (normalized - codes * element_scales) ** 2, offsets)
    ).astype(np.float32)
    packed = to_binary(codes.astype(np.int8).view(np.uint8), offsets).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [packed, scale, np.nextafter(error, np.inf)], ["codes", "scale", "error"]
    )


def cosine_upper_bounds(
    products: np.ndarray, scales: tuple[np.ndarray, ...], errors: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Convert quantised dot products to cosine upper bounds in place, given (row, column) scales and errors."""
    products *= scales[0][:, None]
    products *= scales[1]
    products += (1 + errors[0][:, None]) * errors[1]
    products += errors[0][:, None] + np.float32(_TOLERANCE)
    return products


def _unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = from_lists(vectors)
    values = values.astype(np.float64)
    sizes = np.diff(offsets)
    # Divide by the maximum absolute value first to avoid overflow or underflow when squaring.
    values /= np.repeat(reduce_rows(np.maximum, np.abs(values), offsets), sizes)
    return (
        values
        / np.repeat(np.sqrt(reduce_rows(np.add, values * values, offsets)), sizes),
        offsets,
    )


def _memberships(
    deduped: DataFrame, planes: Hyperplanes, tile_vectors: int
) -> DataFrame:
    """Return one row per quantised vector and hash table, with its bucket and that bucket's tile count."""

    def assign_buckets(codes: pa.Array) -> dict:
        lengths = np.diff(from_binary(codes)[1])
        buckets = np.empty((len(codes), planes.tables), np.int64)
        for length in np.unique(lengths):
            buckets[lengths == length] = planes.buckets(
                unpack_rows(codes.filter(lengths == length), np.int8, length)
            )
        return {
            "cells": to_lists(
                buckets.ravel(), np.arange(len(codes) + 1) * planes.tables
            )
        }

    bucketed = deduped.withColumns(
        compute_arrow_columns(assign_buckets, "cells array<long>", F.col("codes"))
    )
    members = bucketed.select(
        "node",
        "codes",
        "scale",
        "error",
        F.posexplode_outer("cells").alias("table", "cell"),
    )
    members = members.withColumn(
        "bucket", F.xxhash64("table", "cell", F.length("codes"))
    ).drop("cell")
    tile_counts = members.groupBy("bucket").agg(
        F.round(F.count("*") / tile_vectors).cast("long").alias("tiles")
    )
    large_buckets = checkpoint_and_cleanup(tile_counts.where(F.col("tiles") > 1))
    large_buckets = (
        F.broadcast(large_buckets)
        if large_buckets.count() <= _BROADCAST_ROWS
        else large_buckets
    )
    return members.join(large_buckets, "bucket", "left").fillna(1, "tiles")


def _candidate_pairs(
    pair: pa.RecordBatch, planes: Hyperplanes, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs from two tiles whose upper bound reaches the threshold and that collide in no earlier table."""
    left, right, same_tile = sides(pair)
    codes = from_binary(pair["codes"])[0].view(np.int8).reshape(len(pair), -1)
    earlier_buckets = planes.buckets(codes).T[: pair["table"][0].as_py()]
    # Floats represent these integer sums exactly, and NumPy has no fast matrix multiplication for integers.
    codes = codes.astype(np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64)
    scale = column_to_numpy(pair, "scale")
    error = column_to_numpy(pair, "error")
    chunk_size = max(1, _CELLS_PER_CHUNK // max(1, len(right)))
    for start in range(0, len(left), chunk_size):
        rows = left[start : start + chunk_size]
        columns = right[start:] if same_tile else right
        upper_bounds = cosine_upper_bounds(
            codes[rows] @ codes[columns].T,
            (scale[rows], scale[columns]),
            (error[rows], error[columns]),
        )
        row, column = np.divmod(
            np.flatnonzero(upper_bounds >= threshold), max(1, len(columns))
        )
        left_idx, right_idx = rows[row], columns[column]
        if same_tile:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        for bucket in earlier_buckets:
            no_collision = bucket[left_idx] != bucket[right_idx]
            left_idx = left_idx[no_collision]
            right_idx = right_idx[no_collision]
        yield left_idx, right_idx


def _filter_candidates(
    pair: pa.RecordBatch, planes: Hyperplanes, threshold: float
) -> pa.RecordBatch:
    is_candidate = np.zeros(len(pair), bool)
    for left_idx, right_idx in _candidate_pairs(pair, planes, threshold):
        is_candidate[left_idx] = is_candidate[right_idx] = True
    return pair.select(_CANDIDATE_COLUMNS).filter(is_candidate)


def _verify(
    pair: pa.RecordBatch, planes: Hyperplanes, threshold: float
) -> pa.RecordBatch:
    normalized = _unit_vectors(pair["vector"])[0].reshape(len(pair), -1)
    accumulator = LinkAccumulator(pair)
    chunk_size = max(1, _CELLS_PER_CHUNK // normalized.shape[1])
    for left_idx, right_idx in _candidate_pairs(pair, planes, threshold):
        for start in range(0, len(left_idx), chunk_size):
            left_chunk = left_idx[start : start + chunk_size]
            right_chunk = right_idx[start : start + chunk_size]
            is_match = (
                np.einsum("ij,ij->i", normalized[left_chunk], normalized[right_chunk])
                >= threshold
            )
            accumulator.add(left_chunk[is_match], right_chunk[is_match])
    return accumulator.rows()
