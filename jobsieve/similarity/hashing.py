"""Approximate search with random-hyperplane LSH (Charikar, 2002), for datasets too large for exact search.

Each hash table keys a vector by a subset of its sketch bits. Only a 64-byte *signature*, the prefix of the sketch, is
shuffled per table. Large datasets need long keys, which would normally require many tables. Instead they use a few
tables with large buckets, and each task applies multiple *splits* that divide a bucket into *slots* by signature bits.

Two points are *candidates* if they share a slot and their signatures are close in Hamming distance. Candidates are
packed into small groups for exact comparison. The search returns only the candidates that meet the threshold,
regardless of grouping, so a batch's result depends only on its own vectors.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.operators.grouping import (
    deal_out,
    join_wide,
    max_group_size,
    lookup_join,
    prefilter_by_key_hash,
    union_by_name,
    num_sort_partitions,
)
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity.slots import assign_leaders, compute_slot_keys
from jobsieve.similarity.tiles import (
    Route,
    TileSelector,
    Tile,
    compare_in_tiles,
    link_schema,
)
from jobsieve.similarity.vectors import SKETCH_BITS, unpack
from jobsieve.sources.scratch import materialize

_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(8)]
_SIGNATURE_BITS = 64 * len(_SIGNATURE_COLUMNS)
# Keys are sized so that a vector collides with about this many unrelated vectors, assuming they have
# this cosine similarity. A poor estimate affects runtime, not recall.
_UNRELATED_POINTS_PER_BUCKET = 64
_UNRELATED_COSINE = 0.35
_MIN_BITS = 8
# Keys longer than this are divided into bucket bits and split bits.
_MAX_UNSPLIT_BITS = 11
# Splits handle at most this many key bits, leaving a few hundred thousand unrelated vectors per bucket.
_MAX_BITS_TO_SPLIT = 18
# Splits need no shuffle, so it is cheaper to use more of them with fewer false positives per slot.
_EXTRA_SPLIT_BITS = 3
# Extra tables compensate for pairs that share a bucket but are separated by every split.
_TABLE_HEADROOM_FACTOR = 1.25
# Tasks search whole buckets in chunks of about this many signatures. Buckets over the limit are treated as oversized.
_SIGNATURES_AT_ONCE = 100_000
_BUCKET_LIMIT = 2_000_000
# Number of bucket entries that use about as much sort memory as one vector.
_ENTRIES_PER_VECTOR = 8
# Small clusters are packed into groups of about this size, each compared in a single matrix multiplication.
_POINTS_PER_GROUP = 1024
# Approximate cost, in comparisons, of shuffling a vector to one more group.
_SHUFFLE_COST = 1000
# ID of the pooled group, whose points are all compared with each other.
_POOLED_GROUP_ID = -1


class HashTables(NamedTuple):
    """Parameters for ``count`` LSH tables with an effective key length of ``bits``.

    Each table is keyed by ``bucket_bits`` bits, and its buckets are split in ``cuts`` ways by ``cut_bits`` more bits.
    Pairs whose signatures differ in more than ``max_distance`` bits are discarded.
    """

    bits: int
    count: int
    max_distance: int
    bucket_bits: int
    cuts: int = 1
    cut_bits: int = 0

    @classmethod
    def sized_for(
        cls, num_points: int, threshold: float, recall: float
    ) -> "HashTables":
        """Choose a small set of tables that finds a pair exactly at the threshold with probability ``recall``."""
        bits = _key_bits(num_points)
        # Allocate 10% of the false-negative budget to the signature filter and the rest to the tables.
        max_miss_rate = 1 - recall
        flip_prob = _bit_flip_probability(threshold)
        max_distance = int(
            np.searchsorted(
                np.cumsum(_binomial_pmf(_SIGNATURE_BITS, flip_prob)),
                1 - max_miss_rate / 10,
            )
        )
        is_split = bits > _MAX_UNSPLIT_BITS
        bucket_bits = max(bits - _MAX_BITS_TO_SPLIT, _MIN_BITS) if is_split else bits
        # Tables sample the same sketch, so they are only conditionally independent given the number of flipped bits.
        flip_pmf, bucket_collision_probs = _compute_collision_probabilities(
            SKETCH_BITS - is_split * _SIGNATURE_BITS, bucket_bits, flip_prob
        )
        num_tables = next(
            n
            for n in count(1)
            if flip_pmf @ (1 - bucket_collision_probs) ** n <= 0.9 * max_miss_rate
        )
        if not is_split:
            return cls(bits, num_tables, max_distance, bucket_bits)

        num_tables, split_bits = (
            math.ceil(_TABLE_HEADROOM_FACTOR * num_tables),
            bits - bucket_bits + _EXTRA_SPLIT_BITS,
        )
        signature_flip_pmf, slot_collision_probs = _compute_collision_probabilities(
            _SIGNATURE_BITS, split_bits, flip_prob
        )

        def compute_miss_rate(cuts: int) -> float:
            return (
                flip_pmf
                @ (
                    1
                    - np.outer(
                        bucket_collision_probs, 1 - (1 - slot_collision_probs) ** cuts
                    )
                )
                ** num_tables
                @ signature_flip_pmf
            )

        num_splits = next(
            n for n in count(1) if compute_miss_rate(n) <= 0.9 * max_miss_rate
        )
        return cls(bits, num_tables, max_distance, bucket_bits, num_splits, split_bits)

    @property
    def masks(self) -> np.ndarray:
        """The signature bit mask for each table and split."""
        return _sample_bit_masks(self.count, self.cuts, self.cut_bits)

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Compute each sketch's bucket key in each table, skipping the signature bits if splits use them."""
        bit_offset = _SIGNATURE_BITS if self.cut_bits else 0
        bit_positions = bit_offset + np.random.RandomState(1).random(
            (self.count, SKETCH_BITS - bit_offset)
        ).argsort(axis=1)
        bits = np.unpackbits(sketches, axis=1)
        keys = np.tile(np.arange(self.count), (len(sketches), 1))
        for positions in bit_positions.T[: self.bucket_bits]:
            keys = keys << 1 | bits[:, positions]
        return keys

    def are_candidates(
        self, left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return a mask of which sketch pairs from ``left[rows]`` and ``right[columns]`` are candidates."""
        word_pairs = zip(
            _extract_signatures(left).T.view(np.uint64),
            _extract_signatures(right).T.view(np.uint64),
            strict=True,
        )
        is_candidate = (
            sum(
                np.bitwise_count(left_word[rows] ^ right_word[columns]).astype(int)
                for left_word, right_word in word_pairs
            )
            <= self.max_distance
        )
        unmatched = np.flatnonzero(is_candidate)
        for *buckets, masks in zip(
            self.keys(left).T, self.keys(right).T, self.masks, strict=True
        ):
            for mask in masks if unmatched.size else ():
                left_slots, right_slots = (
                    compute_slot_keys(keys, _extract_signatures(sketches), mask)
                    for keys, sketches in zip(buckets, (left, right))
                )
                unmatched = unmatched[
                    left_slots[rows[unmatched]] != right_slots[columns[unmatched]]
                ]
        is_candidate[unmatched] = False
        return is_candidate


class Hashing(NamedTuple):
    """LSH configuration: a ``bits`` expression for each row's key length, and the ``tables`` for each length."""

    bits: Column
    tables: dict[int, HashTables]

    @classmethod
    def sized_for(cls, num_points: int, settings: SimilaritySettings) -> "Hashing":
        """Build a configuration that uses the same tables for all rows."""
        tables = HashTables.sized_for(num_points, settings.threshold, settings.recall)
        return cls(F.lit(tables.bits), {tables.bits: tables})

    @classmethod
    def per_scope(
        cls, df: DataFrame, scope: Sequence[str], settings: SimilaritySettings
    ) -> "Hashing":
        """Size the tables by each scope's row count. A scope is a batch, so one count is collected per calendar day."""
        scope_key = F.concat_ws("/", F.lit(""), *scope)
        scopes_by_bits = defaultdict(list)
        counts_by_bits = {}
        for scope_name, num_points in df.groupBy(scope_key).count().collect() or [
            ("", 0)
        ]:
            scopes_by_bits[_key_bits(num_points)].append(scope_name)
            counts_by_bits[_key_bits(num_points)] = num_points
        tables = {
            bits: HashTables.sized_for(size, settings.threshold, settings.recall)
            for bits, size in counts_by_bits.items()
        }
        return cls(
            F.coalesce(
                *(F.when(scope_key.isin(scopes_by_bits[bits]), bits) for bits in tables)
            ),
            tables,
        )

    def index(self, points_df: DataFrame) -> DataFrame:
        """Replace ``sketch`` with ``bits``, ``signature`` and ``table_keys`` (the point's bucket key in each table)."""
        tables = self.tables

        @F.arrow_udf("signature array<bigint>, table_keys array<bigint>")
        def index_sketches(
            packed_sketches: pa.Array, key_lengths: pa.Array
        ) -> pa.Array:
            sketches = unpack(packed_sketches, np.uint8)
            bits = key_lengths.to_numpy()
            keys = pa.concat_arrays(
                [
                    _to_list_array(hash_tables.keys(sketches[bits == length]))
                    for length, hash_tables in sorted(tables.items())
                ]
            )
            ordered_keys = keys.take(np.argsort(np.argsort(bits, kind="stable")))
            return pa.StructArray.from_arrays(
                [_to_list_array(_extract_signatures(sketches)), ordered_keys],
                ["signature", "table_keys"],
            )

        with_bits_df = points_df.withColumn("bits", self.bits)
        return (
            with_bits_df.withColumn("sketch", index_sketches("sketch", "bits"))
            .select("*", "sketch.*")
            .drop("sketch")
        )


def build_bucket_entries(
    indexed_df: DataFrame, scope: Sequence[str] = (), *keep: str
) -> DataFrame:
    """Explode each indexed point into one ``(scope, key, bits, table, bucket)`` row per table, with its signature."""
    signature_cols = [
        F.col("signature")[i].alias(col_name)
        for i, col_name in enumerate(_SIGNATURE_COLUMNS)
    ]
    entries = indexed_df.select(
        *scope,
        "key",
        "bits",
        *keep,
        *signature_cols,
        F.posexplode("table_keys").alias("table", "bucket"),
    )
    return entries.withColumn("bucket", F.xxhash64(*scope, "bucket"))


def find_lsh_edges(
    entries: DataFrame,
    vectors: DataFrame,
    scope: Sequence[str],
    select: TileSelector,
    hashing: Hashing,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return the edges chosen by ``select`` from candidates at or above the threshold. Edges may be duplicated.

    ``entries`` are bucket entries with a ``passive`` flag; two passive points need not be compared.
    ``vectors`` must contain ``(scope, key, vector, sketch)`` and any columns that ``select`` uses.
    """
    point_cols = [*scope, "key"]
    group_cols = [*scope, "group"]
    tables = hashing.tables

    def select_candidate_edges(tile: Tile) -> Iterable[pa.Table]:
        rows, columns = np.nonzero(tile.cosines >= settings.threshold)
        left, right = (
            unpack(block["sketch"], np.uint8) for block in (tile.left, tile.right)
        )
        non_candidates = ~tables[tile.left["bits"][0].as_py()].are_candidates(
            left, right, rows, columns
        )
        tile.cosines[rows[non_candidates], columns[non_candidates]] = -np.inf
        return select(tile)

    groups_df = materialize(_build_candidate_groups(entries, scope, tables, settings))
    active_count = F.count_if(~F.col("passive"))
    passive_count = F.count_if("passive")
    group_sizes_df = materialize(
        groups_df.groupBy(*group_cols).agg(
            active_count.alias("population"), passive_count.alias("passive_population")
        )
    )
    candidate_vectors_df = prefilter_by_key_hash(
        vectors, groups_df, point_cols
    ).withColumn("bits", hashing.bits)
    grouped_vectors_df = join_wide(
        lookup_join(groups_df, group_sizes_df, group_cols),
        candidate_vectors_df,
        point_cols,
        groups_df.count(),
    )
    schema = link_schema(vectors, scope)
    route = Route.cheapest(group_sizes_df, settings.block_size)
    return compare_in_tiles(
        grouped_vectors_df,
        group_cols,
        select_candidate_edges,
        schema,
        settings.threshold,
        settings.block_size,
        route,
    )


def _build_candidate_groups(
    entries: DataFrame,
    scope: Sequence[str],
    tables: dict[int, HashTables],
    settings: SimilaritySettings,
) -> DataFrame:
    """Return ``(scope, group, key, passive)`` rows such that every candidate pair shares at least one group."""
    oversized_buckets_agg = F.collect_list(
        F.when(F.col("count") > _BUCKET_LIMIT, F.col("bucket"))
    )
    # Collects at most one bucket ID per two million entries to the driver.
    num_entries, oversized_buckets = (
        entries.groupBy("bucket")
        .count()
        .agg(F.sum("count"), oversized_buckets_agg)
        .first()
    )
    in_oversized_bucket = F.col("bucket").isin(oversized_buckets)
    tasks = num_sort_partitions((num_entries or 0) // _ENTRIES_PER_VECTOR)
    assignments_df = _search_buckets(
        entries.where(~in_oversized_bucket),
        scope,
        tables,
        settings.crowded_bucket,
        tasks,
    )
    if oversized_buckets:
        assignments_df = union_by_name(
            assignments_df,
            entries.where(in_oversized_bucket).select(
                *scope, "bucket", "key", "passive"
            ),
        )
    assignments_df = materialize(assignments_df)
    is_oversized = F.col("leader").isNull()
    leader_groups_df = _group_by_leader(
        materialize(assignments_df.where(~is_oversized).drop("bucket").distinct()),
        scope,
    )
    return (
        leader_groups_df
        if assignments_df.where(is_oversized).isEmpty()
        else union_by_name(
            leader_groups_df,
            _group_oversized_slots(assignments_df.where(is_oversized), scope),
        )
    )


def _search_buckets(
    entries: DataFrame,
    scope: Sequence[str],
    tables: dict[int, HashTables],
    max_cluster_size: int,
    tasks: int,
) -> DataFrame:
    """Return ``(scope, bucket, key, passive, leader)`` assignments, with a null leader for oversized slots."""
    output_cols = [*scope, "bucket", "key", "passive"]

    def search_chunk(chunk: pa.Table) -> pa.Table:
        order = pc.sort_indices(chunk["key"]).to_numpy()
        hash_tables = tables[chunk["bits"][0].as_py()]
        buckets, passive, *signature_words = (
            chunk[col_name].to_numpy()[order]
            for col_name in ("bucket", "passive", *_SIGNATURE_COLUMNS)
        )
        masks = hash_tables.masks[chunk["table"][0].as_py()]
        members, leaders = assign_leaders(
            buckets,
            np.column_stack(signature_words),
            passive,
            masks,
            hash_tables.max_distance,
            max_cluster_size,
        )
        leader_keys = chunk["key"].take(pa.array(order[leaders], mask=leaders < 0))
        return (
            chunk.select(output_cols)
            .take(order[members])
            .append_column("leader", leader_keys)
        )

    estimated_points = _UNRELATED_POINTS_PER_BUCKET / F.pow(
        F.lit(1 - _bit_flip_probability(_UNRELATED_COSINE)), "bits"
    )
    chunked_df = entries.withColumn(
        "part", F.pmod("bucket", F.ceil(estimated_points / _SIGNATURES_AT_ONCE))
    )
    schema = entries.select(
        *output_cols, F.col("key").alias("leader")
    ).schema.toNullable()
    group_cols = [*scope, "table", "part"]
    return (
        (deal_out(chunked_df, group_cols, tasks) if tasks > 1 else chunked_df)
        .groupBy(*group_cols)
        .applyInArrow(search_chunk, schema)
    )


def _group_by_leader(assignments_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Assign groups so that all points with the same leader share a group."""
    # A cluster's leader varies by table, but those leaders usually share a root leader. Small clusters share a group.
    roots_df = (
        assignments_df.groupBy(*scope, "key")
        .agg(F.min("leader").alias("head"))
        .withColumnRenamed("key", "leader")
    )
    group_id = F.pmod(
        F.xxhash64("head"),
        F.lit(max_group_size(roots_df, scope) // _POINTS_PER_GROUP + 1),
    )
    joined_df = lookup_join(assignments_df, roots_df, [*scope, "leader"])
    return joined_df.select(
        *scope, group_id.alias("group"), "key", "passive"
    ).distinct()


def _group_oversized_slots(entries: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Group points in oversized slots by bucket or pool them into one group, whichever has the lower estimated cost.

    A large cluster of near-duplicates overflows a bucket in every table, so it is cheaper to compare it only once.
    """

    def estimate_cost(groups_df: DataFrame) -> float:
        group_cost = F.count_if(~F.col("passive")).cast("double") * (
            F.count("*") + _SHUFFLE_COST
        )
        return (
            groups_df.groupBy(*scope, "group")
            .agg(group_cost.alias("pairs"))
            .agg(F.sum("pairs"))
            .first()[0]
        )

    per_bucket_df = materialize(
        entries.select(*scope, F.col("bucket").alias("group"), "key", "passive")
    )
    return min(
        per_bucket_df,
        per_bucket_df.withColumn("group", F.lit(_POOLED_GROUP_ID)).distinct(),
        key=estimate_cost,
    )


def _key_bits(num_points: int) -> int:
    reduction_factor = max(num_points / _UNRELATED_POINTS_PER_BUCKET, 1)
    return max(
        math.ceil(
            math.log(reduction_factor)
            / -math.log(1 - _bit_flip_probability(_UNRELATED_COSINE))
        ),
        _MIN_BITS,
    )


def _compute_collision_probabilities(
    total_bits: int, sampled_bits: int, flip_prob: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each non-negligible bit-flip count, return its probability and the probability that no sampled bit flips."""
    flip_pmf = _binomial_pmf(total_bits, flip_prob)
    flip_counts = np.flatnonzero(flip_pmf > 1e-18).tolist()
    return flip_pmf[flip_counts], np.array(
        [
            math.comb(total_bits - num_flips, sampled_bits)
            / math.comb(total_bits, sampled_bits)
            for num_flips in flip_counts
        ]
    )


@cache
def _sample_bit_masks(tables: int, cuts: int, bits: int) -> np.ndarray:
    rng = np.random.RandomState(2)
    masks = (
        rng.random((cuts, _SIGNATURE_BITS)).argsort(axis=1) < bits
        for _ in range(tables)
    )
    return np.stack([np.packbits(mask, axis=1).view(np.int64) for mask in masks])


def _extract_signatures(sketches: np.ndarray) -> np.ndarray:
    return sketches.view(np.int64)[:, : len(_SIGNATURE_COLUMNS)]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )


def _bit_flip_probability(cosine: float) -> float:
    return math.acos(cosine) / math.pi


def _binomial_pmf(trials: int, probability: float) -> np.ndarray:
    return reduce(np.convolve, [[1 - probability, probability]] * trials)
