"""Tests for the shuffle, storage and memory costs of similarity search as batch size grows."""

import tracemalloc
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsieve.session import create_local_df
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity import hashing, search, tiles
from jobsieve.similarity.cells import Cells
from jobsieve.similarity.encoders import vectors_by_id
from jobsieve.similarity.vectors import unpack
from jobsieve.streaming.replay import replay_in_order
from jobsieve.streaming.reposts import detect_reposts
from tests.support import DAY_2, silver

SMALL_BLOCK_SETTINGS = SimilaritySettings(dimensions=48, block_size=50)
LSH_SETTINGS = SimilaritySettings(dimensions=48, approximate=True)


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    """Return unclustered vectors plus reposts with similarities on both sides of the threshold."""
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(1000, 48))
    reposts = originals[:200] + rng.uniform(0.1, 0.8, (200, 1)) * rng.normal(
        size=(200, 48)
    )
    return np.concatenate([originals, reposts]).astype(np.float32)


@pytest.fixture
def copies(monkeypatch) -> list[int]:
    """Record how many vectors each step shuffles or stages to co-locate blocks."""
    counts = []

    def wrap_with_counter(func):
        return lambda df, *args: counts.append(
            df.count() if "vector" in df.columns else 0
        ) or func(df, *args)

    for name in {"deal_out", "stage"}.intersection(vars(tiles)):
        monkeypatch.setattr(tiles, name, wrap_with_counter(getattr(tiles, name)))
    return counts


@pytest.fixture
def long_keys(monkeypatch) -> None:
    """Force the LSH key length used for a million vectors."""
    monkeypatch.setattr(hashing, "_key_bits", lambda population: 20)


def make_postings_and_vectors(spark, matrix):
    records = ({"id": str(i), "embedding": row} for i, row in enumerate(matrix, 1))
    embeddings_df = create_local_df(
        spark, records, {"id": "string", "embedding": "array<float>"}
    )
    return silver(spark, *({"row_id": i} for i in range(len(matrix)))), vectors_by_id(
        embeddings_df
    )


def compute_cosine_matrix(matrix) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(matrix))


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_separated_clusters(size: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    return (
        np.eye(48)[np.arange(size) % 6] + 0.04 * rng.normal(size=(size, 48))
    ).astype(np.float32)


def test_cells_are_used_only_for_clustered_vectors(spark, cloud):
    def fit_cells(matrix):
        points_df = create_local_df(
            spark, ({"vector": row.tobytes()} for row in matrix), {"vector": "binary"}
        )
        return Cells.that_pay_off(points_df, 48, 0.92)

    assert (
        fit_cells(cloud) is None
        and len(fit_cells(make_separated_clusters(600)).centres) >= 6
    )


def test_blocks_fall_back_to_shuffle_when_arrow_cannot_open_checkpoints(
    spark, monkeypatch
):
    sizes_df = spark.sql("SELECT 1000 AS population, 0 AS passive_population")
    assert tiles.should_store_blocks(sizes_df, 50) and not tiles.should_store_blocks(
        sizes_df, 500
    )
    monkeypatch.setattr(tiles.Folder, "uri", "unknown://bucket/checkpoints")
    assert not tiles.should_store_blocks(sizes_df, 50)


def test_hash_table_count_stays_constant_as_input_grows():
    assert {
        hashing.HashTables.sized_for(size, 0.92, 0.99).count
        for size in (10**5, 10**6, 10**7)
    } == {15}


def test_split_buckets_yield_same_true_pairs_across_search_strategies(
    spark, cloud, long_keys, monkeypatch
):
    near_duplicates = cloud[-1] + 0.05 * np.random.default_rng(5).normal(size=(60, 48))
    matrix = np.concatenate([cloud, near_duplicates], dtype=np.float32)
    vectors = search.prepare_batch_vectors(
        *make_postings_and_vectors(spark, matrix), LSH_SETTINGS
    )
    cosines = compute_cosine_matrix(matrix)

    def find_pairs(**overrides):
        return set(
            search.find_similar_pairs(vectors, replace(LSH_SETTINGS, **overrides))
            .select("key_a", "key_b")
            .collect()
        )

    actual = find_pairs()
    expected = set(zip(*np.nonzero(np.triu(cosines >= 0.92))))
    borderline = {pair for pair in expected if cosines[pair] < 0.96}
    assert actual <= expected and len(expected - actual) <= 0.05 * len(borderline)
    assert actual == find_pairs(crowded_bucket=8)
    monkeypatch.setattr(hashing, "_BUCKET_LIMIT", 6)
    assert actual == find_pairs()


def test_repost_stream_stores_few_lsh_keys_and_recomputes_stale_keys(
    spark, lake, cloud, long_keys
):
    postings_df, vectors = make_postings_and_vectors(spark, cloud)

    def generate_micro_batches():
        yield postings_df.where("row_id < 1000")
        lake.seen_keys.replace(
            lake.seen_keys.read().withColumn(
                "table_keys", F.array_repeat(F.lit(-1), 77)
            )
        )
        yield postings_df.where("row_id >= 1000").withColumn("batch_date", F.lit(DAY_2))

    replay_in_order(
        generate_micro_batches(),
        partial(detect_reposts, vectors=vectors, lake=lake, settings=LSH_SETTINGS),
    )
    actual = {int(row.id) - 1001 for row in lake.reposts.read().collect()}
    expected = set(
        np.flatnonzero(compute_cosine_matrix(cloud)[1000:, :1000].max(axis=1) >= 0.92)
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert lake.seen_keys.read().select(F.size("table_keys")).distinct().collect() == [
        (15,)
    ]


def test_preparing_block_pair_has_bounded_memory_overhead():
    matrix = np.random.default_rng(6).standard_normal((16_384, 384), np.float32)
    packed = pa.array([row.tobytes() for row in matrix])
    assert (
        measure_peak_bytes(
            lambda: tiles._build_upper_bound_vectors(unpack(packed), 0.92)
        )
        < 1.75 * matrix.nbytes
    )
    assert np.array_equal(unpack(packed), matrix)


def test_assigning_vectors_to_many_cells_uses_less_memory_than_input():
    matrix = np.random.default_rng(8).standard_normal((10_000, 384), np.float32)
    centroids = matrix[:1000] / np.linalg.norm(
        matrix[:1000].astype(float), axis=1, keepdims=True
    )
    cells = Cells(centroids, np.ones((1000, 1000)))
    packed = pa.array([row.tobytes() for row in matrix])
    assert measure_peak_bytes(lambda: cells._homes(packed)) < matrix.nbytes
    assert list(cells._homes(packed)[:1000]) == list(range(1000))
