import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsieve.llm import queries
from jobsieve.llm.arrays import unpack_rows
from jobsieve.llm.embedding_dedup import (
    Hyperplanes,
    cosine_upper_bounds,
    find_near_duplicate_vectors,
    quantise,
)
from tests.llm.corpus import cluster_by_brute_force, make_df, fetch_sql_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def expected_clusters(rows):
    def normalise(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.empty(0)

    unit_vectors = [normalise(vector) for _, vector in rows]
    return cluster_by_brute_force(
        [row[0] for row in rows],
        lambda i, j: len(unit_vectors[i]) == len(unit_vectors[j])
        and unit_vectors[i] @ unit_vectors[j] >= 0.95,
    )


def collect_clusters(result):
    return sorted((tuple(row[:3]) for row in result.collect()), key=repr)


def make_vector_at_cosine(rng, vector, cosine):
    vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1000])
def test_upper_bound_is_never_below_cosine_similarity(dimensions):
    vectors = np.random.default_rng(13).standard_cauchy((300, dimensions))
    codes, scale, error = quantise(pa.array(list(vectors))).flatten()
    codes = unpack_rows(codes, np.int8, dimensions).astype(np.float32)
    upper_bounds = cosine_upper_bounds(
        codes @ codes.T, (scale.to_numpy(),) * 2, (error.to_numpy(),) * 2
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        0 <= (upper_bounds - unit_vectors @ unit_vectors.T).min()
        and (upper_bounds - unit_vectors @ unit_vectors.T).max() < 0.2
    )


@pytest.mark.parametrize("miss_rate", [0, 1e-6])
def test_handles_near_threshold_pairs_and_dense_cluster_with_small_tiles(
    spark, miss_rate
):
    rng = np.random.default_rng(14)
    vectors = list(rng.normal(size=(80, 32)))
    vectors += [
        7 * make_vector_at_cosine(rng, vector, 0.95 + rng.choice([-1e-9, 1e-9]))
        for vector in vectors
    ]
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.974) for _ in range(90)] + [
        vectors[1]
    ] * 30
    rows = list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            (vector.tolist() for vector in vectors),
            strict=True,
        )
    )
    result = find_near_duplicate_vectors(
        make_df(spark, rows, VECTORS_SCHEMA), miss_rate=miss_rate, tile_vectors=20
    )
    assert collect_clusters(result) == expected_clusters(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(
            [
                *invalid_vectors,
                [1e300, 1e300],
                [1e-300, 1e-300],
                [1.0, 1.0, 0.0],
                [-1.0, -1.0],
                [2.0],
                [3.0],
            ]
        )
    ]
    rows += [rows[-1], (None, [5.0]), (None, [-5.0]), (15, [1.0, 1.01])]
    vectors = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"node": F.lit(1), "kept": F.lit("own"), "vector": F.lit(2)}
    )
    assert collect_clusters(find_near_duplicate_vectors(vectors)) == expected_clusters(
        rows
    )
    assert (
        find_near_duplicate_vectors(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )


def test_lsh_table_count_grows_sublinearly_with_corpus_size():
    small, large = (
        Hyperplanes.sized(buckets, 0.95, 0.01, 1e-6) for buckets in (1, 10**6)
    )
    assert 1 < small.tables < large.tables < 150


def test_query_matches_brute_force(spark, tables):
    result = queries.near_duplicate_vectors(spark, tables)
    assert collect_clusters(result) == expected_clusters(
        fetch_sql_rows("SELECT vec_id, embedding FROM embeddings", tables)
    )
    assert result.where(
        F.col("kept") != (F.col("vec_id") == F.col("component_id"))
    ).isEmpty()
