"""Tests comparing similarity search with brute force, using small blocks to exercise large-batch code paths."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsieve.queries import similarity, similarity_sql, streams
from jobsieve.session import create_local_df
from jobsieve.settings import SimilaritySettings
from jobsieve.similarity import clusters, encoders, search, selections
from jobsieve.similarity.cells import Cells
from jobsieve.similarity.hashing import HashTables
from jobsieve.sources.dataset import load
from tests.support import DAY_1, DAY_2, silver, run_duckdb_query, compute_exact_cosines

SMALL_BLOCK_SETTINGS = SimilaritySettings(dimensions=48, block_size=100)
LSH_SETTINGS = replace(SMALL_BLOCK_SETTINGS, approximate=True, crowded_bucket=60)


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    """Return topic clusters, points between them, borderline reposts, near duplicates and one-third duplicates."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(6, 48))
    originals = centroids[rng.integers(6, size=240)] + 0.7 * rng.normal(size=(240, 48))
    interpolated = np.concatenate(
        [np.linspace(start, end, 12) for start, end in zip(centroids, centroids[1:])]
    )
    reposts = originals[:200] + rng.uniform(0.3, 0.7, (200, 1)) * rng.normal(
        size=(200, 48)
    )
    near_duplicates = originals[-1] + 0.05 * rng.normal(size=(100, 48))
    duplicates = originals[-2] * 2.0 ** rng.integers(-3, 4, (300, 1))
    return rng.permutation(
        np.concatenate([originals, interpolated, reposts, near_duplicates, duplicates])
    ).astype(np.float32)


@pytest.fixture(scope="module")
def cosines(matrix) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(matrix))


@pytest.fixture(scope="module")
def postings(spark, matrix):
    records = ({"id": str(i), "embedding": row} for i, row in enumerate(matrix, 1))
    embeddings_df = create_local_df(
        spark, records, {"id": "string", "embedding": "array<float>"}
    )
    return silver(
        spark, *({"row_id": i} for i in range(len(matrix)))
    ), encoders.vectors_by_id(embeddings_df)


@pytest.mark.parametrize(
    ("settings", "recall"),
    [(SMALL_BLOCK_SETTINGS, 1), (LSH_SETTINGS, 0.95)],
    ids=["exact", "hashed"],
)
def test_similar_pairs_meet_recall_without_false_positives(
    postings, cosines, settings, recall
):
    pairs = search.find_similar_pairs(
        search.prepare_batch_vectors(*postings, settings), settings
    ).toPandas()
    np.testing.assert_allclose(
        pairs["cosine"], cosines[pairs["key_a"], pairs["key_b"]], atol=1e-12
    )
    pair_counts = np.zeros_like(cosines)
    np.add.at(pair_counts, (pairs["key_a"], pairs["key_b"]), 1)
    expected = np.triu(cosines >= 0.92)
    assert (pair_counts <= expected).all() and pair_counts[
        expected & (cosines > 0.999999)
    ].all()
    assert pair_counts[expected & (cosines < 0.95)].mean() >= recall


def test_clusters_include_transitive_duplicates(postings, cosines):
    adjacency = (cosines >= 0.92) | np.eye(len(cosines), dtype=bool)
    labels = np.arange(len(cosines))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = next_labels
    actual = (
        clusters.find_duplicate_clusters(*postings, SMALL_BLOCK_SETTINGS)
        .toPandas()
        .sort_values("row_id")
    )
    assert list(actual["cluster_id"]) == list(labels)
    assert actual["is_canonical"].sum() == len(set(labels))


@pytest.mark.parametrize("select", [selections.closest, selections.spanning_links])
def test_duplicate_cluster_produces_few_edges_per_point(postings, matrix, select):
    settings = SimilaritySettings(dimensions=48)
    edges_df = search.find_edges(
        search.prepare_batch_vectors(*postings, settings),
        partial(select, 0.92),
        0.92,
        settings,
    )
    assert edges_df.count() < 2 * len(matrix)


def test_cells_reduce_comparisons_for_clustered_vectors(postings):
    points_df = search.prepare_batch_vectors(*postings, SMALL_BLOCK_SETTINGS).points()
    cells = Cells.learn(points_df, 12)
    assigned_df = cells.spread(
        points_df.withColumns(
            {"home": cells.home(F.col("vector")), "floor": F.lit(0.92)}
        )
    )
    sizes_df = assigned_df.groupBy("cell").agg(
        F.count_if(~F.col("passive")), F.count_if("passive")
    )
    _, active_counts, passive_counts = np.array(sizes_df.collect()).T
    assert (
        active_counts * (active_counts + 2 * passive_counts)
    ).sum() < active_counts.sum() ** 2 / 2


def test_search_without_threshold_returns_no_duplicate_pairs(postings):
    vectors = search.prepare_batch_vectors(*postings, SMALL_BLOCK_SETTINGS)
    edges = search.find_edges(
        vectors, partial(selections.close_pairs, -1.0), 0.0, SMALL_BLOCK_SETTINGS
    ).toPandas()
    pairs = np.sort(edges[["key", "other_key"]].to_numpy(), axis=1)
    assert 0 < len(pairs) == len(np.unique(pairs, axis=0))


def test_lsh_results_are_independent_of_other_batches_and_bucket_grouping(
    spark, postings, cosines
):
    def find_pairs(df, **overrides):
        settings = replace(LSH_SETTINGS, recall=0.5, **overrides)
        pairs_df = search.find_similar_pairs(
            search.prepare_batch_vectors(df, postings[1], settings), settings
        )
        return set(
            pairs_df.where(F.col("batch_date") == DAY_1)
            .select("key_a", "key_b")
            .collect()
        )

    batch_df = postings[0].where("row_id < 300")
    multi_batch_df = batch_df.union(
        silver(spark, *[{"batch_date": DAY_2, "id": "1"}] * 9000)
    )
    baseline_pairs = find_pairs(batch_df)
    assert baseline_pairs == find_pairs(multi_batch_df, crowded_bucket=3)
    assert 0 < len(baseline_pairs) < np.triu(cosines[:300, :300] >= 0.92).sum()


def test_connected_components_contracts_graph_exceeding_task_limit(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = (
        {"batch_date": DAY_1, "key": src, "other_key": dst}
        for src, dst in [*chain, *star, (-1, -2)]
    )
    edges_df = create_local_df(
        spark, edges, {"batch_date": "date", "key": "bigint", "other_key": "bigint"}
    )
    components = (
        clusters.connected_components(edges_df, task_limit=60)
        .toPandas()
        .groupby("family")["point"]
    )
    assert sorted(map(sorted, components.apply(list))) == [
        [-2, -1],
        list(range(401)),
        list(range(1000, 1200)),
    ]


def test_hash_table_count_grows_sublinearly():
    million_scale, billion_scale = (
        HashTables.sized_for(size, 0.92, 0.99) for size in (10**6, 10**9)
    )
    assert (
        million_scale.bits < billion_scale.bits
        and billion_scale.count < 10 * million_scale.count
    )


@pytest.mark.parametrize("folder", ["tables", "awkward"])
def test_approximate_pairs_across_batches(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = {
        pair: cosine
        for pair, cosine in compute_exact_cosines(folder).items()
        if pair[0] < pair[1]
    }
    pairs = similarity.cosine_pairs_approx(spark, folder).collect()
    assert all(
        cosine == pytest.approx(expected[id_a, id_b], abs=1e-12)
        for id_a, id_b, cosine in pairs
    )
    assert len({pair[:2] for pair in pairs}) == len(pairs) >= 0.95 * len(expected)


@pytest.mark.parametrize("folder", ["tables", "awkward"])
def test_approximate_scores_mostly_match_exact_scores(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = (
        run_duckdb_query(similarity_sql.DUPLICATE_FLAGS, folder)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
        .fillna(-1)
    )
    approx = (
        similarity.similarity_scores_approx(spark, folder)
        .toPandas()
        .set_index("row_id")
        .sort_index()
        .fillna(-1)
    )
    is_mismatch = approx["similarity_score"] != exact["similarity_score"]
    assert (
        not is_mismatch[~exact["is_duplicate"]].any()
        and is_mismatch[exact["is_duplicate"]].mean() <= 0.05
    )


@pytest.mark.parametrize("folder", ["tables", "awkward"])
def test_stream_detects_reposts_of_earlier_batches_only(spark, request, folder):
    folder = request.getfixturevalue(folder)
    first_seen = dict(
        load(spark, folder, "silver_postings")
        .groupBy("id")
        .agg(F.min("batch_date"))
        .collect()
    )
    expected = {
        (posting_id, earlier_id): cosine
        for (posting_id, earlier_id), cosine in compute_exact_cosines(folder).items()
        if posting_id in first_seen
        and earlier_id in first_seen
        and first_seen[earlier_id] < first_seen[posting_id]
    }
    actual = streams.stream_duplicate_detection(spark, folder).collect()
    assert all(
        row.cosine == pytest.approx(expected[row.id, row.earlier_id]) for row in actual
    )
    assert all(row.first_batch == first_seen[row.id] for row in actual)
    assert (
        len({row.id for row in actual})
        == len(actual)
        >= 0.95 * len({posting_id for posting_id, _ in expected})
        > 0
    )
