import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsieve.llm import queries
from jobsieve.llm.arrays import sizes_to_offsets
from jobsieve.llm.jaccard_join import ChosenPathJoin
from jobsieve.llm.links import connected_components
from jobsieve.llm.shingles import Sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    cluster_by_brute_force,
    make_df,
    generate_words,
    generate_text,
    fetch_sql_rows,
    split_words,
)


def expected_clusters(rows):
    def build_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    sets = [build_shingles(split_words(ascii_lower(text))) for _, text in rows]

    def is_near_duplicate(i, j):
        intersection_size = (
            len(sets[i] & sets[j])
            if 4 * len(sets[i]) <= 5 * len(sets[j]) <= 7 * len(sets[i])
            else 0
        )
        return intersection_size and 5 * intersection_size >= 4 * (
            len(sets[i]) + len(sets[j]) - intersection_size
        )

    return cluster_by_brute_force([doc_id for doc_id, _ in rows], is_near_duplicate)


def collect_clusters(result):
    return sorted((tuple(row[:3]) for row in result.collect()), key=repr)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return words


def test_intersection_sizes_with_rare_and_common_members():
    rng = random.Random(9)
    sets = [
        set(rng.sample(range(20), 9)) | set(rng.sample(range(9000), rng.randint(0, 60)))
        for _ in range(150)
    ]
    sets.append(set())
    packed = Sets(
        np.array([member for members in sets for member in members]),
        sizes_to_offsets([len(members) for members in sets]),
    )
    left = np.arange(0, 100)
    right = np.arange(60, 151)
    assert packed.shared(left, right).tolist() == [
        [len(sets[i] & sets[j]) for j in right] for i in left
    ]


def test_matches_brute_force_with_deep_splits_and_small_tiles(spark):
    rng = random.Random(10)
    original = generate_words(rng, 120)
    passage = generate_text(rng, 40)
    chain = [generate_words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 3)))
        for _ in range(90)
    ] + list(map(" ".join, chain))
    for _ in range(60):
        suffix_words = generate_words(rng, 60)
        texts += [
            f"{passage} {' '.join(apply_random_edits(rng, suffix_words, num_edits))}"
            for num_edits in (0, 2)
        ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = ChosenPathJoin(bucket_sets=16, tile_sets=20, tile_shingles=2000).classes(
        make_df(spark, rows)
    )
    assert collect_clusters(result) == expected_clusters(rows)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(11)
    long_text = generate_text(rng, 60_000)
    nine_words = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        nine_words,
        nine_words[:-2].upper(),
        nine_words[4:],
        long_text,
        f"one {long_text}",
    ]
    texts.append(f"{long_text[:150_000]} {generate_text(rng, 40_000)}")
    rows = [
        *enumerate(texts),
        (3, "x"),
        (3, "another text"),
        (None, nine_words),
        (None, "no id at all"),
    ]
    docs = make_df(spark, rows).withColumns(
        {"node": F.lit("own"), "row": F.lit(1), "n_links": F.lit("own")}
    )
    expected = expected_clusters(rows)
    assert (19, 2, 18) in expected and (20, 0, 20) in expected
    assert collect_clusters(ChosenPathJoin().classes(docs)) == expected

    deduplicated = ChosenPathJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    ids = sorted(
        (row.doc_id for row in deduplicated.collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
    assert ids == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 11, 18, 20, 21, 23, None]


def test_deduplicate_handles_empty_table(spark):
    assert ChosenPathJoin().deduplicate(make_df(spark, [])).collect() == []


def test_run_count_increases_with_target_recall():
    assert [ChosenPathJoin(recall=recall).runs for recall in (0.8, 0.999, 0.99999)] == [
        1,
        3,
        5,
    ]
    assert ChosenPathJoin(threshold=1).runs == 1


def test_connected_components_on_long_shuffled_chain(spark):
    nodes = random.Random(12).sample(range(300), 300)
    edges = make_df(
        spark,
        [*zip(nodes, nodes[1:], strict=False), (700, 701), (5, 5)],
        "node long, root long",
    )
    assert dict(connected_components(edges).collect()) == {
        **dict.fromkeys(range(1, 300), 0),
        701: 700,
    }


def test_query_matches_brute_force(spark, tables):
    rows = fetch_sql_rows("SELECT doc_id, text FROM documents", tables)
    assert collect_clusters(
        queries.near_duplicate_texts(spark, tables)
    ) == expected_clusters(rows)


def test_rejects_threshold_below_supported_range():
    with pytest.raises(ValueError):
        ChosenPathJoin(threshold=0.3)
