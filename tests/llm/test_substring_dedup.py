import random

import pytest

from jobsieve.llm import queries, queries_sql, substring_dedup
from jobsieve.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    generate_text,
    fetch_sql_rows,
    split_words,
)


def deduplicate_by_brute_force(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_indices.update(range(start, start + window))
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes", "fan_out"),
    [(1, 10**9, 1000), (7, 2000, 1000), (7, 2000, 7)],
)
def test_matches_brute_force_on_edge_cases(
    spark, monkeypatch, window, bucket_bytes, fan_out
):
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", fan_out)
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "A", "é", "b\n"], k=rng.randint(0, 60)))
        for _ in range(80)
    ]
    long_text = generate_text(rng, 30_000)
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                long_text,
                f"new {long_text} end",
                "z " * 5000,
                "z " * 9000,
            ],
            -20,
        )
    )
    rows += [
        rows[3],
        (rows[40][0], texts[2]),
        (None, texts[5]),
        (2**63 - 1, texts[6]),
        (-(2**63), texts[7]),
    ]
    rng.shuffle(rows)
    deduped = remove_repeated_passages(
        make_df(spark, rows, partitions=3), window, bucket_bytes=bucket_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_by_brute_force(rows, window), key=repr
    )


def test_merges_removed_spans_and_preserves_other_whitespace_and_columns(spark):
    rows = [
        (1, "a b c x d e f", "mine", 0, "h"),
        (2, "one\ttwo  a b c d e f\nthree\n\na b c ", "yours", 0, "h"),
        (3, None, None, None, None),
        (4, "p q r p q r", "own", 0, "h"),
    ]
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, text string, owner string, n_words int, hashes string",
    )
    deduped = collect_by_id(remove_repeated_passages(docs_df, window=3))
    assert (deduped[2].text, deduped[2].removed_spans) == (
        "one\ttwo  three\n\n",
        [(2, 8), (9, 12)],
    )
    assert (deduped[2].owner, deduped[2].hashes, deduped[2].n_words) == (
        "yours",
        "h",
        12,
    )
    assert [deduped[doc_id].text for doc_id in (1, 3, 4)] == [
        "a b c x d e f",
        None,
        "p q r p q r",
    ]


def test_uses_far_fewer_partitions_than_buckets(spark):
    text = generate_text(random.Random(2), 5000)
    num_buckets = 40 * spark.sparkContext.defaultParallelism
    texts_df = make_df(spark, [(1, text), (2, text)]).withColumnRenamed(
        "doc_id", "owner"
    )
    duplicates_df = substring_dedup.repeated_windows(
        texts_df, 13, bucket_bytes=2 * len(text) // num_buckets
    )
    assert duplicates_df.rdd.getNumPartitions() < num_buckets / 8
    assert [row.owner for row in duplicates_df.collect()] == [2]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tables):
    actual = sorted(map(tuple, queries.repeated_passages(spark, tables).collect()))
    assert actual == fetch_sql_rows(queries_sql.SUBSTRING_DEDUP_SQL, tables)
