import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsieve.llm import queries
from jobsieve.llm.logistic import Logistic, sigmoid
from jobsieve.llm.quality import filter_quality, score_quality, train_quality_model
from jobsieve.llm.samples import labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    generate_text,
    fetch_sql_rows,
)

PAGES_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_true_coefficients():
    features = np.random.default_rng(20).normal(size=(500, 2))
    model = Logistic.fit(
        features, sigmoid(features @ [2.0, -1.0] + 0.5), np.full(500, 1000.0)
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=1e-3)


def test_labelled_sample_respects_size_limits_and_skips_invalid_labels(spark):
    texts = [
        *((n, f"{n:010}") for n in range(400)),
        *[(0, "0" * 10)] * 300,
        (None, "no id"),
        (500, "a"),
        (501, "b"),
    ]
    labels = [
        *((n, int(n < 4)) for n in range(400)),
        (0, 1),
        (None, 1),
        (500, 0),
        (500, 1),
        (501, None),
        (999, 1),
    ]
    docs_df = make_df(spark, texts, "id long, text string")
    labels = make_df(spark, labels, "id long, label int")
    for max_rows, max_bytes in ((22, 10**6), (10**6, 220)):
        sample = labelled_sample(docs_df, labels, max_rows, max_bytes).collect()
        assert (
            sorted((row.label, row.weight) for row in sample)
            == [(0, 36.0)] * 11 + [(1, 1.0)] * 4
        )


def test_co_training_improves_page_view_on_unlabelled_sources(spark):
    rng = random.Random(21)

    # High- and low-quality pages differ only in their synthetic vocabulary and their source.
    def make_page(doc_id, source):
        words = (
            ["tamo", "keli", "ronu", "sabe", "divo"]
            if doc_id % 2
            else ["zugi", "pefa", "hixo", "wyna", "cejo"]
        )
        return doc_id, " ".join(rng.choices(words, k=60)), f"{source}{doc_id % 2}", "xx"

    docs_df = make_df(
        spark,
        [make_page(n, "old" if n < 200 else "new") for n in range(1400)],
        PAGES_SCHEMA,
    )
    labels_df = make_df(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)

    def compute_page_mae(model):
        scored_df = score_quality(docs_df.where("doc_id >= 200"), model)
        return scored_df.agg(
            F.avg(F.abs(F.col("page_score") - F.col("doc_id") % 2))
        ).first()[0]

    baseline, co_trained = (
        train_quality_model(docs_df, labels_df, rounds=rounds, per_round=100)
        for rounds in (0, 2)
    )
    assert co_trained.pseudo_labels["page"] == 200
    assert compute_page_mae(co_trained) < 0.1 and compute_page_mae(baseline) > 0.4


def test_handles_edge_cases_and_very_long_texts(spark):
    rng = random.Random(22)
    texts = [
        (
            generate_text(rng, 30 * n)
            if n % 3
            else "!! ".join(generate_words(rng, 1) * 30 * n)
        )
        for n in range(1, 61)
    ]
    rows = [(n, text, "web", "xx") for n, text in enumerate(texts, 1)]
    rows += [(None, text, None, None) for text in EDGE_CASE_TEXTS] + [
        (70, generate_text(rng, 200_000), None, "xx")
    ] * 2
    docs_df = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"score": F.lit("own"), "key": F.lit(1), "label": F.lit(7)}
    )
    model = train_quality_model(
        docs_df,
        make_df(spark, [(n, int(n % 3 > 0)) for n in range(1, 41)], LABELS_SCHEMA),
        rounds=1,
    )
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[60] == scores[61]
    filtered_rows = filter_quality(docs_df, model).dropna(subset="doc_id").collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [
        (n, "own") for n in [*range(1, 61), 70, 70] if n % 3
    ]


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs_df = make_df(spark, [(1, "a", "web", "xx")], PAGES_SCHEMA)
    empty_df = make_df(spark, [], PAGES_SCHEMA)
    model = train_quality_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert (
        filter_quality(docs_df, model).count() == 1
        and score_quality(empty_df, model).collect() == []
    )


def test_held_out_accuracy_of_both_views_and_combined_score(spark, tables):
    labels = dict(fetch_sql_rows("SELECT doc_id, quality FROM labels", tables))
    rows = [
        row
        for row in queries.document_quality(spark, tables).collect()
        if row.held_out and row.doc_id in labels
    ]
    for column in ("score", "content_score", "page_score"):
        assert (
            sum((row[column] >= 0.5) == labels[row.doc_id] for row in rows)
            >= 0.95 * len(rows)
            > 50
        )
