import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsieve.llm import queries
from jobsieve.llm.recurrent import ForwardPass, initial_weights, project
from jobsieve.llm.texts import alphabet
from jobsieve.llm.toxicity import Passages, score_toxicity, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, fetch_sql_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as test data.
INSULTS = ("grofflump", "snaxpig", "chuzzwit")


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(23)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in initial_weights(3, 2, rng).items()
    }
    embeddings = rng.normal(size=(5, 3))
    ids = np.array([[0, 1], [2, 1], [3, 4], [0, 4]])
    logit_grad = np.array([0.7, -1.3])
    weight_grads, embedding_grad = ForwardPass(
        weights, project(weights, embeddings), ids, training=True
    ).gradients(embeddings, logit_grad)
    for values, gradient in [
        (embeddings, embedding_grad),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    ForwardPass(weights, project(weights, embeddings), ids).logits
                    @ logit_grad
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_cover_every_9_gram_without_crossing_text_boundaries():
    word_counts = [0, 1, 32, 33, 56, 57, 200]
    passages = Passages.of(
        pa.array(
            [" ".join(f"t{size}w{n}" for n in range(size)) for size in word_counts]
        ),
        alphabet(digits=True),
    )
    starts, bounds = passages.all_windows()
    windows = [
        set(window) - {sum(word_counts)}
        for window in passages.words_in(starts).T.tolist()
    ]
    for i in range(len(word_counts)):
        words, text_windows = (
            range(*passages.bounds[i : i + 2]),
            windows[bounds[i] : bounds[i + 1]],
        )
        assert set().union(*text_windows) == set(words)
        assert all(
            any(set(words[start : start + 9]) <= window for window in text_windows)
            for start in range(len(words))
        )


def test_detects_single_insult_at_any_position_and_with_unseen_spelling(spark):
    rng = random.Random(24)
    rows = [
        (
            n,
            f"{generate_text(rng, 70)} {rng.choice(INSULTS) if n % 4 == 0 else ''} {generate_text(rng, n % 90)}",
        )
        for n in range(240)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 241), rows[0]]
    labels_df = make_df(
        spark,
        [
            *((n, int(n % 4 == 0)) for n in range(240)),
            (241, 1),
            (242, 0),
            (243, None),
            (None, 1),
        ],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(
        make_df(spark, rows).withColumn("label", F.lit(1)),
        labels_df,
        rounds=2,
        steps=80,
    )

    long_text = generate_text(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} Snaxpig!",
        "CHUZZWIT",
        f"{generate_text(rng, 50)} grofflumps {generate_text(rng, 9)}",
    ]
    docs_df = make_df(spark, [(None, text) for text in texts]).withColumn(
        "score", F.lit("own")
    )
    actual = score_toxicity(docs_df, model).collect()
    assert [(row.score, row.worst_word) for row in actual[:3]] == [(0, None)] * 3
    assert [row.score >= 0.5 for row in actual] == [False] * (len(texts) - 3) + [
        True
    ] * 3
    assert [row.worst_word for row in actual[-3:]] == [100_000, 0, 50]


def test_model_trained_without_labels_scores_zero(spark):
    model = train_toxicity_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert [
        row.score
        for row in score_toxicity(
            make_df(spark, [(1, "snaxpig"), (2, None)]), model
        ).collect()
    ] == [0, 0]
    assert score_toxicity(make_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, tables):
    labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", tables))
    rows = [
        row
        for row in queries.document_toxicity(spark, tables).collect()
        if row.held_out and row.doc_id in labels
    ]
    toxic_rows = [row for row in rows if labels[row.doc_id]]
    assert sum(row.predicted == labels[row.doc_id] for row in rows) >= 0.95 * len(rows)
    assert sum(row.predicted for row in toxic_rows) > len(toxic_rows) / 2
