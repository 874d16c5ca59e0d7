import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from jobsieve.llm import queries
from jobsieve.llm.language_model import score_texts, train_language_model
from jobsieve.llm.log_bilinear import LogBilinear, Scorer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_df,
    generate_text,
    fetch_sql_rows,
    split_words,
)


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), None]


def reference_score(text, counts, total):
    tokens = tokenize_text(text)
    base_score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, rel=1e-9),
    )


@pytest.fixture
def network():
    network = LogBilinear(np.arange(1.0, 8.0), context=2, dimensions=3)
    network.parameters = np.random.default_rng(15).normal(size=len(network.parameters))
    return network


def test_nce_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(16)
    contexts, targets, noise = (
        rng.integers(7, size=shape) for shape in ((2, 5, 2), (2, 5), (2, 3))
    )

    def log_likelihood(parameters):
        def log_odds(symbols):
            return network.scores(contexts, symbols) - np.log(
                3 * network.noise[symbols]
            )

        network.parameters = parameters
        noise_loss = sum(
            np.logaddexp(0, log_odds(np.repeat(samples[:, None], 5, axis=1))).sum()
            for samples in noise.T
        )
        return -np.logaddexp(0, -log_odds(targets)).sum() - noise_loss

    params = network.parameters
    gradient = network.gradient(contexts, targets, noise)
    numerical_gradient = [
        (log_likelihood(params + delta) - log_likelihood(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("slots", [2, 1000])
def test_probabilities_sum_to_one_for_each_context(network, slots):
    scorer = Scorer(network, slots)
    contexts = np.repeat([[0, 0], [6, 1], [1, 6]], 7, axis=0)
    for _ in range(2):
        probabilities = np.exp(scorer.log_probabilities(contexts, np.tile(range(7), 3)))
        assert probabilities.reshape(3, 7).sum(axis=1) == pytest.approx(1)


def test_counts_are_exact_for_rare_tokens_and_edge_case_rows(spark):
    rng = random.Random(17)
    training_rows = [
        *enumerate(
            [*(generate_text(rng, 50) for _ in range(40)), *EDGE_CASE_TEXTS, "Ba BA É"]
        ),
        (0, "ba"),
        (0, "ba"),
    ]
    rows = [*training_rows, (None, "unseen ba é"), (99, generate_text(rng, 300_000))]
    model = train_language_model(
        make_df(spark, training_rows),
        token_symbols=5,
        ending_symbols=4,
        common_tokens=100,
    )
    counts = Counter(
        token for _, text in training_rows for token in tokenize_text(text)
    )
    assert 5 < len(model.symbols.common) < 100 < model.rare_counts.count()
    assert model.symbols.masses.sum() == counts.total() + len(counts) + 4

    docs = make_df(
        spark,
        [(*row, n, "own") for n, row in enumerate(rows)],
        "doc_id long, text string, row int, score string",
    )
    actual = collect_by_id(
        score_texts(docs, model, keep=("doc_id", "row", "score")), "row"
    )
    for n, (doc_id, text) in enumerate(rows):
        assert actual[n][:5] == (
            doc_id,
            n,
            *reference_score(text, counts, counts.total()),
        )
        assert -math.inf < actual[n].score < 0


def test_model_learns_word_order(spark):
    rng = random.Random(18)
    cycle = [f"w{n}" for n in range(30)]
    model = train_language_model(
        make_df(
            spark, [(n, " ".join((cycle * 40)[n % 30 : -1 - n])) for n in range(200)]
        )
    )
    actual = collect_by_id(
        score_texts(
            make_df(
                spark, [(1, " ".join(cycle)), (2, " ".join(rng.sample(cycle, 30)))]
            ),
            model,
        )
    )
    assert actual[1].base_score == pytest.approx(actual[2].base_score)
    assert actual[2].score < actual[2].base_score < 2 * actual[1].score


def test_handles_empty_tables(spark):
    model = train_language_model(make_df(spark, []))
    assert score_texts(make_df(spark, [(1, "two words")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(make_df(spark, []), model).collect() == []


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, tables
):
    texts = dict(fetch_sql_rows("SELECT doc_id, text FROM documents", tables))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out
        for token in tokenize_text(texts[doc_id])
    )
    actual = collect_by_id(queries.text_probabilities(spark, tables))
    total = counts.total()
    for doc_id, text in texts.items():
        row = actual[doc_id]
        assert (row.held_out, row.train_tokens) == (doc_id in held_out, total)
        assert (row.n_tokens, row.n_known, row.base_score) == reference_score(
            text, counts, total
        )
    assert sum(
        actual[doc_id].score > actual[doc_id].base_score for doc_id in held_out
    ) > 0.9 * len(held_out)
