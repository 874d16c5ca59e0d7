"""Toxicity scoring with a recurrent network over overlapping windows of a text.

Each word is represented by its learnt embedding concatenated with the pooled embedding of its character 4-grams, which
handles out-of-vocabulary spellings. A text is scored by its most toxic window, regardless of position.

Labels are per document and do not locate the toxic passage. Training therefore starts from the few seed words that
best explain the labels, using windows around them as positives and windows from clean documents as negatives. Later
rounds add the top-scoring position in each toxic document and hard negatives mined from clean documents.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.arrays import (
    sizes_to_offsets,
    count_distinct,
    enumerate_rows,
    mix64,
    reduce_rows,
    offsets_to_row_indices,
    sum_by_index,
)
from jobsieve.llm.frames import (
    MEGABYTE,
    compute_arrow_columns,
    column_to_numpy,
    iter_slices,
    as_string,
)
from jobsieve.llm.logistic import Logistic, sigmoid
from jobsieve.llm.recurrent import Adam, ForwardPass, Weights, initial_weights, project
from jobsieve.llm.samples import labelled_sample
from jobsieve.llm.texts import alphabet, normalized_words

# The overlap ensures that any phrase of up to nine words is fully contained in at least one window.
WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_GRAM_SIZE, _GRAM_BUCKETS = 4, 1 << 14
_WORD_WIDTH = _CHARACTER_WIDTH = 8
_READ_AT_ONCE, _TRAIN_AT_ONCE = 512, 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1
_WORD_DROPOUT = 0.2
_DOUBTED_SHARE = 0.15


@dataclass(frozen=True)
class Passages:
    """Texts encoded as word ids in ``tokens``. Each distinct word has a hash and a row of character n-grams in ``grams``."""

    tokens: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_map: np.ndarray) -> "Passages":
        """Tokenise texts into case-insensitive runs of letters and digits."""
        seen_hashes = np.empty(0, np.uint64)
        tokens = []
        counts = []
        grams = []
        gram_counts = []
        for rows in iter_slices(texts, 2 * MEGABYTE):
            words = normalized_words(texts[rows], char_map)
            codes, uniques = pd.factorize(np.concatenate([seen_hashes, words.hashes()]))
            token_idx = np.empty(len(uniques), np.int64)
            token_idx[codes[len(seen_hashes) :]] = np.arange(len(words.starts))
            starts = words.starts[token_idx[len(seen_hashes) :]]
            ends = words.ends[token_idx[len(seen_hashes) :]]
            tokens.append(codes[len(seen_hashes) :].astype(np.int32))
            counts.append(words.counts)
            seen_hashes = uniques

            gram_counts.append(np.maximum(ends - starts + 3 - _GRAM_SIZE, 1))
            word_idx, pos = enumerate_rows(gram_counts[-1])
            idx = (starts[word_idx] + pos - 1)[:, None] + np.arange(_GRAM_SIZE)
            chars = words.units.take(idx, mode="clip") * (
                (idx >= starts[word_idx, None]) & (idx < ends[word_idx, None])
            )
            grams.append(
                (mix64(chars.ravel().view(np.uint64)) % _GRAM_BUCKETS).astype(np.int32)
            )
        bounds = sizes_to_offsets(np.concatenate(counts))
        gram_bounds = sizes_to_offsets(np.concatenate(gram_counts))
        return cls(
            np.concatenate(tokens),
            bounds,
            seen_hashes,
            np.concatenate(grams),
            gram_bounds,
        )

    def all_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start token and the offsets of each text's windows. The windows cover every word."""
        sizes = np.diff(self.bounds)
        last_start = np.maximum(sizes - WINDOW_WORDS, 0)
        counts = -(-last_start // WINDOW_STRIDE) + (sizes > 0)
        text_idx, pos = enumerate_rows(counts)
        return self.bounds[text_idx] + np.minimum(
            pos * WINDOW_STRIDE, last_start[text_idx]
        ), sizes_to_offsets(counts)

    def windows_around(
        self, positions: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the start token of a random window containing each position."""
        text_idx = np.searchsorted(self.bounds, positions, side="right") - 1
        starts = np.minimum(
            positions - rng.integers(WINDOW_WORDS, size=len(positions)),
            self.bounds[text_idx + 1] - WINDOW_WORDS,
        )
        return np.maximum(starts, self.bounds[text_idx])

    def words_in(self, starts: np.ndarray) -> np.ndarray:
        """Return word ids with shape (time step, window), padded with ``len(self.hashes)`` past the end of a text."""
        token_idx = starts + np.arange(WINDOW_WORDS)[:, None]
        ends = self.bounds[np.searchsorted(self.bounds, starts, side="right")]
        return np.where(
            token_idx < ends, self.tokens.take(token_idx, mode="clip"), len(self.hashes)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The network ``weights``, the word embedding ``vocabulary``, and the ``scaling`` that calibrates the top logit."""

    weights: Weights
    vocabulary: pd.Index
    scaling: Logistic


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 8000,
    max_bytes: int = 20 * MEGABYTE,
    vocabulary_size: int = 4096,
    hidden_size: int = 12,
    rounds: int = 3,
    steps: int = 120,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on documents that ``labels`` marks as toxic (1) or clean (0), in ``rounds`` of ``steps`` batches.

    The network is fitted on a sample of at most ``max_labelled`` whole documents and ``max_bytes`` of text. The top
    ``vocabulary_size`` words by toxicity, then frequency, get a word embedding; the rest use character n-grams only.
    Null and conflicting labels are ignored. If either class has no words, training is skipped and the model scores 0.
    """
    text_df = docs.select(F.col(id_col).alias("id"), as_string(text_col).alias("text"))
    label_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    sample = (
        labelled_sample(text_df, label_df, max_labelled, max_bytes)
        .toArrow()
        .sort_by("key")
    )
    texts = sample["text"].combine_chunks()
    sample_labels = column_to_numpy(sample, "label")
    sample_weight = column_to_numpy(sample, "weight")
    return fit_network(
        texts, sample_labels, sample_weight, vocabulary_size, hidden_size, rounds, steps
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``worst_word``, the word with the most attention in the top window.

    ``worst_word`` is a zero-based word position. A null text or one without words scores 0 with a null ``worst_word``.
    """
    char_map = alphabet(digits=True)

    def score_batch(texts: pa.Array) -> dict:
        passages = Passages.of(texts, char_map)
        logits, peaks = _top_scoring_windows(model.weights, model.vocabulary, passages)
        is_empty = np.diff(passages.bounds) == 0
        score = np.where(is_empty, 0, sigmoid(model.scaling.logits(logits[:, None])))
        return {
            "score": score,
            "worst_word": pa.array(peaks - passages.bounds[:-1], mask=is_empty),
        }

    return docs.withColumns(
        compute_arrow_columns(
            score_batch,
            "score double, worst_word long",
            as_string(text_col),
            slice_bytes=MEGABYTE,
        )
    )


def fit_network(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    vocabulary_size: int,
    hidden_size: int,
    rounds: int,
    steps: int,
) -> ToxicityModel:
    """Fit the network on in-memory texts, where text i represents ``sample_weight[i]`` documents."""
    rng = np.random.default_rng(0)
    weights = initial_weights(_WORD_WIDTH + _CHARACTER_WIDTH, hidden_size, rng)
    weights["words"] = np.zeros((vocabulary_size + 1, _WORD_WIDTH), np.float32)
    weights["characters"] = np.zeros((_GRAM_BUCKETS, _CHARACTER_WIDTH), np.float32)
    passages = Passages.of(texts, alphabet(digits=True)) if len(texts) else None
    if passages is None or len(set(labels[np.diff(passages.bounds) > 0])) < 2:
        return ToxicityModel(
            weights, pd.Index([], np.uint64), Logistic(np.zeros(1), -np.inf)
        )

    has_words = np.diff(passages.bounds) > 0
    in_toxic_doc = np.repeat(labels == 1, np.diff(passages.bounds))
    word_toxicity = _estimate_word_toxicity(passages, labels)
    vocabulary = np.lexsort((-np.bincount(passages.tokens), -word_toxicity))[
        :vocabulary_size
    ]
    weights["words"][: len(vocabulary), : _WORD_WIDTH // 2] = 2 * (
        word_toxicity[vocabulary, None] > 0
    )
    vocabulary = pd.Index(passages.hashes[vocabulary])

    seed_positions = np.flatnonzero((word_toxicity > 0)[passages.tokens] & in_toxic_doc)
    negatives = np.flatnonzero(~in_toxic_doc)
    positives = seed_positions if len(seed_positions) else np.flatnonzero(in_toxic_doc)
    sample_pools = [positives, positives, negatives, negatives]
    optimiser = Adam(weights, _WEIGHT_DECAY)
    targets = np.repeat(
        np.array([1, 1, 0, 0], np.float32), _TRAIN_AT_ONCE // len(sample_pools)
    )
    for round_idx in range(rounds):
        for step in range(round_idx * steps, (round_idx + 1) * steps):
            positions = np.concatenate(
                [
                    rng.choice(pool, _TRAIN_AT_ONCE // len(sample_pools))
                    for pool in sample_pools
                ]
            )
            gradients = _gradients(
                weights,
                vocabulary,
                passages,
                passages.windows_around(positions, rng),
                targets,
                rng,
            )
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / (rounds * steps)))
        logits, peaks = _top_scoring_windows(weights, vocabulary, passages)
        # The lowest-scoring toxic documents may be mislabelled, and training on them would mark harmless words as toxic.
        is_confident = logits >= np.quantile(
            logits[has_words & (labels == 1)], _DOUBTED_SHARE
        )
        sample_pools[1:3] = (
            peaks[has_words & (labels == 1) & is_confident],
            peaks[has_words & (labels == 0)],
        )
        sample_pools[0] = seed_positions if len(seed_positions) else sample_pools[1]
    scaling = Logistic.calibrate(
        logits[has_words, None],
        labels[has_words],
        sample_weight[has_words] / sample_weight[has_words].mean(),
    )
    return ToxicityModel(weights, vocabulary, scaling)


def _estimate_word_toxicity(passages: Passages, labels: np.ndarray) -> np.ndarray:
    """Estimate the probability that each word alone makes a document toxic.

    Fits a noisy-OR model by expectation-maximisation. Words that only co-occur with toxic words are explained away
    and score zero.
    """
    num_words = len(passages.hashes)
    text_idx, word_idx = np.divmod(
        count_distinct(
            offsets_to_row_indices(passages.bounds) * num_words + passages.tokens
        )[0],
        num_words,
    )
    # Smooth with a pseudocount of two clean documents per word to avoid overfitting words seen in only one or two.
    doc_freq = np.bincount(word_idx, minlength=num_words) + 2
    toxic_doc_freq = np.bincount(word_idx, labels[text_idx], num_words)
    word_toxicity = np.maximum(toxic_doc_freq / doc_freq - labels.mean(), 0) ** 4
    is_candidate = (
        (labels[text_idx] == 1)
        & (word_toxicity[word_idx] > 0)
        & (toxic_doc_freq[word_idx] > 1)
    )
    text_idx = text_idx[is_candidate]
    word_idx = word_idx[is_candidate]
    for _ in range(30):
        doc_toxicity = 1 - 0.99 * np.exp(
            np.bincount(text_idx, np.log1p(-word_toxicity[word_idx]), len(labels))
        )
        word_toxicity = (
            word_toxicity
            * np.bincount(word_idx, 1 / doc_toxicity[text_idx], num_words)
            / doc_freq
        )
    return np.where(word_toxicity > 0.2, word_toxicity, 0)


class _Inputs:
    """The input embedding ``table`` for distinct words. Each row concatenates a word and a character n-gram embedding."""

    def __init__(
        self,
        weights: Weights,
        vocabulary: pd.Index,
        passages: Passages,
        words: np.ndarray,
        forget: np.ndarray | bool,
    ):
        self._rows = np.where(
            forget, -1, vocabulary.get_indexer(passages.hashes[words])
        ) % len(weights["words"])
        starts = passages.gram_bounds[words]
        counts = passages.gram_bounds[words + 1] - passages.gram_bounds[words]
        self._word, pos = enumerate_rows(counts)
        self._grams = passages.grams[starts[self._word] + pos]
        self._scale = counts[:, None].astype(np.float32) ** -0.5
        char_emb = (
            sum_by_index(
                self._word, weights["characters"].take(self._grams, axis=0), len(words)
            )
            * self._scale
        )
        self.table = np.pad(
            np.hstack([weights["words"].take(self._rows, axis=0), char_emb]),
            ((0, 1), (0, 0)),
        )

    def gradients(self, weights: Weights, table_grad: np.ndarray) -> Weights:
        word_grad, char_grad = np.split(table_grad[:-1], [_WORD_WIDTH], axis=1)
        return {
            "words": sum_by_index(self._rows, word_grad, len(weights["words"])),
            "characters": sum_by_index(
                self._grams, (char_grad * self._scale)[self._word], _GRAM_BUCKETS
            ),
        }


def _distinct_words(
    passages: Passages, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' distinct words, and the windows as indices into that list. Padding is one past its end."""
    words = passages.words_in(starts)
    codes, uniques = pd.factorize(np.append(len(passages.hashes), words))
    return uniques[1:], ((codes[1:] - 1) % len(uniques)).reshape(words.shape)


def _gradients(
    weights: Weights,
    vocabulary: pd.Index,
    passages: Passages,
    starts: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    """Compute gradients of the mean cross-entropy. Word dropout makes the network learn character embeddings too."""
    words, ids = _distinct_words(passages, starts)
    inputs = _Inputs(
        weights,
        vocabulary,
        passages,
        words,
        forget=rng.random(len(words)) < _WORD_DROPOUT,
    )
    forward = ForwardPass(weights, project(weights, inputs.table), ids, training=True)
    gradients, table_grad = forward.gradients(
        inputs.table, (sigmoid(forward.logits) - targets) / len(targets)
    )
    return gradients | inputs.gradients(weights, table_grad)


def _top_scoring_windows(
    weights: Weights, vocabulary: pd.Index, passages: Passages
) -> tuple[np.ndarray, np.ndarray]:
    """Score all windows. Return each text's maximum logit and the token position of that window's attention peak."""
    starts, offsets = passages.all_windows()
    logits = np.empty(len(starts))
    peaks = starts.copy()
    for chunk_start in range(0, len(starts), 16 * _READ_AT_ONCE):
        words, ids = _distinct_words(
            passages, starts[chunk_start : chunk_start + 16 * _READ_AT_ONCE]
        )
        projected = project(
            weights, _Inputs(weights, vocabulary, passages, words, forget=False).table
        )
        for batch_start in range(0, ids.shape[1], _READ_AT_ONCE):
            forward = ForwardPass(
                weights, projected, ids[:, batch_start : batch_start + _READ_AT_ONCE]
            )
            batch = slice(
                chunk_start + batch_start, chunk_start + batch_start + _READ_AT_ONCE
            )
            logits[batch] = forward.logits
            peaks[batch] += forward.attention.argmax(axis=0)
    max_logits = reduce_rows(np.maximum, logits, offsets)
    return max_logits, reduce_rows(
        np.maximum,
        np.where(logits == max_logits[offsets_to_row_indices(offsets)], peaks, 0),
        offsets,
    )
