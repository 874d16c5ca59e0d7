"""Score texts by their probability under a neural language model trained on the corpus itself.

Texts are tokenized on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. The vocabulary is open
and grows with the corpus, so the model factorizes each prediction:

    P(token | context) = P(symbol | context) * (token count + 1) / (sum of (count + 1) over the symbol's tokens)

Each frequent token has a dedicated symbol. Other tokens share symbols based on their two-byte suffix, and each shared
symbol reserves mass for one unseen token. The first factor is a log-bilinear network. The second comes from exact
counts, which stay in Spark.
"""

import copy
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.arrays import sizes_to_offsets, enumerate_rows, reduce_rows, to_lists
from jobsieve.llm.frames import (
    MEGABYTE,
    compute_arrow_columns,
    column_to_numpy,
    checkpoint_and_cleanup,
    slice_batches,
    as_string,
)
from jobsieve.llm.log_bilinear import LogBilinear, Scorer
from jobsieve.llm.texts import split_on_whitespace
from jobsieve.sources.scratch import stage

_END_TOKEN = 0
# Suffix of the end-of-text token: two spaces, which cannot occur in a word.
_END_SUFFIX = 0x2020
_NUM_SUFFIXES = 1 << 16
_SCORE_SCHEMA = "n_tokens long, n_common long, common_logs double, symbol_logs double, rare array<long>"
# Warm up on a tenth of the texts so that all tasks start from the same trained weights. Otherwise their models would
# not average well.
_WARM_UP_SAMPLE_DIVISOR = 10


@dataclass(frozen=True)
class Tokens:
    """The 64-bit token hashes and two-byte token suffixes for a batch of texts."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize ``texts``. A null or empty text yields only the end-of-text token."""
        words = split_on_whitespace(texts, lower=True)
        penultimate_bytes = np.where(
            words.ends - words.starts > 1, words.units[words.ends - 2], 0
        )
        suffixes = penultimate_bytes.astype(np.int32) << 8 | words.units[words.ends - 1]
        return cls(
            np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN),
            np.insert(suffixes, words.bounds[1:], _END_SUFFIX),
            sizes_to_offsets(words.counts + 1),
        )


@dataclass(frozen=True)
class SymbolTable:
    """Vocabulary shipped to tasks: ``common`` tokens by descending count. The first ``own`` have dedicated symbols."""

    common: pd.Index
    counts: np.ndarray
    own: int
    by_ending: np.ndarray
    masses: np.ndarray
    context: int

    def examples(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's context (left-padded with end-of-text), symbol, and index in ``common`` or -1."""
        vocab_ids = self.common.get_indexer(np.append(tokens.hashes, _END_TOKEN))
        symbols = np.where(
            (vocab_ids >= 0) & (vocab_ids < self.own),
            vocab_ids,
            self.by_ending[np.append(tokens.endings, _END_SUFFIX)],
        )
        _, positions = enumerate_rows(np.diff(tokens.bounds))
        lagged_symbols = [
            np.where(positions >= lag, np.roll(symbols[:-1], lag), symbols[-1])
            for lag in range(1, self.context + 1)
        ]
        return np.column_stack(lagged_symbols), symbols[:-1], vocab_ids[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_counts`` (token, n) covers all non-common tokens and is tied to the Spark session."""

    network: LogBilinear
    symbols: SymbolTable
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    token_symbols: int = 896,
    ending_symbols: int = 128,
    context: int = 2,
    dimensions: int = 24,
    epochs: int = 1,
    common_tokens: int = 1 << 21,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network on them for ``epochs`` epochs.

    Each task trains a replica on its partition, and the replicas are averaged, weighted by token count. A token is
    common if its relative frequency is at least 1 / ``common_tokens``. Only these tokens, at most ``common_tokens``,
    are collected to the driver. Null texts are treated as empty, and duplicate rows are counted each time they occur.
    If ``docs`` is empty, every token gets probability 1.
    """
    texts = docs.select(as_string(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, ending int, n long")
    counts = checkpoint_and_cleanup(
        partial_counts.groupBy("token").agg(
            F.min("ending").alias("ending"), F.sum("n").alias("n")
        )
    )
    suffix_counts = (
        counts.groupBy("ending")
        .agg(F.sum("n").alias("n"), F.count("*").alias("distinct"))
        .toArrow()
    )
    num_tokens, num_distinct = (
        int(column_to_numpy(suffix_counts, column).sum())
        for column in ("n", "distinct")
    )
    is_common = F.col("n") >= num_tokens / common_tokens
    symbols = _choose_symbols(
        counts.where(is_common).toArrow(),
        suffix_counts,
        token_symbols,
        ending_symbols,
        context,
    )

    network = LogBilinear(symbols.masses, context, dimensions)
    is_warm_up = F.pmod(F.xxhash64("text"), F.lit(_WARM_UP_SAMPLE_DIVISOR)) == 0
    for step, train_df in enumerate(
        [texts.where(is_warm_up), texts.where(~is_warm_up), *[texts] * (epochs - 1)]
    ):
        network = _train_and_average(network, symbols, train_df, step)
    return LanguageModel(
        network,
        symbols,
        counts.where(~is_common).select("token", "n"),
        num_tokens,
        num_distinct,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under a unigram
    baseline with add-one smoothing. ``n_known`` counts the tokens seen in training. Null and empty texts are scored on
    the end-of-text token alone.
    """
    scorer = Scorer(model.network)
    symbols = model.symbols
    log_counts = np.append(np.log10(symbols.counts + 1), 0)
    log_masses = np.log10(symbols.masses)

    def score_batch(texts: pa.Array) -> dict:
        tokens = Tokens.of(texts)
        contexts, targets, vocab_ids = symbols.examples(tokens)
        symbol_log_scores = (
            scorer.log_probabilities(contexts, targets) / math.log(10)
            - log_masses[targets]
        )
        return {
            "n_tokens": np.diff(tokens.bounds),
            "n_common": reduce_rows(np.add, vocab_ids >= 0, tokens.bounds, np.int64),
            "common_logs": reduce_rows(np.add, log_counts[vocab_ids], tokens.bounds),
            "symbol_logs": reduce_rows(np.add, symbol_log_scores, tokens.bounds),
            "rare": to_lists(
                tokens.hashes[vocab_ids < 0],
                sizes_to_offsets(vocab_ids < 0)[tokens.bounds],
            ),
        }

    score_cols = [
        column.alias(name)
        for name, column in compute_arrow_columns(
            score_batch, _SCORE_SCHEMA, as_string(text_col)
        ).items()
    ]
    scored = stage(
        docs.select(F.struct(*keep).alias("kept"), *score_cols).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Tokens that were frequent in training are excluded, so the join key is not skewed.
    rare_matches = scored.select("row", F.explode("rare").alias("token")).join(
        model.rare_counts, "token"
    )
    rare_stats = rare_matches.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    log_count_sum = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    output_cols = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_common") + F.coalesce("n_rare", F.lit(0)),
        "base_score": log_count_sum
        - F.col("n_tokens")
        * math.log10(model.train_tokens + model.distinct_tokens + 1),
        "score": log_count_sum + F.col("symbol_logs"),
    }
    passthrough_cols = [
        F.col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in output_cols
    ]
    return scored.join(rare_stats, "row", "left").select(
        *passthrough_cols, *(column.alias(name) for name, column in output_cols.items())
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 4 * MEGABYTE):
        tokens = Tokens.of(batch["text"])
        codes, unique_hashes = pd.factorize(tokens.hashes)
        suffixes = np.empty(len(unique_hashes), np.int32)
        suffixes[codes] = tokens.endings
        yield pa.record_batch(
            {"token": unique_hashes, "ending": suffixes, "n": np.bincount(codes)}
        )


def _choose_symbols(
    common_counts: pa.Table,
    suffix_counts: pa.Table,
    token_symbols: int,
    ending_symbols: int,
    context: int,
) -> SymbolTable:
    """Assign symbols to the most frequent tokens, the highest-mass suffixes of the other tokens, and one catch-all."""
    common_counts = common_counts.sort_by([("n", "descending"), ("token", "ascending")])
    top_tokens = common_counts[:token_symbols]
    suffix_masses = np.zeros(_NUM_SUFFIXES, np.int64)
    suffix_masses[column_to_numpy(suffix_counts, "ending")] = column_to_numpy(
        suffix_counts, "n"
    ) + column_to_numpy(suffix_counts, "distinct")
    np.subtract.at(
        suffix_masses,
        column_to_numpy(top_tokens, "ending"),
        column_to_numpy(top_tokens, "n") + 1,
    )

    top_suffixes = np.argsort(-suffix_masses, kind="stable")[
        : min(ending_symbols - 1, np.count_nonzero(suffix_masses))
    ]
    suffix_to_symbol = np.full(_NUM_SUFFIXES, len(top_suffixes))
    suffix_to_symbol[top_suffixes] = np.arange(len(top_suffixes))
    masses = (
        np.concatenate(
            [
                column_to_numpy(top_tokens, "n"),
                np.bincount(suffix_to_symbol, suffix_masses),
            ]
        )
        + 1
    )
    return SymbolTable(
        pd.Index(column_to_numpy(common_counts, "token")),
        column_to_numpy(common_counts, "n"),
        len(top_tokens),
        suffix_to_symbol + len(top_tokens),
        masses,
        context,
    )


def _train_and_average(
    initial_network: LogBilinear, symbols: SymbolTable, texts: DataFrame, seed: int
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = copy.deepcopy(initial_network)
        num_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in slice_batches(batches, 2 * MEGABYTE):
            contexts, targets, _ = symbols.examples(Tokens.of(batch["text"]))
            network.train(contexts, targets, rng)
            num_tokens += len(targets)
        if num_tokens:
            indices = np.arange(len(network.parameters))
            yield pa.record_batch(
                {
                    "index": indices,
                    "value": network.parameters,
                    "weight": np.full(len(indices), float(num_tokens)),
                }
            )

    replica_params = texts.mapInArrow(
        train_partition, "index long, value float, weight double"
    )
    weighted_mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    mean_params = (
        replica_params.groupBy("index").agg(weighted_mean.alias("value")).toArrow()
    )
    averaged_network = copy.deepcopy(initial_network)
    averaged_network.parameters[column_to_numpy(mean_params, "index")] = (
        column_to_numpy(mean_params, "value")
    )
    return averaged_network
