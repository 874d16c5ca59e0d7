"""A log-bilinear next-symbol model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted vector. A symbol's score
is the dot product of that vector and its output embedding, plus its bias. Training only discriminates true next symbols
from noise sampled by frequency, so it never sums over the vocabulary. Scoring does, using batched matrix products.
"""

from functools import cached_property

import numpy as np
import pandas as pd

from jobsieve.llm.arrays import sum_by_index
from jobsieve.llm.logistic import sigmoid

# Groups of adjacent examples in a batch share noise samples, so noise scores are also computed as matrix products.
_SHARING = 64
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.1
_SCORES_PER_CHUNK = 1 << 17


class LogBilinear:
    """Log-bilinear model over symbols 0 to n - 1, initialised to predict the given unigram ``frequencies``."""

    def __init__(self, frequencies: np.ndarray, context: int, dimensions: int):
        rng = np.random.default_rng(0)
        self.noise = frequencies / frequencies.sum()
        self._shapes = [(len(frequencies), dimensions)] * 2 + [
            (context, dimensions, dimensions),
            (len(frequencies),),
        ]
        self.parameters = np.zeros(sum(map(np.prod, self._shapes)), np.float32)
        self._squared_gradients = np.ones_like(self.parameters)
        inputs, _, position_weights, bias = self._parts(self.parameters)
        inputs[:], position_weights[:], bias[:] = (
            rng.normal(0, 0.1, inputs.shape),
            np.eye(dimensions),
            np.log(self.noise),
        )

    def train(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        rng: np.random.Generator,
        batch_size: int = 4096,
    ) -> None:
        """Run one Adagrad epoch over the shuffled examples, repeating a few to pad the last group."""
        order = np.resize(
            rng.permutation(len(targets)), (-(-len(targets) // _SHARING), _SHARING)
        )
        noise = rng.choice(len(self.noise), (len(order), _NOISE_SAMPLES), p=self.noise)
        for start in range(0, len(order), batch_size // _SHARING):
            groups = slice(start, start + batch_size // _SHARING)
            gradient = self.gradient(
                contexts[order[groups]], targets[order[groups]], noise[groups]
            )
            self._squared_gradients += gradient * gradient
            self.parameters += (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the log-likelihood gradient for discriminating each group's ``targets`` from its ``noise``."""
        inputs, outputs, position_weights, bias = self._parts(self.parameters)
        offsets = bias - np.log(noise.shape[1] * self.noise).astype(bias.dtype)
        predicted = self._predict(contexts)
        target_vecs = outputs.take(targets, axis=0)
        noise_vecs = outputs.take(noise, axis=0)
        grad_target_logits = sigmoid(
            -np.einsum("gnd,gnd->gn", predicted, target_vecs) - offsets[targets]
        )[..., None]
        grad_noise_logits = -sigmoid(
            predicted @ noise_vecs.mT + offsets[noise][:, None]
        )

        gradient = np.zeros_like(self.parameters)
        grad_inputs, grad_outputs, grad_position_weights, grad_bias = self._parts(
            gradient
        )
        vocab_size = len(bias)
        grad_predicted = (
            grad_target_logits * target_vecs + grad_noise_logits @ noise_vecs
        )
        grad_outputs += sum_by_index(
            targets, grad_target_logits * predicted, vocab_size
        ) + sum_by_index(noise, grad_noise_logits.mT @ predicted, vocab_size)
        grad_bias += np.bincount(
            targets.ravel(), grad_target_logits.ravel(), vocab_size
        )
        grad_bias += np.bincount(
            noise.ravel(), grad_noise_logits.sum(axis=1).ravel(), vocab_size
        )
        for position, matrix in enumerate(position_weights):
            grad_by_symbol = sum_by_index(
                contexts[..., position], grad_predicted, vocab_size
            )
            grad_inputs += grad_by_symbol @ matrix.T
            grad_position_weights[position] = inputs.T @ grad_by_symbol
        return gradient

    def scores(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each target given its context."""
        _, outputs, _, bias = self._parts(self.parameters)
        return (
            np.einsum(
                "...d,...d->...", self._predict(contexts), outputs.take(targets, axis=0)
            )
            + bias[targets]
        )

    def log_totals(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's log normaliser: the log-sum-exp of its scores over the vocabulary."""
        _, outputs, _, bias = self._parts(self.parameters)
        predicted = self._predict(contexts)
        log_normalisers = np.empty(len(contexts))
        chunk_size = max(1, _SCORES_PER_CHUNK // len(bias))
        for start in range(0, len(contexts), chunk_size):
            scores = predicted[start : start + chunk_size] @ outputs.T
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalisers[start : start + chunk_size] = max_scores + np.log(
                np.exp(scores, out=scores) @ np.exp(bias)
            )
        return log_normalisers

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        inputs, _, position_weights, _ = self._parts(self.parameters)
        tables = inputs @ position_weights
        predicted = tables[0].take(contexts[..., 0], axis=0)
        for position in range(1, len(position_weights)):
            predicted += tables[position].take(contexts[..., position], axis=0)
        return predicted

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into views of the input embeddings, output embeddings, position matrices and biases."""
        segments = np.split(
            flat, np.cumsum([np.prod(shape) for shape in self._shapes])[:-1]
        )
        return [
            segment.reshape(shape)
            for segment, shape in zip(segments, self._shapes, strict=True)
        ]


class Scorer:
    """Computes a trained network's log-probabilities, caching log normalisers for up to ``cache_size`` contexts."""

    def __init__(self, network: LogBilinear, cache_size: int = 1 << 20):
        self._network, self._slots = network, cache_size

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        shape = (len(self._network.noise),) * contexts.shape[1]
        context_indices, unique_keys = pd.factorize(
            np.ravel_multi_index(contexts.T, shape)
        )
        entries = self._memory[unique_keys % self._slots]
        misses = entries["context"] != unique_keys
        entries["log_total"][misses] = self._network.log_totals(
            np.column_stack(np.unravel_index(unique_keys[misses], shape))
        )
        entries["context"] = unique_keys
        self._memory[unique_keys % self._slots] = entries
        return (
            self._network.scores(contexts, targets)
            - entries["log_total"][context_indices]
        )

    @cached_property
    def _memory(self) -> np.ndarray:
        return np.full(
            self._slots, -1, [("context", np.int64), ("log_total", np.float64)]
        )
