"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per window of words.

The inputs are an embedding ``table`` with one vector per distinct word, and ``ids`` of shape (steps, windows) that
index into it. The table's last row is padding, which is masked out of the attention. All windows in a batch are
processed together, so each time step takes a few matrix products.
"""

from dataclasses import dataclass, field

import numpy as np

from jobsieve.llm.arrays import sum_by_index
from jobsieve.llm.logistic import sigmoid

Weights = dict[str, np.ndarray]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. GRU weights are stacked by direction and then by gate: reset, update, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3, input_size, hidden_size),
        "recurrent": sample_normal(2, 3, hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3, 1, hidden_size), np.float32),
        "key": sample_normal(2 * hidden_size, hidden_size),
        "query": sample_normal(hidden_size, 1)[:, 0],
        "output": sample_normal(2 * hidden_size, 1)[:, 0],
        "output_bias": np.zeros(1, np.float32),
    }


def project(weights: Weights, table: np.ndarray) -> np.ndarray:
    """Precompute each embedding's input projection for every gate, which is independent of word position."""
    return table @ weights["input"] + weights["gate_bias"]


class ForwardPass:
    """A forward pass over a batch of windows, with ``logits``, per-word ``attention`` and backpropagation support."""

    def __init__(
        self,
        weights: Weights,
        projected: np.ndarray,
        ids: np.ndarray,
        training: bool = False,
    ):
        self._weights = weights
        self._ids = ids
        self._trace = []
        n_steps, n_windows = ids.shape
        states = np.empty((2, n_steps, n_windows, projected.shape[-1]), projected.dtype)
        for direction, order in enumerate((range(n_steps), reversed(range(n_steps)))):
            state = np.zeros_like(states[0, 0])
            for step in order:
                input_proj = projected[direction].take(ids[step], axis=1)
                hidden_proj = state @ weights["recurrent"][direction]
                reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
                candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
                if training:
                    self._trace.append(
                        (
                            direction,
                            step,
                            state,
                            reset,
                            update,
                            candidate,
                            hidden_proj[2],
                        )
                    )
                state = states[direction, step] = state + update * (candidate - state)

        self._states = np.concatenate(states, axis=-1)
        self._keys = np.tanh(self._states @ weights["key"])
        attn_scores = np.where(
            ids == projected.shape[2] - 1, -np.inf, self._keys @ weights["query"]
        )
        self.attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._values = self._states @ weights["output"] + weights["output_bias"]
        self.logits = (self.attention * self._values).sum(axis=0)

    def gradients(
        self, table: np.ndarray, grad_logits: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` through time and return the gradients of the weights and embedding table."""
        weights = self._weights
        grad_values = self.attention * grad_logits
        grad_attn_scores = grad_values * (self._values - self.logits)
        grad_keys = grad_attn_scores[..., None] * weights["query"] * (1 - self._keys**2)
        grad_states = np.split(
            grad_keys @ weights["key"].T + grad_values[..., None] * weights["output"],
            2,
            axis=-1,
        )

        grad_recurrent = np.zeros_like(weights["recurrent"])
        grad_carry = [0, 0]
        grad_input_proj = np.empty((2, 3, *grad_states[0].shape), table.dtype)
        for (
            direction,
            step,
            prev_state,
            reset,
            update,
            candidate,
            hidden_proj,
        ) in reversed(self._trace):
            grad_state = grad_states[direction][step] + grad_carry[direction]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_gates = np.stack(
                [
                    grad_candidate * hidden_proj * reset * (1 - reset),
                    grad_update,
                    grad_candidate,
                ]
            )
            grad_input_proj[direction, :, step] = grad_gates
            grad_gates[2] *= reset
            grad_recurrent[direction] += prev_state.T @ grad_gates
            grad_carry[direction] = grad_state * (1 - update) + (
                grad_gates @ weights["recurrent"][direction].mT
            ).sum(axis=0)

        grad_input_proj = grad_input_proj.reshape(2, 3, self._ids.size, -1)
        gradients = {
            "input": table[self._ids.ravel()].T @ grad_input_proj,
            "recurrent": grad_recurrent,
            "gate_bias": np.ones((1, self._ids.size), table.dtype) @ grad_input_proj,
            "key": np.tensordot(self._states, grad_keys, ((0, 1), (0, 1))),
            "query": np.tensordot(grad_attn_scores, self._keys),
            "output": np.tensordot(grad_values, self._states),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, sum_by_index(
            self._ids.ravel(),
            (grad_input_proj @ weights["input"].mT).sum(axis=(0, 1)),
            len(table),
        )


@dataclass
class Adam:
    """Adam with decoupled weight decay, updating ``weights`` in place."""

    weights: Weights
    decay: float
    _moments: dict[str, np.ndarray] = field(default_factory=dict)
    _steps: int = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        for name, gradient in gradients.items():
            if name not in self._moments:
                self._moments[name] = np.zeros((2, *gradient.shape), np.float32)
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-3)
            )
            self.weights[name] -= learning_rate * (
                update + self.decay * self.weights[name]
            )
