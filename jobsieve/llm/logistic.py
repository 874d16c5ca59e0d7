"""Logistic regression for fitting and calibrating classifiers on small, dense samples of bounded size."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * logits)
    result *= 0.5
    result += 0.5
    return result


@dataclass(frozen=True)
class Logistic:
    """A linear model of the log-odds of label 1."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        penalty: float = 1.0,
    ) -> "Logistic":
        """Fit to weighted samples using Newton's method with an L2 ``penalty``. Targets must be in [0, 1]."""
        feature_means = features.mean(axis=0, dtype=np.float64)
        design_matrix = np.column_stack(
            [features - feature_means, np.ones(len(features))]
        )
        ridge = np.append(np.full(len(feature_means), penalty), 1e-6)
        weights = np.zeros(design_matrix.shape[1])

        def loss(coefficients: np.ndarray) -> float:
            logits = design_matrix @ coefficients
            return (
                sample_weights @ (np.logaddexp(0, logits) - targets * logits)
                + ridge @ coefficients**2 / 2
            )

        for _ in range(50):
            probs = sigmoid(design_matrix @ weights)
            gradient = (
                design_matrix.T @ (sample_weights * (probs - targets)) + ridge * weights
            )
            scaled = (
                design_matrix * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
            )
            step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
            if step @ gradient < 1e-3:
                break
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
        return cls(weights[:-1], float(weights[-1] - weights[:-1] @ feature_means))

    @classmethod
    def calibrate(
        cls, scores: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "Logistic":
        """Fit Platt scaling to one or more score columns. Smoothed targets avoid overconfidence on separable data."""
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        return cls.fit(
            scores,
            np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)),
            sample_weights,
            penalty=0.01,
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return features @ self.weights + self.bias
