"""Cumulative-link ordinal regression on sparse features (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector scores each example. The probability that its label exceeds k is the logistic function of the
score minus the k-th ordered threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 200
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of a label above each threshold, for each score."""
    return _logistic(scores[:, None] - thresholds)


def fit_ordinal(
    features: CooMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1: float = 0.2,
    l2: float = 0.01,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood. ``labels`` must be contiguous integers from 0.

    Weights are constrained to be non-negative, so no feature can cancel the evidence of another. The optimizer is
    resilient propagation (Rprop), whose per-parameter step sizes let rare and frequent features converge equally well.
    """
    num_features = features.shape[1]
    num_thresholds = int(labels.max())
    # The parameter vector holds the weights, the first threshold and the gaps between consecutive thresholds.
    lower_bounds = np.concatenate(
        (
            np.zeros(num_features),
            [-np.inf],
            np.full(num_thresholds - 1, _MIN_THRESHOLD_GAP),
        )
    )
    parameters = np.concatenate(
        (np.zeros(num_features + 1), np.ones(num_thresholds - 1))
    )
    step = np.full(len(parameters), 0.1)
    last_direction = np.zeros(len(parameters))
    for _ in range(_NUM_ITERATIONS):
        weights = parameters[:num_features]
        thresholds = np.cumsum(parameters[num_features:])
        score_grad, threshold_grad = _loss_gradients(
            features.times(weights), thresholds, labels, sample_weights
        )
        weight_grad = features.transposed_times(score_grad) + l1 + l2 * weights
        direction = -np.sign(
            np.concatenate((weight_grad, np.cumsum(threshold_grad[::-1])[::-1]))
        )
        direction[(parameters <= lower_bounds) & (direction < 0)] = 0
        sign_agreement = direction * last_direction
        step = np.minimum(
            step * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        last_direction = np.where(sign_agreement < 0, 0, direction)
        parameters = np.maximum(parameters + step * last_direction, lower_bounds)
    return parameters[:num_features], np.cumsum(parameters[num_features:])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _loss_gradients(
    scores: np.ndarray,
    thresholds: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the weighted negative log-likelihood with respect to the scores and thresholds."""
    bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower, upper = bounds[labels], bounds[labels + 1]
    gap_term = -np.exp(lower - upper) / np.expm1(lower - upper)
    lower_grad = sample_weights * (_logistic(lower - scores) + gap_term)
    upper_grad = -sample_weights * (_logistic(scores - upper) + gap_term)
    bound_grad = np.bincount(labels, lower_grad, len(bounds)) + np.bincount(
        labels + 1, upper_grad, len(bounds)
    )
    return -(lower_grad + upper_grad), bound_grad[1:-1]
