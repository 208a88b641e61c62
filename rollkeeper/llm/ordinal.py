"""Cumulative-link (proportional odds) regression on a sparse matrix (McCullagh, 1980).

With one weight vector and increasing thresholds, P(level <= k) = sigmoid(thresholds[k] - x . weights).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def level_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each ordinal level for each score."""
    return np.diff(
        _sigmoid(thresholds - scores[:, None]), prepend=0.0, append=1.0, axis=1
    )


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, penalty: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood with a ridge penalty.

    Every level from 0 to the highest must appear in ``levels``.
    """
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    num_features = features.shape[1]
    features_t = features.transposed()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        scores = features.times(weights)
        logit_above = scores - thresholds[levels + 1]
        logit_below = thresholds[levels] - scores
        gap_factor = -np.expm1(-np.diff(thresholds))[levels]
        nll = (
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(gap_factor)
        ).sum()

        p_above = _sigmoid(logit_above)
        p_below = _sigmoid(logit_below)
        gap_grad = 1 / gap_factor - 1
        threshold_grad = np.bincount(
            levels, p_below + gap_grad, len(thresholds)
        ) - np.bincount(levels + 1, p_above + gap_grad, len(thresholds))
        weight_grad = features_t.times(p_above - p_below) + penalty * weights
        return nll + penalty / 2 * weights @ weights, np.concatenate(
            [weight_grad, threshold_grad[1:-1]]
        )

    initial_params = np.concatenate(
        [np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    squared_norms = np.bincount(features.columns, features.values**2, num_features)
    curvature = np.concatenate(
        [squared_norms + 100 * penalty, np.full(len(cumulative_probs), len(levels))]
    )
    fitted_params = _minimise(
        loss_and_gradient, initial_params, 1 / curvature, tolerance
    )
    return fitted_params[:num_features], fitted_params[num_features:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a convex loss with L-BFGS until the relative improvement over ten steps is within ``tolerance``."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=10)
    recent_losses = deque([np.inf], maxlen=10)
    while recent_losses[0] - loss > tolerance * max(loss, 1.0):
        direction = -_inverse_hessian_times(gradient, history, scale)
        step = 1.0
        while (trial := loss_fn(params + step * direction))[0] > loss + 1e-4 * step * (
            gradient @ direction
        ):
            step /= 2
        param_delta = step * direction
        grad_delta = trial[1] - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        recent_losses.append(loss)
        params, (loss, gradient) = params + param_delta, trial
    return params


def _inverse_hessian_times(
    vector: np.ndarray, history: deque, scale: np.ndarray
) -> np.ndarray:
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ vector / (param_delta @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    vector = vector * scale
    if history:
        param_delta, grad_delta = history[-1]
        vector = (
            vector * (param_delta @ grad_delta) / (grad_delta @ (scale * grad_delta))
        )
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector
            + (alpha - grad_delta @ vector / (param_delta @ grad_delta)) * param_delta
        )
    return vector
