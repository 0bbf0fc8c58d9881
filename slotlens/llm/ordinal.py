"""Cumulative-link (proportional odds) regression with sparse features and an elastic-net penalty."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `height` rows, stored in coordinate (COO) format as `row`, `column` and `value`."""

    height: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * weights.take(self.column), self.height
        )

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.column, self.value * vector.take(self.row), n_columns)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def fit_cumulative_link(
    features: SparseRows, n_features: int, labels: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds such that P(label > k) = sigmoid(features @ weights - thresholds[k]).

    Every label from 0 to the maximum must occur. The thresholds are parameterized as the first threshold and the logs
    of the gaps between them, which keeps them ordered.
    """
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(params[n_features], np.exp(params[n_features + 1 :]))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        edges = np.concatenate([[-np.inf], get_thresholds(params), [np.inf]])
        score = features.times(weights)
        low = edges[labels] - score
        high = edges[labels + 1] - score
        # Factor sigmoid(high) - sigmoid(low) as a product for numerical stability far from the thresholds.
        losses = (
            np.logaddexp(0, -high)
            + np.logaddexp(0, low)
            - np.log(-np.expm1(low - high))
        )
        interval_term = np.exp(low - high) / -np.expm1(low - high)
        grad_low = sigmoid(low) + interval_term
        grad_high = -sigmoid(-high) - interval_term
        grad_thresholds = (
            np.bincount(labels, grad_high)[:-1] + np.bincount(labels, grad_low)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(params[n_features + 1 :])
        )
        grad_weights = (
            features.transposed_times(-grad_low - grad_high, n_features) + l2 * weights
        )
        return losses.sum() + l2 / 2 * weights @ weights, np.append(
            grad_weights, grad_gaps
        )

    initial_params = np.concatenate(
        [
            np.zeros(n_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    fitted = _minimize(
        loss_and_gradient,
        initial_params,
        np.where(np.arange(len(initial_params)) < n_features, l1, 0),
    )
    return fitted[:n_features], get_thresholds(fitted)


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    """Minimize loss_fn(x) + l1 @ |x| with orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007) until convergence."""
    loss, gradient = loss_fn(x)
    objectives = deque([loss + l1 @ np.abs(x)], _LBFGS_HISTORY_SIZE)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while (
        len(objectives) < _LBFGS_HISTORY_SIZE
        or objectives[0] - objectives[-1]
        > _TOLERANCE * _LBFGS_HISTORY_SIZE * objectives[-1]
    ):
        soft_thresholded = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(x != 0, gradient + l1 * np.sign(x), soft_thresholded)
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[(x == 0) & (direction * pseudo_gradient >= 0)] = 0
        orthant = np.where(x != 0, np.sign(x), -np.sign(pseudo_gradient))
        for step_size in 0.5 ** np.arange(40):
            next_x = x + step_size * direction
            next_x[(l1 > 0) & (np.sign(next_x) != orthant)] = 0
            loss, next_gradient = loss_fn(next_x)
            if (objective := loss + l1 @ np.abs(next_x)) < objectives[
                -1
            ] + 1e-4 * pseudo_gradient @ (next_x - x):
                break
        else:
            return x
        curvature_pair = next_x - x, np.where(next_x != x, next_gradient - gradient, 0)
        if curvature_pair[0] @ curvature_pair[1] > 0:
            history.append(curvature_pair)
        x, gradient = next_x, next_gradient
        objectives.append(objective)
    return x


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
