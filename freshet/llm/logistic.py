"""Logistic regression on small, sparse training sets that have been pre-aggregated in Spark."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, storing the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        """Return a copy of the matrix with ``values`` appended as a new column."""
        num_rows, num_columns = self.shape
        return SparseMatrix(
            np.append(self.rows, np.arange(num_rows)),
            np.append(self.columns, np.full(num_rows, num_columns)),
            np.append(self.values, values),
            (num_rows, num_columns + 1),
        )


@dataclass(frozen=True)
class LinearModel:
    """A binary classifier whose log odds are linear in the features."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return sigmoid(features.times(self.weights) + self.bias)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_std: np.ndarray,
) -> LinearModel:
    """Fit a logistic regression to ``targets`` between 0 and 1, using ``counts`` as sample weights.

    Each coefficient has a Gaussian prior with standard deviation ``prior_std``; a value of zero excludes the feature.
    """
    prior_std = np.append(prior_std, 10.0)

    def build_model(params: np.ndarray) -> LinearModel:
        return LinearModel((params * prior_std)[:-1], float(params[-1] * prior_std[-1]))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        log_odds = features.times(model.weights) + model.bias
        residuals = counts * (sigmoid(log_odds) - targets)
        loss = (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + params @ params / 2
        )
        return (
            loss,
            np.append(features.column_sums(residuals), residuals.sum()) * prior_std
            + params,
        )

    return build_model(_minimize_lbfgs(loss_and_gradient, np.zeros(len(prior_std))))


def _minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_inverse_hessian_times(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * (1 + loss):
            break
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if not step @ (trial[1] - gradient) > 0:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        vector = (
            vector + (alphas.pop() - grad_delta @ vector / (step @ grad_delta)) * step
        )
    return vector
