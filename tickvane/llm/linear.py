"""Logistic regression trained on a bounded sample of sparse rows. The weights are sent to executors for scoring."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def only(self, selection: np.ndarray) -> "SparseRows":
        """Return a matrix of the same shape with all unselected entries set to zero."""
        return self._replace(
            rows=self.rows[selection],
            columns=self.columns[selection],
            values=self.values[selection],
        )

    def beside(self, dense: np.ndarray) -> "SparseRows":
        """Return this matrix horizontally concatenated with ``dense``."""
        rows, columns = np.indices(dense.shape, np.int32).reshape(2, -1)
        return SparseRows(
            np.r_[self.rows, rows],
            np.r_[self.columns, self.width + columns],
            np.r_[self.values, dense.ravel()],
            self.height,
            self.width + dense.shape[1],
        )


class LogisticModel(NamedTuple):
    """The weights and intercept of a fitted logistic regression model."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(features.times(self.weights) + self.intercept)


def fit_logistic(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit a logistic regression model by minimising the summed log loss plus an L2 ``penalty`` on the weights.

    Rows with a NaN label are ignored. The model always predicts 0 if there are no positive labels, and always predicts
    1 if there are only positive labels.
    """
    is_labelled = ~np.isnan(labels)
    is_positive = labels == 1
    if is_positive.sum() in (0, is_labelled.sum()):
        return LogisticModel(
            np.zeros(features.width), np.inf if is_positive.any() else -np.inf
        )
    labelled_features = features.only(is_labelled[features.rows])
    active_columns, columns = np.unique(labelled_features.columns, return_inverse=True)
    compact = labelled_features._replace(columns=columns, width=len(active_columns))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = compact.times(weights) + params[-1]
        loss = (np.logaddexp(0, logits) - is_positive * logits)[
            is_labelled
        ].sum() + penalty / 2 * (weights**2).sum()
        residuals = (_sigmoid(logits) - is_positive) * is_labelled
        weight_gradient = np.bincount(
            compact.columns, compact.values * residuals[compact.rows], compact.width
        )
        return loss, np.r_[weight_gradient + penalty * weights, residuals.sum()]

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(len(active_columns) + 1))
    return LogisticModel(
        np.bincount(active_columns, solution[:-1], features.width), solution[-1]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, using L-BFGS with backtracking."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta / (grad_delta @ grad_delta))
        for (param_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )

        next_value, next_gradient = objective(params + step)
        while next_value > value + 1e-4 * (gradient @ step):
            step = step / 2
            next_value, next_gradient = objective(params + step)
        if value - next_value <= _TOLERANCE * value:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        value = next_value
        gradient = next_gradient
    return params
