"""Logistic regression on sparse binary features, with probabilities as targets."""

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 100
PENALTY = 1.0
FOLDS = 3

_TOLERANCE = 1e-4

log = logging.getLogger(__name__)


class Features(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, with ones at (``rows``, ``columns``)."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])

    def of_rows(self, row_mask: np.ndarray) -> "Features":
        entry_mask = row_mask[self.rows]
        new_row_ids = np.cumsum(row_mask) - 1
        shape = np.count_nonzero(row_mask), self.shape[1]
        return Features(
            new_row_ids[self.rows[entry_mask]], self.columns[entry_mask], shape
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def prior_log_odds(targets: np.ndarray) -> float:
    """Return the smoothed prior log-odds of ``targets``. Empty input gives a low prior."""
    return float(np.log((targets.sum() + 0.1) / ((1 - targets).sum() + 1)))


def fit_logistic(
    features: Features,
    targets: np.ndarray,
    base_log_odds: float,
    penalty: float | np.ndarray = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Fit weights that minimize L2-penalized cross-entropy with fixed intercept ``base_log_odds``.

    Uses damped Newton steps. Logs a warning if the fit does not converge within ``max_iterations``.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = base_log_odds + features.times(weights)
        cross_entropy = np.logaddexp(0, log_odds).sum() - targets @ log_odds
        return cross_entropy + penalty / 2 * weights @ weights

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        prediction_delta = predicted * (1 - predicted) * features.times(direction)
        return features.transposed_times(prediction_delta) + penalty * direction

    weights = np.zeros(features.shape[1])
    for _ in range(max_iterations):
        predicted = sigmoid(base_log_odds + features.times(weights))
        gradient = features.transposed_times(predicted - targets) + penalty * weights
        step = _solve_conjugate_gradient(apply_hessian, gradient)
        if gradient @ step < _TOLERANCE:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    log.warning(
        "the toxicity classifier has not converged in %d iterations", max_iterations
    )
    return weights


def held_out_loss(
    features: Features,
    targets: np.ndarray,
    base_log_odds: float,
    is_out: np.ndarray,
    penalty: float | np.ndarray = PENALTY,
) -> np.ndarray:
    """Return the cross-entropy of each held-out row (``is_out``) after fitting on the rest."""
    weights = fit_logistic(
        features.of_rows(~is_out), targets[~is_out], base_log_odds, penalty
    )
    log_odds = base_log_odds + features.times(weights)
    return (np.logaddexp(0, log_odds) - targets * log_odds)[is_out]


def cross_validated_penalty(
    features: Features,
    targets: np.ndarray,
    base_log_odds: float,
    penalties: Iterable[np.ndarray],
    eval_mask: np.ndarray,
) -> np.ndarray:
    """Return the first penalty with the lowest cross-validation loss on the ``eval_mask`` rows."""
    folds = [np.arange(len(targets)) % FOLDS == fold for fold in range(FOLDS)]

    def compute_cv_loss(penalty: np.ndarray) -> float:
        fold_loss = partial(
            held_out_loss, features, targets, base_log_odds, penalty=penalty
        )
        return sum(
            fold_loss(is_held_out) @ eval_mask[is_held_out] for is_held_out in folds
        )

    return min(penalties, key=compute_cv_loss)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients to a relative residual of 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
