"""Proportional-odds ordinal regression on a bounded sample of sparse feature rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 500
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: row, column and value of each non-zero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= k) for each latent score and level k, plus a trailing column of zeros."""
    return sigmoid(scores[:, None] - np.concatenate(([-np.inf], thresholds, [np.inf])))


def fit_cumulative_link(
    features: SparseMatrix,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ascending thresholds by weighted, L2-penalised maximum likelihood.

    ``levels`` is zero-based, and every level up to the maximum must be present.
    """
    num_thresholds = levels.max()
    # Precondition the weights so they have similar curvature, which speeds up convergence.
    squared_norms = np.bincount(features.column, features.value**2, features.shape[1])
    scales = (penalties + squared_norms / 100) ** -0.5

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds = params[:num_thresholds]
        weights = params[num_thresholds:] * scales
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
        scores = features.times(weights)
        lower = edges[levels] - scores
        upper = edges[levels + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product to avoid cancellation in its log.
        gap_factor = -np.expm1(lower - upper)
        nll = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_lower = sample_weights * (sigmoid(lower) + 1 / gap_factor - 1)
        grad_upper = sample_weights * (1 - 1 / gap_factor - sigmoid(-upper))
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_weights = penalties * weights - features.transposed_times(
            grad_lower + grad_upper
        )
        loss = sample_weights @ nll + penalties @ weights**2 / 2
        return loss, np.concatenate((grad_thresholds, grad_weights * scales))

    cdf = np.cumsum(np.bincount(levels, sample_weights))[:-1] / sample_weights.sum()
    solution = _minimise_lbfgs(
        loss_and_gradient,
        np.concatenate((np.log(cdf / (1 - cdf)), np.zeros(len(scales)))),
    )
    return solution[num_thresholds:] * scales, solution[:num_thresholds]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective returning (loss, gradient), using L-BFGS with backtracking."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= _TOLERANCE * (1 + loss):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
