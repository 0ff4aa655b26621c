"""Cumulative-link ordinal regression: P(grade > grade_k) = sigmoid(weights . features - threshold_k).

See McCullagh, "Regression Models for Ordinal Data" (1980). All grades share one weight vector, and the thresholds
are kept ordered by fitting the logarithms of their gaps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Feature relevance is soft-thresholded at this many standard errors, then smoothed with a pseudocount of rows.
_NOISE_THRESHOLD = 1.0
_PRIOR_ROWS = 5

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format. Rows must not be empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        products = (
            vector.astype(np.float32, copy=False).take(self.columns) * self.values
        )
        return np.add.reduceat(products, self.offsets[:-1]).astype(float)

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            width,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model, with `grades` in ascending order and a threshold between each adjacent pair."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def at_least(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= g) for each row and each grade g."""
        return _sigmoid(
            features.times(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )

    def expected_grade(self, cumulative_probs: np.ndarray) -> np.ndarray:
        return cumulative_probs @ np.diff(self.grades, prepend=0)


def fit_ordinal(
    features: list[SparseRows], grades: np.ndarray, width: int, ridge: float, steps: int
) -> OrdinalModel:
    """Fit an ordinal model to blocks of feature rows, maximizing the likelihood under a Gaussian prior on the weights.

    A feature's prior variance grows with how well its presence alone predicts the grade. When features far outnumber
    examples, this lets the few informative features dominate, rather than the many that occur in only one example.
    """
    levels, ranks = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return OrdinalModel(levels, np.zeros(0), np.zeros(width, np.float32))
    split_indices = np.cumsum([len(block.offsets) - 1 for block in features])[:-1]
    scales = _compute_feature_relevance(features, np.split(ranks, split_indices), width)
    selected = np.union1d(np.flatnonzero(scales), [0])
    features = [_select_features(block, scales, selected) for block in features]

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return params[len(selected)] + np.append(
            0, np.cumsum(np.exp(params[len(selected) + 1 :]))
        )

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[: len(selected)]
        bounds = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        scores = np.concatenate([block.times(weights) for block in features])
        lower_margin = scores - bounds[ranks]
        upper_margin = bounds[ranks + 1] - scores
        gaps = np.diff(bounds)[ranks]
        # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)) avoids subtracting probabilities.
        nll = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gaps))
        )
        lower_term = _sigmoid(-lower_margin)
        upper_term = _sigmoid(-upper_margin)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)

        residuals = np.split(upper_term - lower_term, split_indices)
        weight_grad = sum(
            block.column_sums(residual, len(selected))
            for block, residual in zip(features, residuals)
        )
        threshold_grad = (
            np.bincount(ranks, lower_term + gap_term)[1:]
            - np.bincount(ranks, upper_term + gap_term)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(params[len(selected) + 1 :])
        )
        return nll.sum() + ridge / 2 * _dot(weights, weights), np.append(
            weight_grad + ridge * weights, gap_grad
        )

    fitted_params = _minimize(
        compute_loss_and_grad, np.zeros(len(selected) + len(levels) - 1), steps
    )
    weights = np.zeros(width, np.float32)
    weights[selected] = fitted_params[: len(selected)] * scales[selected]
    return OrdinalModel(levels, compute_thresholds(fitted_params), weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads are very slow when Spark is saturating the cores."""
    return np.einsum("i,i", left, right)


def _compute_feature_relevance(
    features: list[SparseRows], ranks: list[np.ndarray], width: int
) -> np.ndarray:
    """Score each feature by how far its rows skew to one side of any grade threshold, beyond sampling noise."""

    def count_rows_per_feature(max_rank: int) -> np.ndarray:
        masks = (
            np.repeat(block_ranks <= max_rank, np.diff(block.offsets))
            for block, block_ranks in zip(features, ranks)
        )
        return sum(
            np.bincount(block.columns[mask], minlength=width)
            for block, mask in zip(features, masks)
        )

    grade_counts = np.bincount(np.concatenate(ranks))
    row_counts = count_rows_per_feature(len(grade_counts))
    deviation = np.zeros(width)
    for rank, cdf in enumerate(np.cumsum(grade_counts)[:-1] / grade_counts.sum()):
        deviation = np.maximum(
            deviation,
            np.abs(count_rows_per_feature(rank) - cdf * row_counts)
            / np.sqrt(cdf * (1 - cdf)),
        )
    return np.maximum(deviation - _NOISE_THRESHOLD * np.sqrt(row_counts), 0) / (
        row_counts + _PRIOR_ROWS
    )


def _select_features(
    block: SparseRows, scales: np.ndarray, selected: np.ndarray
) -> SparseRows:
    """Select, scale and reindex features. Each row keeps its first entry, even as a zero, so that no row is empty."""
    new_indices = np.zeros(len(scales), np.int32)
    new_indices[selected] = np.arange(len(selected))
    keep_mask = scales[block.columns] > 0
    keep_mask[block.offsets[:-1]] = True
    columns = block.columns[keep_mask]
    offsets = np.append(0, np.cumsum(keep_mask))[block.offsets]
    return SparseRows(
        offsets,
        new_indices[columns],
        (block.values[keep_mask] * scales[columns]).astype(np.float32),
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad, grad * (1 + np.linalg.norm(grad)))
        )
        direction = (
            direction * _dot(step, grad_diff) / (_dot(grad_diff, grad_diff) or 1)
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
            )

        for step in (direction / 2**halvings for halvings in range(20)):
            with np.errstate(all="ignore"):
                new_loss, new_grad = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot(grad, step):
                break
        else:
            return params
        if _dot(step, new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        grad = new_grad
        if improvement < _TOLERANCE * loss:
            break
    return params
