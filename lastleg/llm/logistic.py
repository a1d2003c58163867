"""Logistic regression on a bounded sample collected to the driver."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format with `width` columns. Every row must have at least one nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns])

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.columns, self.values**power * row_weights[self.rows], self.width
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularized logistic regression weights using Newton's method with step halving.

    Every row is treated as a positive example, so negate the features of negative ones. Empty input gives zero weights.
    """

    def newton_step(weights: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        hessian = features.T * (
            residuals * (1 - residuals)
        ) @ features + ridge * np.eye(len(weights))
        return np.linalg.solve(hessian, residuals @ features - ridge * weights)

    return _minimise(features, np.zeros(features.shape[1]), ridge, newton_step)


def fit_sparse_logistic(features: SparseRows, ridge: float) -> np.ndarray:
    """Like `fit_logistic`, for sparse features of any width. Uses conjugate gradients to avoid forming the Hessian."""

    def newton_step(weights: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        variances = residuals * (1 - residuals)
        cg_residual = features.column_sums(residuals) - ridge * weights
        preconditioner = features.column_sums(variances, power=2) + ridge
        step = np.zeros_like(weights)
        direction = cg_residual / preconditioner
        norm_sq = initial_norm_sq = cg_residual @ direction
        while norm_sq > 1e-4 * initial_norm_sq:
            hessian_product = (
                features.column_sums(variances * (features @ direction))
                + ridge * direction
            )
            alpha = norm_sq / (direction @ hessian_product)
            step = step + alpha * direction
            cg_residual = cg_residual - alpha * hessian_product
            prev_norm_sq = norm_sq
            norm_sq = cg_residual @ (cg_residual / preconditioner)
            direction = (
                cg_residual / preconditioner + norm_sq / prev_norm_sq * direction
            )
        return step

    return _minimise(features, np.zeros(features.width), ridge, newton_step)


def _minimise(
    features: np.ndarray | SparseRows,
    weights: np.ndarray,
    ridge: float,
    newton_step: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ candidate)).sum()
            + ridge * candidate @ candidate / 2
        )

    while True:
        step = newton_step(weights, logistic(-(features @ weights)))
        prev_loss = loss(weights)
        while (new_loss := loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss < 1e-9:
            return weights
