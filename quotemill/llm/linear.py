"""Logistic regression for datasets small enough to collect to the driver."""

from dataclasses import dataclass, replace

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports `matrix @ vector` and `vector @ matrix`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer `vector @ matrix` to `__rmatmul__`.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def bit_matrix(values: np.ndarray, width: int) -> np.ndarray:
    """Unpack each value into a row of `width` bits, least significant bit first."""
    return values[:, None] >> np.arange(width) & 1


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    precision: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit MAP coefficients under a Gaussian prior using the damped Newton method. Targets may be probabilities."""
    precision = np.broadcast_to(precision, prior.shape)

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + precision @ (coefficients - prior) ** 2 / 2
        )

    coefficients = prior.astype(float)
    for _ in range(_MAX_STEPS):
        fitted = sigmoid(features @ coefficients)
        gradient = (weights * (fitted - targets)) @ features + precision * (
            coefficients - prior
        )
        step = _newton_step(
            features, weights * fitted * (1 - fitted), precision, gradient
        )
        prev_loss = loss(coefficients)
        while step @ gradient > _TOLERANCE and loss(coefficients - step) > prev_loss:
            step /= 2
        coefficients -= step
        if step @ gradient <= _TOLERANCE:
            break
    return coefficients


def _newton_step(
    features: np.ndarray | SparseMatrix,
    curvature: np.ndarray,
    precision: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step.

    Sparse features use conjugate gradients because the Hessian's size is quadratic in the number of features.
    """
    if not isinstance(features, SparseMatrix):
        return np.linalg.solve(
            (features.T * curvature) @ features + np.diag(precision), gradient
        )
    diagonal = curvature @ replace(features, values=features.values**2) + precision
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / diagonal
    error = initial_error = residual @ direction
    while error > initial_error * _TOLERANCE**2:
        hessian_product = (
            curvature * (features @ direction)
        ) @ features + precision * direction
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return step
