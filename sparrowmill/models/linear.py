"""Least squares, ridge and lasso regression with an unpenalised intercept, for a single short series."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Variation below this tolerance is rounding noise and must not be fitted.
EPSILON = 1e-11
MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class LinearModel:
    coefficients: np.ndarray
    intercept: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return features @ self.coefficients + self.intercept


def fit_ridge(features: np.ndarray, target: np.ndarray, penalty: float) -> LinearModel:
    """Minimise the sum of squared errors plus ``penalty`` times the squared L2 norm of the coefficients.

    With penalty 0 this is ordinary least squares, returning the minimum-norm solution if there are several.
    """
    u, singular_values, vt = np.linalg.svd(
        _centre_columns(features), full_matrices=False
    )
    is_nonzero = singular_values > EPSILON
    shrinkage = singular_values[is_nonzero] / (
        singular_values[is_nonzero] ** 2 + penalty
    )
    return _with_intercept(
        vt[is_nonzero].T @ (shrinkage * (_centre_columns(target) @ u[:, is_nonzero])),
        features,
        target,
    )


def fit_lasso(features: np.ndarray, target: np.ndarray, penalty: float) -> LinearModel:
    """Minimise half the mean squared error plus ``penalty`` times the L1 norm of the coefficients.

    Coordinate descent converges slowly on nearly collinear features, such as a price and its lags. It is therefore
    only used to propose signs, and each sweep is followed by a step towards the exact optimum for those signs.
    """
    centred = _centre_columns(features)
    gram = centred.T @ centred / len(target)
    target_cov = centred.T @ _centre_columns(target) / len(target)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ gram @ weights / 2
            - target_cov @ weights
            + penalty * np.abs(weights).sum()
        )

    weights, best_objective = np.zeros(len(target_cov)), 0.0
    for _ in range(MAX_ITERATIONS):
        for column in np.flatnonzero(gram.diagonal()):
            weights[column] = 0.0
            residual_cov = target_cov[column] - gram[column] @ weights
            weights[column] = (
                residual_cov - np.clip(residual_cov, -penalty, penalty)
            ) / gram[column, column]
        weights = min(
            _solve_with_fixed_signs(weights, gram, target_cov, penalty),
            weights,
            key=objective,
        )
        if objective(weights) >= best_objective:
            break
        best_objective = objective(weights)
    return _with_intercept(weights, features, target)


def _solve_with_fixed_signs(
    weights: np.ndarray, gram: np.ndarray, target_cov: np.ndarray, penalty: float
) -> np.ndarray:
    """Step towards the optimum for the current signs, removing weights from the active set as they reach zero."""
    active = weights != 0
    optimum = np.zeros_like(weights)
    optimum[active] = np.linalg.lstsq(
        gram[np.ix_(active, active)], (target_cov - penalty * np.sign(weights))[active]
    )[0]
    sign_changes = np.flatnonzero(optimum * weights < 0)
    if not len(sign_changes):
        return optimum
    step_sizes = weights[sign_changes] / (weights - optimum)[sign_changes]
    next_weights = weights + step_sizes.min() * (optimum - weights)
    next_weights[sign_changes[step_sizes.argmin()]] = 0.0
    return _solve_with_fixed_signs(next_weights, gram, target_cov, penalty)


def _centre_columns(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) * (np.ptp(values, axis=0) > EPSILON)


def _with_intercept(
    coefficients: np.ndarray, features: np.ndarray, target: np.ndarray
) -> LinearModel:
    return LinearModel(
        coefficients, float(target.mean() - features.mean(axis=0) @ coefficients)
    )
