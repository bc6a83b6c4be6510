"""Cumulative-link ordinal regression on sparse binary features.

Each row has a single score, the sum of its feature weights, and ordered thresholds separate the grades:
P(grade <= k) = logistic(threshold[k] - score).
"""

from __future__ import annotations

import numpy as np

from sparrowmill.llm.ragged import RaggedArray

MAX_ITERATIONS = 100
TOLERANCE = 5e-3
MAX_STEP = 1.0


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    rows_by_feature: RaggedArray, labels: np.ndarray, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds by coordinate descent on the penalised log-likelihood.

    ``labels`` holds each row's grade encoded as 0, 1, 2, ...; every level must occur at least once.
    """
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.concatenate(
        [[-np.inf], np.log(cumulative_probs / (1 - cumulative_probs)), [np.inf]]
    )
    weights = np.zeros(len(rows_by_feature))
    scores = np.zeros(len(labels))
    for _ in range(MAX_ITERATIONS):
        previous_params = np.concatenate([weights, thresholds[1:-1]])
        gradients, _ = _score_derivatives(thresholds, labels, scores)
        is_active = (weights > 0) | (
            rows_by_feature.sums(gradients[rows_by_feature.values]) < -lasso
        )
        for feature in np.flatnonzero(is_active):
            rows = rows_by_feature[feature]
            gradients, hessians = _score_derivatives(
                thresholds, labels[rows], scores[rows]
            )
            newton_step = -(gradients.sum() + lasso + ridge * weights[feature]) / (
                hessians.sum() + ridge
            )
            step = min(max(newton_step, -weights[feature], -MAX_STEP), MAX_STEP)
            weights[feature] += step
            scores[rows] += step
        for k in range(1, len(thresholds) - 1):
            thresholds[k] += _threshold_step(
                thresholds[k - 1 : k + 2], scores[labels == k - 1], scores[labels == k]
            )
        if np.allclose(
            previous_params,
            np.concatenate([weights, thresholds[1:-1]]),
            rtol=0,
            atol=TOLERANCE,
        ):
            break
    return weights, thresholds[1:-1]


def _score_derivatives(
    thresholds: np.ndarray, labels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each row's negative log-likelihood with respect to its score."""
    lower_cdf = logistic(thresholds[labels] - scores)
    upper_cdf = logistic(thresholds[labels + 1] - scores)
    return 1 - lower_cdf - upper_cdf, lower_cdf * (1 - lower_cdf) + upper_cdf * (
        1 - upper_cdf
    )


def _threshold_step(
    thresholds: np.ndarray, lower_scores: np.ndarray, upper_scores: np.ndarray
) -> float:
    """Return a Newton step for the middle of three thresholds, clipped to preserve their order."""
    gaps = np.diff(thresholds)
    counts = np.array([len(lower_scores), len(upper_scores)])
    p_lower = logistic(thresholds[1] - lower_scores)
    p_upper = logistic(thresholds[1] - upper_scores)
    gap_terms = 1 / np.expm1(gaps)
    gradient = p_upper.sum() - (1 - p_lower).sum() + np.diff(counts * gap_terms)[0]
    hessian = (
        p_lower @ (1 - p_lower)
        + p_upper @ (1 - p_upper)
        + counts @ (gap_terms * (1 + gap_terms))
    )
    max_decrease, max_increase = np.minimum(gaps / 2, MAX_STEP)
    return float(np.clip(-gradient / max(hessian, 1e-9), -max_decrease, max_increase))
