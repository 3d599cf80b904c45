"""Logistic regression on a small matrix that fits the driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means and scales of the columns, and the weights of a constant and the scaled columns, by Newton's method with a ridge."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.column_stack((np.ones(len(x)), (x - mean) / scale))
    share = min(max(np.average(y, weights=weight), 1e-4), 1 - 1e-4)
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(share / (1 - share))
    ridge = np.eye(beta.size)
    ridge[0, 0] = 1e-6
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ beta)
        beta = beta + np.clip(step, -2, 2)
    return mean, scale, beta
