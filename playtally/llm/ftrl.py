"""Logistic regression on sparse rows by follow-the-regularised-leader updates."""

from __future__ import annotations

import numpy as np

Rows = list[tuple[np.ndarray, np.ndarray]]


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def train_ftrl(
    rows: Rows, labels: np.ndarray, size: int, epochs: int = 4, rate: float = 0.3, smooth: float = 1.0, l1: float = 0.5, l2: float = 0.1, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Weights (``size`` of them) and bias from rows of ``(term ids, values)``.

    Each step takes one row. A weight is the closed-form minimiser of all gradients so far
    plus an L1 and an L2 penalty, so terms without steady evidence stay exactly zero.
    """
    sums, squares = np.zeros(size), np.zeros(size)
    bias_sum = bias_squares = 0.0

    def leader(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((smooth + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            ids, values = rows[i]
            z, n = sums[ids], squares[ids]
            weights = leader(z, n)
            bias = -bias_sum * rate / (smooth + np.sqrt(bias_squares))
            error = sigmoid(weights @ values + bias) - labels[i]
            gradient = error * values
            grown = n + gradient**2
            sums[ids] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            squares[ids] = grown
            step = np.sqrt(bias_squares + error**2) - np.sqrt(bias_squares)
            bias_sum += error - step / rate * bias
            bias_squares += error**2
    return leader(sums, squares).astype(np.float32), float(-bias_sum * rate / (smooth + np.sqrt(bias_squares)))
