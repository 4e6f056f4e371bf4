"""Second-order factorization machine on sparse rows, trained with AdaGrad.

The score of a row is ``bias + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``. The pairwise part
learns that terms which are harmless apart are toxic together, or the reverse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from playtally.llm.ftrl import Rows, sigmoid, train_ftrl


@dataclass
class FactorizationMachine:
    """Weights of the ``terms`` (ascending ids) that carry evidence; all others score nothing."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def keep_known(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``ids`` of known terms, and their places in the model."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places = np.minimum(np.searchsorted(self.terms, ids), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[places] == ids)
        return known, places[known]

    def scores(self, ids: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row ``bounds[i]:bounds[i + 1]``."""
        known, places = self.keep_known(ids)
        row = np.searchsorted(bounds, known, side="right") - 1
        x = values[known].astype(np.float64)
        count = len(bounds) - 1
        total = self.bias + np.bincount(row, self.weights[places] * x, count)
        for k in range(self.factors.shape[1]):
            part = self.factors[places, k] * x
            total += 0.5 * (np.bincount(row, part, count) ** 2 - np.bincount(row, part**2, count))
        return sigmoid(total)


def _descend(model: FactorizationMachine, rows: Rows, labels: np.ndarray, epochs: int, random: np.random.Generator, rate: float, l2: float, linear: bool = True, shrink: float = 0.0) -> None:
    """AdaGrad steps on the model in place, one row at a time.

    Without ``linear`` only the factors learn. After each epoch every term's factor vector gets
    ``shrink`` shorter, down to nothing, so only vectors that are pushed the same way again and again last.
    """
    kept = []
    for ids, values in rows:
        known, places = model.keep_known(ids)
        kept.append((places, values[known].astype(np.float64)))
    weight_squares, factor_squares, bias_squares = np.full(len(model.terms), 1e-2), np.full(model.factors.shape, 1e-2), 1e-2
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            places, x = kept[i]
            w, v = model.weights[places], model.factors[places]
            scaled = v * x[:, None]
            sums = scaled.sum(0)
            error = sigmoid(model.bias + w @ x + 0.5 * float((sums**2 - (scaled**2).sum(0)).sum())) - labels[i]
            if linear:
                slope = error * x + l2 * w
                weight_squares[places] += slope**2
                model.weights[places] = w - rate * slope / np.sqrt(weight_squares[places])
                bias_squares += error**2
                model.bias -= rate * error / np.sqrt(bias_squares)
            slope = error * x[:, None] * (sums - scaled) + l2 * v
            factor_squares[places] += slope**2
            model.factors[places] = v - rate * slope / np.sqrt(factor_squares[places])
        if shrink:
            lengths = np.linalg.norm(model.factors, axis=1, keepdims=True)
            model.factors *= np.maximum(0, 1 - shrink / np.maximum(lengths, 1e-9))


def train_factorization_machine(
    rows: Rows, labels: np.ndarray, size: int, rank: int = 4, epochs: int = 12, rate: float = 0.1, l1: float = 2.0, l2: float = 1e-4, least_rows: int = 10, seed: int = 7
) -> FactorizationMachine:
    """Fit on rows of ``(term ids, values)``.

    Three steps keep chance terms of long texts out. A follow-the-regularised-leader pass finds the terms
    with steady evidence of their own. Then all terms that at least ``least_rows`` rows hold get factors,
    which learn what the linear part leaves unexplained and shrink as they do; what remains are terms that
    matter in pairs, whether or not they mean anything alone. Last, weights and factors of the terms found
    either way are fitted together.
    """
    random = np.random.default_rng(seed)
    linear, bias = train_ftrl(rows, labels, size, rate=1.0, l1=l1, seed=seed)
    held = np.bincount(np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in rows)]).astype(np.int64), minlength=size)

    def start(terms: np.ndarray) -> FactorizationMachine:
        return FactorizationMachine(terms, linear[terms].astype(np.float64), random.normal(0, 0.05, (len(terms), rank)), bias)

    pairs = start(np.flatnonzero((held >= least_rows) | (linear != 0)))
    _descend(pairs, rows, labels, 4, random, rate, 0.0, linear=False, shrink=0.2)
    paired = pairs.factors.any(axis=1)
    model = start(pairs.terms[paired | (pairs.weights != 0)])
    model.factors[np.isin(model.terms, pairs.terms[paired])] = pairs.factors[paired]
    _descend(model, rows, labels, epochs, random, rate, l2)
    return model
