"""Logistic regression on sparse rows, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SparseRows(NamedTuple):
    """Rows one after another: row i has the entries from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """The probability of label 1 for each row: its dot product with the weights, squashed."""
        parts = weights[self.features] * self.values
        sums = np.concatenate(([0.0], np.cumsum(parts, dtype=np.float64)))
        return squash(sums[self.starts[1:]] - sums[self.starts[:-1]] + bias)


def joined(parts: list[SparseRows]) -> SparseRows:
    """The rows of all parts, one part after another."""
    shifts = np.cumsum([0, *(part.starts[-1] for part in parts)])
    starts = [part.starts[:-1] + shift for part, shift in zip(parts, shifts)]
    return SparseRows(
        np.concatenate([*starts, shifts[-1:]]), np.concatenate([part.features for part in parts]),
        np.concatenate([part.values for part in parts]))


def squash(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    rows: SparseRows, labels: np.ndarray, size: int, *, passes: int = 4, rate: float = 0.3,
    smoothing: float = 1.0, l1: float = 0.05, l2: float = 0.5,
) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features, and the bias.

    Each feature keeps the sum of its gradients and of their squares; its weight follows from both
    and stays 0 until the evidence exceeds ``l1``. Rows are visited in a fixed shuffled order.
    """
    slopes, squares = np.zeros(size + 1), np.zeros(size + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        slope = slopes[at]
        held = np.where(at == size, 0.0, l1)
        pull = np.sign(slope) * np.maximum(np.abs(slope) - held, 0)
        return -pull / ((smoothing + np.sqrt(squares[at])) / rate + np.where(at == size, 0.0, l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for row in order.permutation(len(labels)):
            own = slice(rows.starts[row], rows.starts[row + 1])
            at = np.append(rows.features[own], size)
            x = np.append(rows.values[own], 1.0)
            w = weight(at)
            gradient = (squash(w @ x) - labels[row]) * x
            grown = squares[at] + gradient * gradient
            slopes[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    weights = weight(np.arange(size + 1))
    return weights[:-1].astype(np.float32), float(weights[-1])
