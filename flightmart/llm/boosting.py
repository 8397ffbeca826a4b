"""Gradient-boosted trees for yes-no labels, on columns of small whole numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Full binary trees of one depth: ``column`` and ``limit`` by tree and inner place, ``value`` by tree and leaf."""

    column: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for column, limit, value in zip(self.column, self.limit, self.value, strict=True):
            place = np.zeros(len(x), np.int64)
            for _ in range(len(value).bit_length() - 1):
                place = 2 * place + 1 + (x[rows, column[place]] > limit[place])
            total += value[place - len(column)]
        return total


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 16,
        calm: float = 5.0) -> Trees:
    """Fit trees to ``y`` (0 or 1). ``x`` holds whole numbers from 0 to ``bins`` - 1; ``calm`` damps small leaves."""
    n, width = x.shape
    share = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    odds, inner, leaves = np.full(n, start), 2**depth - 1, 2**depth
    cells = x.astype(np.int64) + np.arange(width) * bins
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), bins), np.zeros((trees, leaves)), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend, place = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first = 2**level - 1
            for node in range(first, 2 * first + 1):
                rows = np.flatnonzero(place == node)
                if len(rows) < 2:
                    continue
                flat = cells[rows].ravel()
                sums = [np.bincount(flat, np.repeat(v[rows], width), width * bins).reshape(width, bins).cumsum(axis=1)
                        for v in (slope, bend)]
                (g, h), (all_g, all_h) = sums, (s[:, -1:] for s in sums)
                gain = g**2 / (h + calm) + (all_g - g) ** 2 / (all_h - h + calm) - all_g**2 / (all_h + calm)
                best = int(gain.argmax())
                if gain.flat[best] > 1e-6:
                    model.column[t, node], model.limit[t, node] = divmod(best, bins)
            rows = np.arange(n)
            place = 2 * place + 1 + (x[rows, model.column[t, place]] > model.limit[t, place])
        leaf = place - inner
        top = np.bincount(leaf, slope, leaves)
        model.value[t] = rate * top / (np.bincount(leaf, bend, leaves) + calm)
        odds += model.value[t, leaf]
    return model
