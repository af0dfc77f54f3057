"""Linear classifiers over hashed n-grams, fitted in numpy on bounded samples."""

from __future__ import annotations

import numpy as np


def chance(values: np.ndarray, slope: float = 1.0, offset: float = 0.0) -> np.ndarray:
    """The logistic curve of slope * value + offset."""
    return 1 / (1 + np.exp(-np.clip(slope * values + offset, -35, 35)))


def calibrate(zeros: np.ndarray, ones: np.ndarray, n_zeros: int, n_ones: int, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the curve that best gives the chance of label 1 at a value (Platt's method).

    Takes values seen with label 0 and 1, and how many labels of each there are in all: a sample may hold more of the rarer class.
    Labels count as slightly less than certain, so classes that separate cleanly still get a finite slope.  Without
    examples of both classes the curve is flat at the smoothed share of ones.
    """
    share = float(np.log((n_ones + 1) / (n_zeros + 1)))
    values = np.concatenate([zeros, ones])
    scale = float(np.std(values)) if len(zeros) and len(ones) else 0.0
    if not scale:
        return 0.0, share
    x = np.column_stack([values / scale, np.ones(len(values))])
    wanted = np.repeat([1 / (len(zeros) + 2), (len(ones) + 1) / (len(ones) + 2)], [len(zeros), len(ones)])
    sampled = float(np.log((len(ones) + 1) / (len(zeros) + 1)))
    weights = np.array([0.0, sampled])
    for _ in range(rounds):
        p = chance(x @ weights)
        slope = x.T @ (wanted - p) - 1e-3 * weights
        weights = weights + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope), -2, 2)
    return float(weights[0] / scale), float(weights[1] + share - sampled)


def shares(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (row, feature, share) from each document's features, repeats included."""
    found = [np.unique(d, return_counts=True) for d in documents]
    rows = np.repeat(np.arange(len(found)), [len(f) for f, _ in found])
    empty = [np.empty(0)]
    return rows, np.concatenate([f for f, _ in found] + [np.empty(0, np.int64)]), np.concatenate([c / c.sum() for _, c in found] + empty)


def fit(documents: list[np.ndarray], labels: np.ndarray, width: int, hinge: bool = False, penalty: float = 1e-4, rounds: int = 200) -> np.ndarray:
    """Weights of `width` features, and a last one for the offset, that tell label 1 from label 0.

    A document's value is the mean weight of its features.  Logistic regression, or with `hinge` a linear support vector
    machine with squared hinge loss; both by accelerated gradient steps.  Either class weighs one half.
    """
    rows, features, values = shares(documents)
    side = np.where(labels == 1, 1.0, -1.0)
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels != 1).sum()))
    scale = 1 / np.sqrt(np.bincount(rows, values**2, len(labels)) @ weight + 1e-12)
    values = values * scale
    size = np.bincount(rows, values**2, len(labels)) + 1
    step = 1 / ((2.0 if hinge else 0.25) * float(weight @ size) + penalty)
    weights = ahead = np.zeros(width + 1)
    for k in range(rounds):
        margin = side * (np.bincount(rows, values * ahead[features], len(labels)) + ahead[-1])
        pull = weight * side * (2 * np.maximum(0, 1 - margin) if hinge else chance(-margin))
        slope = penalty * ahead
        slope[:-1] -= np.bincount(features, values * pull[rows], width)
        slope[-1] -= pull.sum()
        last, weights = weights, ahead - step * slope
        ahead = weights + k / (k + 3) * (weights - last)
    return np.append(weights[:-1] * scale, weights[-1])
