"""Gradient-boosted trees on small integer features, fitted on a bounded sample and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

N_TREES, MAX_DEPTH, LEARNING_RATE = 40, 6, 0.5
LEAF_PENALTY, MIN_GAIN = 1.0, 1.0


class Split(NamedTuple):
    """Internal tree node. Rows whose feature is at most ``limit`` go to ``low``. Leaves are plain floats."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: Sequence[Split | float]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on the logistic loss. Features must be small non-negative integers."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(N_TREES):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), MAX_DEPTH)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def margin_of(self, features: Column) -> Column:
        """Build a column expression that predicts the log-odds from an array of features."""

        def to_column(node: Split | float) -> Column:
            if not isinstance(node, Split):
                return F.lit(node)
            return F.when(
                features[node.feature] <= node.limit, to_column(node.low)
            ).otherwise(to_column(node.high))

        return sum(map(to_column, self.trees), F.lit(0.0))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = MIN_GAIN + _split_gain(residual_sum, hessian_sum)
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else ()):
        left_residual = np.bincount(values, residuals).cumsum()
        left_hessian = np.bincount(values, hessians).cumsum()
        gains = _split_gain(left_residual, left_hessian) + _split_gain(
            residual_sum - left_residual, hessian_sum - left_hessian
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(LEARNING_RATE * residual_sum / (hessian_sum + LEAF_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
            for mask in (is_left, ~is_left)
        ),
    )


def _split_gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + LEAF_PENALTY)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    return np.where(
        features[:, node.feature] <= node.limit,
        _predict_tree(node.low, features),
        _predict_tree(node.high, features),
    )
