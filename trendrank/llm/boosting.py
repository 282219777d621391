"""Gradient-boosted trees that are fitted on a bounded sample and evaluated as a Spark SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trendrank.llm.learning import sigmoid

SHRINKAGE = 0.3
L2_REGULARIZATION = 1.0
MIN_GAIN = 0.05
CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class Split:
    """A tree node that routes a row to ``low`` if its ``feature`` is at most ``limit``. Leaves are plain floats."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts a row's log odds as the sum of its leaf values."""

    trees: Sequence[Split | float]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit on low-cardinality features using Newton boosting with log loss (Chen and Guestrin, 2016)."""
        columns = [np.unique(column, return_inverse=True) for column in features.T]
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    columns,
                    np.arange(len(labels)),
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features_col: str) -> str:
        """Return a Spark SQL expression that computes the margin from the array column ``features_col``."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"if({features_col}[{node.feature}] <= {node.limit!r}D, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

        return f"aggregate(array(0D, {', '.join(map(node_to_sql, self.trees))}), 0D, (margin, leaf) -> margin + leaf)"


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(CALIBRATION_STEPS):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probs * (1 - probs)
        ) @ inputs + L2_REGULARIZATION * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _grow_tree(
    columns: list[tuple],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Split | float:
    """Recursively grow a tree on ``rows``. Each column is dictionary-encoded as (distinct values, per-row codes)."""
    residual_sum = residuals[rows].sum()
    hessian_sum = hessians[rows].sum()
    best_gain = residual_sum**2 / (hessian_sum + L2_REGULARIZATION) + MIN_GAIN
    best_split = None
    for feature, (values, codes) in enumerate(columns if depth else []):
        low_residual, low_hessian = (
            np.bincount(codes[rows], weights[rows], len(values)).cumsum()[:-1]
            for weights in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + L2_REGULARIZATION) + (
            residual_sum - low_residual
        ) ** 2 / (hessian_sum - low_hessian + L2_REGULARIZATION)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (feature, gains.argmax())
    if best_split is None:
        return float(SHRINKAGE * residual_sum / (hessian_sum + L2_REGULARIZATION))
    feature, split_idx = best_split
    values, codes = columns[feature]
    is_low = codes[rows] <= split_idx
    low, high = (
        _grow_tree(columns, rows[mask], residuals, hessians, depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(
        feature, float(values[split_idx] + values[split_idx + 1]) / 2, low, high
    )


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    return np.where(
        features[:, node.feature] <= node.limit,
        _predict_tree(node.low, features),
        _predict_tree(node.high, features),
    )
