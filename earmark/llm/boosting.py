"""Gradient-boosted trees (Friedman, 2001), fitted on a bounded sample and evaluated as a column expression."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.llm.logistic import sigmoid

_TREES_SCHEMA = (
    "array<struct<feature: array<int>, threshold: array<int>, leaf: array<double>>>"
)
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees over small non-negative integer features. Node n has children 2n + 1 and 2n + 2."""

    depth: int
    trees: list[dict[str, list]]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising logistic loss, with one Newton step per tree."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            tree: dict[str, list] = {"feature": [], "threshold": []}
            nodes = np.zeros(len(labels), np.int64)
            for level in range(depth):
                feature, threshold = _find_best_splits(
                    features, nodes, 1 << level, residuals, hessians
                )
                tree["feature"] += feature.tolist()
                tree["threshold"] += threshold.tolist()
                nodes = 2 * nodes + (
                    features[np.arange(len(nodes)), feature[nodes]] > threshold[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 1 << depth)
                for values in (residuals, hessians)
            )
            leaf_values = (
                learning_rate * residual_sums / (hessian_sums + _LEAF_L2_PENALTY)
            )
            margins += leaf_values[nodes]
            trees.append({**tree, "leaf": leaf_values.tolist()})
        return cls(depth, trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a feature matrix."""
        log_odds = np.zeros(len(features))
        row_indices = np.arange(len(features))
        for tree in self.trees:
            feature, threshold, leaf_values = (
                np.array(tree[name]) for name in ("feature", "threshold", "leaf")
            )
            nodes = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                nodes = (
                    2 * nodes
                    + 1
                    + (features[row_indices, feature[nodes]] > threshold[nodes])
                )
            log_odds += leaf_values[nodes - len(feature)]
        return log_odds

    def margin(self, features: Column) -> Column:
        """Predict the log odds for a feature array column. The trees form one literal to keep the plan size fixed."""

        def predict_tree(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["feature"][node]] > tree["threshold"][node]).cast(
                        "int"
                    )
                )

            leaf_node = F.aggregate(
                F.lit(list(range(self.depth))), F.lit(0), select_child
            )
            return tree["leaf"][leaf_node - ((1 << self.depth) - 1)]

        trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_SCHEMA)
        return F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
        )


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest split gain for each node in a tree level."""
    shape = (n_nodes, features.shape[1], features.max() + 1)
    bins = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), features), shape
    ).ravel()
    residual_sums, hessian_sums = (
        np.bincount(bins, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = residual_sums**2 / (hessian_sums + _LEAF_L2_PENALTY)
    gains += (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _LEAF_L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), shape[2])
