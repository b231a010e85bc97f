"""Gradient-boosted trees for binary classification, with score calibration, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from uptally.llm.gru import sigmoid

SPLITS_PER_FEATURE = 63
# Added to each leaf's Hessian sum to shrink the values of small leaves towards zero.
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: the root is 1 and node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, using histogram-based split finding."""
        bin_edges = np.array([_candidate_splits(column) for column in samples.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        n_leaves = 2**depth
        sample_indices = np.arange(len(samples))
        model = cls(
            np.zeros((n_trees, n_leaves), int),
            np.zeros((n_trees, n_leaves)),
            np.zeros((n_trees, n_leaves)),
        )
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(samples), int)
            for n_nodes in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes, n_nodes, residuals, hessians
                )
                features[n_nodes : 2 * n_nodes] = feature
                thresholds[n_nodes : 2 * n_nodes] = bin_edges[feature, split_bin]
                nodes = 2 * nodes + (
                    bins[sample_indices, feature[nodes]] > split_bin[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, weights, n_leaves)
                for weights in (residuals, hessians)
            )
            leaves[:] = (
                learning_rate * residual_sums / (hessian_sums + L2_REGULARIZATION)
            )
            margins += leaves[nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        tree_indices = np.arange(len(self.leaves))
        n_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_indices)), int)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - n_leaves].sum(axis=1)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt, 1999)."""
    n_positives = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (n_positives + 2), 1 / (len(labels) - n_positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _candidate_splits(column: np.ndarray) -> np.ndarray:
    """Return split thresholds: every value of a low-cardinality feature, otherwise quantiles."""
    unique_values = np.unique(column)
    source = unique_values if len(unique_values) <= SPLITS_PER_FEATURE else column
    return np.quantile(source, np.linspace(0, 1, SPLITS_PER_FEATURE), method="nearest")


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and split bin with the highest gain for each node in a tree level."""
    shape = (n_nodes, bins.shape[1], SPLITS_PER_FEATURE + 1)
    histogram_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + bins
    ).ravel()
    residual_sums, hessian_sums = (
        np.bincount(histogram_indices, weights.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hessian_sums + L2_REGULARIZATION)
    right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + L2_REGULARIZATION
    )
    return np.divmod(
        (left_gain + right_gain)[..., :-1].reshape(n_nodes, -1).argmax(axis=1),
        SPLITS_PER_FEATURE,
    )
