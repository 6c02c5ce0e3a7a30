"""Gradient-boosted trees for binary classification, trained on an in-memory sample."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from keyloom.llm.logistic import log_odds, sigmoid

NUM_BINS = 32
# L2 penalty on leaf values, and the minimum gain required to split a node.
LEAF_PENALTY, LEAST_GAIN = 1.0, 0.01

# (feature index, threshold, whether the value exceeds the threshold)
Condition = tuple[int, float, bool]


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row in heap order. Unsplit nodes have an infinite threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each sample."""
        margins = np.full(len(samples), self.bias)
        flat_values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.int64)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (flat_values[row_offsets + features[node]] > thresholds[node])
                )
            margins += leaves[node - len(features)]
        return margins

    def paths(self) -> Iterator[list[Condition]]:
        """Yield the decision path from each tree's root to each of its descendants."""
        for features, thresholds in zip(
            self.features.tolist(), self.thresholds.tolist()
        ):
            queue: list[tuple[int, list[Condition]]] = [(0, [])]
            for node, path in queue:
                if node < len(features) and thresholds[node] != np.inf:
                    for is_above in (False, True):
                        queue.append(
                            (
                                2 * node + 1 + is_above,
                                [*path, (features[node], thresholds[node], is_above)],
                            )
                        )
                        yield queue[-1][1]


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    feature_share: float = 0.5,
) -> Forest:
    """Fit a forest by Newton boosting of the logistic loss on binned features, subsampling features per tree."""
    rng = np.random.default_rng(0)
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    num_splits = 2**depth - 1
    shape = (trees, num_splits)
    forest = Forest(
        log_odds(labels),
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((trees, num_splits + 1)),
    )
    margins = np.full(len(samples), forest.bias)
    for tree in range(trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        feature_subset = rng.permutation(len(bin_edges))[
            : max(round(feature_share * len(bin_edges)), 1)
        ]
        node_ids = np.zeros(len(samples), np.int64)
        for level in range(depth):
            num_nodes = 2**level
            gains = np.stack(
                [
                    _compute_split_gains(
                        node_ids * NUM_BINS + binned[f], residuals, hessians, num_nodes
                    )
                    for f in feature_subset
                ],
                axis=1,
            )
            subset_index, split_bin = np.divmod(
                gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS
            )
            feature = feature_subset[subset_index]
            split_bin = np.where(
                gains.max(axis=(1, 2)) > LEAST_GAIN, split_bin, NUM_BINS - 1
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], np.arange(len(samples))] > split_bin[node_ids]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_ids, values, num_splits + 1)
            for values in (residuals, hessians)
        )
        forest.leaves[tree] = rate * residual_sums / (hessian_sums + LEAF_PENALTY)
        margins += forest.leaves[tree][node_ids]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges midway between observed values: at quantiles, plus evenly spaced ones to resolve sparse tails."""
    values = np.unique(column).astype(np.float64)
    edges = np.full(NUM_BINS, np.inf)
    if len(values) > 1:
        fractions = np.linspace(0, 1, NUM_BINS // 2)[:-1]
        candidate_edges = np.concatenate(
            [
                np.quantile(column, fractions),
                values[0] + fractions * (values[-1] - values[0]),
            ]
        )
        lower_indices = np.unique(
            np.clip(
                np.searchsorted(values, candidate_edges, "right") - 1,
                0,
                len(values) - 2,
            )
        )
        edges[: len(lower_indices)] = (
            values[lower_indices] + values[lower_indices + 1]
        ) / 2
    return edges


def _compute_split_gains(
    histogram_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    num_nodes: int,
) -> np.ndarray:
    """Return the loss reduction from splitting each node after each bin of one feature."""
    left_residuals, left_hessians = (
        np.bincount(histogram_indices, v, num_nodes * NUM_BINS)
        .reshape(num_nodes, NUM_BINS)
        .cumsum(1)
        for v in (residuals, hessians)
    )

    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + LEAF_PENALTY)

    total_residuals = left_residuals[:, -1:]
    total_hessians = left_hessians[:, -1:]
    return (
        score(left_residuals, left_hessians)
        + score(total_residuals - left_residuals, total_hessians - left_hessians)
        - score(total_residuals, total_hessians)
    )
