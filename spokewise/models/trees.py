"""Array-backed boosted regression trees, trained on a histogram that fits in a single task.

Split selection matches MLlib's ``GBTRegressor``, so either implementation can train a model.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.regression import GBTRegressionModel

DEPTH = 5
MAX_BINS = 128
TREE_SCHEMA = (
    "inputs array<int>, limits array<double>, masks array<long>, leaves array<double>"
)

_NUM_INTERNAL_NODES = 2**DEPTH - 1
_NO_SPLIT_THRESHOLD = sys.float_info.max
# Features share one histogram pass as long as their bins have at most this many combinations.
_MAX_JOINT_BINS = 1024


class Tree(NamedTuple):
    """A perfect binary tree in which node n has children 2n + 1 and 2n + 2.

    A row goes right if the split feature (``inputs``) exceeds the threshold (``limits``), or is a
    category whose bit is set in the node's mask. A node without a split sends all rows left.
    """

    inputs: list[int]
    limits: list[float]
    masks: list[int]
    leaves: list[float]


def _init_split_arrays() -> tuple[np.ndarray, ...]:
    return (
        np.zeros(_NUM_INTERNAL_NODES, int),
        np.full(_NUM_INTERNAL_NODES, _NO_SPLIT_THRESHOLD),
        np.zeros(_NUM_INTERNAL_NODES, int),
    )


@dataclass(frozen=True)
class Ensemble:
    members: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        return len(self.members)

    @classmethod
    def from_mllib(cls, model: GBTRegressionModel) -> Self:
        roots = (tree._java_obj.rootNode() for tree in model.trees)
        return cls(
            [
                _convert_mllib_tree(root, weight)
                for root, weight in zip(roots, model.treeWeights)
            ]
        )

    def total(
        self, features: np.ndarray, base_prediction: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return ``base_prediction`` plus the sum of all tree predictions for each row."""
        row_offsets = np.arange(len(features)) * features.shape[1]
        flat = features.ravel()
        bits = 1 << np.nan_to_num(flat).clip(0, 62).astype(int)
        predictions = np.zeros(len(features)) + base_prediction
        for tree in self.members:
            (split_features, thresholds, masks, leaves), node = map(
                np.array, tree
            ), np.zeros_like(row_offsets)
            for _ in range(DEPTH):
                index = row_offsets + split_features[node]
                node = (
                    2 * node
                    + 2
                    - (
                        (flat[index] <= thresholds[node])
                        & (bits[index] & masks[node] == 0)
                    )
                )
            predictions += leaves[node - _NUM_INTERNAL_NODES]
        return predictions


def predict_ensembles(
    ensembles: Sequence[Ensemble], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each ensemble's predictions, reusing the previous ensemble's when it is a prefix."""
    scored_trees, predictions = [], 0.0
    for ensemble in ensembles:
        if ensemble.members[: len(scored_trees)] != scored_trees:
            scored_trees, predictions = [], 0.0
        predictions = Ensemble(ensemble.members[len(scored_trees) :]).total(
            features, predictions
        )
        scored_trees = ensemble.members
        yield predictions


def _convert_mllib_tree(root, weight: float) -> Tree:
    """Build a ``Tree`` from a JVM root node, since MLlib has no Python API for tree nodes."""
    (split_features, thresholds, masks), leaves, stack = (
        _init_split_arrays(),
        np.zeros(_NUM_INTERNAL_NODES + 1),
        [(0, root)],
    )
    while stack:
        node_id, node = stack.pop()
        if not node.numDescendants():
            while node_id < _NUM_INTERNAL_NODES:
                node_id = 2 * node_id + 1
            leaves[node_id - _NUM_INTERNAL_NODES] = weight * node.prediction()
            continue
        split = node.split()
        split_features[node_id] = split.featureIndex()
        if split.getClass().getSimpleName() == "ContinuousSplit":
            thresholds[node_id] = split.threshold()
        else:
            masks[node_id] = sum(
                1 << int(category) for category in split.rightCategories()
            )
        stack += [
            (2 * node_id + 1, node.leftChild()),
            (2 * node_id + 2, node.rightChild()),
        ]
    return Tree(
        split_features.tolist(), thresholds.tolist(), masks.tolist(), leaves.tolist()
    )


def _bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between values, or weighted quantiles above MAX_BINS."""
    distinct, inverse = np.unique(values, return_inverse=True)
    edges = np.append((distinct[:-1] + distinct[1:]) / 2, _NO_SPLIT_THRESHOLD)
    if len(edges) <= MAX_BINS:
        return edges
    cum_weights = np.bincount(inverse, weights).cumsum()
    return np.unique(
        edges[
            cum_weights.searchsorted(np.linspace(0, cum_weights[-1], MAX_BINS + 1)[1:])
        ]
    )


def _joint_bins(
    bins: np.ndarray, bins_per_feature: Sequence[int]
) -> list[tuple[np.ndarray, list[int]]]:
    """Group adjacent features and return each group's per-row joint bin index and its shape."""
    groups = [([], [])]
    for column, n_bins in zip(bins, bins_per_feature):
        if math.prod(groups[-1][1]) * n_bins > _MAX_JOINT_BINS:
            groups.append(([], []))
        groups[-1][0].append(column)
        groups[-1][1].append(n_bins)
    return [(np.ravel_multi_index(columns, shape), shape) for columns, shape in groups]


def _build_histograms(
    joint_bins: Sequence[tuple],
    node: np.ndarray,
    n_nodes: int,
    row_stats: Sequence[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield one histogram per feature, summing each of ``row_stats`` by node and bin."""
    for joint_index, shape in joint_bins:
        flat_index, size = joint_index * n_nodes + node, math.prod(shape) * n_nodes
        totals = np.array([np.bincount(flat_index, x, size) for x in row_stats])
        for n_bins in shape:
            totals = totals.reshape(len(row_stats), n_bins, -1, n_nodes)
            yield totals.sum(2).swapaxes(1, 2)
            totals = totals.sum(1)


def _find_best_splits(
    weights: np.ndarray, sums: np.ndarray, is_categorical: bool, min_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split gain for each node's histogram and a mask of the bins sent right."""
    bin_ranks = np.arange(weights.shape[1])
    with np.errstate(divide="ignore", invalid="ignore"):
        if is_categorical:
            nodes = np.arange(len(sums))[:, None]
            order = (sums / weights).argsort(kind="stable")
            weights, sums, bin_ranks = (
                weights[nodes, order],
                sums[nodes, order],
                order.argsort(),
            )
        left_weight = weights.cumsum(1)
        left_sum = sums.cumsum(1)
        right_weight = left_weight[:, -1:] - left_weight
        right_sum = left_sum[:, -1:] - left_sum
        gains = (
            (left_sum / left_weight - right_sum / right_weight) ** 2
            * left_weight
            * right_weight
        )
    gains[np.minimum(left_weight, right_weight) < min_weight] = 0
    return gains.max(1), bin_ranks > gains.argmax(1, keepdims=True)


def boost(
    features: np.ndarray,
    weights: np.ndarray,
    target: np.ndarray,
    cardinalities: Sequence[int],
    learning_rate: float,
    min_weight: float,
) -> Iterator[Tree]:
    """Yield successive trees fitted to the residuals, with shrinkage on all but the first.

    ``cardinalities`` gives the number of categories per feature, or 0 for a continuous feature.
    """
    edges = [
        np.arange(n) if n else _bin_edges(x, weights)
        for n, x in zip(cardinalities, features.T)
    ]
    bins = np.array(
        [upper_edges.searchsorted(x) for upper_edges, x in zip(edges, features.T)]
    )
    joint_bins = _joint_bins(bins, [len(upper_edges) for upper_edges in edges])
    rows = np.arange(len(features))
    residual = target.copy()
    shrinkage = 1.0
    while True:
        (split_features, thresholds, masks), node = _init_split_arrays(), np.zeros_like(
            rows
        )
        row_stats = weights, weights * residual
        for n_nodes in 2 ** np.arange(DEPTH):
            best_gains = np.zeros(n_nodes)
            goes_right = np.zeros((n_nodes, MAX_BINS), bool)
            for feature_index, histogram in enumerate(
                _build_histograms(joint_bins, node, n_nodes, row_stats)
            ):
                cardinality, upper_edges = (
                    cardinalities[feature_index],
                    edges[feature_index],
                )
                gains, right_bins = _find_best_splits(
                    *histogram, cardinality > 0, min_weight
                )
                # Break ties within floating-point tolerance in favour of the first feature.
                improved = np.flatnonzero(gains > best_gains * (1 + 1e-9))
                node_ids = n_nodes - 1 + improved
                right_bins = right_bins[improved]
                (
                    best_gains[improved],
                    split_features[node_ids],
                    goes_right[improved, : len(upper_edges)],
                ) = (gains[improved], feature_index, right_bins)
                thresholds[node_ids] = (
                    _NO_SPLIT_THRESHOLD
                    if cardinality
                    else upper_edges[right_bins.argmax(1) - 1]
                )
                masks[node_ids] = right_bins @ (1 << upper_edges) if cardinality else 0
            row_bins = bins.take(
                (split_features[n_nodes - 1 :] * len(rows)).take(node) + rows
            )
            node = 2 * node + goes_right.take(node * MAX_BINS + row_bins)
        leaf_weights, leaf_sums = (
            np.bincount(node, x, _NUM_INTERNAL_NODES + 1) for x in row_stats
        )
        leaves = shrinkage * leaf_sums / np.where(leaf_weights > 0, leaf_weights, 1)
        residual = residual - leaves[node]
        shrinkage = learning_rate
        yield Tree(
            split_features.tolist(),
            thresholds.tolist(),
            masks.tolist(),
            leaves.tolist(),
        )
