"""Regression trees over binned features, stored as arrays that tasks can traverse and extend.

Rows with the same bins form a cell, which no split can separate. A tree therefore only needs each
cell's sampled row count and label sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The root is node 1. Node n routes bins <= ``cut`` to child 2n and the rest to child 2n + 1.
# Leaves have feature -1. ``pending`` is the cell count of a node not yet evaluated for a split.
NODE_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("feature", "i4"),
        ("cut", "i4"),
        ("value", "f8"),
        ("removed", "f8"),
        ("pending", "i8"),
    ]
)
# Relative differences below this are treated as rounding errors.
_ROUNDING_TOLERANCE = 1e-10


class Cells(NamedTuple):
    """Columnar cell data: bin indices (one row per feature), sampled row counts and label sums."""

    bins: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    def take(self, indices: np.ndarray) -> Cells:
        """Return the cells at the given indices."""
        return Cells(*(column.take(indices, axis=-1) for column in self))


def leaves(node_ids: Sequence[int], value: float = 0.0, pending: int = 0) -> np.ndarray:
    """Create leaf nodes, either final or pending a split."""
    nodes = np.zeros(len(node_ids), NODE_DTYPE)
    nodes["node"], nodes["feature"], nodes["value"], nodes["pending"] = (
        node_ids,
        -1,
        value,
        pending,
    )
    return nodes


def _compute_split_totals(
    histograms: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each side of every split separately, so large values cannot cause cancellation errors."""
    left = [hist[:, :-1].cumsum(axis=1) for hist in histograms]
    right = [hist[:, :0:-1].cumsum(axis=1)[:, ::-1] for hist in histograms]
    return np.hstack(left), np.hstack(right)


def find_best_splits(
    node_ids: Sequence[int],
    counts: Sequence[np.ndarray],
    sums: Sequence[np.ndarray],
    min_rows: int,
) -> np.ndarray:
    """Return nodes with the splits that most reduce squared error, given per-feature histograms.

    Several features often produce the same split, in which case the first is chosen.
    """
    (left_counts, right_counts), (left_sums, right_sums) = _compute_split_totals(
        counts
    ), _compute_split_totals(sums)
    with np.errstate(all="ignore"):
        left_means = left_sums / left_counts
        right_means = right_sums / right_counts
        means_differ = np.abs(left_means - right_means) > _ROUNDING_TOLERANCE * np.abs(
            left_means
        )
        gains = (left_means - right_means) ** 2 * (
            left_counts * right_counts / (left_counts + right_counts)
        )
    gains = np.where(
        means_differ & (np.minimum(left_counts, right_counts) >= min_rows), gains, 0
    )
    nodes = leaves(node_ids, sums[0].sum(axis=1) / counts[0].sum(axis=1))
    nodes["removed"] = gains.max(axis=1)
    best_split = (
        gains >= nodes["removed"][:, None] * (1 - _ROUNDING_TOLERANCE)
    ).argmax(axis=1)
    feature_offsets = np.cumsum([0, *(hist.shape[1] - 1 for hist in counts)])
    feature = feature_offsets.searchsorted(best_split, "right") - 1
    nodes["feature"] = np.where(nodes["removed"] > 0, feature, -1)
    nodes["cut"] = best_split - feature_offsets[feature]
    return nodes


def build_histograms(
    bins: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    bins_per_feature: Sequence[int],
    *stats: np.ndarray,
) -> list[list[np.ndarray]]:
    """Build a node-by-bin histogram per statistic and feature; ``node_idx`` maps cells to nodes."""
    histograms = [[] for _ in stats]
    for feature_bins, num_bins in zip(bins, bins_per_feature):
        flat_idx = node_idx * num_bins + feature_bins
        for by_feature, stat in zip(histograms, stats):
            by_feature.append(
                np.bincount(flat_idx, stat, num_nodes * num_bins).reshape(
                    num_nodes, num_bins
                )
            )
    return histograms


def grow_subtree(
    root_id: int,
    cells: Cells,
    bins_per_feature: Sequence[int],
    max_depth: int,
    min_rows: int,
) -> np.ndarray:
    """Grow the subtree at ``root_id`` level by level from that node's cells."""
    node_ids = np.array([root_id])
    node_idx = np.zeros(len(cells.rows), np.intp)
    levels = []
    for _ in range(root_id.bit_length() - 1, max_depth):
        histograms = build_histograms(
            cells.bins,
            node_idx,
            len(node_ids),
            bins_per_feature,
            cells.rows,
            cells.sums,
        )
        levels.append(nodes := find_best_splits(node_ids, *histograms, min_rows))
        is_split = nodes["feature"] >= 0
        if not is_split.any():
            return np.concatenate(levels)
        if not is_split.all():
            active_idx = np.flatnonzero(is_split[node_idx])
            cells = cells.take(active_idx)
            node_idx = node_idx[active_idx]
        node_idx = (2 * is_split.cumsum() - 2)[node_idx] + _goes_right(
            nodes, node_idx, cells.bins
        )
        node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
    means = np.bincount(node_idx, cells.sums) / np.bincount(node_idx, cells.rows)
    return np.concatenate([*levels, leaves(node_ids, means)])


def _goes_right(
    nodes: np.ndarray, node_idx: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    num_cells = bins.shape[1]
    feature = nodes["feature"].astype(np.intp)
    thresholds = np.where(feature < 0, np.iinfo(np.int32).max, nodes["cut"])
    return (
        bins.take((feature * num_cells)[node_idx] + np.arange(num_cells))
        > thresholds[node_idx]
    )


class Tree:
    """A tree with nodes sorted and deduplicated by ID, keeping the first occurrence."""

    def __init__(self, nodes: np.ndarray) -> None:
        node_ids, first_idx = np.unique(nodes["node"], return_index=True)
        self.nodes = nodes[first_idx]
        self.depth = int(node_ids[-1]).bit_length() - 1
        self.left = node_ids.searchsorted(
            np.where(self.nodes["feature"] < 0, node_ids, 2 * node_ids)
        )

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return the index in ``nodes`` of each cell's leaf."""
        node_idx = np.zeros(bins.shape[1], np.intp)
        for _ in range(self.depth):
            node_idx = self.left[node_idx] + _goes_right(self.nodes, node_idx, bins)
        return node_idx

    def shares(self, num_features: int) -> np.ndarray:
        """Return each feature's share of squared error reduction, or 0 if there are no splits."""
        splits = self.nodes[self.nodes["feature"] >= 0]
        gains = np.bincount(splits["feature"], splits["removed"], num_features)
        return gains / (gains.sum() or 1)


class TreeBatch(NamedTuple):
    """A few trees traversed together to reduce per-call overhead on small input batches."""

    trees: list[Tree]

    def votes(self, bins: np.ndarray) -> np.ndarray:
        """Return the sum of the trees' predictions for each cell."""
        nodes = np.concatenate([tree.nodes for tree in self.trees])
        roots = np.flatnonzero(nodes["node"] == 1)
        left_children = np.concatenate(
            [root + tree.left for root, tree in zip(roots, self.trees)]
        )
        node_idx = np.repeat(roots[:, None], bins.shape[1], axis=1)
        for _ in range(max(tree.depth for tree in self.trees)):
            node_idx = left_children[node_idx] + _goes_right(nodes, node_idx, bins)
        return nodes["value"][node_idx].sum(axis=0)
