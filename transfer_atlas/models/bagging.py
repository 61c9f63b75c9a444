"""Distributed training of bagged trees from bootstrap statistics aggregated by cell.

A cell is a group of rows with the same bin for every feature. Each partition bootstraps its rows
for every tree and aggregates the samples by cell. Nodes with many cells are split using
per-partition histograms, one level per pass. Once a node's cells fit in a single task, they are
shuffled to it and the whole subtree is grown locally. Both strategies choose the same splits as
training directly on the sampled rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from transfer_atlas.models.trees import (
    NODE_DTYPE,
    Cells,
    Tree,
    find_best_splits,
    grow_subtree,
    build_histograms,
    leaves,
)
from transfer_atlas.settings import ForecastSettings

# Maximum number of cells for growing a subtree in one task, at about 100 bytes of memory each.
TASK_CELLS = 500_000

# Bootstrap counts follow Poisson(1). This inverse CDF table has one entry per 16-bit integer.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_NODE_STATS_SCHEMA = "tree int, node long, shard int, totals binary"
_NODE_SCHEMA = "tree int, node long, feature int, cut int, value double, removed double, pending long"


def mark_cell_starts(bins: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each cell. Rows must be sorted by their bins."""
    is_start = np.ones(bins.shape[1], bool)
    is_start[1:] = (bins[:, 1:] != bins[:, :-1]).any(axis=0)
    return is_start


def draw_bootstrap_counts(seed: int, tree: int, shard: int, rows: int) -> np.ndarray:
    """Return how many times each row of a partition is sampled for the given tree."""
    rng = np.random.default_rng([seed % 2**64, tree, shard])
    return _POISSON_LOOKUP.take(
        rng.integers(2**16, size=rows, dtype=np.uint16)
    ).astype(float)


@dataclass(frozen=True)
class _TreeGrower:
    """Computes per-partition node statistics and merges them into splits or subtrees."""

    widths: Sequence[int]
    settings: ForecastSettings

    def drawn(
        self, trees: Sequence[Tree], rows: pa.Table
    ) -> Iterator[tuple[int, int, int, Cells]]:
        """Bootstrap a partition and yield (tree, node, partition, cells) per pending node."""
        shards, labels, *bin_columns = (column.to_numpy() for column in rows.columns)
        order = np.lexsort([labels, *bin_columns])
        shard = int(shards[0])
        bins, labels = np.stack(bin_columns).take(order, axis=1), labels[order]
        starts = np.flatnonzero(mark_cell_starts(bins))
        bins = bins.take(starts, axis=1).astype(self._bin_type)
        for tree_id, tree in enumerate(trees):
            counts = draw_bootstrap_counts(
                self.settings.seed, tree_id, shard, len(labels)
            )
            cells = Cells(
                bins, *(np.add.reduceat(x, starts) for x in (counts, counts * labels))
            )
            node_idx = tree.reached(bins)
            active = np.flatnonzero(
                (cells.rows > 0) & (tree.nodes["pending"][node_idx] > 0)
            )
            active = active[np.argsort(node_idx[active], kind="stable")]
            for idx in filter(
                len, np.split(active, np.flatnonzero(np.diff(node_idx[active])) + 1)
            ):
                yield tree_id, int(
                    tree.nodes["node"][node_idx[idx[0]]]
                ), shard, cells.take(idx)

    @property
    def _bin_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.widths))

    def as_histograms(self, cells: Cells) -> bytes:
        """Serialize the row count, label sum and cell count of each bin."""
        node_idx = np.zeros(len(cells.rows), np.intp)
        stats = cells.rows, cells.sums, np.ones(len(node_idx))
        return np.block(
            build_histograms(cells.bins, node_idx, 1, self.widths, *stats)
        ).tobytes()

    def split_once(self, node: int, payloads: list[bytes]) -> np.ndarray:
        """Split a node using merged partition histograms; return it and its children, if any."""
        totals = sum(map(np.frombuffer, payloads)).reshape(3, 1, -1)
        rows, sums, cells = (
            np.hsplit(total, np.cumsum(self.widths)[:-1]) for total in totals
        )
        parent = find_best_splits([node], rows, sums, self.settings.min_leaf_rows)
        feature = parent["feature"][0]
        cut = parent["cut"][0]
        if feature < 0:
            return parent
        stats = [
            np.add.reduceat(total[feature][0], [0, cut + 1])
            for total in (rows, sums, cells)
        ]
        pending = stats[2] * (node.bit_length() < self.settings.max_depth)
        return np.append(
            parent, leaves([2 * node, 2 * node + 1], stats[1] / stats[0], pending)
        )

    def as_cells(self, cells: Cells) -> bytes:
        """Serialize cells in columnar order for better compression."""
        return (
            cells.sums.tobytes()
            + cells.rows.astype(np.uint32).tobytes()
            + cells.bins.tobytes()
        )

    def _from_bytes(self, data: bytes) -> Cells:
        num_cells = len(data) // (12 + len(self.widths) * self._bin_type.itemsize)
        bins = np.frombuffer(data, self._bin_type, offset=12 * num_cells).reshape(
            -1, num_cells
        )
        row_counts = np.frombuffer(data, np.uint32, num_cells, 8 * num_cells).astype(
            float
        )
        return Cells(bins, row_counts, np.frombuffer(data, float, num_cells))

    def grow_branch(self, node: int, payloads: list[bytes]) -> np.ndarray:
        """Grow the subtree rooted at ``node`` from the cells of all partitions."""
        cells = Cells(*map(np.hstack, zip(*map(self._from_bytes, payloads))))
        limits = self.settings.max_depth, self.settings.min_leaf_rows
        return grow_subtree(node, cells, self.widths, *limits)


def _extend_trees(
    examples_df: DataFrame,
    trees: list[Tree],
    grower: _TreeGrower,
    serialize: Callable[[Cells], bytes],
    expand_node: Callable[[int, list[bytes]], np.ndarray],
) -> list[Tree]:
    """Extend the trees in one pass over the examples, collecting only one row per new node."""

    def emit_node_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {
            "tree": pa.int32(),
            "node": pa.int64(),
            "shard": pa.int32(),
            "totals": pa.binary(),
        }
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            for *keys, cells in grower.drawn(
                trees, pa.Table.from_batches(non_empty_batches)
            ):
                row = [[field] for field in (*keys, serialize(cells))]
                yield pa.record_batch(row, schema=pa.schema(types))

    def build_nodes(stats: pa.Table) -> pa.Table:
        # Sum in partition order so that results are bit-for-bit reproducible.
        nodes = expand_node(
            stats["node"][0].as_py(), stats.sort_by("shard")["totals"].to_pylist()
        )
        columns = {name: np.ascontiguousarray(nodes[name]) for name in NODE_DTYPE.names}
        return pa.table({"tree": pa.repeat(stats["tree"][0], len(nodes)), **columns})

    by_node = examples_df.mapInArrow(emit_node_stats, _NODE_STATS_SCHEMA).groupBy(
        "tree", "node"
    )
    node_table = (
        by_node.applyInArrow(build_nodes, _NODE_SCHEMA).toArrow().sort_by("tree")
    )
    nodes = np.empty(len(node_table), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = node_table[name].to_numpy()
    by_tree = np.split(
        nodes, node_table["tree"].to_numpy().searchsorted(range(1, len(trees)))
    )
    return [
        Tree(np.append(new_nodes, tree.nodes))
        for new_nodes, tree in zip(by_tree, trees)
    ]


def grow_trees(
    df: DataFrame,
    widths: dict[str, int],
    rows: int,
    mean: float,
    settings: ForecastSettings,
) -> list[Tree]:
    """Fit trees on a materialized DataFrame with a ``label`` column and binned features.

    ``rows`` is the row count and ``widths`` maps each feature column to its number of bins.
    A tree with an empty bootstrap sample predicts ``mean``.
    """
    num_cells = rows if rows <= TASK_CELLS else df.select(*widths).distinct().count()
    trees = [Tree(leaves([1], mean, num_cells))] * settings.trees
    grower = _TreeGrower(list(widths.values()), settings)
    df = df.select(spark_partition_id(), col("label").cast("double"), *widths)
    while any(tree.nodes["pending"].max() > TASK_CELLS for tree in trees):
        trees = _extend_trees(
            df, trees, grower, grower.as_histograms, grower.split_once
        )
        # A root that is still pending has an empty sample, so no partition will emit stats for it.
        trees = [
            Tree(leaves([1], mean)) if tree.nodes["pending"][0] else tree
            for tree in trees
        ]
    return _extend_trees(df, trees, grower, grower.as_cells, grower.grow_branch)
