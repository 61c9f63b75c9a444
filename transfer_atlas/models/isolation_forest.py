"""Isolation forest (Liu, Ting and Zhou, ICDM 2008), which MLlib does not provide.

Anomalies take fewer random splits to isolate than normal points. By design each tree is trained
on a small subsample, so model size is independent of input size. Trees are grown in parallel
tasks, and scoring takes one pass without a shuffle.

The forest is stored as its leaves. Each leaf has a path length and a bounding box with exclusive
lower and inclusive upper bounds. Every point falls in exactly one box per tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import iand

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence

from transfer_atlas.functions.numeric import uniform_hash
from transfer_atlas.models.points import to_matrix
from transfer_atlas.settings import AnomalySettings

_LEAF_SCHEMA = (
    "tree int, leaf int, low array<double>, high array<double>, path_length double"
)
_WORD_BITS = 64
# Number of bitset words intersected per block, small enough to fit in the CPU cache.
_BLOCK_WORDS = 16_000


def expected_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` points."""
    if num_rows <= 2:
        return float(max(num_rows - 1, 0))
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _grow_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> Iterator[dict]:
    """Split randomly until points are isolated or ``max_depth`` is reached, yielding the leaves."""
    axes = np.arange(points.shape[1])
    stack = [(points, 0, np.full(len(axes), -np.inf), np.full(len(axes), np.inf))]
    while stack:
        node_points, depth, low, high = stack.pop()
        mins = node_points.min(axis=0)
        maxs = node_points.max(axis=0)
        splittable_axes = axes[mins < maxs]
        if depth == max_depth or not len(splittable_axes):
            path_length = depth + expected_path_length(len(node_points))
            yield {"low": low, "high": high, "path_length": path_length}
            continue
        axis = splittable_axes[rng.integers(len(splittable_axes))]
        split = min(
            rng.uniform(mins[axis], maxs[axis]), math.nextafter(maxs[axis], -math.inf)
        )
        is_right = node_points[:, axis] > split
        stack.append(
            (
                node_points[~is_right],
                depth + 1,
                low,
                np.where(axes == axis, split, high),
            )
        )
        stack.append(
            (node_points[is_right], depth + 1, np.where(axes == axis, split, low), high)
        )


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. Arrays have one row per leaf; ``leaves`` is the 0-based index per tree."""

    leaves: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    path_lengths: np.ndarray
    sample_size: int

    @classmethod
    def fit(
        cls,
        points_df: DataFrame,
        key_cols: Sequence[str],
        num_rows: int,
        settings: AnomalySettings,
    ) -> IsolationForest:
        """Fit on a non-empty DataFrame of ``num_rows`` rows with key and ``point`` columns.

        Sampling hashes the key, so it is unaffected by partitioning and task retries.
        """
        sample_size = min(settings.rows_per_tree, num_rows)
        max_depth = math.ceil(math.log2(max(sample_size, 2)))
        seed = settings.seed
        # Oversample so that each tree has enough candidate rows. Downsampling the input first
        # bounds the number of rows replicated per tree.
        candidates_per_tree = 2 * sample_size + 64
        pool_size = min(num_rows, candidates_per_tree * settings.trees)
        candidates_df = (
            points_df.select(uniform_hash(*key_cols, seed=seed).alias("draw"), "point")
            .filter(col("draw") <= pool_size / num_rows)
            .withColumn("tree", explode(sequence(lit(0), lit(settings.trees - 1))))
            .withColumn("draw", uniform_hash("draw", "tree", seed=seed))
            .filter(col("draw") <= candidates_per_tree / pool_size)
        )

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree"][0]
            sample = to_matrix(
                candidates.sort_by("draw")["point"][:sample_size].combine_chunks()
            )
            leaves = _grow_tree(
                sample, max_depth, np.random.default_rng([seed, tree_id.as_py()])
            )
            indexed_leaves = (
                {"leaf": np.int32(i), **leaf} for i, leaf in enumerate(leaves)
            )
            return pa.Table.from_pylist(
                [{"tree": tree_id, **leaf} for leaf in indexed_leaves]
            )

        leaf_table = (
            candidates_df.groupBy("tree").applyInArrow(fit_tree, _LEAF_SCHEMA).toArrow()
        )
        table = leaf_table.sort_by([("tree", "ascending"), ("leaf", "ascending")])
        lows, highs = (
            to_matrix(table[bound].combine_chunks()) for bound in ("low", "high")
        )
        leaves = table["leaf"].to_numpy()
        path_lengths = table["path_length"].to_numpy()
        return cls(leaves, lows, highs, path_lengths, sample_size)

    @cached_property
    def _bit_sets(self) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Per-axis split thresholds, bitsets of the leaves covering each bin, and path lengths.

        Each leaf is one bit, and trees never share a word. Intersecting a point's bitsets finds
        its leaf in all trees at once, which is much faster than traversing each tree.
        """
        bits = self.leaves % _WORD_BITS
        words = np.cumsum(bits == 0) - 1
        lengths = np.zeros((words[-1] + 1, _WORD_BITS + 1))
        lengths[words, bits] = self.path_lengths
        thresholds = [np.unique(high) for high in self.highs.T]
        bitsets = []
        for low, high, edges in zip(self.lows.T, self.highs.T, thresholds):
            # Toggle each leaf's bit on at its first bin and off after its last.
            toggles = np.zeros((len(edges) + 1, len(lengths)), dtype=np.uint64)
            for bound in (low, high):
                bins = edges.searchsorted(bound, side="right")
                np.bitwise_xor.at(
                    toggles, (bins, words), np.uint64(1) << bits.astype(np.uint64)
                )
            bitsets.append(np.bitwise_xor.accumulate(toggles[:-1]))
        return thresholds, bitsets, lengths

    def score_points(self, points: np.ndarray) -> np.ndarray:
        """Return raw scores between -1 and 0 for a batch of points; lower is more anomalous."""
        thresholds, bitsets, lengths = self._bit_sets
        bins = [
            edges.searchsorted(values) for edges, values in zip(thresholds, points.T)
        ]
        total = np.empty(len(points))
        block_size = max(_BLOCK_WORDS // len(lengths), 1)
        word_offsets = np.arange(len(lengths)) * lengths.shape[1]
        for start in range(0, len(points), block_size):
            block = slice(start, start + block_size)
            masks = (
                bits.take(idx[block], axis=0, mode="clip")
                for bits, idx in zip(bitsets, bins)
            )
            # An all-zero word maps to the index past its last bit, where the path length is 0.
            bit_idx = np.bitwise_count(reduce(iand, masks) - np.uint64(1))
            total[block] = lengths.take(bit_idx + word_offsets, mode="clip").sum(axis=1)
        expected = np.count_nonzero(self.leaves == 0) * expected_path_length(
            self.sample_size
        )
        return -np.exp2(-total / expected) if expected else np.full(len(points), -0.5)

    def raw_score(self, point: Column) -> Column:
        """Return the raw anomaly score for an array column."""

        @arrow_udf("double")
        def isolation_score(points: pa.Array) -> pa.Array:
            return pa.array(self.score_points(to_matrix(points)))

        return isolation_score(point)
