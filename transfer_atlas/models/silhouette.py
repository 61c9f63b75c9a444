"""Linear-time approximation of the Euclidean silhouette score, with bounded error.

The exact score needs all pairwise distances, and MLlib's optimisation only applies to squared
distances. Instead, each cluster is divided into small cells summarised by size, mean and
variance. The mean distance from a point to a cell's members is bounded below by the distance to
their centroid and above by the root-mean-square distance. Every point is scored against all
cells using both bounds, and the cells are refined until the error is within tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from transfer_atlas.models.points import (
    array_sum,
    to_list_array,
    to_matrix,
    sample_coresets,
)

# Initial number of cells per cluster. Smaller clusters get one cell per point and are exact.
_INITIAL_CELLS = 320
# Number of point-to-cell distances a task holds in memory at once.
_BLOCK_SIZE = 30_000


class ClusterScore(NamedTuple):
    """A cluster's row count, mean silhouette and error bound."""

    rows: int
    silhouette: float
    max_error: float


class _Cells(NamedTuple):
    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


def _iter_squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the squared distance matrix in consecutive blocks of rows."""

    def squared_norms(matrix: np.ndarray) -> np.ndarray:
        # Shrink the norms by their rounding error so identical points have a distance of exactly 0.
        return (matrix**2).sum(axis=1) * (1 - 1e-14)

    left = np.column_stack([points, squared_norms(points), np.ones(len(points))])
    right = np.vstack([-2 * targets.T, np.ones(len(targets)), squared_norms(targets)])
    step = max(_BLOCK_SIZE // len(targets), 1)
    for start in range(0, len(points), step):
        block = (left[start : start + step] @ right).astype(np.float32)
        yield np.maximum(block, 0, out=block)


def _iter_groups(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    groups = batch["group"].to_numpy()
    weights = batch["weight"].to_numpy()
    points = to_matrix(batch["point"])
    for group in np.unique(groups).tolist():
        yield group, points[groups == group], weights[groups == group]


def _divide(members: DataFrame, num_cells: int) -> dict[int, _Cells]:
    """Assign points to their group's nearest sampled centre and summarise the resulting cells."""
    centres = {
        group: sample
        for group, (sample, _) in sample_coresets(members, num_cells).items()
    }
    num_moments = 2 + next(iter(centres.values())).shape[1]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, points, weights in _iter_groups(batch):
                blocks = _iter_squared_distances(points, centres[group])
                cell_ids = np.concatenate([block.argmin(axis=1) for block in blocks])
                offsets = points - centres[group][cell_ids]
                moments = np.column_stack(
                    [np.ones(len(cell_ids)), (offsets**2).sum(axis=1), offsets]
                )
                yield pa.record_batch(
                    {
                        "group": np.full(len(cell_ids), group),
                        "cell": cell_ids,
                        "moments": to_list_array(moments * weights[:, None]),
                    }
                )

    cell_stats = (
        members.mapInArrow(
            compute_moments, "group long, cell long, moments array<double>"
        )
        .groupBy("group", "cell")
        .agg(array_sum("moments", num_moments).alias("moments"))
        .toArrow()
        .sort_by("cell")
    )
    groups = cell_stats["group"].to_numpy()
    cell_ids = cell_stats["cell"].to_numpy()
    moments = to_matrix(cell_stats["moments"].combine_chunks())
    sizes = moments[:, 0]
    mean_offsets = moments[:, 2:] / moments[:, :1]
    variances = np.maximum(moments[:, 1] / sizes - (mean_offsets**2).sum(axis=1), 0.0)
    cells = {}
    for group, group_centres in centres.items():
        mask = groups == group
        cells[group] = _Cells(
            sizes[mask],
            group_centres[cell_ids[mask]] + mean_offsets[mask],
            variances[mask],
        )
    return cells


def _estimate_mean_distances(
    points: np.ndarray, cells: _Cells, num_peers: float
) -> np.ndarray:
    """Return each point's mean distance to a cluster as rows: lower bound, estimate, upper bound."""
    weights = (cells.sizes / num_peers).astype(np.float32)
    variances = cells.spreads.astype(np.float32)
    bounds = [
        (np.sqrt(block) @ weights, np.sqrt(block + variances) @ weights)
        for block in _iter_squared_distances(points, cells.means)
    ]
    lower, upper = np.hstack(bounds).astype(float)
    # Only variance orthogonal to the point-to-centroid direction adds distance. With several
    # dimensions, that is most of the variance.
    return np.stack([lower, lower + 0.7 * (upper - lower), upper])


def _estimate_silhouettes(
    points: np.ndarray, own: _Cells, others: Sequence[_Cells]
) -> np.ndarray:
    """Return each point's silhouette as three rows: lower bound, estimate, upper bound."""
    if own.sizes.sum() == 1:
        return np.zeros((3, len(points)))
    within = _estimate_mean_distances(points, own, own.sizes.sum() - 1)[::-1]
    between = np.min(
        [_estimate_mean_distances(points, c, c.sizes.sum()) for c in others], axis=0
    )
    max_dist = np.maximum(within, between)
    return np.divide(
        between - within, max_dist, out=np.zeros_like(max_dist), where=max_dist > 0
    )


def _score_clusters(
    members: DataFrame, cells: dict[int, _Cells], num_labellings: int
) -> dict[int, ClusterScore]:
    """Score each group's points against the cells of all groups in the same labelling."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, points, weights in _iter_groups(batch):
                other_clusters = [
                    cells[g]
                    for g in cells
                    if g != group and (g - group) % num_labellings == 0
                ]
                if other_clusters:
                    sums = [
                        weights.sum(),
                        *_estimate_silhouettes(points, cells[group], other_clusters)
                        @ weights,
                    ]
                    yield pa.record_batch(
                        {"group": [group], "sums": to_list_array(np.array([sums]))}
                    )

    partial_sums = members.mapInArrow(score_partition, "group long, sums array<double>")
    totals = partial_sums.groupBy("group").agg(array_sum("sums", 4)).collect()
    return {
        group: ClusterScore(
            int(size), estimate / size, max(upper - estimate, estimate - lower) / size
        )
        for group, (size, lower, estimate, upper) in sorted(totals)
    }


def compute_overall_score(scores: dict[int, ClusterScore]) -> ClusterScore:
    """Return a labelling's mean silhouette and error bound, weighted by cluster size."""
    sizes, *values = zip(*scores.values())
    return ClusterScore(sum(sizes), *np.average(values, axis=1, weights=sizes).tolist())


def compute_cluster_silhouettes(
    points: DataFrame,
    labellings: Sequence[Column],
    tolerance: float = 0.02,
    each_cluster: bool = True,
) -> list[dict[int, ClusterScore]]:
    """Score each cluster of a materialized point set, sharing scans across labellings.

    A labelling assigns each point one of a few zero-based labels. A single-cluster labelling has
    no silhouette and gets no scores. The tolerance applies per cluster if ``each_cluster`` is set,
    otherwise to each labelling's mean. Labellings that exceed it are rescored with four times as
    many cells until they converge; in the worst case, one cell per point gives the exact result.
    """

    def exceeds_tolerance(scores: dict[int, ClusterScore]) -> bool:
        to_check = (
            [compute_overall_score(scores)]
            if scores and not each_cluster
            else scores.values()
        )
        return any(score.max_error > tolerance for score in to_check)

    num_labellings = len(labellings)
    num_cells = _INITIAL_CELLS
    results: list[dict[int, ClusterScore]] = [{} for _ in labellings]
    pending = [] if points.isEmpty() else list(range(num_labellings))
    while pending:
        # A group ID encodes a (cluster, labelling) pair. Use one projection per labelling, because
        # the code generated for a combined projection is too large for the JVM to compile.
        labelled = (
            points.withColumn("group", labellings[i] * num_labellings + i)
            for i in pending
        )
        members = reduce(DataFrame.unionByName, labelled)
        for group, score in _score_clusters(
            members, _divide(members, num_cells), num_labellings
        ).items():
            results[group % num_labellings][group // num_labellings] = score
        pending, num_cells = [
            i for i in pending if exceeds_tolerance(results[i])
        ], 4 * num_cells
    return results
