"""K-means with multiple initializations fitted in shared scans.

MLlib fits one initialization per call, so twenty initializations for each of four cluster counts
would take eighty times as many scans. Here all runs are seeded in the same few scans using
k-means|| (Bahmani et al., "Scalable K-Means++", 2012), and each later scan updates every run that
has not yet converged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, log

from transfer_atlas.functions.numeric import uniform_hash
from transfer_atlas.models.points import array_sum, to_list_array, to_matrix
from transfer_atlas.runtime import cached
from transfer_atlas.settings import ClusterSettings

_SEEDING_SCANS, _CANDIDATES_PER_CLUSTER = 3, 20
_MAX_ITERATIONS = 300
# A run has converged when the total squared shift of its centres (in standard deviations) and
# the fraction of rows reassigned in the last iteration are both within these tolerances.
_SETTLED_SHIFT, _SETTLED_SHARE = 1e-4, 0.005
# Differences below this fraction of the squared norms may be rounding errors.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the statistics from assigning each point to its nearest centre."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float


def _assign(axes: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and squared distance; ``axes`` has a column per point."""
    distances = np.stack(
        [((axes - centre[:, None]) ** 2).sum(axis=0) for centre in centres]
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def _assign_fast(
    axes: np.ndarray, sq_norms: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Compute the same labels as ``_assign`` using one matrix product and squared point norms.

    The matrix product rounds differently, so near ties fall back to ``_assign``.
    """
    centre_sq_norms = (centres**2).sum(axis=1, keepdims=True)
    scores = -2 * centres @ axes
    scores += centre_sq_norms
    is_near = scores <= scores.min(axis=0) + _ROUNDING_TOLERANCE * (
        sq_norms + centre_sq_norms.max()
    )
    centre_ids = np.arange(len(centres), dtype=np.min_scalar_type(len(centres)))
    labels = (is_near * centre_ids[:, None]).max(axis=0).astype(np.intp)
    if len(
        ambiguous_idx := np.flatnonzero(
            is_near.sum(axis=0, dtype=centre_ids.dtype) != 1
        )
    ):
        labels[ambiguous_idx] = _assign(axes.take(ambiguous_idx, axis=1), centres)[0]
    return labels


def _compute_point_costs(
    axes: np.ndarray, centres: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to its assigned centre."""
    return sum(
        (axis - coords.take(labels)) ** 2 for axis, coords in zip(axes, centres.T)
    )


def _sums(
    labels: np.ndarray, values: Sequence[np.ndarray], clusters: int
) -> np.ndarray:
    return np.column_stack([np.bincount(labels, value, clusters) for value in values])


def _run_lloyd_iteration(
    df: DataFrame, runs: Sequence[tuple[np.ndarray, np.ndarray]]
) -> list[tuple[Clustering, float]]:
    """Run one Lloyd iteration for all (previous centres, current centres) pairs in a single scan.

    Return each run's clustering for the current centres and the fraction of rows reassigned.
    """

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            axes = to_matrix(batch["point"]).T.copy()
            weights = batch["weight"].to_numpy()
            weighted_axes = axes * weights
            sq_norms = (axes**2).sum(axis=0)
            run_stats = []
            for prev_centres, centres in runs:
                labels = _assign_fast(axes, sq_norms, centres)
                reassigned = labels != _assign_fast(axes, sq_norms, prev_centres)
                costs = _compute_point_costs(axes, centres, labels)
                values = [
                    weights,
                    reassigned * weights,
                    costs * weights,
                    *weighted_axes,
                ]
                run_stats.append(_sums(labels, values, len(centres)))
            stacked = np.vstack(run_stats)
            yield pa.record_batch(
                {"slot": np.arange(len(stacked)), "tally": to_list_array(stacked)}
            )

    num_dims = runs[0][1].shape[1]
    stats_df = df.select("point", "weight").mapInArrow(
        compute_stats, "slot long, tally array<double>"
    )
    slot_totals = (
        stats_df.groupBy("slot").agg(array_sum("tally", 3 + num_dims)).collect()
    )
    totals = np.array([total for _, total in sorted(slot_totals)])

    results = []
    end_offsets = np.cumsum([len(centres) for _, centres in runs])
    for (_, centres), total in zip(runs, np.split(totals, end_offsets[:-1])):
        sizes, reassigned, costs = total[:, :3].T
        means = np.divide(
            total[:, 3:], total[:, :1], out=centres.copy(), where=total[:, :1] > 0
        )
        inertia = max(
            float(costs.sum() - sizes @ ((means - centres) ** 2).sum(axis=1)), 0.0
        )
        clustering = Clustering(centres, means, sizes.astype(np.int64), inertia)
        results.append((clustering, reassigned.sum() / sizes.sum()))
    return results


def run_lloyd(
    df: DataFrame,
    inits: Sequence[np.ndarray],
    max_iterations: int,
    tolerant: bool = False,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres until no row changes cluster.

    If ``tolerant`` is set, a run also stops once it is within the convergence tolerances. The
    centre of an empty cluster is left unchanged. ``df`` must not be empty.
    """

    def has_converged(run: Clustering, reassigned_ratio: float) -> bool:
        is_stable = ((run.means - run.centres) ** 2).sum() <= _SETTLED_SHIFT
        return reassigned_ratio == 0 or (
            tolerant and is_stable and reassigned_ratio <= _SETTLED_SHARE
        )

    runs = [
        clustering
        for clustering, _ in _run_lloyd_iteration(df, [(init, init) for init in inits])
    ]
    active_idx = list(range(len(runs)))
    for _ in range(max_iterations - 1):
        results = _run_lloyd_iteration(
            df, [(runs[i].centres, runs[i].means) for i in active_idx]
        )
        for i, (clustering, _) in zip(active_idx, results):
            runs[i] = clustering
        active_idx = [
            i for i, result in zip(active_idx, results) if not has_converged(*result)
        ]
        if not active_idx:
            break
    return runs


def _min_squared_distance(centres: np.ndarray) -> Column:
    """Return the squared distance from the ``point`` column to the nearest centre."""

    def min_distance(points: pa.Array) -> pa.Array:
        return pa.array(_assign(to_matrix(points).T.copy(), centres)[1])

    return arrow_udf(min_distance, "double")("point")


def _sample_candidates(df: DataFrame, samples_per_scan: int) -> np.ndarray:
    """Sample distinct candidate centres, favouring points far from those of earlier scans.

    Taking the top points by weight divided by an exponential variate gives a weighted sample.
    """
    candidates: list[list[float]] = []
    for scan in range(_SEEDING_SCANS):
        weight = col("weight") * (
            _min_squared_distance(np.array(candidates)) if candidates else 1
        )
        exp_variate = 1e-300 - log(uniform_hash("draw", seed=scan))
        ranked_df = df.select("point", (weight / exp_variate).alias("luck")).orderBy(
            desc("luck")
        )
        candidates += [
            point for point, score in ranked_df.take(samples_per_scan) if score > 0
        ]
    return np.array(candidates)


def _init_centres(
    axes: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with greedy k-means++ and Lloyd iterations on the weighted candidates."""
    centres, costs = [], np.full(len(weights), np.inf)
    for _ in range(k):
        scores = weights * costs if centres else weights
        trials = rng.choice(len(weights), 3 if centres else 1, p=scores / scores.sum())
        trial_costs = [
            np.minimum(costs, _assign(axes, axes[:, [trial]].T)[1]) for trial in trials
        ]
        best = np.argmin([(trial_cost * weights).sum() for trial_cost in trial_costs])
        centres.append(axes[:, trials[best]])
        costs = trial_costs[best]

    initial_centres = np.array(centres)
    values = [weights, *(axes * weights)]
    labels = _assign(axes, initial_centres)[0]
    for _ in range(_MAX_ITERATIONS):
        sums = _sums(labels, values, k)
        means = sums[:, 1:] / sums[:, :1]
        prev_labels = labels
        labels = _assign(axes, means)[0]
        if not np.bincount(labels, minlength=k).all():
            break
        initial_centres = means
        if np.array_equal(labels, prev_labels):
            break
    # Sort so that initializations reaching the same optimum have identical centres and labels.
    return initial_centres[np.lexsort(initial_centres.round(9).T[::-1])]


def _generate_initial_centres(
    df: DataFrame, settings: ClusterSettings
) -> list[np.ndarray]:
    """Return deduplicated sets of initial centres for every feasible cluster count.

    Centres are chosen from sampled candidates, each weighted by the points nearest to it.
    """
    candidates = _sample_candidates(
        df, _CANDIDATES_PER_CLUSTER * max(settings.cluster_counts)
    )
    cluster_counts = [k for k in settings.cluster_counts if k < len(candidates)]
    if not cluster_counts:
        return []
    ((coreset, _),) = _run_lloyd_iteration(df, [(candidates[:1], candidates)])
    axes, unique_inits = coreset.means.T.copy(), {}
    for attempt, k in product(range(settings.starts), cluster_counts):
        init = _init_centres(
            axes, coreset.sizes, k, np.random.default_rng([settings.seed, attempt, k])
        )
        unique_inits[init.tobytes()] = init
    return list(unique_inits.values())


def fit_best_clusterings(
    df: DataFrame, settings: ClusterSettings
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering for each k below the number of distinct points."""
    with cached(df):
        inits = _generate_initial_centres(df, settings)
        runs = run_lloyd(df, inits, _MAX_ITERATIONS, tolerant=True) if inits else []
    best_by_k: dict[int, Clustering] = {}
    # Compare inertia as float32, since its least significant digits depend on summation order.
    for run in sorted(
        runs, key=lambda run: (not run.sizes.all(), np.float32(run.inertia))
    ):
        best_by_k.setdefault(len(run.centres), run)
    return dict(sorted(best_by_k.items()))
