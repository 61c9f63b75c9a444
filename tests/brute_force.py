"""Single-node reference implementations used to validate the distributed models."""

import math

import numpy as np


def standardise(values):
    """Fill missing values with 0 and z-score each column. Constant columns become 0."""
    filled = np.nan_to_num(np.asarray(values, dtype=float))
    has_variance = filled.min(axis=0) < filled.max(axis=0)
    return (filled - filled.mean(axis=0)) / np.where(
        has_variance, filled.std(axis=0), np.inf
    )


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def kmeans(points, initial_centroids, max_iterations=300):
    """Run Lloyd's algorithm and return the final labels and centroids."""
    centroids, labels = initial_centroids.copy(), None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        centroids[np.unique(labels)] = cluster_means(points, labels)
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def min_inertia(points, k, n_init=20):
    """Return the lowest inertia over ``n_init`` runs with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centroid_indices = [rng.integers(len(points))]
        while len(centroid_indices) < k:
            cost = pairwise_distances(points, points[centroid_indices]).min(axis=1) ** 2
            centroid_indices.append(rng.choice(len(points), p=cost / cost.sum()))
        inertias.append(inertia(points, kmeans(points, points[centroid_indices])[0]))
    return min(inertias)


def silhouettes(points, labels):
    """Compute each point's silhouette coefficient from the full pairwise distance matrix."""
    scores = []
    for distances, label in zip(pairwise_distances(points, points), labels):
        same_cluster = labels == label
        within = distances[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        between = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        is_undefined = same_cluster.sum() == 1 or max(within, between) == 0
        scores.append(
            0.0 if is_undefined else (between - within) / max(within, between)
        )
    return np.array(scores)


def isolation_scores(train_points, points, n_trees=100, max_samples=256):
    """Compute raw isolation forest scores, routing the points through each tree as it is built."""
    rng = np.random.default_rng(7)
    sample_size = min(max_samples, len(train_points))

    def average_path_length(n_rows):
        return 2 * sum(1 / i for i in range(1, n_rows)) - 2 * (n_rows - 1) / n_rows

    def grow_tree(sample, point_indices, depth):
        splittable_features = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            path_lengths[point_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            child_indices = point_indices[
                compare(points[point_indices, feature], threshold)
            ]
            grow_tree(
                sample[compare(sample[:, feature], threshold)], child_indices, depth + 1
            )

    path_lengths = np.zeros(len(points))
    for _ in range(n_trees):
        grow_tree(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(points)),
            0,
        )
    return -(2 ** (-path_lengths / n_trees / average_path_length(sample_size)))


def rank_correlation(left, right):
    """Compute Spearman's rank correlation, assigning tied values their average rank."""

    def rank(values):
        sorted_values = np.sort(values)
        return sorted_values.searchsorted(values, "left") + sorted_values.searchsorted(
            values, "right"
        )

    return np.corrcoef(rank(np.asarray(left)), rank(np.asarray(right)))[0, 1]


def regression_forest(
    features, labels, points, n_trees=100, max_depth=10, min_samples_leaf=2
):
    """Return predictions and feature importances from bagged trees with exhaustive split search.

    Ties between splits are broken by the lowest feature index.
    """
    rng = np.random.default_rng(7)
    prediction_sums = np.zeros(len(points))
    importances = np.zeros((n_trees, features.shape[1]))

    def grow_tree(x, y, point_indices, depth):
        order = x.argsort(axis=0)
        n_left = np.arange(1, len(y))[:, None]
        sorted_x = np.take_along_axis(x, order, axis=0)
        is_valid = (sorted_x[:-1] < sorted_x[1:]) & (
            np.minimum(n_left, len(y) - n_left) >= min_samples_leaf
        )
        residual_sums = (y - y.mean())[order].cumsum(axis=0)[:-1]
        gains = residual_sums**2 / n_left / (1 - n_left / len(y)) * is_valid
        if depth == max_depth or not gains.any():
            prediction_sums[point_indices] += y.mean()
            return
        feature, split_index = np.argwhere(gains.T >= gains.max() * (1 - 1e-9))[0]
        importances[tree, feature] += gains.max()
        threshold = sorted_x[split_index : split_index + 2, feature].mean()
        for compare in (np.less_equal, np.greater):
            mask = compare(x[:, feature], threshold)
            grow_tree(
                x[mask],
                y[mask],
                point_indices[compare(points[point_indices, feature], threshold)],
                depth + 1,
            )

    for tree in range(n_trees):
        bootstrap_indices = rng.integers(len(labels), size=len(labels))
        grow_tree(
            features[bootstrap_indices],
            labels[bootstrap_indices],
            np.arange(len(points)),
            0,
        )
    return prediction_sums / n_trees, (
        importances / importances.sum(axis=1, keepdims=True)
    ).mean(axis=0)
