"""Compare clusters, silhouette scores and nearest peers with brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests import brute_force, panel
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    to_spark_df,
    collect_tuples,
)
from transfer_atlas.models import kmeans, neighbours, silhouette
from transfer_atlas.models.kmeans import fit_best_clusterings
from transfer_atlas.models.neighbours import find_nearest_peers
from transfer_atlas.models.points import build_point_set
from transfer_atlas.models.scaling import Scaler
from transfer_atlas.models.segmentation import (
    CLUSTER_FEATURES,
    FeatureSpace,
    Segmentation,
    fit_fixed_start_clusters,
)
from transfer_atlas.models.silhouette import compute_cluster_silhouettes
from transfer_atlas.operators.annual import TERRITORY_KEY
from transfer_atlas.operators.charts import summarise_clusters
from transfer_atlas.queries import clusters as queries
from transfer_atlas.settings import ClusterSettings
from transfer_atlas.sources.outputs import CLUSTER_METRICS, CLUSTERS, OutputFolder

KEY = list(TERRITORY_KEY)
FEATURES = list(CLUSTER_FEATURES)


def to_sorted_pandas(df):
    return df.toPandas().sort_values(KEY, ignore_index=True)


def make_feature_space(spark, values):
    """Build a feature space with one territory per row of the ``values`` matrix."""
    pdf = pd.DataFrame(np.asarray(values, dtype=float), columns=FEATURES)
    features = to_spark_df(
        spark, pdf.assign(territory_id=range(len(pdf)), territory_name="Vila")
    )
    return FeatureSpace(features, Scaler.fit(features, FEATURES))


@pytest.fixture(scope="module")
def saved(spark, panel_dir):
    outputs = OutputFolder(spark)
    queries.territory_clusters(spark, panel_dir, outputs.root)
    return outputs


@pytest.fixture(scope="module")
def clusters(saved):
    return to_sorted_pandas(saved.read(CLUSTERS))


@pytest.fixture(scope="module")
def points(clusters):
    return brute_force.standardise(clusters[FEATURES])


def test_territories_are_assigned_to_nearest_centroid(
    saved, panel_dir, clusters, points
):
    features = saved.read(CLUSTERS).drop("cluster")
    assert_same_rows(
        features, run_reference_sql("cluster_features", panel_dir), tolerance=1e-9
    )
    labels = clusters["cluster"].to_numpy()
    assert set(labels) == set(range(labels.max() + 1))
    centroids = brute_force.cluster_means(points, labels)
    nearest = brute_force.pairwise_distances(points, centroids).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.99


def test_selects_k_with_best_silhouette(spark, panel_dir, clusters, points):
    candidates = queries.cluster_count_selection(spark, panel_dir).collect()
    assert [(c.k, c.points) for c in candidates] == [
        (k, len(points)) for k in range(3, 7)
    ]
    for candidate in candidates:
        assert candidate.inertia <= 1.05 * brute_force.min_inertia(points, candidate.k)
    (chosen,) = [candidate for candidate in candidates if candidate.chosen]
    labels = clusters["cluster"].to_numpy()
    assert chosen.k == labels.max() + 1
    assert chosen.inertia == pytest.approx(brute_force.inertia(points, labels))
    assert chosen.silhouette_score == max(
        candidate.silhouette_score for candidate in candidates
    )
    exact = brute_force.silhouettes(points, labels).mean()
    assert chosen.silhouette_score == pytest.approx(exact, abs=0.001)


def test_metrics_and_profiles_match_saved_clusters(saved, clusters):
    groups = clusters.groupby("cluster")
    means = (
        groups[FEATURES]
        .mean()
        .sort_values("total_value", ascending=False)
        .reset_index()
    )
    metrics = saved.read(CLUSTER_METRICS).first()
    assert (metrics.algorithm, metrics.clusters) == ("kmeans", len(means))
    assert np.array(metrics.cluster_profile) == pytest.approx(
        means.to_numpy(), abs=0.0051
    )
    sizes = collect_tuples(
        summarise_clusters(saved.read(CLUSTERS)), "cluster", "territories"
    )
    assert sizes == list(groups.size().items())


def test_migration_assigns_previous_features_to_current_clusters(
    spark, panel_dir, clusters, points
):
    annual = (
        run_reference_sql("annual_metrics", panel_dir).to_pandas().query("year < 2023")
    )
    latest_prior = (
        annual.sort_values(["year", "territory_name"]).groupby("territory_id").tail(1)
    )
    current = clusters[[*KEY, "avg_rate", "avg_gap", "cluster"]]
    previous = current.merge(latest_prior.drop(columns="territory_name")).fillna(0)
    scaled = (previous[FEATURES] - clusters[FEATURES].mean()) / clusters[FEATURES].std(
        ddof=0
    )
    centroids = brute_force.cluster_means(points, clusters["cluster"].to_numpy())
    previous_labels = brute_force.pairwise_distances(
        scaled.to_numpy(), centroids
    ).argmin(axis=1)

    actual = to_sorted_pandas(queries.cluster_migration(spark, panel_dir))
    assert actual[[*KEY, "cluster"]].equals(previous[[*KEY, "cluster"]])
    assert actual["previous_year"].tolist() == previous["year"].tolist()
    assert actual["previous_cluster"].tolist() == previous_labels.tolist()
    assert actual["moved"].tolist() == (previous_labels != previous["cluster"]).tolist()


def test_size_class_silhouettes_match_brute_force(spark, panel_dir, clusters, points):
    population_by_id = {
        code: population for code, _, _, population in panel.TABLES["territories"]
    }
    populations = clusters["territory_id"].map(population_by_id).fillna(0).to_numpy()
    classes = np.array(["small", "medium", "large"])[
        np.digitize(populations, [20_000, 100_000])
    ]
    labels = classes[populations > 0]
    scores = brute_force.silhouettes(points[populations > 0], labels)
    expected = [
        (
            name,
            (labels == name).sum(),
            pytest.approx(scores[labels == name].mean(), abs=0.001),
        )
        for name in sorted(set(labels))
    ]
    assert collect_tuples(queries.size_class_silhouette(spark, panel_dir)) == expected


def test_finds_well_separated_clusters_regardless_of_partitioning(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(range(4), [6000, 3000, 900, 5])
    noise = rng.normal(size=(len(true_labels), 1)) * [1, 1, 1, 0, 0, 0]
    space = make_feature_space(spark, np.eye(6)[true_labels] * 30 + noise)
    labelled = Segmentation.fit(space).labelled()
    assert len(set(zip(to_sorted_pandas(labelled)["cluster"], true_labels))) == 4
    assert labelled.select("cluster").distinct().count() == 4
    repartitioned = FeatureSpace(space.features.repartition(3), space.scaler)
    assert_same_rows(Segmentation.fit(repartitioned).labelled(), labelled)


@pytest.mark.parametrize("distinct, counts", [(3, []), (5, [3, 4])])
def test_candidate_k_is_below_distinct_point_count(spark, distinct, counts):
    segmentation = Segmentation.fit(
        make_feature_space(spark, np.tile(np.eye(6)[:distinct], (4, 1)))
    )
    labelled = segmentation.labelled()
    assert [k for k, in collect_tuples(segmentation.candidates(), "k")] == counts
    assert labelled.filter("cluster IS NULL").count() == (0 if counts else 4 * distinct)
    if not counts:
        assert collect_tuples(segmentation.metrics(labelled)) == [
            ("kmeans", None, None, [])
        ]


def test_large_cluster_silhouettes_are_within_error_bound(spark, many_partitions):
    rng = np.random.default_rng(1)
    values = np.vstack(
        [rng.lognormal(size=(1800, 6)), np.zeros((900, 6)), np.full((1, 6), 40)]
    )
    labels = np.concatenate([(values[:-1, 0] > 1).astype(int), [2]])
    label_expr = expr(
        "CASE WHEN territory_id = 2700 THEN 2 ELSE int(total_value > 1) END"
    )
    points_df = (
        make_feature_space(spark, values).located().withColumn("label", label_expr)
    )
    (scores,) = compute_cluster_silhouettes(
        build_point_set(points_df, KEY, by=["label"]), [col("label")]
    )
    exact = brute_force.silhouettes(brute_force.standardise(values), labels)
    assert [score.rows for score in scores.values()] == np.bincount(labels).tolist()
    for cluster, score in scores.items():
        assert (
            abs(score.silhouette - exact[labels == cluster].mean())
            <= score.max_error
            <= 0.02
        )


@pytest.mark.parametrize(
    "rows, max_iterations", [(400, 50), (400, 2), (2, 50), (1, 50)]
)
def test_fixed_start_kmeans_matches_brute_force(spark, rows, max_iterations):
    values = np.round(np.random.default_rng(2).lognormal(size=(rows, 6)), 1)
    values[: rows // 3] = values[0]
    points = brute_force.standardise(values)
    ranking = np.argsort(values[:, 0], kind="stable")
    initial_centroids = points[ranking[[(2 * j + 1) * rows // 6 for j in range(3)]]]
    labels, centroids = brute_force.kmeans(points, initial_centroids, max_iterations)

    actual = to_sorted_pandas(
        fit_fixed_start_clusters(make_feature_space(spark, values), 3, max_iterations)
    )
    assert actual["cluster"].tolist() == labels.tolist()
    assert actual["cluster_size"].tolist() == np.bincount(labels)[labels].tolist()
    distances = np.linalg.norm(points - centroids[labels], axis=1)
    assert actual["distance"].to_numpy() == pytest.approx(distances, abs=1e-9)


@pytest.mark.parametrize("rows, cell_rows", [(900, 2000), (900, 20), (5, 2)])
def test_nearest_peers_are_exact_and_exclude_same_territory(spark, rows, cell_rows):
    points = np.random.default_rng(3).standard_cauchy((rows, 6))
    points[: rows // 3] = 0
    # Each territory ID has two name variants, which must not be matched as peers.
    ids = np.arange(rows) // 2
    names = np.arange(rows) % 2
    data = {
        "territory_id": ids,
        "territory_name": names.astype(str),
        "point": points.tolist(),
    }
    points_df = to_spark_df(spark, pd.DataFrame(data))
    peers = (
        find_nearest_peers(points_df, 5, cell_rows)
        .toPandas()
        .sort_values([*KEY, "position"])
    )
    distance_matrix = brute_force.pairwise_distances(points, points)
    for query_id, distances, (_, actual) in zip(
        ids, distance_matrix, peers.groupby(KEY), strict=True
    ):
        peer_indices = (
            actual["peer_id"] * 2 + actual["peer_name"].astype(int)
        ).tolist()
        assert actual["position"].tolist() == list(range(1, len(set(peer_indices)) + 1))
        assert peer_indices == sorted(
            peer_indices, key=lambda peer: (distances[peer], peer)
        )
        assert query_id not in ids[peer_indices]
        assert np.allclose(actual["distance"], distances[peer_indices])
        assert np.allclose(actual["distance"], np.sort(distances[ids != query_id])[:5])


def test_peer_search_prunes_cells_for_territory_with_many_names(spark, monkeypatch):
    points = np.random.default_rng(6).random((800, 2))
    ids = np.where(points[:, 0] < 0.4, -1, np.arange(800))
    probe_counts = []
    original_search = neighbours._search_evenly

    def spy_search(probes_df, *args):
        probe_counts.append(probes_df.filter("territory_id = -1").count())
        return original_search(probes_df, *args)

    monkeypatch.setattr(neighbours, "_search_evenly", spy_search)
    monkeypatch.setattr(neighbours, "_VISITORS_PER_TASK", 50)
    names = [f"{row:03}" for row in range(800)]
    pdf = pd.DataFrame(
        {"territory_id": ids, "territory_name": names, "point": points.tolist()}
    )
    peers = find_nearest_peers(to_spark_df(spark, pdf), 5, cell_rows=15).toPandas()
    peer_distances = np.where(
        ids[:, None] == ids, np.inf, brute_force.pairwise_distances(points, points)
    )
    actual = peers.sort_values(["territory_name", "position"])["distance"]
    assert np.allclose(actual, np.sort(peer_distances)[:, :5].ravel())
    assert probe_counts[0] < 0.5 * 64 * (ids == -1).sum()


def test_kmeans_converges_on_overlapping_heavy_tailed_data(spark, many_partitions):
    rng = np.random.default_rng(4)
    values = rng.lognormal(sigma=0.8, size=(20_000, 6)) * rng.lognormal(
        sigma=0.5, size=(20_000, 1)
    )
    points = brute_force.standardise(values)
    points_df = make_feature_space(spark, values).located()
    runs = fit_best_clusterings(
        build_point_set(points_df, KEY), ClusterSettings(cluster_counts=(3, 6))
    )
    assert list(runs) == [3, 6]
    for k, run in runs.items():
        labels = brute_force.pairwise_distances(points, run.centres).argmin(axis=1)
        assert run.means == pytest.approx(brute_force.cluster_means(points, labels))
        assert run.centres == pytest.approx(run.means, abs=0.01)
        assert (
            np.mean(
                brute_force.pairwise_distances(points, run.means).argmin(axis=1)
                == labels
            )
            >= 0.99
        )
        assert run.inertia == pytest.approx(brute_force.inertia(points, labels))
        assert run.inertia <= 1.05 * brute_force.min_inertia(points, k)


def test_silhouette_refines_only_labellings_above_error_tolerance(spark, monkeypatch):
    values = np.random.default_rng(5).normal(size=(1500, 6))
    values[:700] += 10_000
    passes, original_divide = [], silhouette._divide

    def spy_divide(members, cell_count):
        passes.append(sorted(cells := original_divide(members, cell_count)))
        return cells

    monkeypatch.setattr(silhouette, "_divide", spy_divide)
    point_set = build_point_set(
        make_feature_space(spark, values).located(), KEY, by=["territory_id"]
    )
    labellings = [expr("int(territory_id < 700)"), expr("int(territory_id / 375)")]
    _, scores = compute_cluster_silhouettes(point_set, labellings, tolerance=0.002)
    assert passes == [[0, 1, 2, 3, 5, 7], [1, 3, 5, 7]]
    exact = brute_force.silhouettes(
        brute_force.standardise(values), np.arange(1500) // 375
    )
    for score, expected in zip(
        scores.values(), exact.reshape(4, -1).mean(axis=1), strict=True
    ):
        assert max(abs(score.silhouette - expected), score.max_error) <= 0.002


def test_metrics_and_profile_queries_match_saved_clusters(spark, panel_dir, saved):
    assert_same_rows(
        queries.cluster_metrics(spark, panel_dir), saved.read(CLUSTER_METRICS)
    )
    expected = summarise_clusters(saved.read(CLUSTERS))
    assert_same_rows(queries.cluster_profile(spark, panel_dir), expected)


def test_fixed_start_query_seeds_centroids_by_total_value_rank(
    spark, panel_dir, clusters, points
):
    ranking = np.argsort(clusters["total_value"].to_numpy(), kind="stable")
    initial_centroids = points[
        ranking[[(2 * j + 1) * len(points) // 6 for j in range(3)]]
    ]
    labels, _ = brute_force.kmeans(points, initial_centroids, 50)
    actual = to_sorted_pandas(queries.kmeans_fixed_start(spark, panel_dir))
    assert actual["cluster"].tolist() == labels.tolist()


def test_similar_territories_returns_five_nearest_peers(
    spark, panel_dir, clusters, points
):
    actual = (
        queries.similar_territories(spark, panel_dir)
        .toPandas()
        .sort_values([*KEY, "position"])
    )
    ids = clusters["territory_id"].to_numpy()
    peer_distances = np.where(
        ids[:, None] == ids, np.inf, brute_force.pairwise_distances(points, points)
    )
    assert np.allclose(actual["distance"], np.sort(peer_distances)[:, :5].ravel())


@pytest.mark.parametrize("offset", [0, 1e9])
def test_fast_assignment_matches_exact_with_ties_and_large_offsets(offset):
    coords = np.random.default_rng(0).integers(4, size=(3, 2000)) / 10 + offset
    for k in (1, 5, 300):
        centroids = coords[:, :k].T
        labels, costs = kmeans._assign(coords, centroids)
        assert np.array_equal(
            kmeans._assign_fast(coords, (coords**2).sum(axis=0), centroids), labels
        )
        assert np.array_equal(
            kmeans._compute_point_costs(coords, centroids, labels), costs
        )


def test_fast_assignment_falls_back_to_exact_only_for_ambiguous_points(monkeypatch):
    original_assign = kmeans._assign
    fallback_points = []

    def spy_assign(coords, centroids):
        fallback_points.extend(coords[0])
        return original_assign(coords, centroids)

    monkeypatch.setattr(kmeans, "_assign", spy_assign)
    x = np.arange(9.0)
    labels = kmeans._assign_fast(x[None], x**2, np.array([[6.0], [2.0]]))
    assert labels.tolist() == [1] * 4 + [0] * 5 and fallback_points == [4]
