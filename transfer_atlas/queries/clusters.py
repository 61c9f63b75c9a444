"""Territory clustering, cluster evaluation and nearest-neighbour queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.models import segmentation
from transfer_atlas.models.neighbours import find_nearest_peers
from transfer_atlas.models.segmentation import FeatureSpace, Segmentation
from transfer_atlas.operators.charts import summarise_clusters
from transfer_atlas.operators.monthly import (
    build_monthly_table,
    filter_recent_or_last_years,
)
from transfer_atlas.plans.publish import invalidate_model_fields
from transfer_atlas.plans.training import run_segmentation
from transfer_atlas.queries.tables import annual_metrics
from transfer_atlas.runtime import materialize
from transfer_atlas.sources.inputs import TERRITORIES
from transfer_atlas.sources.outputs import CLUSTER_METRICS, OutputFolder


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the annual and monthly rows needed for the features in a single scan of the input."""
    annual = materialize(filter_recent_or_last_years(annual_metrics(spark, data_dir)))
    return annual, build_monthly_table(annual)


def _load_feature_space(spark: SparkSession, data_dir: str) -> FeatureSpace:
    return FeatureSpace.of(*_load_tables(spark, data_dir))


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest annual metrics with each territory's mean withdrawal rate and gap.

    Means are grouped by territory code, across all years and names. Null features are filled with
    0 so that no territory is dropped from the clustering.
    """
    return segmentation.build_territory_features(*_load_tables(spark, data_dir))


def cluster_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six clustering features as z-scores.

    Without scaling, the transfer amount would dominate every distance. Constant features become 0.
    """
    return _load_feature_space(spark, data_dir).scores()


def territory_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each territory's k-means cluster assignment, selecting k by silhouette score.

    Clusters group territories with similar scale, benefit, growth and withdrawal behaviour. Also
    saves the metrics record. All labels are null if there are fewer than four distinct points.
    """
    outputs = OutputFolder(spark, output_dir)
    invalidate_model_fields(outputs)
    return run_segmentation(_load_feature_space(spark, data_dir), outputs)


def cluster_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the clusters and return the cluster count, silhouette score and nested profiles.

    Profiles hold each cluster's unscaled feature means, sorted by transfer descending.
    """
    outputs = OutputFolder(spark, output_dir)
    territory_clusters(spark, data_dir, outputs.root)
    return outputs.read(CLUSTER_METRICS)


def cluster_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k = 3 to 6 by inertia and silhouette score.

    Each row is the best of 20 initialisations. Inertia decreases as k grows, so the silhouette
    score determines which row is marked ``chosen``.
    """
    return Segmentation.fit(_load_feature_space(spark, data_dir)).candidates()


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each cluster.

    Means are in the original units so that clusters are easy to interpret and name.
    """
    return summarise_clusters(
        Segmentation.fit(_load_feature_space(spark, data_dir)).labelled()
    )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each territory's previous annual metrics to the current clusters.

    The model is not refitted, so ``moved`` reflects a change in the territory, not in the clusters.
    Withdrawal features are held at their current values.
    """
    annual = materialize(annual_metrics(spark, data_dir))
    return Segmentation.fit(
        FeatureSpace.of(annual, build_monthly_table(annual))
    ).migration(annual)


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run deterministic k-means with k = 3, so that an auditor can reproduce the result.

    The initial centroids are the territories 1/6, 3/6 and 5/6 of the way up the transfer ranking.
    Runs for at most 50 iterations. Each row includes the distance to its cluster's centroid.
    """
    return segmentation.fit_fixed_start_clusters(_load_feature_space(spark, data_dir))


def size_class_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well population size classes separate the territories.

    Returns the mean silhouette score per class in the clustering feature space. Learned clusters
    are only useful if they clearly beat this baseline.
    """
    territories = TERRITORIES.read(spark, data_dir)
    return segmentation.compute_size_class_silhouettes(
        _load_feature_space(spark, data_dir), territories
    )


def similar_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each territory's five nearest neighbours in the standardised feature space.

    Returns one row per territory and peer, nearest first, for like-for-like comparison. Name
    variants of the same territory code are excluded as peers.
    """
    return find_nearest_peers(_load_feature_space(spark, data_dir).located())
