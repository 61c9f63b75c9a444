"""Territory segmentation by scale, benefit, growth and withdrawal behaviour."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
)

from transfer_atlas.functions.bands import SIZE_CLASSES
from transfer_atlas.functions.numeric import two_decimal_mean
from transfer_atlas.models.kmeans import Clustering, fit_best_clusterings, run_lloyd
from transfer_atlas.models.points import (
    nearest_centre,
    build_point_set,
    squared_distances,
)
from transfer_atlas.models.scaling import Scaler
from transfer_atlas.models.silhouette import (
    compute_cluster_silhouettes,
    compute_overall_score,
)
from transfer_atlas.operators.annual import (
    MEASURES,
    TERRITORY_KEY,
    filter_year,
    latest_year,
)
from transfer_atlas.operators.comparisons import assign_size_classes
from transfer_atlas.operators.ordering import with_position
from transfer_atlas.runtime import cached, create_local_table, materialize
from transfer_atlas.settings import ClusterSettings

_ANNUAL_FEATURES = (*MEASURES, "value_growth_pct")
CLUSTER_FEATURES = (*_ANNUAL_FEATURES, "avg_rate", "avg_gap")


def build_territory_features(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Join the latest year to each territory's mean monthly rate and gap, filling nulls with 0."""
    monthly_means = monthly.groupBy("territory_id").agg(
        two_decimal_mean("withdrawal_rate_pct").alias("avg_rate"),
        two_decimal_mean("gap").alias("avg_gap"),
    )
    return (
        filter_year(annual)
        .join(monthly_means, "territory_id", "left")
        .fillna(0.0, CLUSTER_FEATURES)
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Territory features and the fitted scaler used to compute distances."""

    features: DataFrame
    scaler: Scaler

    @classmethod
    def of(cls, annual: DataFrame, monthly: DataFrame) -> FeatureSpace:
        """Materialize the features and fit a scaler to them."""
        features = materialize(build_territory_features(annual, monthly))
        return cls(features, Scaler.fit(features, CLUSTER_FEATURES))

    def scores(self) -> DataFrame:
        """Return each territory's standardised features as ``z_`` columns."""
        return self.features.select(*TERRITORY_KEY, *self.scaler.scores())

    def located(self) -> DataFrame:
        """Return the features with the standardised feature vector added as ``point``."""
        return self.features.withColumn("point", self.scaler.point())


@dataclass(frozen=True)
class Segmentation:
    """The best clustering for each k, and the silhouette scores used to select k."""

    space: FeatureSpace
    clusterings: dict[int, Clustering]
    silhouettes: dict[int, float]

    @classmethod
    def fit(
        cls, space: FeatureSpace, settings: ClusterSettings = ClusterSettings()
    ) -> Segmentation:
        """Cluster the territories for each configured k and compute the silhouette scores."""
        points = build_point_set(space.located(), TERRITORY_KEY, settings.seed)
        clusterings = fit_best_clusterings(points, settings)
        labellings = [nearest_centre(model.centres) for model in clusterings.values()]
        scores = compute_cluster_silhouettes(points, labellings, each_cluster=False)
        silhouettes = [
            compute_overall_score(by_cluster).silhouette for by_cluster in scores
        ]
        return cls(space, clusterings, dict(zip(clusterings, silhouettes)))

    @property
    def chosen_count(self) -> int | None:
        """The k with the highest silhouette (smallest on ties), or None with too few points."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=None)

    def labelled(self) -> DataFrame:
        """Return the features with a ``cluster`` column, null if no clustering was fitted."""
        if self.chosen_count is None:
            return self.space.features.withColumn("cluster", lit(None).cast("int"))
        cluster = nearest_centre(self.clusterings[self.chosen_count].centres)
        return self.space.located().withColumn("cluster", cluster).drop("point")

    def candidates(self) -> DataFrame:
        """Return the inertia and silhouette for each candidate k, flagging the selected one."""
        rows = [
            (
                k,
                self.space.scaler.rows,
                model.inertia,
                self.silhouettes[k],
                k == self.chosen_count,
            )
            for k, model in self.clusterings.items()
        ]
        schema = "k int, points bigint, inertia double, silhouette_score double, chosen boolean"
        return create_local_table(self.space.features.sparkSession, rows, schema)

    def metrics(self, labelled: DataFrame) -> DataFrame:
        """Return one row with the selected k, its silhouette and each cluster's feature means."""
        means = [
            F.round(avg(feature), 2).alias(feature) for feature in CLUSTER_FEATURES
        ]
        profiles = (
            labelled.filter(col("cluster").isNotNull()).groupBy("cluster").agg(*means)
        )
        by_value_desc = struct(
            -col("total_value"), struct(*profiles.columns).alias("profile")
        )
        silhouette = lit(self.silhouettes.get(self.chosen_count)).cast("double")
        return profiles.agg(
            lit("kmeans").alias("algorithm"),
            lit(self.chosen_count).cast("int").alias("clusters"),
            F.round(silhouette, 4).alias("silhouette_score"),
            sort_array(collect_list(by_value_desc))["profile"].alias("cluster_profile"),
        )

    def migration(self, annual: DataFrame) -> DataFrame:
        """Assign each territory's most recent prior year to a current cluster and flag changes."""
        annual_features = struct(col("year").alias("previous_year"), *_ANNUAL_FEATURES)
        previous_features = (
            annual.filter(col("year") < latest_year(annual))
            .groupBy("territory_id")
            .agg(
                max_by(annual_features, struct("year", "territory_name")).alias("last")
            )
            .select("territory_id", "last.*")
        )
        previous_cluster = lit(None).cast("int")
        if self.chosen_count is not None:
            previous_cluster = nearest_centre(self.clusterings[self.chosen_count].means)
        return (
            self.labelled()
            .filter(col("cluster").isNotNull())
            .drop(*_ANNUAL_FEATURES)
            .join(previous_features, "territory_id")
            .withColumn("point", self.space.scaler.point())
            .select(
                *TERRITORY_KEY,
                "previous_year",
                previous_cluster.alias("previous_cluster"),
                "cluster",
            )
            .withColumn("moved", col("previous_cluster") != col("cluster"))
        )


def fit_fixed_start_clusters(
    space: FeatureSpace, k: int = 3, max_iterations: int = 50
) -> DataFrame:
    """Run deterministic k-means, initialised at the middle rows of k ``total_value`` quantile bins."""
    features = space.located()
    if space.scaler.rows:
        positions = [(2 * j + 1) * space.scaler.rows // (2 * k) + 1 for j in range(k)]
        ranked = with_position(features, ["total_value", *TERRITORY_KEY]).select(
            "position", "point"
        )
        point_by_position = dict(
            ranked.filter(col("position").isin(positions)).collect()
        )
        initial_centres = np.array(
            [point_by_position[position] for position in positions]
        )
        with cached(build_point_set(features, TERRITORY_KEY)) as points:
            (model,) = run_lloyd(points, [initial_centres], max_iterations)
    else:
        zero_centres = np.zeros((k, len(CLUSTER_FEATURES)))
        model = Clustering(zero_centres, zero_centres, np.zeros(k, dtype=np.int64), 0.0)

    cluster = col("cluster")
    return features.withColumn("cluster", nearest_centre(model.centres)).select(
        *TERRITORY_KEY,
        "cluster",
        lit(model.sizes.tolist())[cluster].cast("long").alias("cluster_size"),
        F.round(sqrt(squared_distances(model.means)[cluster]), 9).alias("distance"),
    )


def compute_size_class_silhouettes(
    space: FeatureSpace, territories: DataFrame
) -> DataFrame:
    """Compute the mean silhouette per population class, as a baseline for the fitted clusters."""
    classified = space.located().join(assign_size_classes(territories), "territory_id")
    points = build_point_set(classified, TERRITORY_KEY, by=["size_class"])
    label = (array_position(lit(list(SIZE_CLASSES)), col("size_class")) - 1).cast("int")
    (scores,) = compute_cluster_silhouettes(points, [label])
    silhouettes = [
        scores[i].silhouette if i in scores else None for i in range(len(SIZE_CLASSES))
    ]
    return (
        points.groupBy("size_class")
        .agg(F.sum("weight").alias("points"))
        .withColumn("silhouette", lit(silhouettes).cast("array<double>")[label])
    )
