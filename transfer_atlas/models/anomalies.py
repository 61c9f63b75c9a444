"""Detect anomalous territory-months using scaling, an isolation forest and a score threshold."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from transfer_atlas.models.isolation_forest import IsolationForest
from transfer_atlas.models.points import to_list_array, to_matrix
from transfer_atlas.models.scaling import Scaler
from transfer_atlas.operators.quantiles import compute_exact_quantiles
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import AnomalySettings

ESTIMATED_FEATURES = (
    "paid_est",
    "withdrawn_est",
    "gap",
    "withdrawal_rate_pct",
    "beneficiaries_est",
)
OBSERVED_FEATURES = (
    "paid_cents",
    "withdrawn_cents",
    "gap_cents",
    "withdrawal_rate_pct",
    "beneficiaries",
)
PREDICTION_COLUMNS = ("anomaly_flag", "anomaly_score")
# The values of anomaly_flag.
UNUSUAL, ORDINARY = -1, 1


def _with_predictions(df: DataFrame, score: Column) -> DataFrame:
    flag = when(col("anomaly_score") < 0, UNUSUAL).otherwise(ORDINARY)
    scored_df = df.withColumn("anomaly_score", score).withColumn("anomaly_flag", flag)
    return scored_df.select(*df.columns, *PREDICTION_COLUMNS)


def filter_flagged(scored_df: DataFrame) -> DataFrame:
    """Return the rows flagged as anomalies."""
    return scored_df.filter(col("anomaly_flag") == UNUSUAL)


@dataclass(frozen=True)
class AnomalyModel:
    """The fitted scaler, forest and threshold for scoring new rows consistently with training."""

    scaler: Scaler
    forest: IsolationForest
    cut: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (negative below the threshold) and ``anomaly_flag``."""
        return _with_predictions(
            df, self.forest.raw_score(self.scaler.point()) - self.cut
        )

    def to_record(self) -> dict:
        """Serialise the model to plain values that can be stored in one table row."""
        forest = {
            name: np.asarray(value).tolist()
            for name, value in asdict(self.forest).items()
        }
        return {**asdict(self.scaler), **forest, "cut": self.cut}

    @classmethod
    def from_record(cls, record: Row) -> AnomalyModel:
        """Deserialise a model from a record produced by ``to_record``."""
        scaler = Scaler(record.features, record.means, record.deviations, record.rows)
        leaves = map(
            np.array, (record.leaves, record.lows, record.highs, record.path_lengths)
        )
        return cls(scaler, IsolationForest(*leaves, record.sample_size), record.cut)


def detect_anomalies(
    df: DataFrame,
    key_columns: Sequence[str],
    features: Sequence[str],
    settings: AnomalySettings = AnomalySettings(),
) -> tuple[DataFrame, AnomalyModel | None]:
    """Fit a model and return the scored rows and the model, which is ``None`` for empty input.

    The threshold is the exact contamination quantile of all raw scores. ``df`` is read three times.
    """
    scaler = Scaler.fit(df, features)
    if not scaler.rows:
        return _with_predictions(df, lit(0.0)), None
    scaled_df = df.withColumn("point", scaler.point())
    forest = IsolationForest.fit(scaled_df, key_columns, scaler.rows, settings)
    raw_scores_df = materialize(
        df.withColumn("raw_score", forest.raw_score(scaler.point()))
    )
    threshold = (
        compute_exact_quantiles(
            raw_scores_df, "raw_score", {"cut": settings.contamination}
        )
        .first()
        .cut
    )
    scored_df = _with_predictions(raw_scores_df, col("raw_score") - threshold).drop(
        "raw_score"
    )
    return scored_df, AnomalyModel(scaler, forest, threshold)


def compute_detection_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the total row count, anomaly count and anomaly rate."""
    row_count = count("*")
    anomaly_count = count_if(col("anomaly_flag") == UNUSUAL)
    return scored_df.agg(
        lit("isolation_forest").alias("algorithm"),
        row_count.alias("rows_analyzed"),
        anomaly_count.alias("anomaly_rows"),
        F.round(try_divide(anomaly_count, row_count) * 100, 2).alias(
            "anomaly_rate_pct"
        ),
    )


def _compute_shapley_values(
    forest: IsolationForest, baseline: list[float], point: Column
) -> Column:
    """Compute how much each feature lowers a point's score relative to the baseline.

    These are exact Shapley values: the point is scored with every subset of its features set to
    the baseline values, and a feature's marginal contributions are averaged over all permutations.
    """
    n_features = len(baseline)
    subset_masks = (np.arange(2**n_features)[:, None] >> np.arange(n_features)) % 2 == 1
    size_weights = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    weights = (
        np.where(subset_masks, -1, 1)
        * size_weights[subset_masks.sum(axis=1, keepdims=True) - subset_masks]
    )

    @arrow_udf("array<double>")
    def feature_effects(points: pa.Array) -> pa.Array:
        actual = to_matrix(points)
        scores = [
            forest.score_points(np.where(mask, actual, baseline))
            for mask in subset_masks
        ]
        return to_list_array(np.column_stack(scores) @ weights)

    return feature_effects(point)


def explain(
    scored_df: DataFrame,
    model: AnomalyModel | None,
    key_columns: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Return the feature contributions for each flagged row, ranked from largest to smallest.

    ``typical_value`` is the feature's median over all rows. A row's ``contribution`` values sum to
    the difference between the baseline score (all features at their medians) and its own score.
    """
    baseline, effects = [0.0] * len(features), lit([0.0] * len(features))
    if model:
        unpivoted_df = scored_df.fillna(0, features).unpivot(
            [], list(features), "feature", "value"
        )
        medians = dict(
            compute_exact_quantiles(
                unpivoted_df, "value", {"median": 0.5}, ["feature"]
            ).collect()
        )
        baseline = [medians[feature] for feature in features]
        effects = _compute_shapley_values(
            model.forest, model.scaler.locate(baseline), model.scaler.point()
        )

    contributions = [
        struct(
            col("effects")[index].alias("contribution"),
            lit(feature).alias("feature"),
            col(feature).cast("double").alias("value"),
            lit(baseline[index]).alias("typical_value"),
        )
        for index, feature in enumerate(features)
    ]
    total = aggregate("effects", lit(0.0), lambda acc, effect: acc + effect)
    direction = (
        when(col("part.value").isNull(), "missing")
        .when(col("part.value") > col("part.typical_value"), "high")
        .when(col("part.value") < col("part.typical_value"), "low")
        .otherwise("typical")
    )
    return (
        filter_flagged(scored_df)
        .withColumn("effects", effects)
        .select(
            "*",
            posexplode(sort_array(array(*contributions), asc=False)).alias(
                "index", "part"
            ),
        )
        .select(
            *key_columns,
            "anomaly_score",
            (col("index") + 1).alias("position"),
            "part.feature",
            "part.value",
            "part.typical_value",
            direction.alias("direction"),
            "part.contribution",
            (try_divide("part.contribution", total) * 100).alias("share_pct"),
        )
    )
