"""A reproducible regression forest for heavy-tailed amounts and large tables.

Each training row keeps its own label and is sampled individually in each tree's bootstrap.
The only preprocessing is supervised binning of the features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from transfer_atlas.models.bagging import mark_cell_starts, grow_trees
from transfer_atlas.models.binning import Thresholds, compute_split_thresholds
from transfer_atlas.models.trees import TreeBatch
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import ForecastSettings

_TREES_PER_BATCH = 8
_FIRST_PARTITION_ROWS = 10_000
_MOST_PARTITION_ROWS = 250_000
# Cells with more rows than this are salted across multiple partitions.
_HOT_CELL_ROWS = 25_000


def _get_bin_edges(thresholds: Thresholds) -> dict[str, list[float]]:
    """Map each feature's bin column name to its bin edges."""
    return {
        f"_bin_{feature}": [-math.inf, *(inner_edges or [0.0]), math.inf]
        for feature, inner_edges in thresholds.items()
    }


def _with_bins(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add a bin index column for each feature."""
    bin_cols, edges = map(list, zip(*_get_bin_edges(thresholds).items()))
    bucketizer = Bucketizer(
        splitsArray=edges, inputCols=list(thresholds), outputCols=bin_cols
    )
    return bucketizer.transform(df).select(
        *df.columns, *(col(name).cast("int") for name in bin_cols)
    )


def get_partition_count(row_count: int) -> int:
    """Return the number of training partitions, independent of cluster size.

    Each partition sends a message to every tree, which costs as much as sampling a few thousand
    rows. Partition count and size therefore grow together, up to a maximum partition size.
    """
    return math.ceil(
        max(
            math.sqrt(row_count / _FIRST_PARTITION_ROWS),
            row_count / _MOST_PARTITION_ROWS,
        )
    )


def build_training_set(
    train: DataFrame, row_count: int, thresholds: Thresholds
) -> DataFrame:
    """Return each row's ``label`` and bin indices, partitioned deterministically.

    Bootstrap sampling runs per partition, so rows are partitioned by value. Rows with the same
    bins are co-located, except in hot cells, so samples can be aggregated before the next shuffle.
    """
    bin_cols = list(_get_bin_edges(thresholds))
    binned = _with_bins(train, thresholds)
    partition_keys = [col(name) for name in bin_cols]
    if row_count > _HOT_CELL_ROWS:
        salt_counts = binned.groupBy(*bin_cols).agg(
            ceil(count("*") / _HOT_CELL_ROWS).alias("_parts")
        )
        binned = binned.join(
            broadcast(salt_counts.filter("_parts > 1")), bin_cols, "left"
        )
        partition_keys.append(pmod(xxhash64(*train.columns), "_parts"))
    return materialize(
        binned.repartition(get_partition_count(row_count), *partition_keys).select(
            "label", *bin_cols
        )
    )


@dataclass(frozen=True)
class RegressionForest:
    """A fitted forest and the range of its training labels."""

    thresholds: Thresholds
    parts: list[TreeBatch]
    lowest: float
    highest: float

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        settings: ForecastSettings,
    ) -> RegressionForest | None:
        """Fit on null-free data, scanning it up to four times. Return None if it is empty."""
        summary = train.agg(count("*"), avg(label), F.min(label), F.max(label))
        row_count, label_mean, label_min, label_max = summary.first()
        if not row_count:
            return None
        labelled = train.select(col(label).alias("label"), *features)
        thresholds = compute_split_thresholds(
            labelled, features, "label", settings.bins
        )
        num_bins = {
            name: len(edges) - 1 for name, edges in _get_bin_edges(thresholds).items()
        }
        trees = grow_trees(
            build_training_set(labelled, row_count, thresholds),
            num_bins,
            row_count,
            label_mean,
            settings,
        )
        tree_batches = [
            TreeBatch(list(batch)) for batch in batched(trees, _TREES_PER_BATCH)
        ]
        return cls(thresholds, tree_batches, label_min, label_max)

    def _estimates(self, features: pa.Array) -> pa.Array:
        bins = np.stack([column.to_numpy() for column in features.flatten()])
        order = np.lexsort(bins)
        is_cell_start = mark_cell_starts(bins.take(order, axis=1))
        cells = bins.take(order[is_cell_start], axis=1)
        totals = np.empty(len(order))
        totals[order] = sum(batch.votes(cells) for batch in self.parts)[
            is_cell_start.cumsum() - 1
        ]
        return pa.array(totals / sum(len(batch.trees) for batch in self.parts))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean prediction of all trees, in one pass without a shuffle.

        Within a batch, the trees are traversed once per distinct combination of bins.
        """

        def predict_batch(features: pa.Array) -> pa.Array:
            return self._estimates(features)

        bin_cols = list(_get_bin_edges(self.thresholds))
        prediction = arrow_udf(predict_batch, "double")(struct(*bin_cols))
        # Rounding errors can push the mean of identical extremes just outside the label range.
        clipped = greatest(least(prediction, lit(self.highest)), lit(self.lowest))
        return (
            _with_bins(df, self.thresholds)
            .withColumn(output_col, clipped)
            .drop(*bin_cols)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of squared error reduction, averaged over trees with splits."""
        num_features = len(self.thresholds)
        totals = sum(
            tree.shares(num_features) for batch in self.parts for tree in batch.trees
        )
        return dict(zip(self.thresholds, (totals / (totals.sum() or 1)).tolist()))
