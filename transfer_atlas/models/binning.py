"""Supervised binning to select candidate split thresholds for regression trees.

MLlib uses equal-frequency binning with the same number of bins for every feature. That gives
noisy features as many thresholds as informative ones, and groups together the few outliers that
cause most of the squared error. This module aggregates label statistics per feature in one scan
and allocates a fixed bin budget to the ranges where the label varies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from transfer_atlas.functions.numeric import log_bin

# Histogram buckets per unit on the signed log scale. Integer features use a grid fine enough to
# distinguish consecutive years.
_GRID, _WHOLE_NUMBER_GRID = 256, 4096
# Features with at most this many buckets, such as the year, get one bin per bucket.
_LOW_CARDINALITY_STEPS = 32
# Number of bins for a feature with no predictive power on its own.
_MIN_BINS = 8

Thresholds = dict[str, list[float]]


class _CumulativeHistogram:
    """Cumulative row counts and centred label sums at each bucket edge of a feature.

    Edge 0 precedes the first bucket and the final edge follows the last bucket.
    """

    def __init__(self, rows: np.ndarray, sums: np.ndarray) -> None:
        self.steps = len(rows)
        self.rows = np.append(0.0, rows.cumsum())
        self.sums = np.append(0.0, (sums - rows * (sums.sum() / rows.sum())).cumsum())

    def _gains(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the squared error reduction from fitting a separate mean to each interval."""
        row_counts = np.maximum(self.rows[ends] - self.rows[starts], 1)
        return (self.sums[ends] - self.sums[starts]) ** 2 / row_counts

    def _even_borders(self, num_bins: int) -> np.ndarray:
        return np.unique(
            self.rows.searchsorted(np.linspace(0, self.rows[-1], num_bins + 1))
        )

    def strength(self) -> float:
        """Return the feature's univariate gain, using coarse bins to avoid overfitting."""
        edges = self._even_borders(_MIN_BINS)
        return float(self._gains(edges[:-1], edges[1:]).sum())

    def inner_borders(self, num_bins: int) -> np.ndarray:
        """Select interior bin edges: half by equal frequency, the rest greedily by gain."""
        inner = np.arange(1, self.steps)
        if self.steps <= max(num_bins, _LOW_CARDINALITY_STEPS):
            return inner
        edges = self._even_borders(num_bins // 2)
        for _ in range(num_bins + 1 - len(edges)):
            insert_idx = edges.searchsorted(inner)
            start = edges[insert_idx - 1]
            end = edges[insert_idx]
            gains = (
                self._gains(start, inner)
                + self._gains(inner, end)
                - self._gains(start, end)
            )
            edges = np.union1d(edges, inner[gains.argmax()])
        return edges[1:-1]


def _truncate_precision(sums: np.ndarray) -> np.ndarray:
    """Round off the least significant digits, which depend on summation order."""
    mantissas, exponents = np.frexp(sums)
    return np.ldexp(mantissas.round(7), exponents)


def compute_split_thresholds(
    train_df: DataFrame, features: Sequence[str], label_col: str, bin_budget: int
) -> Thresholds:
    """Return ascending split thresholds per feature for a non-empty DataFrame without nulls.

    About ``bin_budget`` bins are allocated in proportion to each feature's univariate gain, which
    is measured on the log of the label so that a single outlier cannot dominate. The size of the
    collected histogram is bounded by the range of a double, regardless of the row count.
    """
    integer_cols = [
        name for name, dtype in train_df.dtypes if dtype in ("int", "bigint")
    ]
    bucket = when(
        col("feature").isin(integer_cols), log_bin("value", _WHOLE_NUMBER_GRID)
    )
    bucket_stats = (
        train_df.unpivot(
            col(label_col).alias("label"), list(features), "feature", "value"
        )
        .groupBy("feature", bucket.otherwise(log_bin("value", _GRID)).alias("step"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("rows"),
            F.sum("label").alias("sums"),
            F.sum(log_bin("label", _GRID)).alias("log_sums"),
        )
        .toArrow()
        .to_pandas()
        .sort_values("step")
    )
    histograms, gains, midpoints = {}, {}, {}
    for feature, stats in bucket_stats.groupby("feature"):
        counts = stats["rows"].to_numpy()
        histograms[feature] = _CumulativeHistogram(
            counts, _truncate_precision(stats["sums"].to_numpy())
        )
        log_histogram = _CumulativeHistogram(counts, stats["log_sums"].to_numpy())
        gains[feature] = (
            log_histogram.strength() if len(counts) > _LOW_CARDINALITY_STEPS else 0.0
        )
        midpoints[feature] = (
            stats["high"].to_numpy()[:-1] / 2 + stats["low"].to_numpy()[1:] / 2
        )
    thresholds = {}
    for feature in features:
        share = gains[feature] / (sum(gains.values()) or 1)
        edges = histograms[feature].inner_borders(
            max(round(bin_budget * share), _MIN_BINS)
        )
        thresholds[feature] = list(
            filter(math.isfinite, midpoints[feature][edges - 1].tolist())
        )
    return thresholds
