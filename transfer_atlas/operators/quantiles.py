"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` collects a group's values in one task. Here the first scan builds
a histogram to locate the bin containing each target rank. Oversized bins are subdivided, and a
final scan sorts the values in the target bins. The result is exact, and few values are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull

from transfer_atlas.functions.numeric import log_bin
from transfer_atlas.operators.skew import BROADCAST_ROW_LIMIT
from transfer_atlas.runtime import materialize

# Bins per log unit in the first scan, and per subdivided bin in later scans.
_BINS = 256
# Each search finds the value at one of the two ranks around a quantile. ``_weight`` is that value's
# interpolation weight, and ``_rank`` is its 0-based rank within the current bin.
_SEARCH_COLUMNS = ("_quantile", "_side", "_weight", "_log_bin", "_rank")


def compute_exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    max_bin_rows: int = 1_000_000,
) -> DataFrame:
    """Return linearly interpolated quantiles, with one row per group that has a non-null value.

    ``df`` is scanned twice, and again while a target bin holds over ``max_bin_rows`` values that
    are not all equal; materialize it if it is expensive to compute. Group keys must not be null.
    """
    values = df.filter(isnotnull(column)).select(
        *by,
        col(column).cast("double").alias("_value"),
        log_bin(column, _BINS).alias("_log_bin"),
    )
    target_bins = _find_initial_bins(values, probabilities, by)
    while True:
        target_bins = materialize(target_bins)
        bin_count, largest_bin_rows = target_bins.selectExpr(
            "count(*)", "max(if(_low < _high, _rows, 0))"
        ).first()
        lookup = (
            broadcast(target_bins) if bin_count <= BROADCAST_ROW_LIMIT else target_bins
        )
        candidates = values.join(lookup, [*by, "_log_bin"]).filter(
            "_value BETWEEN _low AND _high"
        )
        if (largest_bin_rows or 0) <= max_bin_rows:
            return _interpolate(
                _refine_bins(candidates, by, col("_value")), by, list(probabilities)
            )
        sub_bin = expr(f"floor(try_divide(_value - _low, _high - _low) * {_BINS})")
        target_bins = _refine_bins(candidates, by, sub_bin)


def _build_histogram(
    values: DataFrame, by: Sequence[str], bin_col: Column | str
) -> DataFrame:
    """Return each bin's bounds (``_low``, ``_high``), count (``_rows``) and offset (``_before``)."""
    bin_stats = values.groupBy(*by, bin_col).agg(
        *map(expr, ("min(_value) AS _low", "max(_value) AS _high", "count(*) AS _rows"))
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_low"))
    return bin_stats.withColumn("_before", cumulative_count - col("_rows"))


def _find_rank_bin(histogram: DataFrame) -> DataFrame:
    local_ranks = histogram.withColumn("_rank", expr("_rank - _before")).drop("_before")
    return local_ranks.filter("_rank >= 0 AND _rank < _rows")


def _find_initial_bins(
    values: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Find the log bin of each target rank. The range of a double bounds the bins per group."""
    # Use decimal literals so that a position such as 0.03 * 100 is an exact integer.
    targets_sql = ", ".join(
        f"('{name}', {side}, {probability}BD * (_count - 1))"
        for name, probability in probabilities.items()
        for side in (0, 1)
    )
    candidates = (
        _build_histogram(values, by, "_log_bin")
        .withColumn("_count", F.sum("_rows").over(Window.partitionBy(*by)))
        .selectExpr(
            "*", f"inline(array({targets_sql})) AS (_quantile, _side, _position)"
        )
        .withColumn("_rank", expr("bigint(_position) + _side"))
    )
    weight = expr("double(if(_side = 1, _position % 1, 1 - _position % 1))")
    weighted = _find_rank_bin(candidates).withColumn("_weight", weight)
    return weighted.filter("_weight > 0").drop("_count", "_position")


def _refine_bins(
    candidates: DataFrame, by: Sequence[str], bin_col: Column
) -> DataFrame:
    """Subdivide each target bin by ``bin_col`` and keep the sub-bin containing the target rank."""
    return _find_rank_bin(
        _build_histogram(candidates, [*by, *_SEARCH_COLUMNS], bin_col.alias("_bin"))
    ).drop("_bin")


def _interpolate(
    rank_values: DataFrame, by: Sequence[str], names: list[str]
) -> DataFrame:
    def build_quantile_expr(name: str) -> Column:
        value = f"if(_quantile = '{name}', _low, NULL)"
        return expr(
            f"if(min({value}) = max({value}), min({value}), sum({value} * _weight))"
        )

    return rank_values.groupBy(*by).agg(
        *(build_quantile_expr(name).alias(name) for name in names)
    )
