"""Weighted point sets, the input format for the clustering algorithms.

A point set has the columns ``point`` (an array of doubles), ``weight`` (the number of rows at
that point) and ``draw`` (a deterministic pseudo-random number in (0, 1]).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from transfer_atlas.functions.numeric import sql_double, uniform_hash
from transfer_atlas.runtime import materialize


def build_point_set(
    df: DataFrame, key_cols: Sequence[str], seed: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows into weighted points per group, so each point is processed only once.

    ``draw`` is hashed from the row keys, which, unlike scaled values, are bit-identical across
    runs.
    """
    draw = uniform_hash(F.min(xxhash64(*key_cols)), seed=seed)
    grouped = df.groupBy(*by, "point")
    return materialize(grouped.agg(count("*").alias("weight"), draw.alias("draw")))


def _squared_distance_sql(centre: np.ndarray) -> str:
    return " + ".join(
        f"pow(point[{axis}] - {sql_double(x)}, 2)" for axis, x in enumerate(centre)
    )


def squared_distances(centres: np.ndarray) -> Column:
    """Return an array of squared distances from ``point`` to each centre."""
    return expr(f"array({', '.join(map(_squared_distance_sql, centres))})")


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to ``point``, breaking ties by lowest index."""
    candidates = (
        f"({_squared_distance_sql(c)} AS cost, {i} AS centre)"
        for i, c in enumerate(centres)
    )
    return expr(f"array_min(array({', '.join(candidates)})).centre")


def sample_coresets(
    points: DataFrame, size: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sample about ``size`` points per ``group``, reweighted to represent the whole group.

    The sampling probability is half uniform and half proportional to the weighted distance from
    the origin, which preserves rare outliers; see Bachem, Lucic and Krause, "Scalable k-Means
    Clustering via Lightweight Coresets", 2018. Assumes a small number of integer group IDs.
    """
    norm_sql = "sqrt(aggregate(point, 1e-12d, (total, x) -> total + x * x))"
    weighted = points.withColumn("pull", expr(f"weight * {norm_sql}"))
    totals = weighted.groupBy("group").agg(count("*"), F.sum("pull")).collect()
    if not totals:
        return {}
    cases = " ".join(
        f"WHEN {g} THEN 1 / {n} + pull / {sql_double(norm_sum)}"
        for g, n, norm_sum in totals
    )
    sample = (
        weighted.withColumn(
            "chance", expr(f"least(CASE `group` {cases} END * {size} / 2, 1)")
        )
        .filter("draw <= chance")
        .selectExpr("`group`", "draw", "point", "weight / chance AS weight")
        .toArrow()
        .sort_by("draw")
    )
    groups = sample["group"].to_numpy()
    weights = sample["weight"].to_numpy()
    coordinates = to_matrix(sample["point"].combine_chunks())
    return {g: (coordinates[groups == g], weights[groups == g]) for g, _, _ in totals}


def to_matrix(points: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, one row per array."""
    return points.flatten().to_numpy().reshape(len(points), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def array_sum(column: str, length: int) -> Column:
    """Return an aggregate expression that sums fixed-length arrays element-wise."""
    return expr(
        f"array({', '.join(f'sum({column}[{index}])' for index in range(length))})"
    )
