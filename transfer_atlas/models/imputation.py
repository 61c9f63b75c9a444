"""Imputation of missing totals with a two-way fixed effects model.

Fits ``log(total) = territory effect + year effect`` by least squares. Demeaning by territory
eliminates the territory effects and leaves one equation per year, which Spark aggregates over all
territories. The system is sparse because a year is only linked to years observed for the same
territory. It is solved by conjugate gradients with no further pass over the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    log,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from transfer_atlas.operators.annual import ANNUAL_KEY
from transfer_atlas.operators.skew import broadcast_if_small
from transfer_atlas.runtime import materialize

# A longer series connects its years through a synthetic hub node. This gives the same solution
# as pairwise edges but needs only one edge per year.
_MAX_DIRECT_SERIES_LENGTH = 32
_RESIDUAL_TOLERANCE = 1e-14


def _build_year_edges(observations_df: DataFrame) -> pa.Table:
    """Build weighted edges from year ``a`` to ``b``, a co-observed year or a hub node."""
    # Most territories are observed in the same years, so they are counted by pattern first.
    patterns_df = (
        observations_df.groupBy("territory_id")
        .agg(sort_array(collect_list(struct("year", "rows"))).alias("series"))
        .groupBy("series")
        .count()
        .withColumn(
            "all_rows",
            expr("aggregate(series, 0L, (total, seen) -> total + seen.rows)"),
        )
    )
    # Offset hub IDs so that they cannot collide with a year.
    hub_id = shiftrightunsigned(xxhash64("series"), 2) + 2**32
    hub = struct(hub_id.alias("year"), col("all_rows").alias("rows"))
    neighbours = when(size("series") > _MAX_DIRECT_SERIES_LENGTH, array(hub))
    return (
        patterns_df.withColumn("partners", coalesce(neighbours, "series"))
        .withColumn("a", explode("series"))
        .withColumn("b", explode("partners"))
        .filter("a.year < b.year")
        .groupBy(col("a.year").cast("long").alias("a"), col("b.year").alias("b"))
        .agg(expr("sum(count * (a.rows * b.rows / all_rows)) AS weight"))
        .toArrow()
        .sort_by([("a", "ascending"), ("b", "ascending")])
    )


def _find_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _solve_effects(
    src: np.ndarray,
    dst: np.ndarray,
    weights: np.ndarray,
    anchors: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve the graph Laplacian system by preconditioned conjugate gradients, with anchors at 0."""

    def sum_by_node(values: np.ndarray, sign: int) -> np.ndarray:
        return np.bincount(src, values, len(rhs)) + sign * np.bincount(
            dst, values, len(rhs)
        )

    diagonal = sum_by_node(weights, 1) + anchors
    effects, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > initial_error * _RESIDUAL_TOLERANCE**2:
        matvec = sum_by_node(weights * (direction[src] - direction[dst]), -1)
        matvec = matvec + anchors * diagonal * direction
        step = error / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    return effects


def _estimate_year_effects(df: DataFrame) -> DataFrame:
    """Estimate each observed year's effect relative to the first year of its component."""
    window = Window.partitionBy("territory_id")
    mean = F.sum("log_sum").over(window) / F.sum("rows").over(window)
    demeaned_df = df.withColumn("deviation", col("log_sum") - col("rows") * mean)
    years, totals = map(
        np.asarray, demeaned_df.groupBy("year").sum("deviation").toArrow().columns
    )
    *endpoints, weights = map(np.asarray, _build_year_edges(df).columns)
    nodes = np.union1d(years, endpoints[1])
    (src, dst), idx = nodes.searchsorted(endpoints), nodes.searchsorted(years)
    components = _find_connected_components(src, dst, len(nodes))
    rhs = np.bincount(idx, totals, len(nodes))
    effects = _solve_effects(
        src, dst, weights, components == np.arange(len(nodes)), rhs
    )
    table = pa.table(
        {"year": years, "year_effect": effects[idx], "linked_set": components[idx]}
    )
    return df.sparkSession.createDataFrame(table)


def impute_totals(annual_df: DataFrame) -> DataFrame:
    """Return an estimate for each annual row with a null total, fitted on all positive totals.

    The estimate is null if the territory and the year are not in the same connected component.
    """
    total = col("total_value")
    totals_df = materialize(annual_df.select(*ANNUAL_KEY, total))
    # Aggregate to one row per territory and year, even if it reported under multiple names.
    observations_df = materialize(
        totals_df.filter(total > 0)
        .groupBy("territory_id", "year")
        .agg(count("*").alias("rows"), F.sum(log(total)).alias("log_sum"))
    )
    year_effects_df = broadcast_if_small(_estimate_year_effects(observations_df))
    territory_effects_df = (
        observations_df.join(year_effects_df, "year")
        .groupBy("territory_id")
        .agg(
            F.sum("rows").alias("observations"),
            expr("sum(log_sum - rows * year_effect) / sum(rows)").alias("level"),
            F.max("linked_set").alias("own_set"),
        )
    )
    estimate = expr("if(linked_set = own_set, exp(level + year_effect), NULL)")
    return (
        totals_df.filter(total.isNull())
        .join(territory_effects_df, "territory_id", "left")
        .join(year_effects_df, "year", "left")
        .select(*ANNUAL_KEY, "observations", estimate.alias("imputed_value"))
        .fillna({"observations": 0})
    )
