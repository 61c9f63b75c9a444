"""Exact k-nearest-neighbour search without an all-pairs comparison.

The space is recursively partitioned into a tree of cells with roughly equal row counts. Searching
a point's own cell gives an upper bound on the distance to its neighbours. A top-down traversal
then selects only the other cells whose bounding boxes fall within that search radius.

A single territory ID with many names can fill entire cells. Its points get their search radius
from the closest ancestor with enough other IDs, and skip boxes that contain only their own ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from transfer_atlas.functions.numeric import uniform_hash
from transfer_atlas.models.points import to_matrix
from transfer_atlas.operators.annual import TERRITORY_KEY
from transfer_atlas.operators.skew import broadcast_if_small, join_lookup
from transfer_atlas.runtime import materialize

_FAN_OUT = 4
# Number of pairwise distances a task holds in memory at once.
_BLOCK_SIZE = 100_000
# Cells with more query points than this are replicated across tasks.
_VISITORS_PER_TASK = 100_000
_INDEXED_POINT_COLUMNS = [*TERRITORY_KEY, "point", "cell"]
_MATCHES_SCHEMA = (
    "territory_id bigint, territory_name string, point array<double>, cell bigint, "
    "peers array<struct<distance: double, peer_id: bigint, peer_name: string>>"
)


def _split_cells(cells: DataFrame, dimensions: int) -> DataFrame:
    """Split each cell at the quantiles of the axis with the widest interquartile range."""
    quantiles = ", ".join(str(i / _FAN_OUT) for i in range(1, _FAN_OUT))
    candidates = []
    for axis in range(dimensions):
        cuts = f"percentile_approx(point[{axis}] + nudge, array({quantiles}), 200)"
        # The standard deviation breaks ties when duplicate points collapse the quantiles.
        width = (
            f"array_max({cuts}) - array_min({cuts}) + stddev_pop(point[{axis}]) / 100"
        )
        candidates.append(
            expr(f"struct({width} AS width, {axis} AS axis, {cuts} AS cuts)")
        )
    splits = cells.groupBy("cell").agg(array_max(array(*candidates)).alias("split"))
    above_cut = (
        f"int(point[split.axis] + nudge > split.cuts[{i}])" for i in range(_FAN_OUT - 1)
    )
    child = expr(f"cell * {_FAN_OUT} + {' + '.join(above_cut)}")
    return (
        cells.join(broadcast_if_small(splits), "cell")
        .withColumn("cell", child)
        .drop("split")
    )


def _append_nearest_peers(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    """Append each query point's nearest candidates from other territories, sorted by distance."""
    ids = candidates["territory_id"]
    names = candidates["territory_name"]
    axes = to_matrix(candidates["point"]).T.copy()
    step = max(_BLOCK_SIZE // len(candidates), 1)
    points = to_matrix(queries["point"])
    query_ids = queries["territory_id"].to_numpy()
    nearest = np.empty((len(points), count), int)
    nearest_sq_dist = np.empty((len(points), count))
    for block in (slice(start, start + step) for start in range(0, len(points), step)):
        sq_dist = sum(
            (x[:, None] - axis) ** 2 for x, axis in zip(points[block].T, axes)
        )
        sq_dist[query_ids[block, None] == ids.to_numpy()] = np.inf
        for rank in range(count):
            nearest[block, rank] = sq_dist.argmin(axis=1)
            selected = np.arange(len(sq_dist)), nearest[block, rank]
            nearest_sq_dist[block, rank], sq_dist[selected] = sq_dist[selected], np.inf
    found = np.isfinite(nearest_sq_dist)
    peers = pa.StructArray.from_arrays(
        [
            np.sqrt(nearest_sq_dist[found]),
            ids.take(nearest[found]),
            names.take(nearest[found]),
        ],
        ["distance", "peer_id", "peer_name"],
    )
    offsets = np.append(0, found.sum(axis=1).cumsum()).astype(np.int32)
    return queries.select(_INDEXED_POINT_COLUMNS).append_column(
        "peers", pa.ListArray.from_arrays(offsets, peers)
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices, splitting wherever ``copy`` or ``turn`` changes."""
    for batch in batches:
        key_changed = np.diff([batch["copy"], batch["turn"]], prepend=-1).any(axis=0)
        starts = np.flatnonzero(key_changed).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _search_cells(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Find each query point's nearest peers within its target cell.

    The ``turn`` sort key puts a cell's few candidates (even) just before its queries (odd), so a
    task buffers only the candidates and streams any number of queries. In both inputs, ``copy``
    identifies the cell replica that a row belongs to.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, sort_key), chunks in groupby(
            _runs(batches), lambda b: (b["copy"][0], b["turn"][0])
        ):
            if sort_key.as_py() % 2 == 0:
                cell_candidates = pa.concat_batches(chunks).sort_by(
                    [(c, "ascending") for c in TERRITORY_KEY]
                )
            else:
                yield from (
                    _append_nearest_peers(chunk, cell_candidates, count)
                    for chunk in chunks
                )

    combined = candidates.selectExpr(
        *_INDEXED_POINT_COLUMNS, "copy", "2 * cell AS turn"
    ).unionByName(
        queries.selectExpr(*_INDEXED_POINT_COLUMNS, "copy", "2 * cell + 1 AS turn")
    )
    partitioned = combined.repartition("cell", "copy").sortWithinPartitions(
        "copy", "turn"
    )
    return partitioned.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _search_evenly(queries: DataFrame, cells: DataFrame, count: int) -> DataFrame:
    """Run ``_search_cells``, salting hot cells to reduce skew. Scans ``queries`` twice."""
    num_replicas = ceil(col("count") / _VISITORS_PER_TASK).cast("int")
    query_counts = materialize(
        queries.groupBy("cell").count().withColumn("copies", num_replicas)
    )
    with_counts = join_lookup(queries, query_counts, ["cell"], loads=query_counts)
    return _search_cells(
        with_counts.withColumn("copy", pmod(F.hash(*TERRITORY_KEY), col("copies"))),
        cells.join(query_counts, "cell").withColumn(
            "copy", expr("explode(sequence(0, copies - 1))")
        ),
        count,
    )


def _estimate_search_radius(
    queries: DataFrame, cells: DataFrame, levels: int, count: int
) -> DataFrame:
    """Set the search radius (``reach``) for queries with too few peers in their own cell.

    Each box keeps one representative point for each of its first ``count`` + 1 territory IDs. At
    least ``count`` of them are valid peers, so the furthest bounds the distance to the neighbours.
    """
    distance = "sqrt(aggregate(zip_with(point, other, (a, b) -> a - b), 0d, (s, d) -> s + d * d))"
    # Pad the radius so that the furthest point itself is included.
    radius = expr(
        f"array_max(transform(named, other -> {distance})) * (1 + 1e-9) + 1e-300d"
    )
    id_rank = row_number().over(Window.partitionBy("box").orderBy("territory_id"))
    representatives = cells.withColumnRenamed("cell", "box")
    queries = queries.withColumn("box", col("home"))
    parent = floor(col("box") / _FAN_OUT)
    for _ in range(levels):
        representatives = materialize(
            representatives.groupBy(parent.alias("box"), "territory_id")
            .agg(F.min("point").alias("point"))
            .withColumn("place", id_rank)
            .filter(col("place") <= count + 1)
        )
        boxes = representatives.groupBy("box").agg(collect_list("point").alias("named"))
        eligible_boxes = materialize(boxes.filter(size("named") > count))
        queries = join_lookup(
            queries.withColumn("box", parent), eligible_boxes, ["box"], "left"
        )
        queries = materialize(
            queries.withColumn("reach", least("reach", radius)).drop("named")
        )
    return queries.drop("box").fillna({"reach": math.inf})


def _find_cells_within_radius(
    queries: DataFrame, cells: DataFrame, levels: int, dimensions: int
) -> DataFrame:
    """Pair each query with cells that have other territories and a bounding box within ``reach``."""
    axes = range(dimensions)
    gaps = (f"greatest(low[{a}] - point[{a}], point[{a}] - high[{a}], 0)" for a in axes)
    within_radius = expr(
        f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)}) < reach"
    )
    has_other_ids = expr("first_code != territory_id OR last_code != territory_id")
    id_bounds = [
        F.min("first_code").alias("first_code"),
        F.max("last_code").alias("last_code"),
    ]
    corners = [
        array(*(agg_fn(col(name)[axis]) for axis in axes)).alias(name)
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    extents = cells.select("cell", "point", "point", "territory_id", "territory_id")
    boxes_by_level = []
    boxes = extents.toDF("cell", "low", "high", "first_code", "last_code")
    for _ in range(levels):
        boxes_by_level.append(
            broadcast_if_small(boxes.groupBy("cell").agg(*corners, *id_bounds))
        )
        boxes = boxes_by_level[-1].withColumn("cell", floor(col("cell") / _FAN_OUT))

    query_cells = queries.withColumn("cell", lit(0).cast("long"))
    first_child = col("cell") * _FAN_OUT
    for level_boxes in reversed(boxes_by_level):
        children = explode(sequence(first_child, first_child + (_FAN_OUT - 1)))
        query_cells = query_cells.withColumn("cell", children).join(level_boxes, "cell")
        query_cells = query_cells.filter(within_radius & has_other_ids).drop(
            *level_boxes.columns[1:]
        )
    return query_cells


def find_nearest_peers(
    points: DataFrame, count: int = 5, cell_rows: int = 2000
) -> DataFrame:
    """Find the ``count`` nearest rows from other territories for each row's ``point``.

    The search is exact. Ties for the last position may be broken arbitrarily.
    """
    # Jitter spreads identical coordinates across cells. It only affects cell assignment;
    # bounding boxes and distances use the original coordinates.
    jitter = (uniform_hash(*TERRITORY_KEY, seed=0) * 1e-6).alias("nudge")
    cells = materialize(
        points.select(*TERRITORY_KEY, "point", jitter, expr("0L AS cell"))
    )
    row_count, dimensions = cells.agg(F.count("*"), F.max(size("point"))).first()
    levels = math.ceil(math.log(max(row_count / cell_rows, 1), _FAN_OUT))
    for _ in range(levels):
        cells = materialize(_split_cells(cells, dimensions))

    unsalted = cells.withColumn("copy", lit(0))
    matches = _search_cells(unsalted, unsalted, count)
    if levels:
        matches = materialize(matches)
        radius = get("peers", count - 1)["distance"]
        queries = (
            matches.withColumnRenamed("cell", "home")
            .withColumn("reach", radius)
            .drop("peers")
        )
        if not (missing_radius := queries.filter("reach IS NULL")).isEmpty():
            with_radius = _estimate_search_radius(missing_radius, cells, levels, count)
            queries = queries.dropna(subset="reach").unionByName(with_radius)
        query_cells = _find_cells_within_radius(queries, cells, levels, dimensions)
        cross_cell_queries = query_cells.filter(col("cell") != col("home"))
        matches = matches.unionByName(_search_evenly(cross_cell_queries, cells, count))

    nearest_first = Window.partitionBy(*TERRITORY_KEY).orderBy(
        "distance", "peer_id", "peer_name"
    )
    return (
        matches.select(*TERRITORY_KEY, inline("peers"))
        .withColumn("position", row_number().over(nearest_first))
        .filter(col("position") <= count)
        .select(*TERRITORY_KEY, "position", "peer_id", "peer_name", "distance")
    )
