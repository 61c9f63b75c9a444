"""Connected components of a graph with 64-bit node ids, using iterative graph contraction."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, least

from transfer_atlas.operators.skew import join_lookup
from transfer_atlas.sources.scratch import ScratchTables

EDGE_SCHEMA = "a long, b long"
_EDGE_BATCH_SIZE = 1_000_000


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return a (node, root) edge per non-root node, where root is its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.column_stack([nodes, nodes[parent]])[parent != np.arange(len(nodes))]


def edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert an array of node pairs to a record batch matching ``EDGE_SCHEMA``."""
    return pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def _sparsify_edges(
    xor_mask: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs rooted at the smallest XOR-masked node ids."""
    buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, np.column_stack([batch["a"], batch["b"]]) ^ xor_mask]
        )
        if len(buffer) >= _EDGE_BATCH_SIZE:
            yield edge_batch(to_star_edges(buffer) ^ xor_mask)
            buffer = buffer[:0]
    yield edge_batch(to_star_edges(buffer) ^ xor_mask)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node`` linked to another by an edge ``a``, ``b``.

    Each iteration randomly reorders the nodes, labels each with the minimum of itself and its
    neighbours, and merges nodes that share a label. The graph shrinks by a constant factor on
    average, regardless of its diameter. A label is the id of a node in the component.
    """
    # Write each iteration to a table, because size estimates would compound across checkpoints.
    rng = random.Random(0)
    levels = []
    scratch = ScratchTables()
    while True:
        xor_mask = rng.getrandbits(63)
        edges = scratch.store(
            edges.distinct().mapInArrow(partial(_sparsify_edges, xor_mask), EDGE_SCHEMA)
        )
        scratch.keep_only(edges, *levels)
        if edges.isEmpty():
            break
        min_rank = least(col("a").bitwiseXOR(xor_mask), col("b").bitwiseXOR(xor_mask))
        node_labels = scratch.store(
            edges.select(
                explode(array("a", "b")).alias("node"), min_rank.alias("first")
            )
            .groupBy("node")
            .agg(
                F.min("first").bitwiseXOR(xor_mask).alias("label"),
                count("*").alias("count"),
            )
        )
        levels.append(node_labels)
        label_lookup = node_labels.drop("count")
        # Each pass relabels the first endpoint, then swaps the endpoints.
        for _ in range(2):
            joined = join_lookup(
                edges.toDF("node", "other"), label_lookup, ["node"], loads=node_labels
            )
            edges = joined.select("other", "label").toDF("a", "b")
        edges = edges.filter(col("a") != col("b"))

    if not levels:
        return edges.toDF("node", "label")
    labels = levels.pop()
    for level in reversed(levels):
        final_labels = labels.drop("count").toDF("label", "final")
        joined = join_lookup(level.drop("count"), final_labels, ["label"], "left")
        labels = scratch.store(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
    scratch.keep_only(labels)
    return labels.drop("count")
