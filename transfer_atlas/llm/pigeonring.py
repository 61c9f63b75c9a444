"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
some segment starts a chain whose first l segments hold at most l * d / m differences, for every l
(Qin and Xiao, 2018). With m = d + 1 those budgets are 0, 1, 2 and so on.

The shuffle enforces the chain's prefix (its head): fingerprints share a bucket only if they agree
on its first segment, and on all but as many halves of the next ones as the budgets allow. Within a
bucket, candidate pairs are filtered by increasingly long chains before the full distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from transfer_atlas.llm.arrays import (
    expand_ranges,
    offsets_to_segment_ids,
    run_offsets,
    slice_by_size,
)
from transfer_atlas.llm.batches import whole_groups
from transfer_atlas.llm.components import EDGE_SCHEMA, edge_batch, to_star_edges
from transfer_atlas.operators.skew import join_lookup
from transfer_atlas.runtime import materialize

BLOCK_SIZE = 2048
_PAIR_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class Ring:
    """The ring of bit segments for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32:
            raise ValueError("max_distance must lie between 0 and 31")

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def halves(self, start: int, length: int) -> list[int]:
        """Return the bit masks of a chain's half segments, in order."""
        offsets = [64 * half // (2 * self.size) for half in range(2 * self.size + 1)]
        masks = [(1 << high) - (1 << low) for low, high in pairwise(offsets)]
        return (masks * 2)[2 * start : 2 * (start + length)]

    def head_for(self, n_fingerprints: int) -> int:
        """Choose how many segments to index so that unrelated fingerprints rarely share a bucket.

        A prefix of h segments gives keys of h + 1 half segments. It has at least three segments
        if the ring is large enough.
        """
        halves_needed = -(-n_fingerprints.bit_length() * self.size // 32)
        return min(self.size, 5, max(3, halves_needed - 1))

    def bucket_masks(self, prefix_length: int) -> Iterator[tuple[int, int]]:
        """Yield (start, mask) such that any pair within the prefix budgets agrees on some mask."""
        for start in range(self.size):
            halves = self.halves(start, prefix_length)
            for excluded in combinations(
                range(2 * prefix_length), self.budget(prefix_length)
            ):
                if all(
                    rank < self.budget(half // 2 + 1)
                    for rank, half in enumerate(excluded)
                ):
                    yield start, sum(halves) - sum(halves[half] for half in excluded)

    def survivors(self, starts: np.ndarray, differences: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs within budget along the chain from their start."""
        candidates = np.arange(len(differences))
        for length in range(2, self.size):
            chain_masks = [
                sum(self.halves(start, length)) for start in range(self.size)
            ]
            masked_diffs = (
                differences[candidates]
                & np.array(chain_masks, np.uint64)[starts[candidates]]
            )
            candidates = candidates[
                np.bitwise_count(masked_diffs) <= self.budget(length)
            ]
        return candidates


def _link_tiles(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each tile and emit just enough edges to connect the matches."""
    for batch in whole_groups(batches, ["start", "bucket", "tile"]):
        start, bucket, tile, block, fingerprints = (
            column.to_numpy() for column in batch.columns
        )
        tile_offsets = run_offsets(start, bucket, tile)
        block_offsets = run_offsets(start, bucket, tile, block)
        # Diagonal tiles compare each fingerprint with later ones; other tiles, with the next block.
        is_diagonal = tile >> 32 == tile & 0xFFFFFFFF
        range_starts = np.where(
            is_diagonal,
            np.arange(len(fingerprints)) + 1,
            block_offsets[1:][offsets_to_segment_ids(block_offsets)],
        )
        range_ends = tile_offsets[1:][offsets_to_segment_ids(tile_offsets)]
        edges = np.empty((0, 2), np.int64)
        for rows in slice_by_size(range_ends - range_starts, _PAIR_BATCH_SIZE):
            left, right = expand_ranges(range_starts[rows], range_ends[rows])
            left += rows.start
            differences = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            candidates = ring.survivors(start[left], differences)
            matches = candidates[
                np.bitwise_count(differences[candidates]) <= ring.max_distance
            ]
            new_edges = np.column_stack(
                [fingerprints[left[matches]], fingerprints[right[matches]]]
            )
            edges = to_star_edges(np.concatenate([edges, new_edges]))
        yield edge_batch(edges)


def _build_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Split skewed buckets into blocks and make each pair of blocks a tile, the unit of work."""
    skewed_buckets = materialize(
        entries.groupBy("start", "bucket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    n_blocks = coalesce("blocks", lit(1))
    tile = shiftleft(least("block", "other"), 32) + greatest("block", "other")
    return (
        join_lookup(entries, skewed_buckets, ["start", "bucket"], "left")
        .withColumn("block", pmod(xxhash64("fingerprint"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select("start", "bucket", tile.alias("tile"), "block", "fingerprint")
    )


def spanning_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all matching pairs.

    ``fingerprints`` is a materialized table of distinct signed ``fingerprint`` values. Not every
    pair within ``max_distance`` is returned, since near duplicates produce quadratically many.
    """
    ring = Ring(max_distance)
    masks = ring.bucket_masks(ring.head_for(fingerprints.count()))
    bucket_keys = [
        struct(
            lit(start).alias("start"),
            xxhash64(
                lit(table_id),
                col("fingerprint").bitwiseAND(int(np.uint64(mask).view(np.int64))),
            ).alias("bucket"),
        )
        for table_id, (start, mask) in enumerate(masks)
    ]
    entries = fingerprints.select("fingerprint", inline(array(*bucket_keys)))
    return (
        _build_tiles(entries, block_size)
        .repartition("start", "bucket", "tile")
        .sortWithinPartitions("bucket", "start", "tile", "block")
        .mapInArrow(partial(_link_tiles, ring), EDGE_SCHEMA)
    )
