"""Find the first occurrence of every word k-mer in a corpus without creating a row per k-mer.

Texts are range-partitioned by id into blocks, and k-mers are hash-partitioned into buckets. Each
block sends one lookup request of about seven bytes per distinct k-mer, so even the most frequent
k-mer adds only one entry per block to its bucket. The bucket responds with two flag bits per
request, and sends the first occurrence only to later blocks. The rest is resolved within each
block.

Longer k-mers need a second pass. They can only repeat if all the short k-mers they contain repeat,
so only those candidates are looked up.

K-mers are identified by their bucket and 32 more hash bits, so a collision occasionally gives two
different k-mers the same first occurrence. Equal k-mers always get the same one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, octet_length, pmod, xxhash64

from transfer_atlas.llm.arrays import sizes_to_offsets, mix64, run_offsets, utf8_bytes
from transfer_atlas.llm.expressions import sanitised_text

# With any odd base, a k-mer's polynomial hash can be computed as a difference of prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15
_SEED_DTYPE = np.dtype([("seed", "<u4"), ("id_step", "<i8"), ("x", "<i4")])
_OCCURRENCE_DTYPE = np.dtype([("doc_id", "<i8"), ("x", "<i4")])
_SAMPLES_PER_BLOCK = 32


class Matches(NamedTuple):
    """Matches of ``size`` words at ``x`` in a text of length ``words`` and ``y`` in its source."""

    doc_id: np.ndarray
    version: np.ndarray
    source_doc_id: np.ndarray
    x: np.ndarray
    y: np.ndarray
    size: np.ndarray
    words: np.ndarray

    @property
    def pair(self) -> tuple[np.ndarray, ...]:
        """The key columns that identify the text and its source."""
        return self[:3]

    def take(self, rows: np.ndarray) -> Matches:
        """Select matches by row index or boolean mask."""
        return Matches(*(column[rows] for column in self))


class _Kmers(NamedTuple):
    """Positions of a block's distinct k-mers in request order, and of duplicates (``again``)."""

    size: int
    bucket: np.ndarray
    seed: np.ndarray
    first: np.ndarray
    again: np.ndarray
    original: np.ndarray


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each segment of records, byte-shuffled for better compression."""
    data = records.view(np.uint8).reshape(-1, records.itemsize)
    parts = [
        data[start:end].T.copy().tobytes() for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(parts, pa.binary())


def _unpack_records(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise all segments and return the concatenated records and the segment offsets."""
    parts = [
        np.frombuffer(row, np.uint8).reshape(dtype.itemsize, -1)
        for row in column.to_pylist()
    ]
    data = np.hstack([np.empty((dtype.itemsize, 0), np.uint8), *parts])
    return data.T.ravel().view(dtype), sizes_to_offsets(
        [part.shape[1] for part in parts]
    )


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes and the index of each one's first occurrence."""
    # Store row indices in the low bits of the hashes to avoid an argsort over all rows.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    same_prefix = np.zeros(len(sort_keys) + 1, bool)
    same_prefix[1:-1] = sort_keys[1:] ^ sort_keys[:-1] <= index_mask
    rows = (sort_keys[same_prefix[1:] | same_prefix[:-1]] & index_mask).view(np.int64)
    rows = rows[np.argsort(hashes[rows], kind="stable")]
    offsets = run_offsets(hashes[rows])
    first_rows = rows[offsets[:-1]].repeat(np.diff(offsets))
    return rows[rows != first_rows], first_rows[rows != first_rows]


class _Block:
    """A block's deduplicated texts, concatenated in ``(doc_id, version)`` order."""

    def __init__(self, texts: pa.Table, buckets: int) -> None:
        self._number = texts["block"][0]
        self._buckets = buckets
        texts = texts.sort_by([("doc_id", "ascending"), ("version", "ascending")])
        keys = [texts[name].to_numpy() for name in ("doc_id", "version")]
        distinct_rows = run_offsets(*keys)[:-1]
        data, offsets = utf8_bytes(texts["codes"].take(distinct_rows).combine_chunks())
        offsets = offsets // 4
        counts = np.diff(offsets)
        positions = np.arange(offsets[-1], dtype=np.int32)
        self.doc_id, self.version = (key[distinct_rows].repeat(counts) for key in keys)
        self.x = positions - offsets[:-1].astype(np.int32).repeat(counts)
        self.words_left = offsets[1:].astype(np.int32).repeat(counts) - positions
        self._powers, inverse_powers = (
            np.cumprod(np.full(len(positions), b, np.uint64))
            for b in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        codes = mix64(data.view(np.uint32) + np.uint64(1))
        self._sums = np.append(np.uint64(0), np.cumsum(codes * inverse_powers))

    def _kmers(self, positions: np.ndarray, k: int) -> _Kmers:
        hashes = mix64(
            (self._sums[k:][positions] - self._sums[positions])
            * self._powers[positions]
        )
        duplicates, originals = _find_duplicate_hashes(hashes)
        buckets = ((hashes >> 32) * self._buckets >> 32 << 32).view(np.int64)
        sort_keys = np.delete(buckets | np.arange(len(positions)), duplicates)
        sort_keys.sort()
        first_rows = sort_keys & 0xFFFFFFFF
        seeds = hashes.astype(np.uint32)[first_rows]
        return _Kmers(
            k,
            sort_keys >> 32,
            seeds,
            positions[first_rows],
            positions[duplicates],
            positions[originals],
        )

    def kmers(self, k: int) -> _Kmers:
        """Return all k-mers in the block."""
        return self._kmers(np.flatnonzero(self.words_left >= k), k)

    def longer_kmers(self, positions: np.ndarray, k: int, long_k: int) -> _Kmers:
        """Return the windows of ``long_k`` words whose k-mers all start at sorted ``positions``."""
        ends = positions[long_k - k :]
        starts = positions[: len(ends)]
        is_covered = (ends - starts == long_k - k) & (self.words_left[starts] >= long_k)
        return self._kmers(starts[is_covered], long_k)

    def offers(self, kmers: _Kmers) -> pa.Table:
        """Build one request row per bucket, with the block's first occurrences in text order."""
        offsets = run_offsets(kmers.bucket)
        doc_ids = self.doc_id[kmers.first]
        records = np.empty(len(doc_ids), _SEED_DTYPE)
        starts = offsets[:-1]
        records["seed"], records["x"] = kmers.seed, self.x[kmers.first]
        records["id_step"] = np.diff(doc_ids, prepend=0)
        records["id_step"][starts] = doc_ids[starts]
        key_columns = {
            "size": np.full(len(starts), kmers.size, np.int32),
            "bucket": kmers.bucket[starts].astype(np.int32),
            "asker": pa.repeat(self._number, len(starts)),
        }
        return pa.table({**key_columns, "occurrences": _pack_records(records, offsets)})

    def repeated(
        self, kmers: _Kmers, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of k-mers repeated in the corpus, and their first occurrences."""
        responses = responses.filter(pc.equal(responses["size"], kmers.size)).sort_by(
            "bucket"
        )
        flags = responses["flags"].to_pylist()
        counts = np.diff(run_offsets(kmers.bucket))
        bits = [
            np.unpackbits(
                np.frombuffer(row, np.uint8).reshape(2, -1), axis=1, count=count
            )
            for row, count in zip(flags, counts, strict=True)
        ]
        in_other_block, in_earlier_block = np.hstack(
            [np.empty((2, 0), np.uint8), *bits]
        ).astype(bool)
        is_repeated = np.zeros(len(self.x), bool)
        is_repeated[kmers.first[in_other_block]] = is_repeated[kmers.again] = (
            is_repeated[kmers.original]
        ) = True
        positions = np.flatnonzero(is_repeated)
        row_index = np.empty(len(is_repeated), np.int32)
        row_index[positions] = np.arange(len(positions))
        first_seen = np.empty(len(positions), _OCCURRENCE_DTYPE)
        remote_rows = row_index[kmers.first[in_earlier_block]]
        remote_occurrences, _ = _unpack_records(
            responses["occurrences"], _OCCURRENCE_DTYPE
        )
        for name, values in (
            ("doc_id", self.doc_id[positions]),
            ("x", self.x[positions]),
        ):
            values[remote_rows] = remote_occurrences[name]
            values[row_index[kmers.again]] = values[row_index[kmers.original]]
            first_seen[name] = values
        return positions, first_seen

    def matches(
        self, positions: np.ndarray, first_seen: np.ndarray, sizes: np.ndarray
    ) -> Matches:
        """Pair each position with the first occurrence of its k-mer."""
        pair = (self.doc_id[positions], self.version[positions], first_seen["doc_id"])
        x = self.x[positions]
        return Matches(*pair, x, first_seen["x"], sizes, x + self.words_left[positions])


def _resolve_first_occurrences(requests: pa.Table) -> pa.Table:
    requests = requests.sort_by("asker")
    records, offsets = _unpack_records(requests["occurrences"], _SEED_DTYPE)
    # Blocks are ordered by document id, so the first request for a k-mer is its first occurrence.
    duplicates, originals = _find_duplicate_hashes(
        records["seed"].astype(np.uint64) << 32
    )
    flags = np.zeros((2, len(records)), bool)
    first_rows = np.empty(len(records), np.int32)
    flags[:, duplicates] = flags[0, originals] = True
    first_rows[duplicates] = originals
    sorted_duplicates = np.flatnonzero(flags[1])
    first_rows = first_rows[sorted_duplicates]
    id_sums = sizes_to_offsets(records["id_step"])
    first_seen = np.empty(len(sorted_duplicates), _OCCURRENCE_DTYPE)
    first_seen["doc_id"] = (
        id_sums[first_rows + 1]
        - id_sums[offsets[:-1]].repeat(np.diff(offsets))[first_rows]
    )
    first_seen["x"] = records["x"][first_rows]
    bits = [
        np.packbits(flags[:, start:end], axis=1).tobytes()
        for start, end in pairwise(offsets)
    ]
    return (
        requests.drop_columns("occurrences")
        .append_column(
            "occurrences",
            _pack_records(first_seen, sorted_duplicates.searchsorted(offsets)),
        )
        .append_column("flags", pa.array(bits, pa.binary()))
    )


def _build_matches(
    block: _Block, k: int, long_k: int, responses: pa.Table
) -> tuple[Matches, Matches]:
    positions, first_seen = block.repeated(block.kmers(k), responses)
    sizes = np.full(len(positions), k, np.int32)
    short_matches = block.matches(positions, first_seen.copy(), sizes.copy())
    if long_k > k:
        starts, long_first_seen = block.repeated(
            block.longer_kmers(positions, k, long_k), responses
        )
        in_earlier_doc = long_first_seen["doc_id"] < block.doc_id[starts]
        rows = positions.searchsorted(starts[in_earlier_doc])
        first_seen[rows], sizes[rows] = long_first_seen[in_earlier_doc], long_k
    return short_matches, block.matches(positions, first_seen, sizes).take(
        first_seen["doc_id"] < short_matches.doc_id
    )


def compute_block_boundaries(docs: DataFrame, block_bytes: int) -> np.ndarray:
    """Return sorted ids that partition the corpus into blocks of about ``block_bytes`` of text.

    Texts are sampled in proportion to their length, and only the few sampled ids are collected.
    """
    step = max(block_bytes // _SAMPLES_PER_BLOCK, 1)
    jittered_size = octet_length(sanitised_text()) + pmod(xxhash64("doc_id"), lit(step))
    weights = docs.select(
        col("doc_id").cast("long"), floor(jittered_size / step).alias("marks")
    )
    sample = weights.filter("marks > 0").toArrow().sort_by("doc_id")
    blocks = sample["marks"].to_numpy().cumsum() // _SAMPLES_PER_BLOCK
    return np.unique(sample["doc_id"].to_numpy()[np.diff(blocks, prepend=0) > 0])


def find_block_index(boundaries: np.ndarray) -> Column:
    """Count the sorted ``boundaries`` below ``doc_id`` using binary search.

    This is a SQL expression because a UDF alongside the one that reads the texts would need a
    second Python worker per task.
    """
    array_sql = f"from_json('{boundaries.tolist()}', 'array<long>')"
    steps = ", ".join(
        str(2**bit) for bit in range(len(boundaries).bit_length(), -1, -1)
    )
    merge_sql = f"(passed, step) -> passed + if(get({array_sql}, passed + step - 1) < doc_id, step, 0)"
    return expr(f"aggregate(array({steps}), 0, {merge_sql})")


def map_matches(
    encoded_docs: DataFrame,
    k: int,
    long_k: int,
    boundaries: np.ndarray,
    kernel: Callable[[Matches, Matches], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the matches in each block. A text is never split across blocks.

    ``encoded_docs`` has ``doc_id``, ``version`` and ``codes`` (four bytes per word). The kernel's
    first argument holds every occurrence of a repeated k-mer, including the first. Its second
    holds every position that matches an earlier document, preferring matches of ``long_k`` words.
    Both are ordered by text and position.
    """

    def build_short_requests(texts: pa.Table) -> pa.Table:
        block = build_block(texts)
        return block.offers(block.kmers(k))

    def build_long_requests(texts: pa.Table, responses: pa.Table) -> pa.Table:
        block = build_block(texts)
        return block.offers(
            block.longer_kmers(block.repeated(block.kmers(k), responses)[0], k, long_k)
        )

    def apply_kernel(texts: pa.Table, responses: pa.Table) -> pa.Table:
        return kernel(*_build_matches(build_block(texts), k, long_k, responses))

    def resolve_requests(requests: DataFrame) -> DataFrame:
        return requests.groupBy("bucket").applyInArrow(
            _resolve_first_occurrences, f"{request_schema}, flags binary"
        )

    def apply_cogrouped(
        responses: DataFrame, func: Callable[..., pa.Table], output_schema: str
    ) -> DataFrame:
        cogrouped = blocks.cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda texts, block_responses: func(texts, block_responses), output_schema
        )

    build_block = partial(_Block, buckets=len(boundaries) + 1)
    blocks = encoded_docs.withColumn("block", find_block_index(boundaries)).groupBy(
        "block"
    )
    request_schema = "size int, bucket int, asker int, occurrences binary"
    responses = resolve_requests(
        blocks.applyInArrow(lambda texts: build_short_requests(texts), request_schema)
    )
    if long_k > k:
        responses = responses.union(
            resolve_requests(
                apply_cogrouped(responses, build_long_requests, request_schema)
            )
        )
    return apply_cogrouped(responses, apply_kernel, schema)
