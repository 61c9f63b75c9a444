"""Remove lines shared by many documents using a sharded minimal perfect hash index.

Distinct line hashes are counted once and partitioned into shards. Within a shard, a minimal
perfect hash maps a line to its slot in three arrays: a fingerprint that rejects lines not in the
index, the line's document frequency, and the id of the document that keeps it. Documents probe
these arrays, which avoids a join on lines.

An index within the size limit is broadcast, so documents are cleaned without a shuffle. A larger
index stays distributed and the probes are shuffled to it, with hot shards replicated in
proportion to their probe count.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from transfer_atlas.llm.arrays import to_list_array, to_struct_array
from transfer_atlas.llm.batches import map_text_chunks
from transfer_atlas.llm.documents import keyed
from transfer_atlas.llm.expressions import document_key, let, sanitised_text
from transfer_atlas.llm.perfect_hash import PerfectHash
from transfer_atlas.operators.skew import join_lookup, salted_join
from transfer_atlas.runtime import materialize

_HASHED_LINES_TYPE = "array<struct<line int, high long, low long>>"
_SHARD_SCHEMA = (
    "shard long, n_probes long, bits binary, level_words binary, "
    "fingerprints binary, counts binary, keepers binary"
)
_BYTES_PER_KEY = 21


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication thresholds and index layout settings.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys of at least
    ``min_length`` code points that occur in at least ``min_documents`` documents are kept only in
    the document with the largest id. The other three settings never affect the result.
    """

    min_length: int = 40
    min_documents: int = 5
    keys_per_shard: int = 250_000
    probes_per_task: int = 1_000_000
    broadcast_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a line is shared only if min_documents is 2 or more")


@dataclass(frozen=True)
class LineIndex:
    """Index of lines that occur in multiple documents, stored as one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    n_keys: int


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and 128-bit key hash of lines meeting ``min_length``."""
    positions, digests = [], []
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for line_num, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(key.decode()) >= min_length:
                positions.append((row, line_num))
                digests.append(xxhash.xxh3_128_digest(key))
    rows, line_nums = np.array(positions, np.int32).reshape(-1, 2).T
    return rows, line_nums, np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _hashed_lines(min_length: int) -> Column:
    def hash_chunk(texts: pa.Array) -> pa.Array:
        rows, line_nums, keys = _hash_lines(texts, min_length)
        high, low = keys.view(np.int64).T
        return to_list_array(
            rows, to_struct_array(line=line_nums, high=high, low=low), len(texts)
        )

    return map_text_chunks(hash_chunk, _HASHED_LINES_TYPE)


def _extract_line_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_line_keys(lines)
    counts = lines["count"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "bits": perfect_hash.bits,
        "level_words": perfect_hash.level_words,
        "fingerprints": keys[slot_order, 1],
        "counts": counts[slot_order].clip(max=2**32 - 1).astype(np.uint32),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    row = {"shard": lines["shard"][0].as_py(), "n_probes": int(counts.sum())}
    return pa.Table.from_pylist(
        [row | {name: array.tobytes() for name, array in arrays.items()}]
    )


def _should_drop_lines(
    shard: Mapping, keys: np.ndarray, doc_ids: pa.Array, rule: LineDedupRule
) -> np.ndarray:
    """Probe one shard and return a mask of the frequent lines that another document keeps."""
    perfect_hash = PerfectHash(
        np.frombuffer(shard["bits"], np.uint64),
        np.frombuffer(shard["level_words"], np.int64),
    )
    slots = perfect_hash.slots(keys)
    found = (slots >= 0) & (
        np.frombuffer(shard["fingerprints"], np.uint64)[slots] == keys[:, 1]
    )
    is_frequent = np.frombuffer(shard["counts"], np.uint32)[slots] >= rule.min_documents
    is_keeper = (
        np.frombuffer(shard["keepers"], np.int64)[slots]
        == doc_ids.fill_null(0).to_numpy()
    )
    return (
        found
        & is_frequent
        & ~(is_keeper & doc_ids.is_valid().to_numpy(zero_copy_only=False))
    )


def index_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> LineIndex:
    """Compute each line's document frequency and build the index, one task per shard.

    Lines unique to one document are not indexed, since a fingerprint mismatch identifies them.
    """
    counts = materialize(
        docs.select(col("doc_id").cast("long"), inline(_hashed_lines(rule.min_length)))
        .groupBy("high", "low")
        .agg(count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper"))
        .filter(col("count") > 1)
    )
    n_keys = counts.count()
    n_shards = n_keys // rule.keys_per_shard + 1
    sharded = counts.withColumn("shard", pmod("high", lit(n_shards)))
    return LineIndex(
        sharded.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA),
        n_shards,
        n_keys,
    )


def _probe_by_broadcast(
    docs: DataFrame, index: LineIndex, rule: LineDedupRule
) -> DataFrame:
    """Broadcast the index and return each ``row`` with its ``dropped`` line numbers."""
    shards = index.shards.toArrow().to_pylist()
    n_shards = index.n_shards

    def probe_chunk(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        rows, line_nums, keys = _hash_lines(texts, rule.min_length)
        shard_ids = keys[:, 0].astype(np.int64) % n_shards
        dropped = np.zeros(len(rows), bool)
        for shard in shards:
            mask = shard_ids == shard["shard"]
            dropped[mask] = _should_drop_lines(
                shard, keys[mask], doc_ids.take(rows[mask]), rule
            )
        return to_list_array(rows[dropped], line_nums[dropped], len(texts))

    dropped = map_text_chunks(probe_chunk, "array<int>", col("doc_id").cast("long"))
    return docs.select(struct("*").alias("row"), dropped.alias("dropped"))


def _probe_shard(rule: LineDedupRule, probes: pa.Table, shard: pa.Table) -> pa.Table:
    doc_ids = probes["key"].combine_chunks().field("doc_id")
    dropped = _should_drop_lines(
        shard.to_pylist()[0], _extract_line_keys(probes), doc_ids, rule
    )
    return probes.select(["key", "line"]).filter(dropped)


def _probe_by_shuffle(
    docs: DataFrame, index: LineIndex, rule: LineDedupRule
) -> DataFrame:
    """Like ``_probe_by_broadcast``, but shuffle the line hashes to the shards."""
    n_replicas = ceil(col("n_probes") / rule.probes_per_task).cast("int")
    shards = materialize(index.shards.withColumn("copies", n_replicas))
    keyed_texts = docs.select(document_key().alias("key"), "text")
    lines = keyed_texts.select("key", inline(_hashed_lines(rule.min_length)))
    probes = join_lookup(
        lines.withColumn("shard", pmod("high", lit(index.n_shards))),
        materialize(shards.select("shard", "copies")),
        ["shard"],
        loads=shards.select("shard", col("n_probes").alias("count")),
    ).withColumn("copy", pmod(F.hash("key"), col("copies")))
    replicas = shards.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    dropped = (
        probes.groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(partial(_probe_shard, rule), probes.select("key", "line").schema)
        .groupBy("key")
        .agg(collect_set("line").alias("dropped"))
    )
    joined = salted_join(keyed(docs), dropped, ["key"], "left")
    return joined.select("row", coalesce("dropped", F.array()).alias("dropped"))


def _clean_documents(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return each ``row`` with its ``n_lines``, ``n_dropped`` and cleaned ``text``."""
    index = index_lines(docs, rule)
    can_broadcast = index.n_keys * _BYTES_PER_KEY <= rule.broadcast_bytes
    probed = (_probe_by_broadcast if can_broadcast else _probe_by_shuffle)(
        docs, index, rule
    )

    def remove_dropped_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    lines = split(sanitised_text("row.text"), "\n")
    return probed.select(
        "row",
        size(lines).cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        let(lines, remove_dropped_lines).alias("text"),
    )


def dedup_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Return each row's ``doc_id``, original ``n_lines``, ``n_dropped`` and deduplicated ``text``.

    Text is split on line feeds, and an empty text counts as one empty line. Document frequency
    counts distinct ids, so duplicate rows and repeats within a document do not increase it. The
    document that keeps a line retains every occurrence. Rows with a null id are not counted and
    lose all frequent lines.
    """
    cleaned = _clean_documents(docs.select("doc_id", "text"), rule)
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_frequent_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Like ``dedup_lines``, but keep the input schema and only rewrite texts that lose a line."""
    text = when(col("n_dropped") > 0, col("text")).otherwise(col("row.text"))
    rows = _clean_documents(docs, rule).select(
        col("row").withField("text", text).alias("row")
    )
    return rows.select("row.*")
