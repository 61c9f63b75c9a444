"""Detect passages that documents repeat from earlier ones, exactly or with small edits.

1. Extract seeds: every k-mer of words, with k small enough that at least one survives the edits
   allowed in a passage. For 50 words at identity 0.8, k is 4.
2. Join each seed to its first occurrence in the corpus, so a passage in n documents needs n - 1
   comparisons. Do the same for every run of ``min_words`` words, where a match guarantees a source.
3. Chain the matches between a document and a source in order (``chaining``).
4. Fetch the words around each long chain from both texts and align them.
5. A seed may first occur in a text that shares little else with the passage, so chain and align
   the uncovered seeds against all other earlier texts that contain them (``meetings``).

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Only their
hashes are shuffled. Each step materializes its small result so Spark can delete its shuffle files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    substr,
    when,
)

from transfer_atlas.llm import chaining, meetings
from transfer_atlas.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    utf8_bytes,
)
from transfer_atlas.llm.batches import CHUNK_BYTES, map_text_chunks, whole_groups
from transfer_atlas.llm.expressions import sanitised_text
from transfer_atlas.llm.passage_rule import PassageRule
from transfer_atlas.llm.seeds import Matches, compute_block_boundaries, map_matches
from transfer_atlas.llm.words import split_words, hash_words
from transfer_atlas.operators.skew import broadcast_if_small, salted_join
from transfer_atlas.runtime import default_settings
from transfer_atlas.sources.scratch import ScratchTables

# Texts are keyed by id and content hash, to distinguish different texts that share an id.
_TEXT_KEY = ["doc_id", "version"]
_PAIR_KEY = [*_TEXT_KEY, "source_doc_id"]
_PASSAGE_COLUMNS = [*_PAIR_KEY, *chaining.Passage._fields]
_CANDIDATE_SCHEMA = (
    "doc_id long, version int, source_doc_id long, xs array<int>, ys array<int>, "
    "site int, low int, high int, start int, end int, spare boolean"
)
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and its Python workers both retain off-heap memory for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}
# Average amount of text whose seeds a task holds in memory at once.
BLOCK_BYTES = 3 * 2**20
# Amount of text hashed at a time, small enough to fit in the CPU cache.
_CACHED_BYTES = 2**18


def _text_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(sanitised_text()).alias("version"),
    ]


def _word_codes(texts: pa.Array) -> pa.Array:
    """Encode each text as a sequence of four-byte word hashes."""
    hashes, offsets = hash_words(texts)
    codes = hashes.astype(np.uint32)
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(codes)]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _filter_dense_matches(matches: Matches, rule: PassageRule) -> Matches:
    """Keep matches in regions dense enough to contain a passage, counting all sources together."""
    n_neighbours = rule.sure_seeds()[1] - 1
    n = len(matches.x)
    text_ids = offsets_to_segment_ids(run_offsets(matches.doc_id, matches.version))
    low = np.arange(n - n_neighbours)
    high = np.arange(n_neighbours, n)
    is_dense = (text_ids[low] == text_ids[high]) & (
        matches.x[high] - matches.x[low] < 2 * rule.min_words
    )
    # A passage may continue more sparsely, so also keep matches reachable from a dense region.
    is_gap = np.diff(matches.x, prepend=0) > rule.max_step
    region_ids = offsets_to_segment_ids(run_offsets(text_ids, np.cumsum(is_gap)))
    return matches.take(np.isin(region_ids, region_ids[low[is_dense]]))


def _run_endpoints(*keys: np.ndarray) -> np.ndarray:
    offsets = run_offsets(*keys)
    is_endpoint = np.zeros(len(keys[0]), bool)
    is_endpoint[offsets[:-1]] = is_endpoint[offsets[1:] - 1] = True
    return is_endpoint


def _select_anchors(matches: Matches, rule: PassageRule) -> Matches:
    """Downsample matches to anchors. Alignment recovers the rest by extending over equal words."""
    stride = max(min(rule.min_words, rule.max_step) // 2, 1)
    indices = np.arange(len(matches.x))
    is_endpoint = _run_endpoints(
        *matches.pair, matches.size, matches.x - indices, matches.y - indices
    )
    anchors = matches.take(is_endpoint | (matches.y % stride == 0))
    # In periodic text one seed matches at many positions; the endpoints of a run span them all.
    anchors = anchors.take(
        np.lexsort([anchors.x, anchors.y, anchors.size, *anchors.pair])
    )
    return anchors.take(
        _run_endpoints(
            *anchors.pair, anchors.size, anchors.y, anchors.x // anchors.size
        )
    )


def _build_long_chains(rule: PassageRule, matches: Matches) -> pa.Table:
    """Build chains that span at least half the minimum passage length.

    Shorter chains are mostly common phrases and are deferred to a later step.
    """
    anchors = _select_anchors(_filter_dense_matches(matches, rule), rule)
    anchors = anchors.take(np.lexsort([anchors.x, *anchors.pair]))
    xs = anchors.x.tolist()
    ys = anchors.y.tolist()
    ends = (anchors.x + anchors.size).tolist()
    rows, sizes = [], []
    pair_offsets = run_offsets(*anchors.pair)
    spans = (
        np.maximum.reduceat(anchors.x + anchors.size, pair_offsets[:-1])
        - anchors.x[pair_offsets[:-1]]
    )
    for low, high in compress(
        pairwise(pair_offsets.tolist()), (2 * spans >= rule.min_words).tolist()
    ):
        for chain in chaining.build_chains(xs[low:high], ys[low:high], rule.max_step):
            chain_rows = [low + match for match in chain]
            if (
                2 * (max(ends[row] for row in chain_rows) - xs[chain_rows[0]])
                >= rule.min_words
            ):
                rows += chain_rows
                sizes.append(len(chain))
    chained = anchors.take(np.array(rows, np.int64))
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    positions = [
        pa.ListArray.from_arrays(offsets, axis) for axis in (chained.x, chained.y)
    ]
    return pa.table(
        [*chained.take(offsets[:-1]).pair, *positions], [*_PAIR_KEY, "xs", "ys"]
    )


def _generate_candidates(
    rule: PassageRule, seed_matches: Matches, long_matches: Matches
) -> pa.Table:
    """Return a block's candidates: chains (``xs`` is set) and site probes (``site`` is set)."""
    tables = [
        _build_long_chains(rule, long_matches),
        meetings.plan_site_probes(seed_matches, rule),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _encode_documents(docs: DataFrame) -> DataFrame:
    codes = map_text_chunks(_word_codes, "binary", chunk_bytes=_CACHED_BYTES)
    return docs.select(*_text_key_columns(), codes.alias("codes"))


def _with_word_codes(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``codes`` from ``start`` to ``end``. A null version matches every text with the id."""
    encoded_docs = _encode_documents(docs).withColumnRenamed("version", "filed")
    start, end = col("start"), col("end")
    return (
        salted_join(requests, encoded_docs, ["doc_id"])
        .filter("version IS NULL OR version = filed")
        .withColumn("codes", substr(col("codes"), 4 * start + 1, 4 * (end - start)))
    )


def _extract_excerpts(
    docs: DataFrame, chains: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the match positions and surrounding words for each ``side`` of each chain, sorted."""

    def side_struct(id_col: str, version: Column, positions_col: str) -> Column:
        columns = {
            "doc_id": col(id_col),
            "version": version.cast("int"),
            "places": col(positions_col),
        }
        return struct(*(column.alias(name) for name, column in columns.items()))

    # A match belongs to only one chain, so the first match uniquely identifies the chain.
    sides = side_struct("doc_id", col("version"), "xs"), side_struct(
        "source_doc_id", lit(None), "ys"
    )
    chain_key = struct(*_PAIR_KEY, col("xs")[0].alias("x"), col("ys")[0].alias("y"))
    margin = rule.min_words + rule.max_gap
    requests = chains.select(
        chain_key.alias("chain"), inline(array(*sides))
    ).withColumns(
        {
            "start": greatest(col("places")[0] - margin, lit(0)),
            "end": element_at("places", -1) + rule.min_words + margin,
        }
    )
    return (
        _with_word_codes(requests, docs)
        .select("chain.*", struct("doc_id", "places", "start", "codes").alias("side"))
        .repartition(*_TEXT_KEY)
        .sortWithinPartitions(*_PAIR_KEY, "x", "y", "side.doc_id")
    )


class _ChainSide(NamedTuple):
    """An excerpt of ``words`` at offset ``start``, with relative match positions in ``places``."""

    doc_id: int
    start: int
    places: list[int]
    words: np.ndarray


def _decode_sides(sides: pa.StructArray) -> list[_ChainSide]:
    ids, positions, starts, codes = sides.flatten()
    (data, offsets), counts = utf8_bytes(codes), positions.value_lengths().to_numpy()
    relative_positions = (
        positions.flatten().to_numpy() - starts.to_numpy().repeat(counts)
    ).tolist()
    chains = (
        relative_positions[low:high]
        for low, high in pairwise(sizes_to_offsets(counts).tolist())
    )
    words = (data[low:high].view(np.uint32) for low, high in pairwise(offsets.tolist()))
    return list(
        map(
            _ChainSide,
            ids.to_numpy().tolist(),
            starts.to_numpy().tolist(),
            chains,
            words,
        )
    )


def _aligned(
    source: _ChainSide, own: _ChainSide, rule: PassageRule
) -> Iterator[chaining.Passage]:
    words, xs, ys = (own.words, source.words), own.places, source.places
    min_matched = rule.least_matched(rule.min_words)
    n_positional_matches = chaining.count_positional_matches(
        own.words[xs[0] :], source.words[ys[0] :]
    )
    if n_positional_matches < min_matched and not chaining.has_common_subsequence(
        *words, min_matched
    ):
        return
    # A different text with the same source id may be too short for the chain.
    ys = [y for y in ys if y < len(source.words)]
    limits = rule.max_gap, rule.min_identity, rule.min_words
    for passage in chaining.long_passages(*words, xs[: len(ys)], ys, *limits):
        yield passage.shifted(own.start, source.start)


def _align_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, _TEXT_KEY):
        rows, sides = set(), _decode_sides(batch["side"])
        key_columns = [batch[name].to_numpy() for name in (*_PAIR_KEY, "x", "y")]
        for low, high in pairwise(run_offsets(*key_columns).tolist()):
            pair_key = [column.item(low) for column in key_columns[: len(_PAIR_KEY)]]
            # Duplicate rows produce duplicate sides, but the target text always sorts last.
            *others, target = sides[low:high]
            sources = {
                side.words.tobytes(): side
                for side in others
                if side.doc_id < target.doc_id
            }
            for source in sources.values():
                rows.update(
                    (*pair_key, *passage) for passage in _aligned(source, target, rule)
                )
        passages = np.array(list(rows), np.int64).reshape(-1, len(_PASSAGE_COLUMNS))
        yield pa.record_batch(list(passages.T), _PASSAGE_COLUMNS)


def _align_chains(chains: DataFrame, docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Align a materialized table of chains and return the resulting passages."""
    schema = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
    return _extract_excerpts(docs, chains, rule).mapInArrow(
        partial(_align_batches, rule), schema
    )


def _covered_ranges(passages: DataFrame) -> DataFrame:
    return passages.groupBy(*_TEXT_KEY).agg(
        collect_set(struct("start", "end")).alias("ranges")
    )


def _extend_partial_passages(
    partial_passages: DataFrame,
    docs: DataFrame,
    rule: PassageRule,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Union the passages found in excerpts with those from chaining all anchors of each pair."""

    def chain_anchors(anchors: pa.Array) -> pa.Array:
        pair_chains = (
            chaining.chain_matches(map(tuple, row), rule.max_step)
            for row in anchors.to_pylist()
        )
        return pa.array(
            map(list, pair_chains), pa.list_(pa.list_(pa.list_(pa.int32())))
        )

    if partial_passages.isEmpty():
        return partial_passages.drop("anchors")
    chains = store(
        partial_passages.select(*_PAIR_KEY, explode("anchors").alias("anchor"))
        .groupBy(*_PAIR_KEY)
        .agg(collect_set("anchor").alias("anchors"))
        .withColumn(
            "axes",
            explode(arrow_udf(chain_anchors, "array<array<array<int>>>")("anchors")),
        )
        .select(*_PAIR_KEY, col("axes")[0].alias("xs"), col("axes")[1].alias("ys"))
    )
    doc_ids = chains.select(
        explode(array("doc_id", "source_doc_id")).alias("doc_id")
    ).distinct()
    matched_docs = docs.join(broadcast_if_small(doc_ids), "doc_id", "left_semi")
    return partial_passages.drop("anchors").union(
        store(_align_chains(chains, matched_docs, rule))
    )


def _drop_contained_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another of the same text, keeping the earliest source on ties."""
    window = Window.partitionBy(*_TEXT_KEY).orderBy(
        "start", desc("end"), *_PASSAGE_COLUMNS[2:]
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("reach", prev_max_end)
        .filter("reach IS NULL OR end > reach")
        .drop("reach")
    )


def _find_passages(docs: DataFrame, rule: PassageRule) -> DataFrame:
    docs = docs.select("doc_id", "text").filter(isnotnull("doc_id"))
    scratch = ScratchTables()

    def store(df: DataFrame) -> DataFrame:
        with default_settings(df.sparkSession, _STEP_SETTINGS):
            return scratch.store(df)

    (k, _), block_ends = rule.sure_seeds(), compute_block_boundaries(docs, BLOCK_BYTES)
    candidates = store(
        map_matches(
            _encode_documents(docs),
            k,
            rule.min_words,
            block_ends,
            partial(_generate_candidates, rule),
            _CANDIDATE_SCHEMA,
        )
    )
    direct_passages = store(
        _align_chains(candidates.filter("site IS NULL"), docs, rule)
    )
    probes = store(
        meetings.with_coverage(
            candidates.filter("site IS NOT NULL"), _covered_ranges(direct_passages)
        )
    )
    probes = store(meetings.assign_tiles(probes))
    scratch.keep_only(direct_passages, probes)
    partial_passages = store(
        meetings.find_passages_in_tiles(_with_word_codes(probes, docs), rule)
    )
    scratch.keep_only(direct_passages, partial_passages)
    return _drop_contained_passages(
        direct_passages.union(
            _extend_partial_passages(partial_passages, docs, rule, store)
        )
    )


def repeated_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return one row per passage that a document repeats from one with a smaller id.

    The columns are ``doc_id`` and ``source_doc_id``; ``start``, ``end``, ``source_start`` and
    ``source_end`` as zero-based, end-exclusive word offsets; ``n_matched`` and ``identity``.
    A text's passages may overlap, but none contains another.

    Documents without repeated passages produce no rows. Repeats within one id are ignored, so
    duplicate rows do not affect the result; different texts that share an id are searched
    separately. Rows with a null id cannot be referenced and are skipped.
    """
    max_length = greatest(
        col("end") - col("start"), col("source_end") - col("source_start")
    )
    return (
        _find_passages(docs, rule)
        .drop("version")
        .withColumn("identity", col("n_matched") / max_length)
    )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    words, (data, offsets) = split_words(texts), utf8_bytes(texts)
    word_offsets = words.bounds[ranges.value_parent_indices().to_numpy()]
    spans = ranges.flatten()
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(
        coverage_deltas, words.starts[word_offsets + spans.field("start").to_numpy()], 1
    )
    np.add.at(
        coverage_deltas,
        words.ends[word_offsets + spans.field("end").to_numpy() - 1],
        -1,
    )
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    buffers = pa.py_buffer(sizes_to_offsets(keep_mask)[offsets]), pa.py_buffer(
        data[keep_mask]
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(pa.string())


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove each passage found by ``repeated_passages``, from its first word to its last.

    All rows and columns are preserved. The source keeps its text, so one copy of every passage
    remains in the corpus.
    """
    ranges = _covered_ranges(_find_passages(docs, rule))
    rows = docs.select(
        struct(*_text_key_columns()).alias("key"), struct("*").alias("row")
    )
    join_key = struct("doc_id", col("version").cast("int").alias("version")).alias(
        "key"
    )
    joined = salted_join(rows, ranges.select(join_key, "ranges"), ["key"], "left")
    deduped_text = map_text_chunks(_remove_ranges, "string", col("ranges"))
    text = when(col("ranges").isNotNull(), deduped_text).otherwise(col("text"))
    with_text = joined.withColumn("text", col("row.text"))
    return with_text.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
