"""Detect and remove training documents that contain benchmark text, using suffix arrays.

Each corpus partition is split locally into shards. A word-level suffix array is built per shard
and searched for every suffix of every benchmark item. Documents are never shuffled: the benchmark
is sent to the executors, in size-limited blocks if it is large.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from transfer_atlas.llm.arrays import (
    to_list_array,
    offsets_to_segment_ids,
    to_struct_array,
)
from transfer_atlas.llm.batches import map_text_chunks
from transfer_atlas.llm.expressions import sanitised_text
from transfer_atlas.llm.suffix_array import END_OF_TEXT, NO_WORD, SuffixArray
from transfer_atlas.llm.words import Words, split_words
from transfer_atlas.runtime import materialize

_SEARCH_RESULT_SCHEMA = "n_words long, matches array<struct<start long, length long, item_id string, item_start long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds and search batch sizes.

    A match must span at least ``window`` words, or the whole of a shorter item. A document is
    contaminated if matches cover at least one in ``words_per_hit`` of its words. ``shard_bytes``
    is the amount of document text per suffix array, and ``block_bytes`` the amount of benchmark
    data per search pass; neither affects the result.
    """

    window: int = 13
    words_per_hit: int = 20
    shard_bytes: int = 4 * 2**20
    block_bytes: int = 16 * 2**20


def _append_terminators(
    words: Words, symbols: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``terminator`` after each text; return the symbols and the adjusted text offsets."""
    return np.insert(symbols, words.bounds[1:], terminator), words.bounds + np.arange(
        len(words.bounds)
    )


def _search_shard(
    item_ids: pa.Array, item_words: Words, window: int, texts: pa.Array
) -> pa.Array:
    words = split_words(texts)
    item_lengths = np.diff(item_words.bounds)
    symbols, text_offsets = _append_terminators(words, words.ids + 1, END_OF_TEXT)
    suffix_array = SuffixArray.build(symbols, item_lengths.max(initial=0))

    vocab_map = pc.add(
        pc.index_in(item_words.vocabulary, words.vocabulary), 1
    ).fill_null(NO_WORD)
    query, item_offsets = _append_terminators(
        item_words, vocab_map.to_numpy()[item_words.ids], NO_WORD
    )
    item_by_pos = offsets_to_segment_ids(item_offsets)
    raw_matches = suffix_array.longest_matches(
        query, np.minimum(item_lengths, window)[item_by_pos]
    )

    query_pos, shard_pos, length = raw_matches[np.argsort(raw_matches[:, 1])].T
    text_idx = np.searchsorted(text_offsets, shard_pos, "right") - 1
    item_idx = item_by_pos[query_pos]
    matches = to_struct_array(
        start=shard_pos - text_offsets[text_idx],
        length=length,
        item_id=item_ids.take(item_idx),
        item_start=query_pos - item_offsets[item_idx],
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        matches=to_list_array(text_idx, matches, len(texts)),
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into blocks of at most ``block_bytes``, or of a single item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitised_text().alias("text")
    ).distinct()
    total_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    is_oversized, n_blocks = ((total_bytes > block_bytes) & (count("*") > 1)).alias(
        "overfull"
    ), 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        if items.groupBy(block_id).agg(is_oversized).filter("overfull").isEmpty():
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks *= 2


def _search(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each document's ``row``, ``n_words`` and ``matches`` across all benchmark blocks."""
    rows = docs.select(struct("*").alias("row"), array().alias("matches"))
    for block_id, block in enumerate(_split_benchmark(benchmark, rule.block_bytes)):
        item_ids, texts = (
            column.combine_chunks() for column in block.toArrow().columns
        )
        search = partial(_search_shard, item_ids, split_words(texts), rule.window)
        result = map_text_chunks(
            search, _SEARCH_RESULT_SCHEMA, chunk_bytes=rule.shard_bytes
        )
        # Materialize the previous pass so its benchmark block can be released.
        rows = (materialize(rows) if block_id else rows).withColumn(
            "text", col("row.text")
        )
        rows = rows.select(
            "row",
            result["n_words"].alias("n_words"),
            sort_array(concat("matches", result["matches"])).alias("matches"),
        )
    return rows


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        newly_covered = max_end - greatest(acc["reach"], match["start"])
        return struct(
            max_end.alias("reach"), (acc["covered"] + newly_covered).alias("covered")
        )

    zero = lit(0).cast("long")
    initial_state = struct(zero.alias("reach"), zero.alias("covered"))
    return aggregate(matches, initial_state, merge_match)["covered"]


def _flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    n_hit = col("n_hit")
    return (
        _search(docs, benchmark, rule)
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn(
            "contaminated", (n_hit > 0) & (n_hit * rule.words_per_hit >= col("n_words"))
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), ``contaminated``,
    ``item_ids`` (as sorted strings) and ``matches``. A match is a maximal exact word sequence with
    ``start``, ``length``, ``item_id`` and ``item_start``; positions are zero-based word offsets.

    Rows are evaluated independently, so null and duplicate ids pass through. A text without words
    is not contaminated, and an item without words matches nothing. Duplicate items count once.
    Items with a null id contribute to ``n_hit`` but are omitted from ``item_ids``.
    """
    item_ids = sort_array(array_distinct(array_compact(col("matches.item_id"))))
    return _flag_contamination(docs.select("doc_id", "text"), benchmark, rule).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        "contaminated",
        item_ids.alias("item_ids"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated."""
    return (
        _flag_contamination(docs, benchmark, rule)
        .filter(~col("contaminated"))
        .select("row.*")
    )
