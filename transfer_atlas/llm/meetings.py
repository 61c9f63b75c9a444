"""Match seeds not yet covered by a passage against every earlier text that contains them.

Texts that share a seed resolve to the same first occurrence. Each emits a probe, an excerpt around
the seed, keyed by the site (block of source words) of that occurrence. Probes that still need a
source are queries, and are compared with the other probes of their site. No probe is skipped:
pairs are pruned only by lower bounds that every passage satisfies, and skewed sites are split
into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, inline, when

from transfer_atlas.llm import chaining
from transfer_atlas.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    find_sorted,
    mix64,
    offsets_to_segment_ids,
    run_offsets,
    slice_by_size,
    utf8_bytes,
)
from transfer_atlas.llm.batches import whole_groups
from transfer_atlas.llm.passage_rule import PassageRule
from transfer_atlas.llm.seeds import Matches
from transfer_atlas.operators.skew import salted_join
from transfer_atlas.runtime import materialize

# Approximate number of queries per tile, and likewise of candidate sources.
TILE_VISITS = 5_000
# Seeds that first occur in the same block of this many words share a site.
_SITE_WORDS = 128
# Limits both the words indexed together across small tiles and the matches counted at once.
_BATCH_SIZE = 2**16
# Queries are buffered until they have this many candidate pairs in total.
_SITTING_PAIRS = 2**21
# Initial and maximum candidate batch size; batches grow as a query's search continues.
_FIRST_CANDIDATES, _MOST_CANDIDATES = 128, 1024
# Number of failed comparisons cached per tile to avoid repeating them.
_SHAPE_CACHE_SIZE = 8192
_TEXT = ["doc_id", "version"]
_SITE = ["source_doc_id", "site"]
_TILE_KEY = [*_SITE, "tile"]
_PASSAGE_COLUMNS = [*_TEXT, "source_doc_id", *chaining.Passage._fields]


def _seed_cluster_spans(
    x: np.ndarray, k: int, max_lengths: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span of the clusters around each seed, given max passage length by seed count."""
    starts, ends = x.copy(), x.copy()
    for count, length in max_lengths.items():
        last = x[count - 1 :]
        clusters = np.flatnonzero(last + k - x[: len(last)] <= length)
        # Each seed belongs to the clusters in the half-open range [low, high).
        high = np.bincount(clusters, minlength=len(x)).cumsum()
        low = np.append(np.zeros(count, int), high)[: len(x)]
        members = np.flatnonzero(low < high)
        starts[members] = np.minimum(
            starts[members], last[clusters[low[members]]] + k - length
        )
        ends[members] = np.maximum(
            ends[members], x[clusters[high[members] - 1]] + length
        )
    return starts, ends


def _any_in_window(mask: np.ndarray, before: int, after: int) -> np.ndarray:
    """Return whether ``mask`` is set anywhere in [i - before, i + after] for each row i."""
    prefix_sums = sizes_to_offsets(np.pad(mask, (before, after)))
    return prefix_sums[before + after + 1 :] > prefix_sums[: len(mask)]


def _seed_extents(seeds: Matches, rule: PassageRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range that a minimal passage through each seed can span.

    The range is empty if too few seeds are nearby. Most seeds need no search, as they are either
    too isolated to be in a cluster or in the interior of one of maximum length.
    """
    k, min_count = rule.sure_seeds()
    x = (
        offsets_to_segment_ids(run_offsets(seeds.doc_id, seeds.version)) << 32
    ) + seeds.x
    max_lengths = {count: n for n, count in rule.sure_kmers(k).items()}
    max_count = max(max_lengths)
    longest = max(max_lengths.values())

    def is_cluster_start(count: int) -> np.ndarray:
        last = x[count - 1 :]
        mask = np.zeros(len(x), bool)
        mask[: len(last)] = last + k - x[: len(last)] <= longest
        return mask

    interior = is_cluster_start(max_count) & np.roll(
        is_cluster_start(max_count), max_count - 1
    )
    starts = x + interior * (k - longest)
    ends = x + interior * longest
    pending = _any_in_window(is_cluster_start(min_count), min_count - 1, 0) & ~interior
    nearby = _any_in_window(pending, max_count - 1, max_count - 1)
    starts[pending], ends[pending] = (
        edge[pending[nearby]] for edge in _seed_cluster_spans(x[nearby], k, max_lengths)
    )
    return np.maximum(starts - x + seeds.x, 0), np.minimum(
        ends - x + seeds.x, seeds.words
    )


def plan_site_probes(seeds: Matches, rule: PassageRule) -> pa.Table:
    """Build probes that map a text's seeds from ``low`` to ``high`` to a source ``site``.

    A probe's excerpt runs from ``start`` to ``end``. The ``spare`` probes of a segment have too
    few seeds in total to form a passage, so another probe also finds anything they could find.
    """
    (k, min_seeds), (starts, ends) = rule.sure_seeds(), _seed_extents(seeds, rule)
    long_enough = ends - starts >= rule.least_matched(rule.min_words)
    seeds = seeds.take(long_enough)
    starts = starts[long_enough]
    ends = ends[long_enough]
    has_gap = np.diff(seeds.x, prepend=0) >= 2 * rule.min_words
    segment_ids = offsets_to_segment_ids(
        run_offsets(seeds.doc_id, seeds.version, np.cumsum(has_gap))
    )
    keys = [
        seeds.y // _SITE_WORDS,
        seeds.source_doc_id,
        seeds.x // _SITE_WORDS,
        segment_ids,
    ]
    order = np.lexsort(keys)
    bounds = run_offsets(*(key[order] for key in keys))
    first = order[bounds[:-1]]
    last = order[bounds[1:] - 1]
    counts = np.diff(bounds)
    by_count = np.lexsort([counts, segment_ids[first]])
    segment_bounds = run_offsets(segment_ids[first])
    prefix_sums = sizes_to_offsets(counts[by_count])
    is_spare = np.empty(len(first), bool)
    segment_base = np.repeat(prefix_sums[segment_bounds[:-1]], np.diff(segment_bounds))
    is_spare[by_count] = prefix_sums[1:] - segment_base < min_seeds
    positions = {
        "site": keys[0][first],
        "low": seeds.x[first],
        "high": seeds.x[last] + k,
        "start": np.minimum.reduceat(starts[order], bounds[:-1]).astype(np.int32),
        "end": np.maximum.reduceat(ends[order], bounds[:-1]).astype(np.int32),
    }
    return pa.table(
        {
            **dict(zip(_PASSAGE_COLUMNS, seeds.take(first).pair)),
            **positions,
            "spare": is_spare,
        }
    )


def with_coverage(probes: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add the covered ``ranges`` overlapping each probe, and a ``seeks`` flag marking queries."""
    overlapping = expr(
        "filter(coalesce(ranges, array()), r -> r.start < end AND start < r.end)"
    )
    is_covered = expr("exists(ranges, r -> r.start <= low AND high <= r.end)")
    return (
        probes.join(coverage, _TEXT, "left")
        .withColumn("ranges", overlapping)
        .withColumn("seeks", ~is_covered & ~(col("spare") & (F.size("ranges") == 0)))
        .select(*_TEXT, *_SITE, "start", "end", "ranges", "seeks")
    )


def assign_tiles(probes: DataFrame) -> DataFrame:
    """Assign ``tiles`` to the probes of sites that have a query. The input is read twice.

    Every query shares a tile with every other probe of its site.
    """

    def count_tiles(count: Column) -> Column:
        return ceil(count / TILE_VISITS).cast("int")

    site_stats = materialize(
        probes.groupBy(*_SITE).agg(
            F.count("*").alias("count"),
            count_tiles(count_if("seeks")).alias("rows"),
            F.min("doc_id").alias("earliest"),
            F.max(when(col("seeks"), col("doc_id"))).alias("latest"),
        )
    )
    active_sites = site_stats.filter("earliest < latest").withColumn(
        "columns", count_tiles(col("count"))
    )
    salt = "xxhash64(doc_id, version, start)"
    source_tiles = (
        f"transform(sequence(0, rows - 1), r -> r * columns + pmod({salt}, columns))"
    )
    query_tiles = (
        f"transform(sequence(0, columns - 1), c -> pmod({salt}, rows) * columns + c)"
    )
    tiles = expr(f"array_union({source_tiles}, if(seeks, {query_tiles}, array()))")
    first_query_tile = when(col("seeks"), expr(f"pmod({salt}, rows) * columns"))
    tile_roles = expr(
        "transform(tiles, t -> struct(t AS tile, t - pmod(t, columns) <=> own AS seeks))"
    )
    return (
        salted_join(probes, active_sites, _SITE, loads=site_stats)
        .filter("doc_id <= latest")
        .withColumns({"tiles": tiles, "own": first_query_tile})
        .select(*_TEXT, *_SITE, "start", "end", "ranges", tile_roles.alias("tiles"))
    )


def _decode_word_codes(probes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8_bytes(probes["codes"])
    return data.view(np.uint32), bounds // 4


def _runs(words: np.ndarray, size: int, tiles: np.ndarray) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each position, together with its tile id."""
    sizes = np.diff(tiles)
    hashes = (
        np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(32), sizes)
        | words
    )
    for _ in range(1, size):
        first_words = words[tiles[:-1]]
        words = np.concatenate([words[1:], words[:1]])
        words[tiles[1:] - 1] = first_words
        hashes = mix64(hashes) + words
    return hashes


def _ranked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions by n-gram hash and then position, and flag the first of each n-gram.

    Positions are packed into the low bits of the hashes to avoid an argsort. The resulting hash
    collisions can only add candidates.
    """
    low_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = mix64(hashes) & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    return (packed & low_mask).view(np.int64), _changes(packed | low_mask)


def _changes(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _rank_occurrences(
    hashes: np.ndarray, excerpt_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_ranked``, but treat repeats in an excerpt as distinct: each needs its own match."""
    order, new_ngram = _ranked(hashes)
    is_first = new_ngram | _changes(excerpt_ids[order])
    repeats = np.flatnonzero(~is_first)
    rank = np.arange(len(repeats))
    repeat_num = rank - np.maximum.accumulate(rank * _changes(repeats - rank))
    keys = new_ngram.cumsum()[repeats] << 32 | repeat_num
    by_key, new_key = _ranked(keys.view(np.uint64))
    return np.append(order[is_first], order[repeats[by_key]]), np.append(
        new_ngram[is_first], new_key
    )


class _InvertedIndex:
    """Maps the n-gram at each position to the excerpts containing it, given sorted positions."""

    def __init__(
        self, order: np.ndarray, new_ngram: np.ndarray, excerpt_ids: np.ndarray
    ) -> None:
        postings = excerpt_ids.astype(np.int32)[order]
        new_entry = new_ngram | _changes(postings)
        entry_ids = new_entry.cumsum() - 1
        # An n-gram's id is the index of its first entry.
        ngram_ids = np.maximum.accumulate(entry_ids * new_ngram)
        self._entries = (ngram_ids << 32 | postings)[new_entry]
        packed = np.empty_like(order)
        packed[order] = ngram_ids << 32 | entry_ids - ngram_ids
        self._runs = packed >> 32
        self.earlier = packed & 0xFFFFFFFF

    def holders(self, places: np.ndarray) -> np.ndarray:
        """Return the earlier excerpts containing each position's n-gram, concatenated in order."""
        starts = self._runs[places]
        return (
            self._entries[expand_ranges(starts, starts + self.earlier[places])[1]]
            & 0xFFFFFFFF
        )

    def has(self, excerpts: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Test each excerpt (row) for the n-grams at ``places``, given once or per excerpt."""
        ngram_ids = self._runs[np.atleast_2d(places).T.copy()]
        return (find_sorted(self._entries, ngram_ids << 32 | excerpts) >= 0).T

    def having(
        self, excerpts: np.ndarray, places: np.ndarray, count: int
    ) -> np.ndarray:
        """Return the excerpts matching at least ``count`` of ``places`` (given likeliest first)."""
        counts = self.has(excerpts, places[: 2 * count]).sum(axis=1)
        pending = counts < count
        counts[pending] += self.has(excerpts[pending], places[2 * count :]).sum(axis=1)
        return excerpts[counts >= count]

    def kinds(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one position per distinct n-gram in ``places``, and the inverse indices."""
        _, first, inverse = np.unique(
            self._runs[places], return_index=True, return_inverse=True
        )
        return places[first], inverse


def _distinct_rows(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row of a boolean matrix, and the inverse indices."""
    packed = np.ascontiguousarray(np.packbits(flags, axis=1))
    rows = packed.view(f"V{packed.shape[1]}").ravel()
    return np.unique(rows, return_index=True, return_inverse=True)[1:]


def _reverse_accumulate(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    return ufunc.accumulate(rows[:, ::-1], axis=1)[:, ::-1]


def _meets_run_density(
    shared: np.ndarray, size: int, seed_mask: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return whether each row shares enough ``size``-grams around a seed to form a passage."""
    rate = max(1 - size * (1 - rule.min_identity), 0)
    min_span = rule.min_words - size + 1
    after = np.cumsum(shared - rate, axis=1)
    before = after - shared + rate
    if size == 1:
        # A passage begins and ends with matched words.
        before = np.where(shared, before, np.inf)
        after = np.where(shared, after, -np.inf)
    starts = np.arange(width := shared.shape[1])
    next_seed = _reverse_accumulate(np.minimum, np.where(seed_mask, starts, width))
    ends = np.maximum(next_seed, starts + min_span - 1)
    best = np.take_along_axis(
        _reverse_accumulate(np.maximum, after), np.minimum(ends, width - 1), axis=1
    )
    return ((ends < width) & (best - before >= (size - 1) * (rate - 1) - 1e-6)).any(
        axis=1
    )


def _common_runs(
    words: np.ndarray, source: np.ndarray, k: int, uncovered: np.ndarray
) -> list[tuple[int, int]]:
    """Return anchors at each shared run's first and last k-mer, and where uncovered spans start."""
    equal = words[:, None] == source
    rows = len(words) - k + 1
    columns = len(source) - k + 1
    seeds = np.all([equal[n : rows + n, n : columns + n] for n in range(k)], axis=0)
    padded = np.pad(seeds, 1)
    span_starts = np.diff(uncovered, prepend=0)[:rows, None] > 0
    anchors = seeds & (span_starts | ~(padded[:-2, :-2] & padded[2:, 2:]))
    return list(map(tuple, np.argwhere(anchors).tolist()))


def _find_candidates(
    probes: pa.RecordBatch,
    tiles: np.ndarray,
    size: int,
    min_shared: int,
    find_seed_matches: Callable[[int], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query with the earlier probes in its tile that share ``min_shared`` n-grams.

    Uses prefix filtering: a candidate must also share n-grams other than the most common ones, so
    the longest posting lists are never expanded. If the remaining lists are also long, only the
    few probes returned by ``find_seed_matches`` are checked.
    """
    (words, bounds), doc_ids = _decode_word_codes(probes), probes["doc_id"].to_numpy()
    excerpt_ids = offsets_to_segment_ids(bounds)
    n_common = min_shared * 6 // 7
    hashes = _runs(words, size, bounds[tiles])
    index = _InvertedIndex(*_rank_occurrences(hashes, excerpt_ids), excerpt_ids)
    positions = np.flatnonzero(index.earlier)
    n_shared = np.diff(positions.searchsorted(bounds))
    is_query = probes["seeks"].to_numpy(zero_copy_only=False) & (n_shared >= min_shared)
    queries = np.flatnonzero(is_query)
    positions = positions[np.repeat(is_query, n_shared)]
    by_frequency = positions[
        np.argsort(excerpt_ids[positions] << 32 | index.earlier[positions])
    ]
    common_indices = n_shared[queries].cumsum()[:, None] - 1 - np.arange(n_common)
    rare = np.delete(by_frequency, common_indices.ravel())
    common = by_frequency[common_indices]
    offsets = sizes_to_offsets(n_shared[queries] - n_common)
    costs = np.diff(sizes_to_offsets(index.earlier[rare])[offsets])
    for chunk in slice_by_size(costs, _BATCH_SIZE):
        prefix = rare[offsets[chunk.start] : offsets[chunk.stop]]
        query = int(queries[chunk.start])
        cost = costs[chunk.start]
        if (
            cost > _BATCH_SIZE
            and len(matches := find_seed_matches(query)) * len(prefix) < cost
        ):
            yield query, index.having(
                matches, np.append(common[chunk.start], prefix[::-1]), min_shared
            )
            continue
        pairs = np.repeat(np.arange(chunk.start, chunk.stop) << 32, costs[chunk])
        pairs |= index.holders(prefix)
        pairs, counts = _frequent(pairs, min_shared - n_common)
        rows, sources = pairs >> 32, pairs & 0xFFFFFFFF
        pending = np.flatnonzero(counts < min_shared)
        counts[pending] += index.has(sources[pending], common[rows[pending]]).sum(
            axis=1
        )
        is_candidate = (counts >= min_shared) & (
            doc_ids[sources] < doc_ids[queries[rows]]
        )
        rows = rows[is_candidate]
        sources = sources[is_candidate]
        for low, high in pairwise(run_offsets(rows).tolist()):
            yield int(queries[rows[low]]), sources[low:high]


def _frequent(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values that occur ``least`` or more times, and their counts."""
    values = np.sort(values)
    shifted = values[least - 1 :]
    frequent = shifted[shifted == values[: len(shifted)]]
    bounds = run_offsets(frequent)
    return frequent[bounds[:-1]], np.diff(bounds) + least - 1


class _Tile:
    """Searches for passages among a tile's excerpts, which are ordered by document."""

    def __init__(self, probes: pa.RecordBatch, rule: PassageRule, k: int) -> None:
        self._words, self._bounds = _decode_word_codes(probes)
        self._visits = probes
        self._ids = probes["doc_id"].to_numpy()
        self._rule, self._k = rule, k
        self._indexes: dict[int, _InvertedIndex] = {}
        self._fruitless: set[tuple[str, str, bytes]] = set()

    def _index(self, size: int) -> _InvertedIndex:
        if size not in self._indexes:
            hashes = _runs(self._words, size, self._bounds[[0, -1]])
            self._indexes[size] = _InvertedIndex(
                *_ranked(hashes), offsets_to_segment_ids(self._bounds)
            )
        return self._indexes[size]

    def _excerpt(self, probe: int) -> np.ndarray:
        return self._words[self._bounds[probe] : self._bounds[probe + 1]]

    def _promising(
        self, sources: np.ndarray, places: np.ndarray, uncovered: np.ndarray
    ) -> np.ndarray:
        """Return the sources that share enough words around one of a query's uncovered seeds.

        Each distinct n-gram is looked up once, and sources that match the same n-grams are
        evaluated once.
        """
        distinct, seed_inverse = self._index(self._k).kinds(places[uncovered])
        seeds = self._index(self._k).has(sources, distinct)
        mask = seeds.any(axis=1)
        for size in (min(2, self._k), 1):
            sources, seeds = sources[mask], seeds[mask]
            if not len(sources):
                return sources
            distinct, ngram_inverse = self._index(size).kinds(places)
            shared = self._index(size).has(sources, distinct)
            unique_rows, row_inverse = _distinct_rows(np.hstack([seeds, shared]))
            seed_mask = np.zeros((len(unique_rows), len(places)), bool)
            seed_mask[:, uncovered] = seeds[unique_rows][:, seed_inverse]
            mask = _meets_run_density(
                shared[unique_rows].take(ngram_inverse, axis=1),
                size,
                seed_mask,
                self._rule,
            )[row_inverse]
        return sources[mask]

    def _seeds_within(self, start: int, end: int) -> slice:
        return slice(max(start, 0), max(end - self._k + 1, 0))

    def _aligned(
        self, query: int, source: int, uncovered: np.ndarray
    ) -> Iterator[tuple[chaining.Passage, list, list]]:
        """Yield the passages along each chain that still has an uncovered seed when processed."""
        rule = self._rule
        excerpts = (self._excerpt(query), self._excerpt(source))
        encoded = chaining.encode_as_chars(*excerpts)
        initial_mask = uncovered.tobytes()
        # Repetitive texts share a cache key, as they differ only in words the other side lacks.
        if (
            cache_key := (encoded[0], encoded[1].strip("\1"), initial_mask)
        ) in self._fruitless:
            return
        min_matched = rule.least_matched(rule.min_words)
        spans = chaining.possible_spans(
            *excerpts, rule.max_gap, rule.min_words, min_matched
        )
        if any(uncovered[self._seeds_within(*span)].any() for span in spans):
            limits = rule.max_gap, rule.min_identity, rule.min_words
            for xs, ys in chaining.chain_matches(
                _common_runs(*excerpts, self._k, uncovered), rule.max_step
            ):
                if any(map(uncovered.item, xs)):
                    for passage in chaining.long_passages(
                        *excerpts, xs, ys, *limits, encoded
                    ):
                        yield passage, xs, ys
        if uncovered.tobytes() == initial_mask:
            if len(self._fruitless) >= _SHAPE_CACHE_SIZE:
                self._fruitless.clear()
            self._fruitless.add(cache_key)

    def _row(
        self, query: int, source: int, passage: chaining.Passage, xs: list, ys: list
    ) -> dict:
        x, y = (self._visits["start"][probe].as_py() for probe in (query, source))
        pair_key = (
            self._ids[query],
            self._visits["version"][query].as_py(),
            self._ids[source],
        )
        anchors = [[x + a, y + b] for a, b in zip(xs, ys)]
        return {
            **dict(zip(_PASSAGE_COLUMNS, (*pair_key, *passage.shifted(x, y)))),
            "anchors": anchors,
        }

    def _wanted(self, query: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's word positions and a mask of those that start an uncovered seed."""
        positions = np.arange(self._bounds[query], self._bounds[query + 1])
        offset = self._visits["start"][query].as_py()
        uncovered = np.arange(len(positions)) <= len(positions) - self._k
        for span in self._visits["ranges"][query].as_py():
            uncovered[
                self._seeds_within(span["start"] - offset, span["end"] - offset)
            ] = False
        return positions, uncovered

    def _with_seeds(self, places: np.ndarray) -> np.ndarray:
        """Return a mask of the earlier excerpts that contain any of the seeds at ``places``."""
        index = self._index(self._k)
        has_seed = np.zeros(len(self._ids), bool)
        has_seed[index.holders(index.kinds(places)[0])] = True
        return has_seed

    def sharing_seeds(self, query: int) -> np.ndarray:
        """Return excerpts of earlier documents that contain one of a query's uncovered seeds."""
        positions, uncovered = self._wanted(query)
        return np.flatnonzero(
            self._with_seeds(positions[uncovered]) & (self._ids < self._ids[query])
        )

    def search(self, query: int, candidates: np.ndarray) -> Iterator[dict]:
        """Yield a query's passages that cover new seeds, trying the earliest candidates first."""
        positions, uncovered = self._wanted(query)
        batch_size = _FIRST_CANDIDATES
        while len(candidates) and (n_uncovered := uncovered.sum()):
            sources = self._promising(candidates[:batch_size], positions, uncovered)
            candidates = candidates[batch_size:]
            batch_size = min(2 * batch_size, _MOST_CANDIDATES)
            for source in sources:
                for passage, xs, ys in self._aligned(query, source, uncovered):
                    if uncovered[
                        span := self._seeds_within(passage.start, passage.end)
                    ].any():
                        uncovered[span] = False
                        yield self._row(query, source, passage, xs, ys)
                if uncovered.sum() < n_uncovered:
                    candidates = np.append(sources[sources > source], candidates)
                    candidates = candidates[
                        self._with_seeds(positions[uncovered])[candidates]
                    ]
                    break


def _batch_candidates(
    candidates: Iterator[tuple[int, np.ndarray]], tile_ids: list[int]
) -> Iterator[dict[int, np.ndarray]]:
    """Group consecutive queries of a tile, with their candidates, into batches of bounded size."""
    for _, tile_candidates in groupby(candidates, lambda item: tile_ids[item[0]]):
        batch, n_pairs = {}, 0
        for query, sources in tile_candidates:
            if n_pairs >= _SITTING_PAIRS:
                yield batch
                batch, n_pairs = {}, 0
            batch[query], n_pairs = sources, n_pairs + len(sources)
        yield batch


def _find_tile_passages(
    probes: pa.RecordBatch, tiles: np.ndarray, rule: PassageRule
) -> Iterator[dict]:
    """Yield the passages of all queries in a batch of complete tiles, given the tile offsets."""
    (k, _), tile_ids = rule.sure_seeds(), offsets_to_segment_ids(tiles).tolist()
    min_shared = min(rule.sure_kmers(min(2, k)).values())

    @lru_cache(maxsize=1)
    def load_tile(tile_id: int) -> tuple[_Tile, int]:
        start, end = tiles[tile_id : tile_id + 2].tolist()
        return _Tile(probes[start:end], rule, k), start

    def find_seed_matches(query: int) -> np.ndarray:
        tile, start = load_tile(tile_ids[query])
        return start + tile.sharing_seeds(query - start)

    candidates = _find_candidates(
        probes, tiles, min(2, k), min_shared, find_seed_matches
    )
    for batch in _batch_candidates(candidates, tile_ids):
        # Most probes are not a candidate for any query and do not need to be reindexed.
        active = np.flatnonzero(
            np.bincount(np.concatenate([list(batch), *batch.values()]))
        )
        tile = _Tile(probes.take(active), rule, k)
        for query, sources in batch.items():
            yield from tile.search(
                int(active.searchsorted(query)), active.searchsorted(sources)
            )


def _match_tile_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, _TILE_KEY):
        tiles = run_offsets(*(batch[key].to_numpy() for key in _TILE_KEY))
        for chunk in slice_by_size(
            np.diff(_decode_word_codes(batch)[1][tiles]), _BATCH_SIZE
        ):
            bounds = tiles[chunk.start : chunk.stop + 1]
            if rows := list(
                _find_tile_passages(
                    batch[bounds[0] : bounds[-1]], bounds - bounds[0], rule
                )
            ):
                yield pa.RecordBatch.from_pylist(rows)


def find_passages_in_tiles(probes: DataFrame, rule: PassageRule) -> DataFrame:
    """Find passages and their ``anchors`` among probes with ``tiles`` and ``codes`` columns."""
    schema = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
    return (
        probes.select(*_TEXT, *_SITE, "start", "ranges", "codes", inline("tiles"))
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, *_TEXT, "start", F.length("codes"))
        .mapInArrow(
            partial(_match_tile_batches, rule), f"{schema}, anchors array<array<long>>"
        )
    )
