"""Build a suffix array over one shard's words and search it for exact matches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from transfer_atlas.llm.arrays import expand_ranges

# Word ids are positive. These sentinels terminate a text and a query, and never match.
END_OF_TEXT, NO_WORD = 0, -1


@dataclass(frozen=True)
class SuffixArray:
    """A sequence terminated by ``END_OF_TEXT``, with its suffix positions in sorted ``order``."""

    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, depth: int) -> SuffixArray:
        """Sort suffixes by prefix doubling, far enough for queries of up to ``depth`` symbols.

        Each pass doubles the sorted prefix length and re-sorts only suffixes that are still tied.
        """
        size = len(symbols)
        rank = np.append(symbols.astype(np.int64) + 1, 0)
        order = np.arange(size)
        tied = np.arange(size)
        step = 1
        while len(tied) and step < max(depth, 2):
            suffixes = order[tied]
            keys = (rank[suffixes] << 32) | rank[np.minimum(suffixes + step, size)]
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            suffixes = suffixes[sort_order]
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            order[tied] = suffixes
            rank[suffixes] = (
                np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
            )
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            step *= 2
        return cls(symbols, order)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search many ranges at once, comparing the symbol at ``depth`` of each suffix."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def longest_matches(self, query: np.ndarray, min_lengths: np.ndarray) -> np.ndarray:
        """Return maximal matches as rows of (query start, shard start, length).

        ``query`` must end in ``NO_WORD``. The search range of each query suffix is narrowed one
        word at a time. Suffixes that leave the range have a match length equal to the current
        depth, and are reported if it is at least the query suffix's entry in ``min_lengths``.
        """
        starts = np.flatnonzero(query != NO_WORD)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        results, depth = [np.empty((0, 3), np.int64)], 0
        while len(starts):
            targets = query[starts + depth]
            new_low = self._first_at_least(targets, depth, low, high)
            new_high = self._first_at_least(targets + 1, depth, new_low, high)
            eligible = np.flatnonzero(depth >= min_lengths[starts])
            for range_starts, range_ends in ((low, new_low), (new_high, high)):
                range_ids, positions = expand_ranges(
                    range_starts[eligible], range_ends[eligible]
                )
                query_starts = starts[eligible][range_ids]
                shard_starts = self.order[positions]
                matches = np.column_stack(
                    [query_starts, shard_starts, np.full_like(shard_starts, depth)]
                )
                results.append(
                    matches[query[query_starts - 1] != self.symbols[shard_starts - 1]]
                )
            active = new_low < new_high
            starts = starts[active]
            low = new_low[active]
            high = new_high[active]
            depth = depth + 1
        return np.concatenate(results)
