"""Collinear chaining and alignment of the seed matches between two texts into passages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from operator import add, eq, sub
from typing import NamedTuple

import numpy as np

# Outside the seeds, matching blocks with fewer words than this may be coincidental.
_MIN_OUTER_BLOCK_SIZE = 3


class Block(NamedTuple):
    """A run of ``size`` matching words, starting at ``x`` in a text and ``y`` in its source."""

    x: int
    y: int
    size: int


class Passage(NamedTuple):
    """Aligned word ranges in a text and its source, with the number of matched words."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_matched: int

    @property
    def identity(self) -> float:
        """The fraction of words matched in the longer range."""
        return self.n_matched / max(
            self.end - self.start, self.source_end - self.source_start
        )

    def shifted(self, x: int, y: int) -> Passage:
        """Return the passage offset by ``x`` words in the text and ``y`` in its source."""
        return Passage(*map(add, self, (x, x, y, y, 0)))


class FenwickMax:
    """A Fenwick tree for prefix maximum queries over (score, item) pairs."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self.NOTHING] * (size + 1)

    def raise_to(self, index: int, value: tuple[float, int]) -> None:
        """Update the entry at the zero-based ``index`` if ``value`` is larger."""
        node = index + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def best_before(self, index: int) -> tuple[float, int]:
        """Return the maximum value stored strictly before ``index``."""
        best, nodes = self.NOTHING, self._nodes
        while index:
            if nodes[index] > best:
                best = nodes[index]
            index &= index - 1
        return best


def chain_scores(
    xs: Sequence[int], ys: Sequence[int], reward: int
) -> tuple[list[int], list[int]]:
    """Return the best score of a chain ending at each match, and the match's predecessor or -1.

    Matches must be sorted by ``xs``, and a chain's positions increase in both texts. Each match
    scores ``reward``, and the gap penalty is the number of words skipped in the two texts. The
    penalty separates into one term per match, so the best predecessor is a prefix maximum and the
    total time is O(n log n).
    """
    index_by_y = {y: index for index, y in enumerate(sorted(set(ys)))}
    tree = FenwickMax(len(index_by_y))
    scores = []
    predecessors = []
    for match, (x, y) in enumerate(zip(xs, ys)):
        best, predecessor = tree.best_before(index_by_y[y])
        prefix_score = best - x - y
        scores.append(reward + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
        tree.raise_to(index_by_y[y], (scores[-1] + x + y, match))
    return scores, predecessors


def build_chains(
    xs: Sequence[int], ys: Sequence[int], max_step: int
) -> Iterator[list[int]]:
    """Partition matches into chains, highest score first, splitting at steps over ``max_step``."""
    steps = [*map(sub, xs[1:], xs), *map(sub, ys[1:], ys)]
    if steps and 0 < min(steps) and max(steps) < max_step:
        # Every step increases the score, so the best chain includes all matches.
        yield list(range(len(xs)))
        return
    scores, predecessors = chain_scores(xs, ys, 2 * max_step)
    unassigned = [True] * len(xs)
    for match in sorted(range(len(xs)), key=scores.__getitem__, reverse=True):
        chain = []
        while match >= 0 and unassigned[match]:
            if (
                chain
                and max(xs[chain[-1]] - xs[match], ys[chain[-1]] - ys[match]) > max_step
            ):
                break
            chain.append(match)
            unassigned[match], match = False, predecessors[match]
        if chain:
            yield chain[::-1]


def chain_matches(
    matches: Iterable[tuple[int, int]], max_step: int
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield each chain's positions in both texts. Matches may be unsorted and share positions."""
    # Sort by descending source position so matches at the same text position cannot be chained.
    sorted_matches = sorted(set(matches), key=lambda match: (match[0], -match[1]))
    xs = [x for x, _ in sorted_matches]
    ys = [y for _, y in sorted_matches]
    for chain in build_chains(xs, ys, max_step):
        yield [xs[match] for match in chain], [ys[match] for match in chain]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length, comparing chunks of doubling size to avoid a full scan."""
    size = min(len(left), len(right))
    offset = 0
    chunk_size = 256
    if size and left.item(0) != right.item(0):
        return 0
    while offset < size:
        chunk = slice(offset, min(offset + chunk_size, size))
        mismatches = left[chunk] != right[chunk]
        if mismatches[first := mismatches.argmax()]:
            return offset + int(first)
        offset, chunk_size = chunk.stop, 2 * chunk_size
    return size


@lru_cache(maxsize=1024)
def _diagonal_matches(left: str, right: str, shift: int) -> bytes:
    """Return a byte mask of ``left[i] == right[i + shift]``, with a trailing zero sentinel."""
    skipped = max(-shift, 0)
    match_mask = bytes(skipped) + bytes(
        map(eq, left[skipped:], right[skipped + shift :])
    )
    return match_mask.ljust(len(left) + 1, b"\0")


def _exact_runs(
    words: np.ndarray,
    source: np.ndarray,
    xs: Sequence[int],
    ys: Sequence[int],
    letters: tuple[str, str] | None = None,
) -> list[Block]:
    """Extend each seed in both directions while words match, without overlapping the prior run."""
    runs, x_end, y_end = [], 0, 0
    for x, y in zip(xs, ys):
        if runs and x < x_end and x - y == x_end - y_end:
            continue
        overlap = max(x_end - x, y_end - y, 0)
        x, y = x + overlap, y + overlap
        if x >= len(words):
            continue
        if letters:
            match_mask = _diagonal_matches(*letters, y - x)
            backward = min(x - 1 - match_mask.rfind(0, 0, x), x - x_end, y - y_end)
            forward = match_mask.index(0, x) - x
        else:
            backward = _common_prefix_length(
                words[x_end:x][::-1], source[y_end:y][::-1]
            )
            forward = _common_prefix_length(words[x:], source[y:])
        if forward:
            runs.append(Block(x - backward, y - backward, backward + forward))
            x_end, y_end = x + forward, y + forward
    return runs


def exact_passages(
    words: np.ndarray, source: np.ndarray, xs: Sequence[int], ys: Sequence[int]
) -> Iterator[Passage]:
    """Yield the maximal exact match around each seed, keeping overlaps that alignment trims."""
    x_end = y_end = 0
    for x, y in zip(xs, ys):
        if x >= x_end or x - y != x_end - y_end:
            backward = _common_prefix_length(words[:x][::-1], source[:y][::-1])
            forward = _common_prefix_length(words[x:], source[y:])
            x_end, y_end = x + forward, y + forward
            yield Passage(x - backward, x_end, y - backward, y_end, backward + forward)


def encode_as_chars(words: np.ndarray, source: np.ndarray) -> tuple[str, str]:
    """Encode two word sequences as strings with one character per word.

    Each side has its own placeholder character for all words missing from the other side.
    """
    left, right = words.tolist(), source.tolist()
    char_by_word = {
        word: chr(n) for n, word in enumerate(set(left).intersection(right), 2)
    }
    return (
        "".join([char_by_word.get(word, "\0") for word in left]),
        "".join([char_by_word.get(word, "\1") for word in right]),
    )


@lru_cache(maxsize=4096)
def _longest_matching_blocks(left: str, right: str, min_size: int) -> tuple[Block, ...]:
    """Find the leftmost longest common substring, then repeat on either side of it."""
    blocks = []
    stack = [(0, len(left), 0, len(right))]
    while stack:
        x_low, x_high, y_low, y_high = stack.pop()
        x = x_low
        start = x_low
        size = min_size - 1
        window = right[y_low:y_high]
        while x + size < x_high:
            if left[x : x + size + 1] in window:
                start, size = x, size + 1
            else:
                x += 1
        if size >= min_size:
            y = right.index(left[start : start + size], y_low)
            blocks.append(Block(start, y, size))
            stack += (x_low, start, y_low, y), (start + size, x_high, y + size, y_high)
    return tuple(sorted(blocks))


@lru_cache(maxsize=4096)
def _trimmed_blocks(
    left: str, right: str, min_size: int
) -> tuple[int, int, tuple[Block, ...]]:
    """Trim unmatchable ends and return both start offsets and the blocks relative to them.

    Repetitive texts often produce the same strings after trimming, which increases cache hits.
    """
    left_chars, right_chars = set(left), set(right)
    if left_chars.isdisjoint(right_chars):
        return 0, 0, ()
    unshared = "".join(left_chars ^ right_chars)
    x = len(left) - len(left.lstrip(unshared))
    y = len(right) - len(right.lstrip(unshared))
    return (
        x,
        y,
        _longest_matching_blocks(left.strip(unshared), right.strip(unshared), min_size),
    )


def find_matching_blocks(
    left: str, right: str, min_size: int, x: int = 0, y: int = 0
) -> list[Block]:
    """Return the matching blocks of at least ``min_size`` characters, offset by ``x`` and ``y``."""
    x_offset, y_offset, blocks = _trimmed_blocks(left, right, min_size)
    return [Block(x + x_offset + a, y + y_offset + b, size) for a, b, size in blocks]


def _may_share_ngram(words: np.ndarray, source: np.ndarray, size: int) -> bool:
    """Check whether two sequences have ``size``-grams with the same first and last words."""
    left, right = words.tolist(), source.tolist()
    return not set(zip(left, left[size - 1 :])).isdisjoint(
        zip(right, right[size - 1 :])
    )


def _fill_blocks_around_runs(
    words: np.ndarray,
    source: np.ndarray,
    runs: list[Block],
    outer: int = _MIN_OUTER_BLOCK_SIZE,
    letters: tuple[str, str] | None = None,
) -> list[Block]:
    """Return the runs together with the matching blocks before, between and after them."""
    blocks, x, y = [], 0, 0
    for run in (*runs, Block(len(words), len(source), 0)):
        if x < run.x and y < run.y:
            min_size = 1 if blocks and run.size else outer
            if letters:
                gap_chars = letters[0][x : run.x].rstrip("\0"), letters[1][
                    y : run.y
                ].rstrip("\1")
            else:
                gaps = words[x : run.x], source[y : run.y]
                gap_chars = (
                    encode_as_chars(*gaps)
                    if min_size == 1 or _may_share_ngram(*gaps, min_size)
                    else ("", "")
                )
            if all(gap_chars):
                blocks += find_matching_blocks(*gap_chars, min_size, x, y)
        blocks.append(run)
        x, y = run.x + run.size, run.y + run.size
    return blocks[:-1]


def _merge_blocks(
    blocks: list[Block], max_gap: int, min_identity: float
) -> list[Passage]:
    passages = []
    for x, y, size in blocks:
        passages.append(Passage(x, x + size, y, y + size, size))
        while len(passages) > 1:
            prev, curr = passages[-2:]
            gap = max(curr.start - prev.end, curr.source_start - prev.source_end)
            matched = prev.n_matched + curr.n_matched
            merged = Passage(
                prev.start, curr.end, prev.source_start, curr.source_end, matched
            )
            if gap > max_gap or merged.identity < min_identity:
                break
            passages[-2:] = [merged]
    return passages


def align(
    words: np.ndarray,
    source: np.ndarray,
    xs: Sequence[int],
    ys: Sequence[int],
    max_gap: int,
    min_identity: float,
) -> list[Passage]:
    """Align two word sequences along a chain of matches and merge matching blocks into passages.

    A block is merged into the previous passage if the gap is at most ``max_gap`` words in both
    texts and the merged identity is at least ``min_identity``; otherwise it starts a new passage.
    """
    blocks = _fill_blocks_around_runs(words, source, _exact_runs(words, source, xs, ys))
    return _merge_blocks(blocks, max_gap, min_identity)


def count_positional_matches(words: np.ndarray, source: np.ndarray) -> int:
    """Count matching positions, a lower bound on the longest common subsequence (LCS) length."""
    return np.count_nonzero(words[: len(source)] == source[: len(words)])


def has_common_subsequence(words: np.ndarray, source: np.ndarray, count: int) -> bool:
    """Check for a common subsequence of at least ``count`` words using bit-parallel LCS."""
    # Bit vector memory is quadratic in the length, so try short prefixes first and exit early.
    size = 256
    while True:
        match_masks, prefix = {}, source[:size].tolist()
        for pos, word in enumerate(prefix):
            match_masks[word] = match_masks.get(word, 0) | 1 << pos
        unmatched = full_mask = (1 << len(prefix)) - 1
        for match_mask in filter(None, map(match_masks.get, words[:size].tolist())):
            matched = unmatched & match_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        if len(prefix) - unmatched.bit_count() >= count:
            return True
        if size >= max(len(words), len(source)):
            return False
        size *= 2


def _lcs_bit_rows(left: str, right: str) -> list[int]:
    """Return an LCS bit vector for each prefix of ``left``.

    Set bits mark the characters of ``right`` that do not increase the LCS length.
    """
    match_masks, full_mask = {}, (1 << len(right)) - 1
    for pos, char in enumerate(right):
        match_masks[char] = match_masks.get(char, 0) | 1 << pos
    rows = [row := full_mask]
    for char in left:
        matched = row & match_masks.get(char, 0)
        rows.append(row := (row + matched | row - matched) & full_mask)
    return rows


@lru_cache(maxsize=1)
def _bidirectional_lcs_rows(left: str, right: str) -> tuple[list[int], list[int]]:
    return _lcs_bit_rows(left, right), _lcs_bit_rows(left[::-1], right[::-1])[::-1]


def _lcs_length_through(left: str, right: str, x: int, y: int) -> int:
    """Return the LCS length when the alignment must pass through the split point (x, y)."""
    prefix_rows, suffix_rows = _bidirectional_lcs_rows(left, right)
    unmatched = (
        prefix_rows[x] & (1 << y) - 1,
        suffix_rows[x] & (1 << len(right) - y) - 1,
    )
    return len(right) - unmatched[0].bit_count() - unmatched[1].bit_count()


def _split_at_gaps(
    places: Sequence[int],
    words: list[int],
    shared_words: set[int],
    max_gap: int,
    count: int,
) -> list[list[int]]:
    """Split shared-word positions at gaps over ``max_gap``, keeping groups of ``count`` or more."""
    hits = [pos for pos in places if words[pos] in shared_words]
    if len(hits) < count:
        return []
    if hits[-1] - hits[0] < len(hits) + max_gap:
        return [hits]
    splits = [n for n in range(1, len(hits)) if hits[n] - hits[n - 1] - 1 > max_gap]
    return [
        hits[lo:hi] for lo, hi in pairwise([0, *splits, len(hits)]) if hi - lo >= count
    ]


def possible_spans(
    words: np.ndarray, source: np.ndarray, max_gap: int, min_words: int, count: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate text spans; any passage with at least ``count`` matched words lies in one.

    A passage cannot cross a long gap with no shared words. Splitting one text at such gaps reduces
    the words each segment shares with the other, so the two are split alternately until convergence.
    """
    left, right = words.tolist(), source.tolist()
    stack = [(range(len(left)), range(len(right)))]
    while stack:
        xs, ys = stack.pop()
        for y_group in _split_at_gaps(ys, right, {left[x] for x in xs}, max_gap, count):
            for x_group in _split_at_gaps(
                xs, left, {right[y] for y in y_group}, max_gap, count
            ):
                if x_group[-1] + 1 - x_group[0] < min_words:
                    continue
                if len(x_group) < len(xs):
                    stack.append((x_group, y_group))
                elif has_common_subsequence(words[x_group], source[y_group], count):
                    yield x_group[0], x_group[-1] + 1


def _meets_passage_thresholds(
    blocks: list[Block], max_gap: int, min_identity: float, min_words: int
) -> bool:
    """Check whether any block range with no long gap has the length and matches for a passage."""
    start = matched = x_end = y_end = 0
    for x, y, size in blocks:
        if not matched or x - x_end > max_gap or y - y_end > max_gap:
            start, matched = x, 0
        matched = matched + size
        x_end = x + size
        y_end = y + size
        if x_end - start >= min_words and matched / min_words >= min_identity:
            return True
    return False


def _maximal_passages(
    blocks: list[Block], max_gap: int, min_identity: float, min_words: int
) -> Iterator[Passage]:
    """Yield the longest valid passage starting at each block not covered by an earlier passage."""
    x, y, size = np.array(blocks, np.int64).reshape(-1, 3).T
    x_end = x + size
    y_end = y + size
    total = np.cumsum(size)
    gaps = np.maximum(x[1:] - x_end[:-1], y[1:] - y_end[:-1])
    group_ids = np.append(0, np.cumsum(gaps > max_gap))[: len(x)]
    group_ends = np.searchsorted(group_ids, group_ids, "right")
    covered_end = 0
    for first in np.flatnonzero(x_end[group_ends - 1] - x >= min_words):
        if first < covered_end:
            continue
        window = slice(first, group_ends[first])
        matched = total[window] - total[first] + size[first]
        length = x_end[window] - x[first]
        identity = matched / np.maximum(length, y_end[window] - y[first])
        for i in np.flatnonzero((identity >= min_identity) & (length >= min_words))[
            -1:
        ]:
            last, covered_end = first + i, first + i + 1
            yield Passage(
                *map(int, (x[first], x_end[last], y[first], y_end[last], matched[i]))
            )


def long_passages(
    words: np.ndarray,
    source: np.ndarray,
    xs: Sequence[int],
    ys: Sequence[int],
    max_gap: int,
    min_identity: float,
    min_words: int,
    letters: tuple[str, str] | None = None,
) -> list[Passage]:
    """Return the passages of at least ``min_words`` words along a chain. Passages may be nested.

    Greedy block merging misses passages that meet the identity threshold only as a whole, or the
    length threshold only with short blocks at their ends. If any match is left uncovered, all block
    ranges are therefore searched. Callers with many chains can encode both texts once with
    ``encode_as_chars`` and pass the result as ``letters``.
    """
    runs = _exact_runs(words, source, xs, ys, letters)
    limits = (max_gap, min_identity, min_words)
    exact = []
    if not letters or _longest_matching_blocks(*letters, min_words):
        exact = [
            p for p in exact_passages(words, source, xs, ys) if p.n_matched >= min_words
        ]
    if (
        letters
        and runs
        and _lcs_length_through(*letters, *runs[0][:2]) / min_words < min_identity
    ):
        return exact
    get_blocks = partial(_fill_blocks_around_runs, words, source, runs, letters=letters)
    if not (
        _meets_passage_thresholds(runs, *limits)
        or _meets_passage_thresholds(get_blocks(outer=1), *limits)
    ):
        return exact
    merged = _merge_blocks(get_blocks(), max_gap, min_identity)
    passages = [p for p in merged if p.end - p.start >= min_words] + exact
    uncovered = np.zeros(len(words), bool)
    uncovered[list(xs)] = True
    for passage in passages:
        uncovered[passage.start : passage.end] = False
    if uncovered.any():
        maximal = _maximal_passages(get_blocks(outer=1), *limits)
        passages += (
            passage
            for passage in maximal
            if uncovered[passage.start : passage.end].any()
        )
    return passages
