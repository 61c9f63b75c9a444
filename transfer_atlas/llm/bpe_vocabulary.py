"""Array-backed byte-level BPE vocabulary and speculative word encoding.

Greedy longest match produces candidate tokens for each word. They equal the BPE result if and only
if every adjacent pair is compatible, meaning that running BPE on the bytes of the two tokens
returns the same two tokens (Berglund and van der Merwe, 2023). Both steps are vectorised across
words. Only words that fail verification fall back to exact BPE merging, which is batched for short
words and run one word at a time for long ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transfer_atlas.llm.arrays import sizes_to_offsets, find_sorted, utf8_bytes

_NO_MERGE_RANK = 2**62
# Up to this length, scanning a word once per merge is cheaper than a heap. The tokens are the same.
SHORT_WORD_BYTES = 128


def _char_to_byte_map() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Printable Latin-1 bytes are stored as themselves, and the rest as characters from U+0100 up.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(others)
    }


@dataclass(frozen=True)
class Trie:
    """A byte trie stored as sorted ``node * 256 + byte`` edges, edge targets and node tokens."""

    edges: np.ndarray
    targets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, bytes_by_id: Mapping[int, bytes]) -> Trie:
        """Build a trie from a mapping of token ids to bytes."""
        children, token_by_node = {}, {}
        for token, token_bytes in bytes_by_id.items():
            node = 0
            for byte in token_bytes:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            token_by_node[node] = token
        tokens = np.full(len(children) + 1, -1)
        tokens[list(token_by_node)] = list(token_by_node.values())
        edges = np.array(list(children))
        return cls(np.sort(edges), np.argsort(edges) + 1, tokens)

    def greedy(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by longest prefix match, returning ordered (word id, token) arrays."""
        data, offsets = utf8_bytes(words)
        token_at = np.full(len(data), -1)
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            active = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            positions, match_ends = starts, starts.copy()
            while len(active):
                edges = find_sorted(self.edges, nodes * 256 + data[positions])
                active = active[edges >= 0]
                positions = positions[edges >= 0] + 1
                nodes = self.targets[edges[edges >= 0]]
                is_terminal = self.tokens[nodes] >= 0
                token_at[starts[active[is_terminal]]] = self.tokens[nodes[is_terminal]]
                match_ends[active[is_terminal]] = positions[is_terminal]
                has_more = positions < ends[active]
                active = active[has_more]
                nodes = nodes[has_more]
                positions = positions[has_more]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        positions = np.flatnonzero(token_at >= 0)
        return np.searchsorted(offsets, positions, "right") - 1, token_at[positions]


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules.

    ``pairs`` holds the merges as sorted ``left << 32 | right`` keys, ``ranks`` their ranks, and
    ``products`` the token produced at each rank. For each token, ``born`` is the rank of the merge
    that creates it (-1 for byte and special tokens) and ``parts`` holds that merge's two inputs.
    """

    spellings: pa.Array
    trie: Trie
    byte_tokens: list[int]
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    born: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(
        cls,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        special: Mapping[str, int],
    ) -> Vocabulary:
        """Build from a tokenizer file's token ids, rank-ordered merges and special tokens."""
        byte_map = _char_to_byte_map()
        bytes_by_id = {
            i: bytes(map(byte_map.get, t)) for t, i in ids.items() if t not in special
        }
        bytes_by_id |= {token: text.encode() for text, token in special.items()}
        size = max(bytes_by_id) + 1
        triples = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
        ranks = np.full(size, -1)
        parts = np.zeros((size, 2), np.int64)
        ranks[merged], parts[merged] = np.arange(len(merges)), np.column_stack(
            [left, right]
        )
        all_unique = len(set(merged.tolist())) == len(merges)
        if (
            not all_unique
            or (np.maximum(ranks[left], ranks[right]) >= ranks[merged]).any()
        ):
            raise ValueError(
                "every token must be made by one merge, after those of its parts"
            )
        byte_tokens = [
            ids[character] for character in sorted(byte_map, key=byte_map.get)
        ]
        trie_tokens = [*byte_tokens, *merged.tolist(), *special.values()]
        pairs = left << 32 | right
        return cls(
            spellings=pa.array(
                [bytes_by_id.get(token, b"") for token in range(size)], pa.binary()
            ),
            trie=Trie.of({token: bytes_by_id[token] for token in trie_tokens}),
            byte_tokens=byte_tokens,
            pairs=np.sort(pairs),
            ranks=np.argsort(pairs),
            products=merged,
            born=ranks,
            parts=parts,
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge below ``rank_limit`` crosses.

        The merges that created the two tokens are undone in reverse order. A pair is incompatible
        if, at any step, the subtokens at the boundary have a merge that would have applied first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        while len(pair_ids) and len(self.pairs):
            merge_ids = find_sorted(self.pairs, left << 32 | right)
            crosses_boundary = (merge_ids >= 0) & (self.ranks[merge_ids] < rank_limit)
            is_compatible[pair_ids[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self.born[left], self.born[right]) >= 0
            )
            pair_ids = pair_ids[active]
            left = left[active]
            right = right[active]
            # Equal ranks apply left to right, so a boundary merge wins ties with the right token.
            undo_left = self.born[left] > self.born[right]
            rank_limit = np.where(undo_left, self.born[left], self.born[right] + 1)
            left = np.where(undo_left, self.parts[left, 1], left)
            right = np.where(undo_left, right, self.parts[right, 0])
        return is_compatible

    def attainable(self) -> np.ndarray:
        """Return a mask of the tokens that BPE reproduces from their own bytes."""
        left, right = self.parts[self.products].T
        is_valid = np.ones(len(self.born), bool)
        is_valid[self.products] = self.compatible(left, right, self.born[self.products])
        while (
            invalidated := is_valid[self.products] & ~(is_valid[left] & is_valid[right])
        ).any():
            is_valid[self.products[invalidated]] = False
        return is_valid

    def merge_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE on a batch, returning (word id, token) arrays ordered within each word.

        Each pass applies the lowest-ranked merge in every word and emits the words with none left.
        """
        no_merge = len(self.products)
        ranks_with_sentinel = np.append(self.ranks, no_merge)

        def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return ranks_with_sentinel[find_sorted(self.pairs, left << 32 | right)]

        data, offsets = utf8_bytes(words)
        # Terminate each word with a -1 sentinel, which never merges.
        tokens = np.insert(np.array(self.byte_tokens)[data], offsets[1:], -1)
        ranks = get_ranks(tokens, np.roll(tokens, -1))
        word_ids = np.arange(len(words))
        sizes = np.diff(offsets) + 1
        out_word_ids = [word_ids[:0]]
        out_tokens = [tokens[:0]]
        while len(word_ids):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), sizes_to_offsets(sizes)[:-1]
            )
            active = best >> 32 < no_merge
            pos = best[active] & 0xFFFFFFFF
            keep_mask = np.repeat(active, sizes)
            out_word_ids.append(np.repeat(word_ids[~active], sizes[~active] - 1))
            out_tokens.append(tokens[~keep_mask & (tokens >= 0)])
            tokens[pos], keep_mask[pos + 1] = self.products[ranks[pos]], False
            ranks[pos - 1] = get_ranks(tokens[pos - 1], tokens[pos])
            ranks[pos] = get_ranks(tokens[pos], tokens[pos + 2])
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            word_ids = word_ids[active]
            sizes = sizes[active] - 1
        return np.concatenate(out_word_ids), np.concatenate(out_tokens)

    def exact_merger(self) -> Callable[[bytes], tuple[int, ...]]:
        """Return a function that runs exact BPE on a single word in O(n log n) time."""
        get_rank = dict(zip(self.pairs.tolist(), self.ranks.tolist())).get
        token_by_rank = self.products.tolist()

        def merge(word: bytes) -> tuple[int, ...]:
            # Store a merged token at its first byte. -1 marks its other bytes and the end of word.
            tokens = [*map(self.byte_tokens.__getitem__, word), -1]
            prev_pos = list(range(-1, len(word)))
            next_pos = list(range(1, len(word) + 1))
            ranks = [get_rank(left << 32 | right) for left, right in pairwise(tokens)]
            heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
            heapq.heapify(heap)
            while heap:
                rank, pos = heapq.heappop(heap)
                if ranks[pos] != rank:
                    continue
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos], ranks[right_pos] = (
                    token_by_rank[rank],
                    -1,
                    None,
                )
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for pair_pos in (prev_pos[pos], pos) if pos else (pos,):
                    ranks[pair_pos] = get_rank(
                        tokens[pair_pos] << 32 | tokens[next_pos[pair_pos]]
                    )
                    if ranks[pair_pos] is not None:
                        heapq.heappush(heap, (ranks[pair_pos], pair_pos))
            return tuple(token for token in tokens if token >= 0)

        return merge


class WordEncoder:
    """Encodes words speculatively and verifies the result. Each task uses one instance."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._attainable = vocabulary.attainable()
        self._merge = vocabulary.exact_merger()

    def refuted(
        self, word_ids: np.ndarray, tokens: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return a mask of the words with a candidate token or pair that BPE cannot produce."""
        failed = np.zeros(n_words, bool)
        left = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed[
            word_ids[left[~self._vocabulary.compatible(tokens[left], tokens[left + 1])]]
        ] = True
        failed[word_ids[~self._attainable[tokens]]] = True
        return failed

    def _merge_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        merged = list(map(self._merge, words.cast(pa.large_binary()).to_pylist()))
        word_ids = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, merged), np.int64)
        )
        return word_ids, np.fromiter(chain.from_iterable(merged), np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning a flat token array and each word's offsets into it."""
        word_ids, tokens = self._vocabulary.trie.greedy(words)
        failed = self.refuted(word_ids, tokens, len(words))
        short = pc.binary_length(words).to_numpy() <= SHORT_WORD_BYTES
        word_ids, tokens = word_ids[~failed[word_ids]], tokens[~failed[word_ids]]
        for mask, merge in (
            (short, self._vocabulary.merge_together),
            (~short, self._merge_each),
        ):
            failed_ids = np.flatnonzero(failed & mask)
            local_ids, merged = merge(words.take(failed_ids))
            word_ids = np.append(word_ids, failed_ids[local_ids])
            tokens = np.append(tokens, merged)
        order = np.argsort(word_ids, kind="stable")
        return tokens[order], np.searchsorted(
            word_ids[order], np.arange(len(words) + 1)
        )
