"""Tokenise a chunk of texts without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from transfer_atlas.llm.arrays import (
    sizes_to_offsets,
    dictionary_encode_strings,
    expand_ranges,
    mix64,
    utf8_bytes,
)

# Lookup tables of word bytes. Every byte of a non-ASCII character counts as a word byte.
LETTERS = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of several texts, in reading order.

    Text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]``. Word ``w`` is
    ``vocabulary[ids[w]]`` and spans bytes ``starts[w]`` to ``ends[w]`` of the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def _find_word_boundaries(
    in_word: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def split_words(texts: pa.Array, word_bytes: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """Split each text into maximal runs of word bytes, with A-Z lowercased."""
    data, text_offsets = utf8_bytes(pc.ascii_lower(texts))
    in_word = word_bytes[data]
    starts, ends = _find_word_boundaries(in_word, text_offsets)
    vocabulary, ids = dictionary_encode_strings(
        data[in_word], sizes_to_offsets(ends - starts)
    )
    return Words(vocabulary, ids, starts, ends, np.searchsorted(starts, text_offsets))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``split_words`` token, and each text's word offsets.

    Words are read in place, eight bytes at a time, which is much cheaper than building a
    vocabulary.
    """
    data, text_offsets = utf8_bytes(texts)
    data = data | (data - ord("A") < 26) * np.uint8(32)
    in_word = (data > 127) | (data - ord("a") < 26) | (data - ord("0") < 10)
    starts, ends = _find_word_boundaries(in_word, text_offsets)
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    word_hashes = mix64(windows[starts] & _BYTE_MASKS.take(ends - starts, mode="clip"))
    long_words = np.flatnonzero(ends - starts > 8)
    word_index, chunk_index = expand_ranges(
        np.ones_like(long_words), (ends[long_words] - starts[long_words] + 7) // 8
    )
    word_index = long_words[word_index]
    positions = starts[word_index] + 8 * chunk_index
    tail_chunks = windows[positions] & _BYTE_MASKS.take(
        ends[word_index] - positions, mode="clip"
    )
    np.add.at(
        word_hashes, word_index, mix64(mix64(tail_chunks) + chunk_index.view(np.uint64))
    )
    return word_hashes, np.searchsorted(starts, text_offsets)


def normalise_text(texts: pa.Array) -> pa.Array:
    """Lowercase all scripts and replace non-ASCII runs, except letters and marks, with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " ")


def hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
