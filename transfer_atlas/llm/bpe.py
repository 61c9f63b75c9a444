"""Byte-level BPE encoding and decoding that match the output of the ``tokenizers`` library.

Both run in a single pass without a shuffle. Each chunk of texts is pre-tokenized into words, each
distinct word is encoded once (``bpe_vocabulary``), and its tokens are copied to every occurrence.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from transfer_atlas.llm.arrays import (
    code_points,
    dictionary_encode_strings,
    expand_ranges,
    to_list_array,
    to_struct_array,
    utf8_bytes,
)
from transfer_atlas.llm.batches import map_text_chunks
from transfer_atlas.llm.bpe_vocabulary import Vocabulary, WordEncoder

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that ``tokenizers`` was built with.

    Only the first four planes are scanned; the rest contain no letters, numbers or whitespace.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        runs = pre_tokenizers.Split(
            Regex(f"[^{pattern}]+"), "removed"
        ).pre_tokenize_str(all_chars)
        classes[[ord(character) for run, _ in runs for character in run]] = char_class
    return classes


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary, its special token strings, and the character classes for pre-tokenization."""

    vocabulary: Vocabulary
    special: tuple[str, ...]
    classes: np.ndarray

    def _special_spans(self, texts: pa.Array, text_starts: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        )
        rows = {
            row
            for s in self.special
            for row in np.flatnonzero(pc.match_substring(texts, s))
        }
        spans = [
            text_starts[row] + match.span()
            for row in rows
            for match in pattern.finditer(texts[row].as_py())
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def word_bounds(self, texts: pa.Array) -> np.ndarray:
        """Return the byte offsets of the word boundaries in the concatenated texts.

        A word is a special token, a contraction, or a run of one character class. The last
        whitespace character before a word is split from its run: a plain space is prepended to
        that word, and any other whitespace character becomes a separate word.
        """
        data, text_offsets = utf8_bytes(texts)
        char_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        text_starts = np.searchsorted(char_offsets, text_offsets)
        special_spans = self._special_spans(texts, text_starts)
        chars = np.append(code_points(data), np.zeros(3, np.uint32))
        classes = self.classes[chars]

        is_break = np.zeros(len(chars), bool)
        is_break[text_starts] = is_break[special_spans] = True
        is_word_start = is_break | np.append(True, classes[1:] != classes[:-1])
        last_space = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_break[1:]
        )
        is_word_start[last_space] = True
        is_word_start[last_space + 1] = chars[last_space] != ord(" ")

        apostrophes = np.flatnonzero(is_word_start & (chars == ord("'")))
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, char in enumerate(suffix, 1):
                starts = starts[
                    (chars[starts + offset] == ord(char)) & ~is_break[starts + offset]
                ]
            is_word_start[starts + 1], is_word_start[starts + 1 + len(suffix)] = (
                False,
                True,
            )

        is_word_start[
            expand_ranges(special_spans[:, 0] + 1, special_spans[:, 1])[1]
        ] = False
        return char_offsets[is_word_start[: len(char_offsets)]]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string."""
        token_bytes = self.vocabulary.spellings
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid = (flat_ids >= 0) & (flat_ids < len(token_bytes))
        rows = ids.value_parent_indices().to_numpy()[valid]
        data = pc.binary_join(
            to_list_array(rows, token_bytes.take(flat_ids[valid]), len(ids)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in data.to_pylist()], pa.string()
        )


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a ``tokenizers`` JSON file.

    Only the driver needs the file, because the arrays are serialised with the tasks.

    Truncation, padding and post-processing are ignored. Options that would change the tokens of
    a plain byte-level BPE raise ``ValueError``.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    special_tokens = {token["content"]: token["id"] for token in added}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    vocabulary = Vocabulary.of(model["vocab"], merges, special_tokens)
    return Tokenizer(vocabulary, tuple(special_tokens), _character_classes())


class TextEncoder:
    """Encodes chunks of texts. Each task gets a copy and builds its lookup tables once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    @cached_property
    def _words(self) -> WordEncoder:
        return WordEncoder(self._tokenizer.vocabulary)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        (data, text_offsets), word_offsets = utf8_bytes(
            texts
        ), self._tokenizer.word_bounds(texts)
        distinct_words, word_ids = dictionary_encode_strings(data, word_offsets)
        tokens, token_offsets = self._words.encode(distinct_words)
        occurrences, indices = expand_ranges(
            token_offsets[word_ids], token_offsets[word_ids + 1]
        )
        offsets = np.searchsorted(
            occurrences, np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.astype(np.int32)[indices]
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning its token ids and the decoded string."""
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self._tokenizer.decode(ids))


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add an ``ids`` column with the token ids of each row's text; empty text gives an empty list.

    No special tokens are added, but any that appear in the text are encoded as their ids.
    """
    return docs.withColumn(
        "ids", map_text_chunks(TextEncoder(tokenizer).encode, "array<int>")
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded.withColumn("decoded", arrow_udf(decode_ids, "string")("ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF to avoid sending the ids back to Python."""
    result = map_text_chunks(
        TextEncoder(tokenizer).round_trip, "ids array<int>, decoded string"
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
