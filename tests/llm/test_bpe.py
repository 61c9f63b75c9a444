"""Test BPE encoding and decoding against ``tokenizers``, and verification against exact merges."""

import json
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    digest,
    sort_rows,
    collect_sorted_rows,
    read_documents,
    with_conflicting_columns,
)
from transfer_atlas.llm import bpe, queries
from transfer_atlas.llm.bpe_vocabulary import SHORT_WORD_BYTES, Vocabulary, WordEncoder

FRAGMENTS = [
    *[
        "'",
        "s",
        "t",
        "re",
        "ve",
        "m",
        "l",
        "d",
        "S",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
    ],
    *["<|endoftext|>", "<|endof", "text|>", "a", "the", "7", "²", "!"],
    *["é", "e\u0301", "😀", "\u0558"],
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe.TextEncoder(tokenizer)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )


def encode_reference(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
def test_encode_matches_reference_for_arbitrary_text(encoder, library, texts):
    actual = encoder.round_trip(pa.array(texts, pa.string())).to_pylist()
    assert actual == [
        {"ids": encode_reference(library, text), "decoded": text} for text in texts
    ]


def test_encode_matches_reference_for_edge_case_fragments(encoder, library):
    texts = ["".join(parts) for parts in product(FRAGMENTS, repeat=3)]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300))))
def test_decode_matches_reference_for_arbitrary_ids(tokenizer, library, rows):
    actual = tokenizer.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()
    assert actual == [library.decode(ids, skip_special_tokens=False) for ids in rows]


@pytest.mark.parametrize("seed", range(8))
def test_verification_rejects_exactly_the_incorrect_greedy_encodings(seed):
    rng = random.Random(seed)
    merges = []
    tokens = ["a", "b"]
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 6:
            merges.append((left, right))
            tokens.append(left + right)
    alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
    vocabulary = Vocabulary.of(
        {t: i for i, t in enumerate(alphabet + tokens[2:])}, merges, {}
    )
    words = [
        "".join(letters)
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    ]
    word_ids, token_ids = vocabulary.trie.greedy(pa.array(words))
    merge = vocabulary.exact_merger()
    is_incorrect = [
        tuple(token_ids[word_ids == n]) != merge(text.encode())
        for n, text in enumerate(words)
    ]
    assert (
        WordEncoder(vocabulary).refuted(word_ids, token_ids, len(words)).tolist()
        == is_incorrect
    )
    assert 0 < np.mean(is_incorrect) < 1


def test_encode_matches_reference_for_short_and_long_words(encoder, library):
    patterns = ("a", "ab", "0", "=-", "ñé", "thesis")
    sizes = range(1, 2 * SHORT_WORD_BYTES)
    texts = [(pattern * size)[:size] for pattern in patterns for size in sizes]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = [*EDGE_CASE_ROWS, (1, "ab" * 30_000), (2, " " * 50_000)]
    encoded = bpe.encode(with_conflicting_columns(corpus(spark, rows)), tokenizer)
    actual = collect_sorted_rows(
        bpe.decode(encoded, tokenizer), "doc_id", "ids", "decoded"
    )
    assert actual == sort_rows(
        (doc_id, encode_reference(library, text), text or "") for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    encoded = corpus(spark, [(None,), ([None, -1, 10**6, 64],)], "ids array<int>")
    assert collect_sorted_rows(bpe.decode(encoded, tokenizer), "decoded") == [
        ("",),
        ("a",),
    ]
    assert bpe.round_trip(corpus(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizer(tmp_path, library):
    spec = json.loads(library.to_str()) | {"normalizer": {"type": "NFC"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.load_tokenizer(str(tmp_path / "other.json"))


def test_token_round_trip_query_matches_reference(spark, small_dir, library):
    encoded = [
        (doc_id, encode_reference(library, text), text)
        for doc_id, text in read_documents(small_dir)
    ]
    expected = [
        (i, len(ids), digest(",".join(map(str, ids))), digest(t))
        for i, ids, t in encoded
    ]
    assert collect_sorted_rows(queries.token_round_trip(spark, small_dir)) == sort_rows(
        expected
    )
