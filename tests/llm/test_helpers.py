"""Test the column expressions and array utilities shared by the text operators."""

import operator
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains, col

from tests.llm.support import corpus
from transfer_atlas.llm.arrays import slice_by_size
from transfer_atlas.llm.batches import whole_groups
from transfer_atlas.llm.expressions import running, sorted_contains, sanitised_text
from transfer_atlas.llm.words import split_words


@given(st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from("aZ9 _"))))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["unused", *texts])[1:])
    decoded = words.vocabulary.take(words.ids).to_pylist()
    actual = [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    lowercased = (text.encode().lower().decode() for text in texts)
    assert actual == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercased
    ]


def test_slice_by_size_isolates_oversized_elements():
    slices = slice_by_size(np.array([3, 3, 50, 0, 6, 1]), 6)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    rebatched = [batch["key"].to_pylist() for batch in whole_groups(batches, ["key"])]
    assert rebatched == [[1, 1, 1], [2, 2, 2, 3], [4]]


def test_running_totals_for_varying_array_lengths(spark):
    arrays = [list(range(1, size + 1)) for size in range(19)]
    df = corpus(spark, zip(arrays), "numbers array<int>")
    totals = df.select(running(col("numbers"), operator.add)).collect()
    assert sorted(row[0] for row in totals) == [
        list(accumulate(array)) for array in arrays
    ]


def test_binary_search_matches_array_contains(spark):
    df = spark.range(400).selectExpr(
        "sequence(2, 2 + 2 * (id % 10), 2) evens", "id DIV 10 n"
    )
    is_present = sorted_contains(col("evens"), col("n"))
    assert df.filter(is_present == array_contains("evens", col("n"))).count() == 400


def test_invalid_utf8_bytes_are_replaced(spark):
    # The input is deliberately invalid UTF-8.
    malformed = spark.range(1).selectExpr("cast(X'61FF62' AS string) AS text")
    assert malformed.select(sanitised_text()).first()[0] == "a\ufffdb"
