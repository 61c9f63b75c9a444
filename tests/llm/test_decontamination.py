"""Test benchmark decontamination against a brute-force sliding-window n-gram search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    random_text,
    run_sql,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from transfer_atlas.llm import queries, sql
from transfer_atlas.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from transfer_atlas.llm.suffix_array import END_OF_TEXT, NO_WORD, SuffixArray

ITEM_SCHEMA = "item_id bigint, text string"
LONG_ITEM = random_text("item", 40).split()


def random_xy_text(seed, n_words):
    return " ".join(random.Random(seed).choices(["x", "y"], [3, 1], k=n_words))


ITEMS = [
    *[
        (9, " ".join(LONG_ITEM)),
        (9, " ".join(LONG_ITEM)),
        (10, " ".join(LONG_ITEM[5:25])),
    ],
    *[
        (11, "Same, row!"),
        (12, "ÀB"),
        (13, ""),
        (14, None),
        (15, "?!"),
        (None, "without an id"),
    ],
    *((20 + n, random_xy_text(n, 30)) for n in range(3)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, " ".join(LONG_ITEM[:12])),
    (2, " ".join(LONG_ITEM[12:24])),
    (3, "so: " + ",\n".join(LONG_ITEM[3:30]).replace("a", "A") + " end"),
    (4, " ".join(LONG_ITEM[:13]) + " " + random_text(4, 247)),
    (5, " ".join(LONG_ITEM[:13]) + " " + random_text(5, 248)),
    (6, "àb"),
    *((50 + n, random_xy_text(50 + n, 80)) for n in range(20)),
]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        size = min(13, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        overlap = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    overlap.update(range(start, start + size))
                    matched_ids.update(map(str, item_ids - {None}))
        yield doc_id, len(words), len(overlap), bool(overlap) and 20 * len(
            overlap
        ) >= len(words), sorted(matched_ids)


@given(
    st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(1, 3), max_size=20)
)
def test_suffix_array_finds_all_maximal_matches(text, item):
    symbols = [*text, END_OF_TEXT]
    query = [*item, NO_WORD]
    fully_sorted = SuffixArray.build(np.array(symbols), len(symbols))
    assert fully_sorted.order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    expected = []
    for item_pos, text_pos in np.ndindex(len(item), len(text)):
        length = next(
            n for n in range(99) if query[item_pos + n] != symbols[text_pos + n]
        )
        if length >= 2 and query[item_pos - 1] != symbols[text_pos - 1]:
            expected.append([item_pos, text_pos, length])
    index = SuffixArray.build(np.array(symbols), len(item))
    assert (
        sorted(index.longest_matches(np.array(query), np.full(len(query), 2)).tolist())
        == expected
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 400}])
def test_results_are_independent_of_shard_and_block_size(spark, sizes):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    items = corpus(spark, ITEMS, ITEM_SCHEMA)
    actual = find_contamination(docs, items, ContaminationRule(**sizes))
    assert collect_sorted_rows(actual.drop("matches")) == sort_rows(
        brute_force(ROWS, ITEMS)
    )


def test_matches_include_document_and_item_offsets(spark):
    docs = corpus(spark, [row for row in ROWS if row[0] == 3])
    (row,) = find_contamination(docs, corpus(spark, ITEMS, ITEM_SCHEMA)).collect()
    assert list(map(tuple, row.matches)) == [(1, 27, "9", 3), (3, 20, "10", 0)]


def test_only_contaminated_rows_are_dropped(spark):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    actual = drop_contaminated(docs, corpus(spark, ITEMS, ITEM_SCHEMA))
    expected = [
        row for row, result in zip(ROWS, brute_force(ROWS, ITEMS)) if not result[3]
    ]
    assert actual.columns == docs.columns
    assert collect_sorted_rows(actual, "doc_id", "text") == sort_rows(expected)
    assert {4, 5} & {doc_id for doc_id, _ in expected} == {5}


def test_empty_inputs_produce_no_contamination(spark):
    docs = corpus(spark, ROWS[:3])
    items = corpus(spark, ITEMS, ITEM_SCHEMA)
    assert find_contamination(corpus(spark, []), items).isEmpty()
    assert collect_sorted_rows(
        drop_contaminated(docs, corpus(spark, [], ITEM_SCHEMA))
    ) == collect_sorted_rows(docs)


def test_benchmark_contamination_query_matches_reference_sql(spark, small_dir):
    actual = queries.benchmark_contamination(spark, small_dir).drop("longest_match")
    assert_same_rows(actual, run_sql(sql.BENCHMARK_CONTAMINATION, small_dir))
