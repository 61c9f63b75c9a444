"""Tests for line deduplication against a brute-force reference, and for its perfect hash."""

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    random_text,
    run_sql,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from transfer_atlas.llm import queries, sql
from transfer_atlas.llm.line_dedup import (
    LineDedupRule,
    dedup_lines,
    drop_frequent_lines,
)
from transfer_atlas.llm.perfect_hash import PerfectHash

FOOTER = "All rights reserved by the publisher of this page."
RARE_LINE = "This line is in four documents, however often."
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, f"{random_text(n, 9)}\n{FOOTER}\n{random_text(1000 + n // 6, 9)}")
        for n in range(1, 120)
    ),
    *[
        (0, FOOTER),
        (None, FOOTER),
        (200, f"\t{FOOTER.upper()} \r\n"),
        (500, f"{FOOTER}\n{FOOTER}"),
    ],
    *((300 + n % 4, f"{RARE_LINE}\n{RARE_LINE}") for n in range(8)),
    *(
        (400 + n, "\n".join(["é" * 39, "😀" * 40, ("É", "é")[n % 2] * 50]))
        for n in range(5)
    ),
]
LAYOUTS = {
    "one shard": LineDedupRule(),
    "many shards": LineDedupRule(keys_per_shard=2),
    "probes travel": LineDedupRule(
        keys_per_shard=2, probes_per_task=10, broadcast_bytes=0
    ),
}


def brute_force(rows):
    def dedup_key(line):
        return "".join(
            c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[dedup_key(line)] |= {doc_id} - {None}
    max_id_by_key = {
        k: max(ids)
        for k, ids in doc_ids_by_key.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_key.get(dedup_key(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("count", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.bits.nbytes < 4 * count + 512


@pytest.mark.parametrize("layout", LAYOUTS)
def test_every_layout_drops_the_same_lines(spark, as_if_large, layout):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    expected = list(brute_force(ROWS))
    assert collect_sorted_rows(dedup_lines(docs, LAYOUTS[layout])) == sort_rows(
        expected
    )
    cleaned_df = drop_frequent_lines(docs, LAYOUTS[layout])
    assert cleaned_df.columns == docs.columns
    expected_cleaned = [
        (row[0], deduped[3] if deduped[2] else row[1], "mine")
        for row, deduped in zip(ROWS, expected)
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "dropped") == sort_rows(
        expected_cleaned
    )


@pytest.mark.parametrize("rows", [[], [(1, FOOTER)]])
def test_input_without_duplicate_lines_is_unchanged(spark, rows):
    assert collect_sorted_rows(drop_frequent_lines(corpus(spark, rows))) == rows


def test_line_removal_query_matches_sql_without_shuffling_text(spark, small_dir):
    actual_df = queries.frequent_line_removal(spark, small_dir)
    assert "Exchange" not in get_physical_plan(actual_df)
    assert_same_rows(actual_df, run_sql(sql.FREQUENT_LINE_REMOVAL, small_dir))
