"""Test exact deduplication against a dictionary-based reference implementation."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    digest,
    sort_rows,
    run_sql,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from transfer_atlas.llm import queries, sql
from transfer_atlas.llm.exact_dedup import (
    digest_runs,
    drop_exact_duplicates,
    exact_duplicates,
    merge_runs,
)
from transfer_atlas.runtime import materialize

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (1, "a b"),
        (2, "ab\r\n\x0b"),
        (3, " a\tb "),
        (4, "A b"),
        (5, "a\u00a0b"),
        (None, "a b  "),
    ],
    *((100 + n, "a very common text" + " " * (n % 3)) for n in range(200)),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for normalised, members in groups.items():
        canonical = min(members, key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        for row in members:
            yield row[0], canonical[0], len(members), row == canonical, digest(
                normalised
            )


@pytest.mark.parametrize("partitions, fan_in", [(1, 16), (11, 2), (17, 4)])
def test_groups_are_independent_of_partitions_and_fan_in(
    spark, as_if_large, partitions, fan_in
):
    docs = with_conflicting_columns(corpus(spark, ROWS, partitions=partitions))
    assert collect_sorted_rows(exact_duplicates(docs, fan_in)) == sort_rows(
        brute_force(ROWS)
    )


def test_merge_rounds_use_sort_aggregate_without_python_udfs(spark):
    runs = digest_runs(corpus(spark, ROWS[-50:], partitions=8))
    plan = get_physical_plan(merge_runs(materialize(runs), fan_in=2))
    assert (plan.count("Exchange"), plan.count("SortAggregate")) == (3, 6)
    assert "Python" not in plan + get_physical_plan(runs)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    runs = materialize(digest_runs(corpus(spark, [(1, "ab"), (2, "cd"), (3, "c d")])))
    merged = merge_runs(runs.withColumn("digest", lit(0)), fan_in=2)
    assert collect_sorted_rows(merged, "claim.key.doc_id", "count") == [(1, 1), (3, 2)]


def test_keeps_one_unmodified_row_per_group(spark):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    expected = {(row[0], row[-1]) for row in brute_force(ROWS) if row[3]}
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "key") == sort_rows(
        (doc_id, "mine") for doc_id, _ in expected
    )


def test_empty_input_produces_no_groups(spark):
    assert exact_duplicates(corpus(spark, [])).isEmpty()


def test_exact_duplicate_groups_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(sql.EXACT_DUPLICATE_GROUPS, small_dir)
    assert_same_rows(queries.exact_duplicate_groups(spark, small_dir), expected)
