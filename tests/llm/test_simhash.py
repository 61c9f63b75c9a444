"""Tests for SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    random_text,
    collect_sorted_rows,
    read_documents,
    with_conflicting_columns,
)
from transfer_atlas.llm import queries
from transfer_atlas.llm.components import EDGE_SCHEMA, connected_components
from transfer_atlas.llm.pigeonring import Ring, spanning_links
from transfer_atlas.llm.simhash import drop_near_duplicates, find_near_duplicates

ARTICLE = random_text("article", 600)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"{ARTICLE} {random_text(n, n % 7)}") for n in range(1, 60)),
    *[(70, "Two\tWords"), (71, "two words "), (72, "TWO WORDS"), (None, ARTICLE)],
]


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_components(
        distinct_fingerprints, close_pairs(distinct_fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


@pytest.mark.parametrize(
    "distance, head", [(0, 1), (2, 3), (3, 2), (4, 3), (4, 4), (4, 5)]
)
def test_filter_has_no_false_negatives_within_hamming_distance(distance, head):
    ring = Ring(distance)
    flipped_bits = np.array(list(combinations(range(64), distance)), np.uint64)
    differences = (np.uint64(1) << flipped_bits).sum(axis=1, dtype=np.uint64)
    found = np.zeros(len(differences), bool)
    for start, mask in ring.bucket_masks(head):
        candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
        found[
            candidates[
                ring.survivors(np.full(len(candidates), start), differences[candidates])
            ]
        ] = True
    assert found.all()


def test_chain_filter_prunes_nearly_all_random_collisions():
    ring = Ring(4)
    start, mask = next(ring.bucket_masks(3))
    random_diffs = np.random.default_rng(0).integers(
        2**64, size=100_000, dtype=np.uint64
    )
    assert (
        len(
            ring.survivors(
                np.full(len(random_diffs), start), random_diffs & ~np.uint64(mask)
            )
        )
        < 50
    )


def test_larger_corpora_get_longer_bucket_keys():
    assert [Ring(4).head_for(n) for n in (0, 10**6, 10**9, 10**11)] == [3, 3, 4, 5]


@pytest.mark.parametrize("distance, block_size", [(4, 2048), (4, 6), (2, 6)])
def test_spanning_links_give_same_components_as_all_pairs(
    spark, as_if_large, distance, block_size
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([1, len(fingerprints)])]) ^ flip_mask
        )
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = corpus(spark, zip(fingerprints), "fingerprint long")
    edges = collect_sorted_rows(spanning_links(fingerprints_df, distance, block_size))
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_path_and_star_graphs_each_form_one_component(spark, many_partitions):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((-1, -n) for n in range(2, 200)),
        (900, 901),
    ]
    labels = dict(
        collect_sorted_rows(
            connected_components(
                corpus(spark, [*edges, (901, 900), (7, 7)], EDGE_SCHEMA)
            )
        )
    )
    assert find_components(labels, labels.items()) == find_components(
        {n for e in edges for n in e}, edges
    )
    assert len(set(labels.values())) == 3


def test_edge_cases_and_large_near_duplicate_group_match_brute_force(
    spark, as_if_large
):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    expected = sort_rows(brute_force(ROWS))
    assert collect_sorted_rows(find_near_duplicates(docs)) == expected
    assert sum(component == 1 for *_, component in expected) > 40


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, ARTICLE),
        (3, ARTICLE),
        (4, f"{ARTICLE} "),
        (None, ARTICLE),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(corpus(spark, [*rows, (None, "alone")]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, ARTICLE),
        (5, None),
        (None, "alone"),
    ]


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicates(corpus(spark, [])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    actual = collect_sorted_rows(queries.near_duplicate_groups(spark, small_dir))
    assert actual == sort_rows(brute_force(read_documents(small_dir)))
