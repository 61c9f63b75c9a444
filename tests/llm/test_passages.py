"""Tests for repeated passages against injected copies, quadratic chaining and 50-word windows."""

import random
import re
from collections import defaultdict
from difflib import SequenceMatcher
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    random_text,
    collect_sorted_rows,
    read_documents,
    with_conflicting_columns,
)
from transfer_atlas.llm import chaining, meetings, passages, queries, seeds
from transfer_atlas.llm.passage_rule import PassageRule
from transfer_atlas.llm.passages import remove_repeated_passages, repeated_passages

SHORT, LONG, OTHER = (
    random_text(seed, size) for seed, size in (("a", 50), ("b", 200), ("c", 90))
)
COLUMNS = (
    "doc_id",
    "source_doc_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "n_matched",
)


def apply_edits(text):
    """Return the text with two words replaced, two inserted and three deleted."""
    words = text.split()
    words[4] = words[60] = "changed"
    return " ".join([*words[:100], "two", "more", *words[100:150], *words[153:]])


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def longest_common_subsequence(left, right):
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for word in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == word)))
    return row[-1]


@given(st.dictionaries(st.integers(0, 80), st.integers(0, 80)))
def test_chain_scores_match_quadratic_recurrence(matches):
    xs = sorted(matches)
    ys, expected = [matches[x] for x in xs], []
    for x, y in zip(xs, ys):
        candidate_scores = [
            s - (x - a) - (y - b) for a, b, s in zip(xs, ys, expected) if b < y
        ]
        expected.append(20 + max([0, *candidate_scores]))
    assert chaining.chain_scores(xs, ys, 20)[0] == expected
    chains = list(chaining.build_chains(xs, ys, 10))
    assert sorted(match for chain in chains for match in chain) == list(range(len(xs)))
    for chain in chains:
        steps = np.diff([(xs[match], ys[match]) for match in chain], axis=0)
        assert ((steps > 0) & (steps <= 10)).all()


@given(st.lists(st.integers(0, 2), min_size=1, max_size=50), st.randoms())
def test_alignment_does_not_overcount_matches_in_repetitive_text(source, rng):
    words = [word for word in source if rng.random() < 0.9] + [0]
    xs, ys = (sorted(rng.choices(range(len(seq)), k=4)) for seq in (words, source))
    for alignment in chaining.align(np.array(words), np.array(source), xs, ys, 5, 0.8):
        sequences = (
            words[alignment.start : alignment.end],
            source[alignment.source_start : alignment.source_end],
        )
        assert (
            alignment.identity >= 0.8
            and alignment.n_matched <= longest_common_subsequence(*sequences)
        )


def test_finds_injected_passages_at_exact_word_offsets(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"{random_text(1, 30)} {SHORT} {random_text("between", 40)} {LONG} {OTHER}",
        ),
        *[(2, f"{random_text(2, 7)}\n{SHORT.replace(' ', ', ').replace('a', 'A')}!")]
        * 2,
        (3, f"{random_text(3, 11)} {apply_edits(LONG)} {random_text("after", 5)}"),
        (4, f"{random_text(4, 20)} {SHORT.split(' ', 1)[1]}"),
        (5, f"{OTHER} {LONG}"),
        *[
            (6, random_text("own", 60)),
            (6, random_text("own", 70)),
            (6, OTHER),
            (None, LONG),
        ],
        *((100 + n, f"{random_text(100 + n, n)} {OTHER}") for n in range(60)),
    ]
    passages_df = repeated_passages(with_conflicting_columns(corpus(spark, rows)))
    assert collect_sorted_rows(passages_df, *COLUMNS) == sort_rows(
        [
            (2, 1, 7, 57, 30, 80, 50),
            (3, 1, 11, 210, 120, 320, 195),
            *[(5, 1, 0, 90, 320, 410, 90), (5, 1, 90, 290, 120, 320, 200)],
            (6, 1, 0, 90, 320, 410, 90),
            *((100 + n, 1, n, n + 90, 320, 410, 90) for n in range(60)),
        ]
    )


def test_finds_repeated_passage_composed_of_earlier_phrases(spark):
    words = random_text("patchwork", 100).split()
    phrases = [
        (n, f"{random_text(n, 25)} {' '.join(words[n : n + 30])}") for n in range(71)
    ]
    docs = corpus(spark, [*phrases, *((n, " ".join(words)) for n in (100, 101))])
    assert collect_sorted_rows(repeated_passages(docs), *COLUMNS) == [
        (101, 100, 0, 100, 0, 100, 100)
    ]


def test_finds_short_repeats_whose_fragments_occur_earlier(spark):
    rows, expected = [], []
    for size in range(50, 99):
        words, source_id = random_text(f"parts {size}", size).split(), 1000 * size + 100
        rows += [
            (1000 * size + n, " ".join(words[n : n + 45])) for n in range(size - 44)
        ]
        rows += [
            (source_id + n, f"{random_text(source_id + n, 5 + n)} {' '.join(words)}")
            for n in (0, 1)
        ]
        expected.append((source_id + 1, source_id, 6, 6 + size, 5, 5 + size, size))
    assert collect_sorted_rows(
        repeated_passages(corpus(spark, rows)), *COLUMNS
    ) == sort_rows(expected)


@pytest.mark.parametrize("tile_visits", [5_000, 2])
def test_finds_edited_copy_whose_seeds_all_occur_earlier(
    spark, monkeypatch, tile_visits
):
    # The passages and their edits are synthetic.
    monkeypatch.setattr(meetings, "TILE_VISITS", tile_visits)
    rows, expected = [], []
    for size, step in ((54, 5), (69, 10), (99, 20), (409, 10)):
        words, source_id = random_text(f"stock {size}", size).split(), 1000 * size + 500
        for n in range(0, size, 4):
            phrase = " ".join(words[n : n + 24])
            rows.append(
                (1000 * size + n, f"{random_text(1000 * size + n, 40)} {phrase}")
            )
        edited = [
            "changed" if n % step == step - 1 else word for n, word in enumerate(words)
        ]
        rows += [
            (source_id, " ".join(words)),
            (source_id + 1, " ".join([random_text(source_id, 7), *edited])),
        ]
        expected.append(
            (source_id + 1, source_id, 7, 7 + size, 0, size, size - size // step)
        )
    assert collect_sorted_rows(
        repeated_passages(corpus(spark, rows)), *COLUMNS
    ) == sort_rows(expected)


def find_site_passages(*texts, sites=None):
    """Return repeated passages among integer-encoded texts, searching for a source for each."""
    defaults = {"version": 0, "source_doc_id": 0, "tile": 0, "start": 0, "seeks": True}
    records = [
        defaults
        | {
            "doc_id": n,
            "site": sites[n] if sites else 0,
            "codes": np.uint32(words).tobytes(),
        }
        | {"ranges": [{"start": 0, "end": covered_end}]}
        for n, (words, covered_end) in enumerate(texts)
    ]
    batches = meetings._match_tile_batches(
        PassageRule(), [pa.RecordBatch.from_pylist(records)]
    )
    return [
        tuple(map(row.get, COLUMNS)) for batch in batches for row in batch.to_pylist()
    ]


def test_skips_alignment_when_too_few_words_repeat():
    source = [2] * 45 + [3] * 30 + [1] * 45
    text = [1] * 45 + [2] * 45
    with patch.object(
        chaining, "long_passages", wraps=chaining.long_passages
    ) as long_passages_spy:
        assert find_site_passages((source, 0), (text, 0)) == []
    assert not long_passages_spy.called
    assert find_site_passages((source, 0), (text, 0), (text, 0))[-1][:2] == (2, 1)


def test_shared_covered_passage_does_not_trigger_all_pairs_comparison():
    texts = [
        ([*range(300), *range(1000 * n, 1000 * n + 60)], 300) for n in range(1, 1201)
    ]
    copy = [*range(300), *range(400, 430), *texts[900][0][300:]]
    with patch.object(meetings, "_frequent", wraps=meetings._frequent) as frequent_spy:
        assert find_site_passages(*texts, (copy, 300)) == [
            (1200, 900, 330, 390, 300, 360, 60)
        ]
    assert (
        sum(len(call.args[0]) for call in frequent_spy.call_args_list)
        < 10 * len(texts) ** 2
    )


def test_non_candidate_texts_are_indexed_once():
    texts = [(range(1000 * n, 1000 * n + 60), 0) for n in range(500)]
    with patch.object(meetings, "_ranked", wraps=meetings._ranked) as ranked_spy:
        assert find_site_passages(*texts, texts[7]) == [(500, 7, 0, 60, 0, 60, 60)]
    assert sum(
        len(call.args[0]) for call in ranked_spy.call_args_list
    ) < 1.1 * 60 * len(texts)


def test_sources_that_differ_only_in_unshared_words_are_compared_once():
    sources = [([*range(1000 * n, 1001 * n), *[1] * 45], 100) for n in range(1, 31)]
    with patch.object(
        chaining, "possible_spans", wraps=chaining.possible_spans
    ) as possible_spans_spy:
        actual = find_site_passages(*sources, ([1] * 60, 100), ([1] * 60, 0))
    assert {row[:2] for row in actual} == {
        (31, 30)
    } and possible_spans_spy.call_count == 2


def test_passages_are_independent_of_pair_batch_size(monkeypatch):
    texts = [(range(100 * (n % 3), 100 * (n % 3) + 60), 0) for n in range(12)]
    expected = [(n, n % 3, 0, 60, 0, 60, 60) for n in range(3, 12)]
    assert find_site_passages(*texts) == expected
    monkeypatch.setattr(meetings, "_SITTING_PAIRS", 2)
    assert find_site_passages(*texts) == expected


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(12, 0.9), PassageRule(1, 1.0)]
)
@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 5, 8, 40, 200]), st.integers(1, 45)),
        min_size=1,
    )
)
def test_seed_extents_match_exhaustive_cluster_search(rule, steps):
    x, (k, _) = np.cumsum(np.repeat(*zip(*steps))), rule.sure_seeds()
    starts, ends = meetings._seed_cluster_spans(
        x, k, {count: n for n, count in rule.sure_kmers(k).items()}
    )
    extents = meetings._seed_extents(
        seeds.Matches(*[0 * x] * 3, x, x, 0 * x + k, 0 * x + 10**6), rule
    )
    assert np.array_equal(extents, (starts.clip(min=0), ends))


@settings(deadline=None)
@given(st.lists(st.text("aAzZ09é@[`{/: \0") | st.text("ab", min_size=7) | st.text()))
def test_equal_words_share_a_code_without_a_vocabulary(texts):
    texts = [
        *texts,
        *("x" * size for size in range(1, 26)),
        "11111111 222222223333333311111111",
    ]
    texts += ["111111112222222233333333", "111111113333333322222222", "X" * 17]
    with patch.object(passages, "split_words", side_effect=AssertionError):
        encoded = passages._word_codes(pa.array(["skipped", *texts])[1:]).to_pylist()
    pairs = {
        pair
        for text, codes in zip(texts, encoded, strict=True)
        for pair in zip(split_words(text), np.frombuffer(codes, np.uint32), strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({code for _, code in pairs})


@given(st.lists(st.integers(0, 5) | st.integers(2**64 - 3, 2**64 - 1)))
def test_hashes_differing_only_in_low_bits_are_not_duplicates(hashes):
    expected = {
        n: first for n, value in enumerate(hashes) if (first := hashes.index(value)) < n
    }
    assert (
        dict(zip(*seeds._find_duplicate_hashes(np.array(hashes, np.uint64))))
        == expected
    )


def test_collinear_matches_are_chained_without_scoring():
    with patch.object(chaining, "chain_scores", side_effect=AssertionError):
        assert list(chaining.build_chains([0, 25, 50], [7, 30, 57], 100)) == [[0, 1, 2]]


def test_tiles_indexed_together_do_not_cross_match():
    texts = [(range(60), 0)] * 4
    assert [row[:2] for row in find_site_passages(*texts, sites=[0, 0, 1, 1])] == [
        (1, 0),
        (3, 2),
    ]


@given(st.text("abcd"), st.text("bcde"), st.integers(1, 3))
def test_matching_blocks_agree_with_difflib(left, right, min_size):
    blocks = SequenceMatcher(None, left, right, False).get_matching_blocks()
    assert chaining.find_matching_blocks(left, right, min_size) == [
        b for b in blocks if b.size >= min_size
    ]


@settings(deadline=None)
@given(
    *[st.lists(st.tuples(st.integers(0, 4), st.integers(1, 9)), min_size=1, max_size=8)]
    * 2
)
def test_every_aligned_passage_is_within_a_candidate_span(left, right):
    sequences = [np.repeat(*zip(*runs)) for runs in (left, right)]
    spans = list(chaining.possible_spans(*sequences, 3, 10, 8))
    encoded = chaining.encode_as_chars(*sequences)
    for x, y in np.argwhere(sequences[0][:, None] == sequences[1])[::7].tolist():
        alignments = chaining.long_passages(*sequences, [x], [y], 3, 0.8, 10)
        assert alignments == chaining.long_passages(
            *sequences, [x], [y], 3, 0.8, 10, encoded
        )
        assert all(
            any(low <= p.start and p.end <= high for low, high in spans)
            for p in alignments
        )


def test_serialised_seeds_compress_to_under_eight_bytes_each():
    texts = pa.array([random_text(n, 500) for n in range(200)])
    key_columns = {
        "doc_id": 10**12 + np.arange(200),
        "version": np.arange(200),
        "block": [0] * 200,
    }
    block = seeds._Block(
        pa.table({**key_columns, "codes": passages._word_codes(texts)}), buckets=100
    )
    payload = b"".join(block.offers(block.kmers(4))["occurrences"].to_pylist())
    assert len(pa.compress(payload, "lz4")) < 8 * 200 * 497


def test_overlapping_repeats_from_one_source_are_not_truncated(spark):
    words = OTHER.split()
    source = " ".join([*words[:55], random_text("apart", 10), *words[35:]])
    passages_df = repeated_passages(corpus(spark, [(1, source), (2, OTHER)]))
    assert collect_sorted_rows(passages_df, *COLUMNS) == [
        (2, 1, 0, 55, 0, 55, 55),
        (2, 1, 35, 90, 65, 120, 55),
    ]


def test_finds_short_passages_down_to_minimum_identity(spark):
    # The passages and their edits are synthetic.
    rng, rows = random.Random(0), []
    for size, edit_percent in product((50, 55, 60, 75, 100), (20, 15, 10, 5)):
        n_edits = size * edit_percent // 100
        evenly_spaced = [(n + 1) * size // (n_edits + 1) for n in range(n_edits)]
        randomly_spaced = [rng.sample(range(1, size - 1), n_edits) for _ in range(4)]
        for positions, is_substitution in product(
            [evenly_spaced, *randomly_spaced], (True, False)
        ):
            words = random_text(f"fuzzy {len(rows)}", size).split()
            source = [
                word
                for n, word in enumerate(words)
                if is_substitution or n not in positions
            ]
            edited = [
                "changed" if n in positions else word for n, word in enumerate(words)
            ]
            for seq in (source, edited):
                n = len(rows)
                rows.append(
                    (
                        n,
                        " ".join(
                            [random_text(n, 30), *seq, random_text(f"after {n}", 30)]
                        ),
                    )
                )
    actual = repeated_passages(corpus(spark, rows)).collect()
    assert {(p.doc_id, p.source_doc_id) for p in actual} == {
        (n, n - 1) for n, _ in rows[1::2]
    }
    assert all(p.end - p.start >= 50 and p.identity >= 0.8 for p in actual)


@given(st.lists(st.integers(0, 3), min_size=1), st.lists(st.integers(0, 3), min_size=1))
def test_has_common_subsequence_matches_reference_lcs(left, right):
    sequences = np.array(left * 30), np.array(right * 30)
    lcs_length = longest_common_subsequence(*sequences)
    assert chaining.has_common_subsequence(
        *sequences, lcs_length
    ) and not chaining.has_common_subsequence(*sequences, lcs_length + 1)


def test_passages_are_independent_of_block_size(spark, small_dir, monkeypatch):
    expected = collect_sorted_rows(queries.shared_passages(spark, small_dir))
    monkeypatch.setattr(passages, "BLOCK_BYTES", 30_000)
    assert collect_sorted_rows(queries.shared_passages(spark, small_dir)) == expected
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20)
    rows = [*EDGE_CASE_ROWS[:-1], (1, SHORT), (1, f"{SHORT} more"), *[(2, SHORT)] * 2]
    assert collect_sorted_rows(repeated_passages(corpus(spark, rows)), *COLUMNS) == [
        (2, 1, 0, 50, 0, 50, 50)
    ]


@pytest.mark.parametrize(
    "ends", [[], [0], [-(2**63), -3, 4, 2**63 - 1], list(range(-20, 21, 3))]
)
def test_block_index_matches_searchsorted(spark, ends):
    ids = [-(2**63), *range(-22, 23), 2**63 - 1]
    ends = np.array(ends, np.int64)
    blocks_df = spark.createDataFrame(pa.table({"doc_id": ids})).select(
        "doc_id", seeds.find_block_index(ends)
    )
    assert dict(blocks_df.collect()) == dict(zip(ids, ends.searchsorted(ids)))


def test_block_assignment_does_not_use_python_udf(spark, capsys):
    encoded_df = spark.range(9).selectExpr(
        "id AS doc_id", "0 AS version", "binary('word') AS codes"
    )
    seeds.map_matches(
        encoded_df, 4, 50, np.array([4]), lambda *_: None, "doc_id long"
    ).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out


def test_arrow_batch_size_is_bounded_for_long_excerpts(
    spark, monkeypatch, session_setting
):
    original_whole_groups = passages.whole_groups
    max_batch_bytes = 3 * 2**20

    def check_size_and_regroup(batches, keys):
        batches = list(batches)
        if any(batch.nbytes > max_batch_bytes for batch in batches):
            raise MemoryError("oversized batch")
        return original_whole_groups(batches, keys)

    monkeypatch.setattr(passages, "whole_groups", check_size_and_regroup)
    session_setting("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    book = random_text("book", 20_000)
    passages_df = repeated_passages(
        corpus(spark, [(doc_id, book) for doc_id in range(30)])
    )
    assert collect_sorted_rows(passages_df, *COLUMNS[:4]) == sort_rows(
        [(n, 0, 0, 20_000) for n in range(1, 30)]
    )


def test_removal_preserves_first_occurrence_and_other_text(spark):
    spam = "buy now " * 2000
    book = random_text("book", 100_000)
    rows = [(1, f"«a» {LONG}."), (3, spam), (5, book), *EDGE_CASE_ROWS[:-1]]
    copies = [(2, f"😀 b: {LONG}; c"), (4, f"d {spam}e"), (6, book)]
    docs = with_conflicting_columns(corpus(spark, [*rows, *copies]))
    cleaned_df = remove_repeated_passages(docs)
    assert cleaned_df.columns == docs.columns
    expected = [*rows, (2, "😀 b: ; c"), (4, "d  e"), (6, "")]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(expected)


def test_empty_table_has_no_repeated_passages(spark):
    assert repeated_passages(corpus(spark, [])).isEmpty()


def test_shared_passages_query_covers_repeated_windows_without_false_positives(
    spark, small_dir
):
    words_by_doc = {
        doc_id: split_words(text) for doc_id, text in sorted(read_documents(small_dir))
    }
    first_doc_by_window = {}
    repeated = defaultdict(set)
    covered = defaultdict(set)
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + 50]), doc_id
                )
                < doc_id
            ):
                repeated[doc_id].update(range(start, start + 50))
    for passage in queries.shared_passages(spark, small_dir).collect():
        target = words_by_doc[passage.doc_id][passage.start : passage.end]
        source = words_by_doc[passage.source_doc_id][
            passage.source_start : passage.source_end
        ]
        assert (
            target == source
            or longest_common_subsequence(target, source) >= passage.n_matched
        )
        assert len(target) >= 50 and passage.identity >= 0.8
        covered[passage.doc_id].update(range(passage.start, passage.end))
    assert len(repeated) > 50 and repeated.keys() <= covered.keys()
    assert sum(len(repeated[doc_id] - covered[doc_id]) for doc_id in repeated) == 0
