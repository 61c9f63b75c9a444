"""Tests for PII detection against plain regexes. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    digest,
    sort_rows,
    random_text,
    collect_sorted_rows,
    read_documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from transfer_atlas.llm import queries
from transfer_atlas.llm.expressions import sanitised_text
from transfer_atlas.llm.identifiers import identifier_spans
from transfer_atlas.llm.pii import DisclosureRule, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
RANK = {kind: rank for rank, kind in enumerate([*PATTERNS, "term"])}
FRAGMENTS = [
    *[
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "\n",
        "1",
        "0",
        "256",
        "1.2.3",
        "é",
    ],
    *[
        "4111 1111 1111 1111",
        "+55 (82) 5550-123",
        "00000000000007",
        "99999999999.1.1.1",
    ],
]
FILLER_TEXT = random_text("far", 40)
CLINIC_ROWS = [
    (1, f"Write to Ondulina of the quarry: a@example.org. {FILLER_TEXT} ONDULINA"),
    (
        2,
        "\ufeffthe quarry Ondulina runs, A@EXAMPLE.ORG\ufeff or +1 4111 1111 1111 1111",
    ),
    (3, "the page of 10.0.0.1 is solitary"),
    *[(4, "the copied 10.0.0.2 notice")] * 2,
    (5, "+4111111111119 the overlap 1.2.3.4@example.org"),
    *(
        (10 + n, f"the quantity and a quality of example org {random_text(n, 3)}")
        for n in range(60)
    ),
]


def find_identifiers(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = (
                sum(
                    sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(digits[::-1])
                )
                % 10
            )
            if {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                yield kind, *match.span(), (
                    digits if kind in ("card", "phone") else match[0].lower()
                )


def sort_spans(spans):
    return sorted(
        (span[:3] for span in spans), key=lambda span: (span[1], RANK[span[0]])
    )


def brute_force(texts, min_texts=1):
    """Yield each text's spans, adding terms with PMI >= 0.9 of an entity's information content."""
    identifiers_by_text = [list(find_identifiers(text)) for text in texts]
    words_by_text = [
        list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)) for text in texts
    ]
    term_doc_freq = Counter(
        term for words in words_by_text for term in {word[0].lower() for word in words}
    )
    entity_doc_freq = Counter(
        e
        for spans in identifiers_by_text
        for e in {(kind, value) for kind, *_, value in spans}
    )
    nearby_pairs = set()
    pairs_by_text = []
    texts_by_pair = defaultdict(list)
    for text, spans, words in zip(texts, identifiers_by_text, words_by_text):
        nearby_pairs |= {
            ((kind, value), word[0].lower())
            for kind, start, end, value in spans
            for word in words
            if start - 100 <= word.start() and word.end() <= end + 100
        }
        pairs = {
            ((kind, value), word[0].lower())
            for kind, *_, value in spans
            for word in words
        }
        pairs_by_text.append(pairs)
        for pair in pairs:
            texts_by_pair[pair].append(text)
    for spans, words, pairs in zip(identifiers_by_text, words_by_text, pairs_by_text):
        identifying_terms = set()
        for entity, term in pairs:
            information = math.log(len(texts) / entity_doc_freq[entity])
            pmi = information + math.log(
                len(texts_by_pair[entity, term]) / term_doc_freq[term]
            )
            min_support = (
                min_texts if (entity, term) in nearby_pairs else max(min_texts, 2)
            )
            if (
                len(set(texts_by_pair[entity, term])) >= min_support
                and pmi >= 0.9 * information > 0
            ):
                identifying_terms.add(term)
        term_spans = [
            ("term", *word.span())
            for word in words
            if word[0].lower() in identifying_terms
            and not any(
                start <= word.start() and word.end() <= end
                for _, start, end, _ in spans
            )
        ]
        yield sort_spans([*spans, *term_spans])


def collect_spans(spark, texts):
    docs = corpus(spark, enumerate(texts)).withColumn(
        "found", identifier_spans(sanitised_text())
    )
    rows = docs.orderBy("doc_id").collect()
    return [[(span.kind, span.start, span.end) for span in row.found] for row in rows]


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]
    expected = [sort_spans(find_identifiers(text)) for text in texts]
    assert collect_spans(spark, texts) == expected
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    size = 300_000
    texts = [
        "7" * size,
        "1 " * size,
        "a" * size + "@",
        "a@" + "b." * size + "c",
        "a@b.c " * 20_000,
    ]
    email_spans = [("email", 6 * n, 6 * n + 5) for n in range(20_000)]
    assert collect_spans(spark, texts) == [
        [],
        [],
        [],
        [("email", 0, 2 * size + 3)],
        email_spans,
    ]


def test_identifying_terms_are_generalised_or_removed(spark, as_if_large):
    rows = [*CLINIC_ROWS, *EDGE_CASE_ROWS, (None, "a@example.org")]
    docs = with_conflicting_columns(corpus(spark, rows))
    sanitised_df = sanitise(docs, DisclosureRule(min_texts=2))
    assert sanitised_df.columns == [
        *docs.columns,
        "sanitised",
    ] and "Python" not in get_physical_plan(sanitised_df)
    actual = sanitised_df.collect()
    spans = [(row.doc_id, [tuple(span)[:3] for span in row.spans]) for row in actual]
    expected = zip(
        [row[0] for row in rows], brute_force([text or "" for _, text in rows], 2)
    )
    assert sort_rows(spans) == sort_rows(expected)
    assert sort_rows(
        (r.doc_id, r.sanitised) for r in actual if r.sanitised != (r.text or "")
    ) == [
        (1, f"Write to [REMOVED] of the qua*: [EMAIL]. {FILLER_TEXT} [REMOVED]"),
        (2, "\ufeffthe qua* [REMOVED] runs, [EMAIL]\ufeff or +1 4111 1111 1111 1111"),
        (3, "the page of [IP] is solitary"),
        *[(4, "the copied [IP] notice")] * 2,
        (5, "[PHONE] the overlap [EMAIL]"),
        (None, "[EMAIL]"),
    ]


def test_name_far_from_its_email_is_counted_and_masked(spark):
    # The messages are synthetic.
    messages = [
        *(f"Ondulina {FILLER_TEXT} {n} a@example.org" for n in range(2)),
        *(f"Brevaldo {FILLER_TEXT} {n} b@example.org" for n in range(9)),
        f"{FILLER_TEXT} Brevaldo b@example.org",
    ]
    filler_texts = [f"{FILLER_TEXT} {n}" for n in range(100)]
    actual = (
        sanitise(corpus(spark, enumerate([*messages, *filler_texts])))
        .orderBy("doc_id")
        .collect()
    )
    terms = [
        [row.text[s.start : s.end] for s in row.spans if s.kind == "term"]
        for row in actual
    ]
    assert terms == [["Ondulina"]] * 2 + [["Brevaldo"]] * 10 + [[]] * 100


def test_long_contact_list_is_fully_sanitised(spark):
    contact_list = "".join(f"Nome{n}x: box{n}@example.org\n" for n in range(20_000))
    sanitised_df = sanitise(
        corpus(spark, [(1, contact_list), (2, "nominal example")])
    ).filter("doc_id = 1")
    assert sanitised_df.first().sanitised.count(": [EMAIL]\n") == 20_000
    assert "Nome" not in sanitised_df.first().sanitised


@pytest.mark.parametrize("rows", [[], [(1, "x a@b.c"), (2, "x a@b.c y")]])
def test_uninformative_corpus_yields_no_identifying_terms(spark, rows):
    expected = [(text.replace("a@b.c", "[EMAIL]"),) for _, text in rows]
    assert collect_sorted_rows(sanitise(corpus(spark, rows)), "sanitised") == sort_rows(
        expected
    )


def test_personal_data_query_matches_brute_force(spark, small_dir):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    ids, texts = zip(*read_documents(small_dir))
    expected = []
    for doc_id, spans in zip(ids, brute_force(texts)):
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        identifier_digest = digest(
            format_spans(span for span in spans if span[0] != "term")
        )
        expected.append((doc_id, *counts, identifier_digest, format_spans(spans)))
    assert collect_sorted_rows(
        queries.personal_data_spans(spark, small_dir)
    ) == sort_rows(expected)
    assert any("term" in row[-1] for row in expected)
