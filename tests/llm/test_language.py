"""Test language identification against an in-memory reference model and on held-out documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    collect_sorted_rows,
    with_conflicting_columns,
)
from transfer_atlas.llm import queries
from transfer_atlas.llm.language import identify_languages, train_languages, word_gains
from transfer_atlas.llm.tables import DOCUMENTS

LABELLED_SCHEMA = "lang string, text string"
TRAINING = [
    ("en", "The weather is nothing that the other brothers think through."),
    ("en", "The night, the light and the right thing."),
    ("pt", "A canção da nação é uma lição; são corações."),
    ("pt", "A canção da nação é uma lição; são corações."),
    ("el", "Καλημέρα «κόσμε»—γεια"),
    *[(None, "unlabelled words"), ("en", None), ("xx", "12345")],
]


@pytest.fixture(scope="module")
def model(spark):
    return train_languages(
        with_conflicting_columns(corpus(spark, TRAINING, LABELLED_SCHEMA))
    )


def features(word, order):
    padded = f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force(word, languages):
    for order in (0, 5, 4, 3, 2, 1):
        counts = {language: Counter() for language in languages}
        for language, text in TRAINING:
            for train_word in (
                regex.findall(r"\p{L}+", (text or "").lower()) if language else []
            ):
                counts[language].update(features(train_word, order))
        unseen_prob = 0.5 / max(count.total() for count in counts.values())
        if known_features := [
            f for f in features(word, order) if any(c[f] for c in counts.values())
        ]:
            return [
                np.mean(
                    [
                        math.log(c[f] / c.total() / unseen_prob) if c[f] else 0
                        for f in known_features
                    ]
                )
                for c in counts.values()
            ]


def test_word_scoring_backs_off_to_first_matching_ngram_order(model):
    words = [
        "the",
        "a",
        "canção",
        "thinking",
        "oração",
        "ght",
        "ão",
        "κόσμος",
        "zq",
        "中",
    ]
    expected = [brute_force(word, model.languages) for word in words]
    assert sorted(model.languages) == ["el", "en", "pt"]
    assert word_gains(model, pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_prediction_uses_unseen_words_and_full_text(spark, model):
    texts = ["fighting", "ORAÇÃO", "ΚΟΣΜΟΣ", "the " * 100_000 + "canção " * 300_000]
    predictions = identify_languages(corpus(spark, enumerate(texts)), model)
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == list(
        enumerate(["en", "pt", "el", "pt"])
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_ROWS, (1, "12 😀 \u0301"), (2, "中")])
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    for row in rows:
        has_letter = bool(regex.search(r"\p{L}", row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0.33 < row.score <= 1 if has_letter else row.score == 0


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_languages(corpus(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(corpus(spark, [(1, "a")]), model)
    ) == [(1, "a", "und", 0)]


def test_model_respects_max_entries_and_stays_accurate(spark, tiny_dir):
    docs = DOCUMENTS.read(spark, tiny_dir)
    model = train_languages(docs, max_entries=2400)
    assert 1200 < sum(len(order.gains) for order in model.orders) <= 2400
    assert (
        identify_languages(docs, model).where("lang = lang_pred").count()
        > 0.9 * docs.count()
    )


@pytest.mark.parametrize("max_entries", [0, 240])
def test_features_exceeding_broadcast_limit_are_scored(
    spark, model, as_if_large, max_entries
):
    texts = [
        "weather",
        "lição lição the",
        "κόσμε",
        "κόσμε",
        "thinking oração",
        "ght",
        "zq",
        "12",
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*enumerate(texts), *EDGE_CASE_ROWS[:-1]])
    )
    capped_model = train_languages(
        corpus(spark, TRAINING, LABELLED_SCHEMA), max_entries=max_entries
    )
    actual, expected = identify_languages(docs, capped_model), identify_languages(
        docs, model
    )
    assert actual.columns == expected.columns
    actual, expected = (
        collect_sorted_rows(df, "doc_id", "text", "lang_pred", "score")
        for df in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )


def test_held_out_accuracy_exceeds_threshold(spark, small_dir):
    predictions = (
        queries.document_languages(spark, small_dir).where("held_out").toPandas()
    )
    labelled = predictions.merge(DOCUMENTS.read(spark, small_dir).toPandas())
    assert (labelled["lang"] == labelled["lang_pred"]).mean() > 0.93
