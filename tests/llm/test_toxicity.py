"""Tests for toxicity classification on held-out documents. The insults are invented words."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from transfer_atlas.llm import noisy_or, queries
from transfer_atlas.llm.tables import LABELS
from transfer_atlas.llm.toxicity import (
    ToxicityTrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zuxxo", "zuxxas", "zuxxen", "Vryst")


def make_document(doc_id):
    """Build six sentences. Every fourth document has an insult, usually with a benign confounder."""
    sentences = [random_text(f"{doc_id} {n}", 6) for n in range(6)]
    if doc_id % 4 == 0:
        sentences[doc_id % 6] += f" {INSULTS[doc_id // 4 % 4]}"
    if doc_id % 4 == 0 and doc_id % 5 or doc_id % 31 == 0:
        sentences[(doc_id + 1) % 6] += " turquoise"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(
        spark, [*((n, make_document(n)) for n in range(240)), *EDGE_CASE_ROWS]
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [
        (-7, 0),
        (-3, 0),
        (-2, None),
        (None, 1),
        (9999, 1),
        (0, 0),
        (0, 1),
        (2**63 - 1, 0),
    ]
    return corpus(
        spark, [*((n, int(n % 4 == 0)) for n in range(240)), *edge_cases], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_toxicity(
        with_conflicting_columns(docs).withColumn("toxic", lit(1)), labels
    )


def test_noisy_or_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = noisy_or.Bags(
        rng.random(9) < 0.5, *(rng.integers(n, size=30) for n in (9, 30, 4))
    )

    def log_likelihood(params):
        p_clean = np.full(9, 1 / (1 + np.exp(params[-1])))
        for instance in set(bags.instances):
            logit = params[-2] + params[bags.cues[bags.instances == instance]].sum()
            p_clean[bags.bag_of[instance]] /= 1 + np.exp(logit)
        return np.log(np.where(bags.labels, 1 - p_clean, p_clean)).sum()

    params = rng.normal(size=6)
    expected = [
        (log_likelihood(params + h / 1e7) - log_likelihood(params)) * 1e7
        for h in np.eye(6)
    ]
    actual = noisy_or.gradient(noisy_or.NoisyOr(params[:4], *params[4:]), bags)
    assert actual == pytest.approx(expected, abs=1e-4)


def test_locates_toxic_sentences_without_sentence_labels(spark, model):
    text = "Olá 😀 lovely day. You «ZUXXITO»! Fine.\nSuch a vryst"
    (row,) = score_toxicity(corpus(spark, [(1, text)]), model).collect()
    toxic_sentences = [
        text[sentence.start : sentence.end] for sentence in row.toxic_sentences
    ]
    assert toxic_sentences == ["You «ZUXXITO»! ", "Such a vryst"]
    p_clean = np.prod([1 - sentence.score for sentence in row.toxic_sentences])
    assert 1 - row.score == pytest.approx(p_clean, rel=0.01)


def test_one_toxic_sentence_flags_document_regardless_of_length(spark, model):
    long_text = ". ".join(random_text(n, 5) for n in range(50_000))
    rows = [(1, long_text), (2, f"{long_text}. Vryst."), (3, "turquoise")]
    scored_df = score_toxicity(corpus(spark, rows), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_edge_case_rows_are_retained_as_non_toxic(spark, model):
    docs = with_conflicting_columns(corpus(spark, [*EDGE_CASE_ROWS, (1, "zuxxo")]))
    assert all(
        0 < score < 1
        for (score,) in collect_sorted_rows(score_toxicity(docs, model), "score")
    )
    non_toxic_df = drop_toxic(docs, model)
    assert collect_sorted_rows(non_toxic_df, "doc_id", "text", "score") == sort_rows(
        (*r, "mine") for r in EDGE_CASE_ROWS
    )


def test_training_on_a_sample_is_independent_of_partitioning(docs, labels):
    settings = ToxicityTrainingSettings(max_documents=150)
    first, second = (
        train_toxicity(docs.repartition(n), labels, settings) for n in (2, 5)
    )
    assert first.cues.tolist() == second.cues.tolist() != []
    assert first.sentences.weights.tolist() == second.sentences.weights.tolist()


@pytest.mark.parametrize("kept", ["false", "toxic = 0", "toxic = 1"])
def test_predicts_non_toxic_when_a_label_class_is_missing(docs, labels, kept):
    model = train_toxicity(docs, labels.where(kept))
    assert score_toxicity(docs, model).where("predicted = 1").isEmpty()


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    folds = [zlib.crc32(str(doc_id).encode()) % 5 for doc_id in scores["doc_id"]]
    assert scores["held_out"].tolist() == [fold == 0 for fold in folds]
    labelled_scores = scores.query("held_out").merge(
        LABELS.read(spark, data_dir).toPandas()
    )
    assert labelled_scores.query("toxic == 1")["predicted"].mean() >= 0.9
    assert labelled_scores.query("toxic == 0")["predicted"].mean() <= 0.01
