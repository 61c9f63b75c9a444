"""End-to-end corpus pipeline tests on injected cases; each stage reads the previous output."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from transfer_atlas.llm import bpe
from transfer_atlas.llm.queries import load_default_tokenizer
from transfer_atlas.llm.tables import DOCUMENTS

FOOTER_LINE = "Subscribe to our newsletter and never miss another story."
QUESTION = random_text("question", 20)
ARTICLE = random_text("article", 2000)
CLEAN_ROWS = [(n, random_text(n, 80)) for n in range(1, 100)]
# The insult is an invented word.
TOXIC_ROWS = [(n, f"{random_text(n, 40)}. You zuxxo!") for n in range(100, 120)]
INJECTED_ROWS = [
    *((n, f"{random_text(n, 50)}\n{FOOTER_LINE}") for n in range(200, 205)),
    # If they were not toxic, 299 would keep the footer and 300 would represent its duplicate group.
    *[
        (299, f"zuxxo\n{FOOTER_LINE}"),
        (300, f"{ARTICLE}. zuxxo"),
        (301, ARTICLE),
        (302, f"{ARTICLE} x"),
    ],
    # Duplicates a clean document only after its footer is removed.
    (199, f"{random_text(1, 80)}\n{FOOTER_LINE}"),
    *[
        (400, f"{random_text(400, 50)} {QUESTION}"),
        (401, f"{random_text(401, 900)} {QUESTION}"),
    ],
]


def write_corpus(spark, folder, rows):
    docs = corpus(spark, rows).selectExpr(
        "*", "string(NULL) lang", "'web' source", "-1L n_chars"
    )
    labels = [
        (row[0], int(row in TOXIC_ROWS))
        for row in rows
        if row in CLEAN_ROWS + TOXIC_ROWS
    ]
    tables = {
        "documents": with_conflicting_columns(docs),
        "labels": corpus(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": corpus(spark, [(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [*CLEAN_ROWS, *TOXIC_ROWS, *INJECTED_ROWS, *EDGE_CASE_ROWS]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_removes_injected_cases_and_encodes_remaining_documents(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    injected_texts = dict(INJECTED_ROWS)
    expected = {
        *CLEAN_ROWS,
        *((n, random_text(n, 50)) for n in range(200, 204)),
        *((n, injected_texts[n]) for n in (204, 301, 401)),
        # Null and blank texts are deduplicated to the one with the smallest id.
        *(row for row in EDGE_CASE_ROWS if row[0] == -7 or (row[1] or "").strip()),
    }
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(expected)
    for row in bpe.decode(result_df, load_default_tokenizer()).collect():
        assert (
            row.lossless
            and row.decoded == (row.text or "")
            and row.n_tokens == len(row.ids)
        )
        assert (row.n_chars, row.source, row.score) == (
            row.text and len(row.text),
            "web",
            "mine",
        )


def test_empty_corpus_keeps_its_schema_through_cleaning_stages(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [])
    docs = DOCUMENTS.read(spark, data_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir).dtypes == docs.dtypes
    assert corpus_pipeline.run(spark, data_dir).collect() == []
