"""Test filtering documents by key with broadcast and shuffle joins."""

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from transfer_atlas.llm import documents
from transfer_atlas.runtime import materialize


def without(docs, drop_condition):
    keyed_docs = materialize(documents.keyed(docs))
    keys_to_keep = materialize(
        keyed_docs.filter(f"NOT ({drop_condition})").select("key").distinct()
    )
    return documents.keep_documents(docs, keyed_docs, keys_to_keep)


@pytest.mark.parametrize("limit", [0, documents.BROADCAST_VERDICTS])
def test_broadcast_and_shuffle_keep_each_selected_row_once(
    spark, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(documents, "BROADCAST_VERDICTS", limit)
    selected_rows = [*EDGE_CASE_ROWS[:-1], *[(None, "often")] * 40]
    docs = with_conflicting_columns(
        corpus(spark, [*selected_rows, *[(-2, "go"), (None, "go")] * 2])
    )
    filtered = without(docs, "row.text <=> 'go'")
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered, "doc_id", "text") == sort_rows(
        set(selected_rows)
    )


def test_avoids_shuffle_when_few_rows_are_dropped(spark, as_if_large, capsys):
    filtered = without(
        spark.range(100).selectExpr("id doc_id", "string(id) text"), "row.doc_id < 10"
    )
    filtered.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert filtered.count() == 90
