"""Helpers for building small test corpora, and edge-case rows that every operator must handle."""

import hashlib
import random

import duckdb

from transfer_atlas.runtime import create_local_table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "score",
    "matches",
    "dropped",
    "spans",
    "_part",
    "a.b",
    "x",
)


def random_text(seed, n_words):
    """Generate a text of random words. Different seeds produce no significant overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghijklmnñop", k=5)) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c"),
    (-4, "ÀB ç\x00 😀\u00a0\u2028İ ß\n\nΣΑΣ 中文 \ufeff"),
    (-3, "the same row twice"),
    (-3, "the same row twice"),
    (-2, "one id"),
    (-2, "for two texts"),
    (None, "a text without an id"),
    (None, None),
    (2**63 - 1, random_text("long", 400_000)),
]


def corpus(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    return create_local_table(spark, list(rows), schema).repartition(partitions)


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' internal columns, including one map."""
    conflicting_exprs = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return docs.selectExpr("*", *conflicting_exprs, "map('a', 1) AS label")


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic, null-safe order."""
    return sort_rows(df.select(*columns).collect() if columns else df.collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def run_sql(query, data_dir):
    """Run a DuckDB query over the text tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "conversations", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def read_documents(data_dir):
    """Read the documents table in ``data_dir`` as (doc_id, text) tuples."""
    table = run_sql("SELECT doc_id, text FROM documents", data_dir)
    return list(zip(*table.to_pydict().values()))
