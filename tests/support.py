"""Helpers for building input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from transfer_atlas.queries import sql
from transfer_atlas.settings import ForecastSettings, Programme, Settings

PROGRAMME = Programme().category
TOTAL, FAMILIES, BENEFIT = Programme().labels.values()

# For tests of what the jobs write and when, where the forest size is irrelevant.
SMALL_FOREST = Settings(forecast=ForecastSettings(trees=8, max_depth=4))

_INDICATOR_FIELDS = [
    ("co_mun", pa.int64()),
    ("no_mun", pa.string()),
    ("ano", pa.int32()),
    ("social_categoria", pa.string()),
    ("social_subcategoria", pa.string()),
    ("valor", pa.float64()),
]
_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_MONTH = ("ref_month", pa.date32())
_CENTS = ("amount_cents", pa.int64())
SCHEMAS = {
    "indicator_rows": [("line_no", _ID), *_INDICATOR_FIELDS],
    "indicator_csv": [("line_no", _ID), ("file_name", _TEXT), ("raw_line", _TEXT)],
    "indicator_revisions": [
        ("revision_id", _ID),
        *_INDICATOR_FIELDS,
        ("published_at", _TIME),
    ],
    "payments": [
        ("payment_id", _ID),
        ("family_id", _ID),
        ("co_mun", _ID),
        _MONTH,
        ("released_at", _TIME),
        _CENTS,
    ],
    "withdrawals": [
        ("withdrawal_id", _ID),
        ("payment_id", _ID),
        ("co_mun", _ID),
        _MONTH,
        ("withdrawn_at", _TIME),
        _CENTS,
    ],
    "territories": [
        ("co_mun", _ID),
        ("no_mun", _TEXT),
        ("co_uf", _ID),
        ("population", _ID),
    ],
    "states": [("co_uf", _ID), ("no_uf", _TEXT), ("region_name", _TEXT)],
}


def write_tables(folder, **tables):
    """Write each table's row tuples to Parquet in a folder; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def to_spark_df(spark, pandas_df):
    """Convert a pandas DataFrame to a Spark DataFrame with several partitions."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pandas_df, preserve_index=False)
    ).repartition(4)


def with_line_numbers(rows):
    """Prepend line numbers, then reverse the rows so that code cannot rely on input order."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)][::-1]


def run_reference_sql(name, data_dir):
    """Run the named SQL statement on a data folder with DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.render_statement(name)).to_arrow_table()


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=0.0, ordered=False):
    """Assert that two DataFrames or Arrow tables have the same columns, value types and rows."""
    tables = [t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        t.to_pylist() if ordered else sorted(t.to_pylist(), key=_sort_key)
        for t in tables
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        for column, value in row.items():
            is_match = type(value) is type(expected_row[column]) and _values_match(
                value, expected_row[column], tolerance
            )
            assert is_match, f"{column} differs: {row} != {expected_row}"


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted by the selected columns (all by default)."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def file_stamps(folder):
    """Map every file under a folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
