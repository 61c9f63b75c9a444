"""Tests for report queries on a small synthetic dataset with hand-computed results."""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    BENEFIT,
    FAMILIES,
    PROGRAMME,
    TOTAL,
    with_line_numbers,
    collect_tuples,
    write_tables,
)
from transfer_atlas.operators.repair import repair_indicators
from transfer_atlas.queries import discover_queries
from transfer_atlas.sources.inputs import INDICATORS, TERRITORIES

QUERIES = discover_queries()

# Code, name, year, total, families, mean benefit. Territory 14 is renamed in 2023.
ANNUAL_ROWS = [
    (7, "Alfa", 2019, 600.0, 10.0, 60.0),
    (7, "Alfa", 2020, 900.0, 10.0, 90.0),
    (7, "Alfa", 2021, 1200.0, 12.0, 100.0),
    (7, "Alfa", 2023, 2400.0, 15.0, 160.0),
    (14, "Beta", 2020, 4000.0, 50.0, 80.0),
    (14, "Beta", 2021, 6000.0, 40.0, 150.0),
    (14, "Alfa", 2023, 12000.0, 60.0, 200.0),
    (21, "Gama", 2023, None, 5.0, None),
]
INDICATOR_ROWS = [
    (code, name, year, PROGRAMME, label, value)
    for code, name, year, *values in ANNUAL_ROWS
    for label, value in zip((TOTAL, FAMILIES, BENEFIT), values)
]
EDGE_CASE_ROWS = [
    (7, "Alfa", 2019, PROGRAMME, TOTAL, 650.0),
    (7, "ALFA", 2019, "Outro", TOTAL, 1.0),
    (None, " gamá", 2019, PROGRAMME, TOTAL, 2.0),
    (14, "Beta", 2020, PROGRAMME, "familias ATENDIDAS ", 3.0),
]
JAN, FEB = date(2021, 1, 1), date(2021, 2, 1)
MAY, JUNE, JULY = (datetime(2025, month, 1) for month in (5, 6, 7))
TABLES = {
    "indicator_rows": with_line_numbers(INDICATOR_ROWS + EDGE_CASE_ROWS),
    "indicator_revisions": [
        (1, 21, "Gama", 2023, PROGRAMME, FAMILIES, 5.0, MAY),
        (3, 21, "Gama", 2023, PROGRAMME, FAMILIES, 8.0, JUNE),
        *[(4, 21, "Gama", 2023, PROGRAMME, FAMILIES, 6.0, JUNE)] * 2,
        (2, 21, "Gama", 2023, PROGRAMME, FAMILIES, math.nan, JULY),
        (5, 21, "Gama", 2023, PROGRAMME, TOTAL, None, MAY),
        (6, 21, "Gama", 2023, PROGRAMME, TOTAL, 70.0, JUNE),
    ],
    "territories": [
        (7, "Alfa", 1, 1000),
        (14, "Alfa", 1, 24_000),
        (21, "Gama", 2, 500),
    ],
    "states": [(1, "Norte", "Serra"), (2, "Sul", "Serra")],
    "payments": [
        *[(1, 100, 7, JAN, datetime(2021, 1, 1), 1000)] * 2,
        (2, 100, 14, JAN, datetime(2021, 1, 31, 23), 2000),
        (3, 101, 7, FEB, datetime(2021, 7, 10), 6000),
    ],
    "withdrawals": [
        *[(1, 1, 7, JAN, datetime(2021, 2, 1), 900)] * 2,
        (2, 2, 14, JAN, datetime(2021, 1, 31, 23, 30), 2000),
        (3, 3, 7, FEB, datetime(2021, 3, 1), 1500),
    ],
}

# Maps each query name to (filter condition, expected rows).
WORKED_EXAMPLES = {
    "state_year_rollup": (
        "year = 2023",
        [
            (2023, "all", "all", 3, 14400, 80),
            (2023, "region", "Serra", 3, 14400, 80),
            (2023, "state", "1", 2, 14400, 75),
            (2023, "state", "2", 1, 0, 5),
        ],
    ),
    "size_class_comparison": (
        "year = 2023",
        [(2023, "medium", 1, 12000, 60, 200), (2023, "small", 2, 2400, 20, 160)],
    ),
    "coverage_vs_state": (
        "true",
        [
            (7, 1, 15, 1000, 15, 3, 5),
            (14, 1, 60, 24000, 2.5, 3, 5 / 6),
            (21, 2, 5, 500, 10, 10, 1),
        ],
    ),
    "expansion_by_year": (
        "true",
        [
            (2019, 0, 0, 0, 1, None, None),
            (2020, 0, 0, 1, 1, 0, 50),
            (2021, 1, 1, 0, 0, 0, (33.33 + 50) / 2),
            (2023, 2, 0, 0, 1, 37.5, 100),
        ],
    ),
    "family_concentration": (
        "true",
        [
            (7, "Alfa", 15, 2, 18.75, 93.75),
            (14, "Alfa", 60, 1, 75, 75),
            (21, "Gama", 5, 3, 6.25, 100),
        ],
    ),
    "territory_name_history": (
        "true",
        [
            (7, "Alfa", 2019, 2023, 4, True, 1, 2),
            (14, "Alfa", 2023, 2023, 1, True, 2, 2),
            (14, "Beta", 2020, 2021, 2, False, 2, 1),
            (21, "Gama", 2023, 2023, 1, True, 1, 1),
        ],
    ),
    "input_quality_report": (
        "true",
        [
            ("no_value", 2, 1),
            ("null_key", 1, 0),
            ("other_category", 1, 1),
            ("repeat", 1, 1),
            ("unlisted_indicator", 1, 1),
            ("used", 22, 3),
        ],
    ),
    "duplicate_cells": ("true", [(7, "Alfa", 2019, TOTAL, 2, 2, 600, 650, 1, 600)]),
    # Monthly amounts are 96, 96, 8 x 100, 105 and 105, of which 8%, 7%, ... 1% is not withdrawn.
    "allocation_reconciliation": (
        "territory_id = 7",
        [
            (7, "Alfa", 2021, 1200, 1202, 1166.6, 35.4, 2),
            (7, "Alfa", 2023, 2400, 2404, 2333.2, 70.8, 4),
        ],
    ),
    # Estimated rates are 92%, 92% and 93%; observed rates are 90%, 100% and 25%.
    "estimate_vs_observed": (
        "true",
        [(2021, "moderado", "alto", 2, 1, 35), (2021, "moderado", "baixo", 1, 1, 8)],
    ),
    "seasonality_calibration": (
        "month <= 3",
        [(1, 0.96, 2, 0.5, 29 / 30), (2, 0.96, 1, 2, 0.25), (3, 1, 0, None, None)],
    ),
    "all_indicators_wide": (
        "year = 2019",
        [
            (PROGRAMME, 7, "Alfa", 2019, [(BENEFIT, 60), (FAMILIES, 10), (TOTAL, 600)]),
            ("Outro", 7, "ALFA", 2019, [(TOTAL, 1)]),
        ],
    ),
    # In 2023 the forecast errors are 1,200 and 6,000, and both totals are 4,800 from their mean.
    "naive_forecast_backtest": (
        "true",
        [(2021, 1, 300, 300, None), (2023, 2, 3600, math.sqrt(18_720_000), 0.1875)],
    ),
    "output_acceptance_checks": (
        "true",
        [
            ("all_indicators", 8, 1, False),
            ("all_years", 3, 2, False),
            ("mean_rate_above_90", 1, 0, True),
            ("one_row_per_year", 8, 0, True),
            ("twelve_months", 5, 0, True),
            ("withdrawn_within_paid", 48, 0, True),
        ],
    ),
    "repeated_family_payments": ("true", [(100, 2021, 1, 2, 0, 2, 3000)]),
    # 2021 has 2 more families at a mean benefit of 95 and 10 fewer at 115.
    "transfer_change_breakdown": (
        "true",
        [
            (2020, 2019, 4300, 0, 300, 4000, 0, 0),
            (2021, 2020, 2300, 190 - 1150, 110 + 3150, 0, 0, 0),
            (2023, 2021, 7200, 390 + 3500, 810 + 2500, 0, 0, 0),
        ],
    ),
    "open_balance_ageing": (
        "true",
        [
            (7, date(2021, 1, 31), 1, 1000, 1000, 0, 0, 0),
            (7, date(2021, 7, 31), 2, 4600, 4500, 0, 0, 100),
        ],
    ),
    "figure_history": (
        "territory_id = 21",
        [
            (21, "Gama", 2023, FAMILIES, 1, 5, None, None, JUNE),
            (21, "Gama", 2023, FAMILIES, 2, 6, 4, JUNE, JULY),
            (21, "Gama", 2023, FAMILIES, 3, None, 2, JULY, None),
            (21, "Gama", 2023, TOTAL, 1, 70, 6, JUNE, None),
        ],
    ),
    "indicator_repair": (
        "line_no > 24",
        [
            (25, 7, "Alfa", 2019, PROGRAMME, TOTAL, 650, False, False, False),
            (26, 7, "Alfa", 2019, "Outro", TOTAL, 1, False, False, True),
            (27, 21, "Gama", 2019, PROGRAMME, TOTAL, 2, False, True, True),
            (28, 14, "Alfa", 2020, PROGRAMME, FAMILIES, 3, True, False, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_worked_example(spark, data_dir, name):
    condition, rows = WORKED_EXAMPLES[name]
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]
    assert collect_tuples(QUERIES[name](spark, data_dir).filter(condition)) == expected


def test_repair_feeds_annual_table_and_is_idempotent(spark, data_dir, outputs):
    QUERIES["indicator_repair"](spark, data_dir, outputs.root)
    annual = QUERIES["annual_metrics"](spark, f"{outputs.root}/repaired").filter(
        "year = 2019"
    )
    assert collect_tuples(annual, "territory_id", "total_value") == [(7, 600), (21, 2)]
    repaired = INDICATORS.read(spark, f"{outputs.root}/repaired")
    repaired_twice = repair_indicators(repaired, TERRITORIES.read(spark, data_dir))
    assert repaired_twice.filter(
        "label_repaired OR code_repaired OR name_repaired"
    ).isEmpty()
