"""A small edge-case dataset. All names, values and malformed lines are synthetic."""

from datetime import date, datetime, timedelta

from tests.support import BENEFIT, FAMILIES, PROGRAMME, TOTAL, with_line_numbers

NAN, INF = float("nan"), float("inf")
HEADER = "co_mun,no_mun,ano,social_categoria,social_subcategoria,valor"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _indicator_series(code, name, totals, families=10.0):
    """Build three indicator rows per year, incrementing the family count for each year listed."""
    rows = []
    for index, (year, total) in enumerate(totals.items()):
        indicators = {TOTAL: total, FAMILIES: families + index, BENEFIT: 100.0 + index}
        rows += [
            (code, name, year, PROGRAMME, label, value)
            for label, value in indicators.items()
        ]
    return rows


def _linear_totals(start, step):
    return {
        year: start + step * (year - 2017)
        for year in (2017, 2018, 2019, 2020, 2021, 2023)
    }


INDICATOR_ROWS = with_line_numbers(
    [
        # Duplicate key: a NaN, then the value to keep, then a later duplicate.
        (1, "Alfa", 2023, PROGRAMME, TOTAL, NAN),
        *_indicator_series(1, "Alfa", _linear_totals(1000.0, 110.0)),
        (1, "Alfa", 2023, PROGRAMME, TOTAL, 5.0),
        # An alternate spelling within a year, a shared name, and a tie for the largest total.
        *_indicator_series(1, "alfa ", {2023: 1200.0}),
        *_indicator_series(2, "Alfa", _linear_totals(9000.0, 0.0)),
        *_indicator_series(-3, 'Vila "Velha", Sede', _linear_totals(3000.0, 1000.0)),
        # Names that sort differently by code point than by UTF-16 code unit.
        *_indicator_series(2**40, "\U0001d400", _linear_totals(32.1, 12.06)),
        *_indicator_series(2**40, "Ａ", {2021: 50.0, 2023: 0.78}),
        # Zero, null and negative totals, multi-year gaps, and a territory whose series ends early.
        *_indicator_series(
            7,
            "Zero",
            {2010: 0.0, 2017: 5.0, 2018: None, 2019: 7.0, 2021: 0.0, 2023: -120.0},
        ),
        *_indicator_series(8, "Cedo", {2012: 800.0, 2013: 821.4}),
        *_indicator_series(14, "Centavos", {2021: 0.84, 2023: INF}, families=0.0),
        (15, "Sinal", 2023, PROGRAMME, FAMILIES, 0.0),
        (15, "Sinal", 2023, PROGRAMME, FAMILIES, -0.0),
        # Rows that are filtered out of the annual table.
        (9, "Vazio", 2030, PROGRAMME, TOTAL, None),
        (9, "Vazio", 2030, PROGRAMME, TOTAL, -INF),
        (None, "Alfa", 2023, PROGRAMME, TOTAL, 1.0),
        (1, None, 2023, PROGRAMME, TOTAL, 1.0),
        (1, "Alfa", None, PROGRAMME, TOTAL, 1.0),
        (1, "Alfa", 2031, None, TOTAL, 1.0),
        (1, "Alfa", 2031, PROGRAMME.upper(), TOTAL, 1.0),
        (1, "Alfa", 2031, PROGRAMME, None, 1.0),
        (1, "Alfa", 2031, PROGRAMME, "Pessoas atendidas", 1.0),
    ]
)

_LABELS = f"{PROGRAMME},{TOTAL}"
CSV_LINES = [
    HEADER,
    BYTE_ORDER_MARK + HEADER,
    None,
    "",
    " ",
    BYTE_ORDER_MARK,
    f"{BYTE_ORDER_MARK}1,Alfa,2023,{_LABELS},1",
    *(f"1,Alfa,{year},{_LABELS},{year}.5" for year in range(2019, 2024)),
    *(
        f"2,Beta,2023,{_LABELS},{value}"
        for value in (
            *(
                "",
                '""',
                "  ",
                "NaN",
                " NaN ",
                "nan",
                "inf",
                "-Infinity",
                "1e999",
                "n/d",
                "-",
                ".",
            ),
            *(
                '"12,50"',
                " 7 ",
                '" 7 "',
                "+.5",
                "5.",
                "1E+3",
                "1e",
                "1d",
                "0x10",
                "1_000",
                "\t7",
            ),
        )
    ),
    *(
        f"{code},Gama,{year},{_LABELS},1"
        for code, year in [
            *(
                (" +3 ", " 02023 "),
                (-(2**63), "2023"),
                (2**63, "2023"),
                ("\t3", "2023"),
            ),
            *(
                ("3", "2147483648"),
                ("3.0", "2023"),
                ("3", "2023/1"),
                ("", "2023"),
                ("٣", "2023"),
            ),
        ]
    ),
    *(
        f"4,{name},2023,{_LABELS},1"
        for name in (
            *(
                "",
                '""',
                " ",
                " Delta ",
                '"Delta, ""Velha"""',
                '""""',
                '"""a"",""b"""',
                "#Delta",
            ),
            *(
                '"Delta',
                'Del"ta',
                '"Delta"x',
                ' "Delta"',
                '"Delta" ',
                "a\\",
                '"a\\"',
                "x" * 20_000,
            ),
            '"' + '""y,' * 10_000 + '"',
        )
    ),
    f'"5","Eta","2023","{PROGRAMME}","{TOTAL}","9"',
    f'"5,Eta,2023,{_LABELS},9"',
    f"5;Eta;2023;{PROGRAMME};{TOTAL};9",
    f"5,Eta,2023,{_LABELS}",
    f"5,Eta,2023,{_LABELS},9,",
    f"5,Eta,2023,{PROGRAMME},,9",
    f"5,Eta,2023,,{TOTAL},9",
    f"5,Eta,2023,Outro,{TOTAL},n/d",
    ",,,,,",
]

_NOON = datetime(2025, 3, 9, 12)
INDICATOR_REVISIONS = [
    # The latest publication takes precedence regardless of id; the highest id breaks ties.
    (9, 1, "Alfa", 2021, PROGRAMME, TOTAL, 1.0, _NOON - timedelta(days=1)),
    (1, 1, "Alfa", 2021, PROGRAMME, TOTAL, 1500.0, _NOON),
    (2, 1, "Alfa", 2021, PROGRAMME, TOTAL, 1600.0, _NOON),
    (2, 1, "Alfa", 2021, PROGRAMME, TOTAL, 1600.0, _NOON),
    # A backfilled year, a new territory, and a no-op update.
    (3, 2, "Alfa", 2022, PROGRAMME, TOTAL, 4500.0, _NOON),
    (4, 99, "Nova", 2024, PROGRAMME, FAMILIES, 3.0, _NOON),
    (5, 2, "Alfa", 2019, PROGRAMME, TOTAL, 9000.0, _NOON),
    # Deletes for the only 2010 row, a recent row, and a key that never existed.
    (10, 7, "Zero", 2010, PROGRAMME, TOTAL, None, _NOON),
    (11, 7, "Zero", 2010, PROGRAMME, FAMILIES, None, _NOON),
    (12, 7, "Zero", 2010, PROGRAMME, BENEFIT, None, _NOON),
    (20, 15, "Sinal", 2023, PROGRAMME, FAMILIES, NAN, _NOON),
    (21, 98, "Nunca", 2023, PROGRAMME, TOTAL, INF, _NOON),
    (22, None, "Alfa", 2023, PROGRAMME, TOTAL, 1.0, _NOON),
    (23, 1, "Alfa", 2023, "Outro", TOTAL, 1.0, _NOON),
]

# The release timestamp falls in the DST gap of the test session's time zone.
_RELEASE = datetime(2022, 3, 13, 2, 30, 0, 600_000)
_PERIOD = timedelta(days=30)
_TICK = timedelta(microseconds=1)
_NOV = date(2021, 11, 1)
_DEC = date(2021, 12, 1)
_JAN = date(2022, 1, 1)
_MAR = date(2022, 3, 1)
PAYMENTS = [
    (1, 100, 1, _NOV, _RELEASE, 20_000),
    (1, 100, 1, _NOV, _RELEASE, 20_000),
    (2, 100, 1, _DEC, _RELEASE, 1000),
    (3, None, 1, _JAN, _RELEASE, 1000),
    (4, 101, 1, _MAR, _RELEASE, 1000),
    (5, 101, 2, _NOV, _RELEASE, 1000),
    (6, 101, 2, date(2021, 11, 15), _RELEASE, -1000),
    (7, 102, None, _NOV, _RELEASE, 1000),
    (8, None, -3, _DEC, _RELEASE, 0),
    (9, 103, 50, _DEC, _RELEASE, -20_000),
    (10, 104, 7, _DEC, _RELEASE, 700),
    # The same family and month, paid by a second territory.
    (11, 104, 14, _DEC, _RELEASE, 700),
]
WITHDRAWALS = [
    # 91.995% rounds up into the next band.
    (1, 1, 1, _NOV, _RELEASE, 18_399),
    (1, 1, 1, _NOV, _RELEASE, 18_399),
    (2, 2, 1, _DEC, _RELEASE + _PERIOD, 500),
    (3, 3, 1, _JAN, _RELEASE + _PERIOD + _TICK, 100),
    (4, 3, 1, _JAN, _RELEASE - _TICK, 100),
    (5, 5, 2, _NOV, None, 1000),
    (6, 7, None, _NOV, _RELEASE + timedelta(seconds=1.9), 1000),
    (7, 7, None, _NOV, _RELEASE + timedelta(seconds=1.9), 1000),
    (8, None, 50, _DEC, _RELEASE, 201),
    (9, 404, 60, _JAN, datetime(2022, 3, 13, 23, 59, 59), 300),
]

TABLES = {
    "indicator_rows": INDICATOR_ROWS,
    "indicator_csv": with_line_numbers(
        (f"part_{i // 30}.csv", line) for i, line in enumerate(CSV_LINES)
    ),
    "indicator_revisions": INDICATOR_REVISIONS,
    "payments": PAYMENTS,
    "withdrawals": WITHDRAWALS,
    "territories": [
        (1, ' Alfa, "Sede" ', 10, 19_999),
        (2, "Alfa", 10, 20_000),
        (-3, "Vila", 11, 100_000),
        (7, "Zero", None, 0),
        (14, "Centavos", 12, None),
        (15, "Sinal", 404, 5),
    ],
    "states": [(10, "Norte", "Serra"), (11, "Sul", "Serra"), (12, "Leste", "Costa")],
}
