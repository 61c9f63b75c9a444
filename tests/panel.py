"""Panel data large enough to fit the models on. All territories and values are synthetic."""

import numpy as np

from tests import awkward
from tests.support import BENEFIT, FAMILIES, PROGRAMME, TOTAL, with_line_numbers

YEARS = (*range(2012, 2022), 2023)
CODES = range(100, 220)
# These territories report identical values to simulate placeholder data.
DUPLICATE_SERIES_CODES = range(700, 1120, 7)


def _random_series(seed):
    """Yield one territory's heavy-tailed series, with a few NaN, zero and tenfold totals."""
    rng = np.random.default_rng(seed)
    families = rng.lognormal(6, 1.3)
    benefit = rng.uniform(900, 1400)
    for year in YEARS:
        families = families * rng.uniform(0.95, 1.1)
        benefit = benefit * rng.uniform(1, 1.08)
        error_factor = rng.choice([1, np.nan, 0, 10], p=[0.955, 0.035, 0.005, 0.005])
        yield year, TOTAL, round(float(families * benefit * error_factor), 2)
        yield year, FAMILIES, float(round(families))
        yield year, BENEFIT, round(benefit, 2)


_ROWS = [
    (code, f"Vila {code % 150}", year, PROGRAMME, label, value)
    for code in (*CODES, *DUPLICATE_SERIES_CODES)
    for year, label, value in _random_series(
        1 if code in DUPLICATE_SERIES_CODES else code
    )
]

TABLES = {
    **awkward.TABLES,
    "indicator_rows": with_line_numbers(
        [row[1:] for row in awkward.INDICATOR_ROWS[::-1]] + _ROWS
    ),
    "territories": awkward.TABLES["territories"]
    + [
        (code, name, 10 + code % 3, int(families) * 40)
        for code, name, year, _, label, families in _ROWS
        if (year, label) == (YEARS[-1], FAMILIES)
    ],
}
