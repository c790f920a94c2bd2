"""Every landed line is either a trusted quote or set aside with its reason."""

from __future__ import annotations

from collections import Counter

import pytest

from fxpanes.operators.vetting import vet_lines
from fxpanes.plans.vetted_quotes import file_to_vetted_quotes
from fxpanes.runtime import fresh_folder, fresh_name
from fxpanes.sinks.table import TableNotEmpty, TableSchemaMismatch

# Made-up lines, some damaged on purpose.
LINES = {
    "A,GBP/USD,2021-03-01 10:00:00.000,1.40,1.42": None,
    "B,gbp/usd,2021-03-01 23:59:59.999,1.41,1.43": None,
    "C,GBP/USD,2021-03-01 11:00:00.000,14.0,1.42": "off_market",
    "D,GBP/USD,2021-03-01 12:00:00.000,1.40,0": "off_market",
    "E,GBP/USD,2021-03-01 12:00:00.000,1.40,1.41": None,
    "C,GBP/USD,2021-03-02 00:00:00.000,14.0,14.2": None,  # alone on its day, so its own median
    "A,GBP/USD,2021-03-01 10:00:00.000,NaN,1.42": "bad_price",
    "A,GBP/USD,2021-03-01 10:00:00.000,1.40": "bad_price",
    "venue,currency,time,bid,ask": "bad_time",
    "": "bad_time",
}


@pytest.fixture
def lines(spark):
    rows = [(path, value) for path in ("x/1.csv", "x/2.csv", "x/2.csv") for value in LINES]
    return spark.createDataFrame(rows, "path string, value string")


def test_reasons(lines):
    got = Counter((r.value, r.reason) for r in vet_lines(lines).collect())
    expected = Counter()
    for value, reason in LINES.items():
        if reason is None:
            expected[value, None], expected[value, "repeated"] = 1, 2
        else:
            expected[value, reason] = 3
    assert got == expected
    assert vet_lines(lines.limit(0)).count() == 0


def test_tables_hold_every_line_once(spark, lines):
    database = fresh_name("vetted")
    names = f"{database}.quotes", f"{database}.set_aside"
    file_to_vetted_quotes(lines, *names, database_location=fresh_folder(spark, database))
    trusted, aside = map(spark.table, names)
    assert trusted.count() == 4 and trusted.count() + aside.count() == lines.count()
    with pytest.raises(TableNotEmpty):
        file_to_vetted_quotes(lines, names[0], f"{database}.other")
    with pytest.raises(TableSchemaMismatch):
        file_to_vetted_quotes(lines, names[1], f"{database}.other")
    assert trusted.count() == 4
