"""Hand-computed means, spreads and window stamps for a few quotes."""

from __future__ import annotations

from datetime import datetime, timedelta

from quotes_input import GOLDEN, lines

from fxpanes.operators.quotes import parse_quotes
from fxpanes.plans.moving_average import moving_average

# (venue, currency, first end minute, last end minute, mean bid, mean ask, mean spread)
EXPECTED = [
    ("LDN", "GBP/USD", 1, 5, 1.625, 1.875, 0.25),
    ("LDN", "GBP/USD", 6, 10, 1.75, 2.125, 0.375),
    ("LDN", "GBP/USD", 11, 15, 1.5, 1.875, 0.375),
    ("LDN", "GBP/USD", 16, 20, 1.0, 1.125, 0.125),
    ("NYC", "GBP/USD", 1, 10, 1.25, 1.5, 0.25),
    ("LDN", "gbp/usd", 1, 10, 3.0, 3.5, 0.5),
]


def _expected_rows():
    day = datetime(2014, 1, 1)
    rows = set()
    for venue, pair, first, last, bid, ask, spread in EXPECTED:
        for minute in range(first, last + 1):
            stamp = day + timedelta(minutes=minute) - timedelta(milliseconds=1)
            rows.add((venue, pair, bid, ask, stamp, spread))
    return rows


def test_golden_moving_average_with_spread(spark):
    quotes = parse_quotes(lines(spark, GOLDEN))
    result = moving_average(quotes, spread=True)
    got = {tuple(r) for r in result.collect()}
    assert len(result.collect()) == 40
    assert got == _expected_rows()


def test_golden_pane_plan_and_fixed_point_agree(spark):
    quotes = parse_quotes(lines(spark, GOLDEN))
    direct = {tuple(r) for r in moving_average(quotes, scale=5).collect()}
    panes = {tuple(r) for r in moving_average(quotes, scale=5, plan="panes").collect()}
    plain = {tuple(r) for r in moving_average(quotes).collect()}
    assert direct == panes == plain


def test_earliest_stamp_is_end_minus_one_millisecond(spark):
    result = moving_average(parse_quotes(lines(spark, GOLDEN)))
    earliest = result.agg({"window_timestamp": "min"}).first()[0]
    assert earliest == datetime(2014, 1, 1, 0, 0, 59, 999000)
