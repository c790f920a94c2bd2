"""One malformed or unusual line per parsing rule."""

from __future__ import annotations

from datetime import datetime

import pytest
from quotes_input import lines

from fxpanes.operators.aggregates import window_average
from fxpanes.operators.lines import classify_lines
from fxpanes.operators.quotes import filter_pair, parse_quotes

# Made-up quote lines, many broken on purpose: (line, class the line falls in).
CASES = [
    ("venue,currency,time,bid,ask", "bad_time"),
    ("\ufeffvenue,currency,time,bid,ask", "bad_time"),
    ("", "bad_time"),
    ("LDN,GBP/USD", "bad_time"),
    ('"L,N",GBP/USD,2014-01-01 00:00:00.0,1.5,1.6', "bad_time"),
    ("LDN,GBP/USD,2014-01-01 00:00:00,1.5,1.6", "bad_time"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.1234567,1.5,1.6", "bad_time"),
    ("LDN,GBP/USD,2014-01-01T00:00:00.0,1.5,1.6", "bad_time"),
    ("LDN,GBP/USD,2014-02-30 00:00:00.0,1.5,1.6", "bad_time"),
    ("LDN,GBP/USD, 2014-01-01 00:00:00.0,1.5,1.6", "bad_time"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0Z,1.5,1.6", "bad_time"),
    ("LDN,GBP/USD,n/a,1.5,1.6", "bad_time"),
    ("LDN,GBP/USD,2014-01-01 24:00:00.0,1.5,1.6", "bad_time"),
    ("LDN, GBP/USD,2014-01-01 00:00:00.0,1.5,1.6", "other_pair"),
    ("LDN,GBPUSD,2014-01-01 00:00:00.0,1.5,1.6", "other_pair"),
    ("LDN,EUR/USD,2014-01-01 00:00:00.0,x,1.6", "other_pair"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,x,1.6", "bad_price"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,1.5,", "bad_price"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0", "bad_price"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,1.5f,1.6", "bad_price"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,inf,1.6", "bad_price"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,-,1.6", "bad_price"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,1,5,1.6", "kept"),
    ("LDN,GBP/USD,2014-1-1 0:0:0.1,1.5,1.6", "kept"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,1.5,1.6,extra", "kept"),
    (",GBP/USD,2014-01-01 00:00:00.0,1.5,1.6", "kept"),
    ("A-B,GBP/USD,2014-01-01 00:00:00.0,1.5,1.6", "kept"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,1.6,1.5", "kept"),
    ("LDN,Gbp/Usd,2014-01-01 00:00:00.0, 1.5 ,1.6E+00", "kept"),
    ("LDN,GBP/USD,2014-01-01 00:00:00.0,NaN,1.6", "kept"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = classify_lines(lines(spark, [c[0] for c in CASES]))
    return {r["value"]: r for r in df.collect()}


@pytest.mark.parametrize("line,expected", CASES)
def test_line_class(classified, line, expected):
    assert classified[line]["line_class"] == expected


def test_fields_keep_exact_text_and_parse_prices(classified):
    row = classified["LDN,Gbp/Usd,2014-01-01 00:00:00.0, 1.5 ,1.6E+00"]
    assert (row["venue"], row["currency"], row["bid"], row["ask"]) == ("LDN", "Gbp/Usd", 1.5, 1.6)
    assert classified["A-B,GBP/USD,2014-01-01 00:00:00.0,1.5,1.6"]["venue"] == "A-B"
    assert classified[",GBP/USD,2014-01-01 00:00:00.0,1.5,1.6"]["venue"] == ""


def test_time_is_utc_and_truncated_to_milliseconds(spark):
    quotes = parse_quotes(lines(spark, ["LDN,GBP/USD,2021-03-14 02:30:00.123999,1,2"])).collect()
    assert quotes[0]["ts"] == datetime(2021, 3, 14, 2, 30, 0, 123000)


def test_decimal_comma_shifts_fields(spark):
    row = parse_quotes(lines(spark, ["LDN,GBP/USD,2014-01-01 00:00:00.0,1,38266,1.38277"])).first()
    assert (row["bid"], row["ask"]) == (1.0, 38266.0)


def test_missing_price_fails_the_default_average(spark):
    quotes = filter_pair(parse_quotes(lines(spark, ["LDN,GBP/USD,2014-01-01 00:00:00.0,x,1.6"])))
    with pytest.raises(Exception, match="missing bid or ask"):
        window_average(quotes).count()


def test_other_pairs_with_bad_prices_do_no_harm(spark):
    values = ["LDN,EUR/USD,2014-01-01 00:00:00.0,x,1.6", "LDN,GBP/USD,2014-01-01 00:00:00.0,1.5,1.6"]
    quotes = filter_pair(parse_quotes(lines(spark, values)))
    assert window_average(quotes).count() == 10


def test_nan_propagates_into_its_mean(spark):
    values = ["LDN,GBP/USD,2014-01-01 00:00:00.0,NaN,1.6", "LDN,GBP/USD,2014-01-01 00:00:01.0,1.5,1.6"]
    row = window_average(parse_quotes(lines(spark, values))).first()
    assert row["avg_bid_value"] != row["avg_bid_value"]
    assert row["avg_ask_value"] == pytest.approx(1.6)
