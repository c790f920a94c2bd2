"""Loads by landing date, load modes, bad prices and the tables kept beside a load."""

from __future__ import annotations

import pytest
from quotes_input import GOLDEN, lines

from fxpanes.operators.aggregates import window_average
from fxpanes.operators.quotes import parse_quotes
from fxpanes.plans import jobs


def test_the_date_folder_reaches_the_scan(spark, scratch):
    lines(spark, GOLDEN).write.parquet(str(scratch / "lines"))
    landed = spark.read.parquet(str(scratch / "lines"))
    plan = landed.where(landed.path.startswith("landing/fx-quotes/2014-01-01/"))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(path" in plan


def test_fixed_point_means_fail_on_nan_unless_told_to_drop(spark):
    quotes = parse_quotes(lines(spark, [*GOLDEN, "LDN,GBP/USD,2014-01-01 00:00:10.0,NaN,1.0"]))
    for plan in ("direct", "panes"):
        with pytest.raises(Exception, match="missing bid or ask"):
            window_average(quotes, scale=5, plan=plan).collect()
    clean = window_average(parse_quotes(lines(spark, GOLDEN)), scale=5, count=True)
    assert window_average(quotes, scale=5, count=True, on_bad_price="drop").exceptAll(clean).count() == 0


def test_parsing_one_pair_equals_filtering_after(spark):
    # Made-up lines with other pairs, too few fields and other letter case.
    odd = [*GOLDEN, "a,gbp/USD,bad,1,2", "GBP/USD", "", "LDN, GBP/USD,2014-01-01 00:00:10.0,1,1"]
    every = parse_quotes(lines(spark, odd)).where("upper(currency) = 'GBP/USD'")
    one = parse_quotes(lines(spark, odd), pair="gbp/usd")
    assert one.count() == every.count() == 6 and one.exceptAll(every).count() == 0


def test_rejects_and_report_are_kept_in_tables(spark, scratch):
    # Made-up lines: a header, an unreadable price, another pair and a usable quote.
    path = "landing/fx-quotes/2014-01-01/a.csv"
    made_up = ["venue,currency,time,bid,ask", "LDN,GBP/USD,2014-01-01 00:00:00.0,x,1", "LDN,EUR/USD,2014-01-01 00:00:00.0,1,1", GOLDEN[0]]
    lines(spark, made_up, path).write.parquet(str(scratch / "quote_lines.parquet"))
    tables = {t.name for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name)}
    rejects = jobs.quote_line_rejects(spark, str(scratch))
    assert sorted(tuple(r) for r in rejects.collect()) == [(path, made_up[1], "bad_price"), (path, made_up[0], "bad_time")]
    report = jobs.ingest_report_per_file(spark, str(scratch))
    assert [tuple(r) for r in report.collect()] == [(path, 4, 1, 1, 1, 1)]
    now = {t.name for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name)}
    assert {"rejected_lines", "ingest_report"} <= now | tables
