"""Aggregate laws: fixed-point exactness, plan equivalence, policies, gathering."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxpanes.operators.aggregates import group_by_window, window_average
from fxpanes.operators.quotes import series_key
from fxpanes.operators.windows import assign_windows
from fxpanes.plans.moving_average import moving_average

QUOTE_SCHEMA = "venue string, currency string, ts timestamp, bid double, ask double"
BASE = 1_388_534_400_000_000  # 2014-01-01 00:00 UTC in microseconds


def _quotes(spark, rows):
    df = spark.createDataFrame(rows, "venue string, currency string, m long, bid double, ask double")
    return df.selectExpr("venue", "currency", "timestamp_micros(m) AS ts", "bid", "ask")


quote_rows = st.lists(
    st.tuples(
        st.sampled_from(["LDN", "NYC", "A-B"]),
        st.sampled_from(["GBP/USD", "gbp/usd"]),
        st.integers(min_value=0, max_value=40 * 60_000_000).map(lambda m: BASE + m // 1000 * 1000),
        st.integers(min_value=100_000, max_value=200_000).map(lambda u: u / 100_000),
        st.integers(min_value=100_000, max_value=200_000).map(lambda u: u / 100_000),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows=quote_rows, shape=st.sampled_from([(10, 1), (10, 3), (10, 10), (2, 5), (60, 5)]))
def test_pane_plan_equals_direct_plan_with_fixed_point(spark, rows, shape):
    quotes = _quotes(spark, rows)
    direct = moving_average(quotes, duration=shape[0], slide=shape[1], scale=5).collect()
    panes = moving_average(quotes, duration=shape[0], slide=shape[1], scale=5, plan="panes").collect()
    assert sorted(map(tuple, direct)) == sorted(map(tuple, panes))


@settings(max_examples=10, deadline=None)
@given(rows=quote_rows)
def test_fixed_point_means_ignore_order_and_partitioning(spark, rows):
    one = _quotes(spark, rows).coalesce(1)
    many = _quotes(spark, list(reversed(rows))).repartition(7)
    a = moving_average(one, scale=5).collect()
    b = moving_average(many, scale=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@settings(max_examples=10, deadline=None)
@given(rows=quote_rows)
def test_counts_total_ten_times_the_quotes(spark, rows):
    counted = window_average(_quotes(spark, rows), count=True).agg({"quote_count": "sum"}).first()[0]
    assert counted == 10 * len(rows)


def test_fixed_point_mean_is_exact(spark):
    rows = [("LDN", "GBP/USD", BASE, 0.1, 0.2), ("LDN", "GBP/USD", BASE, 0.2, 0.3), ("LDN", "GBP/USD", BASE, 0.4, 0.5)]
    row = moving_average(_quotes(spark, rows), scale=5).first()
    assert row["avg_bid_value"] == 70_000 / 300_000
    assert row["avg_ask_value"] == 100_000 / 300_000


def test_drop_policy_removes_the_whole_quote(spark):
    rows = [("LDN", "GBP/USD", BASE, None, 9.0), ("LDN", "GBP/USD", BASE, 1.0, 2.0)]
    row = moving_average(_quotes(spark, rows), on_bad_price="drop").first()
    assert (row["avg_bid_value"], row["avg_ask_value"]) == (1.0, 2.0)


def test_fail_policy_fails_even_when_means_are_not_read(spark):
    rows = [("LDN", "GBP/USD", BASE, None, 9.0)]
    with pytest.raises(Exception, match="missing bid or ask"):
        moving_average(_quotes(spark, rows)).count()


def test_crossed_quotes_give_negative_spread(spark):
    rows = [("LDN", "GBP/USD", BASE, 2.0, 1.5)]
    assert moving_average(_quotes(spark, rows), spread=True).first()["avg_spread"] == -0.5


def test_group_by_window_sorts_nulls_first_and_nan_last(spark):
    nan = float("nan")
    rows = [
        ("LDN", "GBP/USD", BASE, 1.5, 2.0),
        ("LDN", "GBP/USD", BASE, nan, 1.0),
        ("LDN", "GBP/USD", BASE, None, 3.0),
        ("LDN", "GBP/USD", BASE, 1.5, None),
        ("LDN", "GBP/USD", BASE, 1.5, 2.0),
    ]
    out = group_by_window(_quotes(spark, rows)).collect()
    assert len(out) == 10 and all(r["quote_count"] == 5 for r in out)
    bids = [q["bid"] for q in out[0]["quotes"]]
    asks = [q["ask"] for q in out[0]["quotes"]]
    assert bids[0] is None and bids[1:4] == [1.5, 1.5, 1.5] and bids[4] != bids[4]
    assert asks[1:4] == [None, 2.0, 2.0]


@pytest.mark.parametrize("shape", [(10, 1), (10, 3), (10, 10), (2, 5), (1, 60), (60, 5), (2000, 700)])
def test_gathered_windows_hold_each_quote_of_their_time(spark, shape):
    times = ["1969-12-31 23:55:30", "1970-01-01 00:03:00", "2014-01-01 03:59:59.999999", "2014-01-01 04:00:00", "2014-01-01 04:00:00"]
    times += ["2014-01-01 04:00:59", "2014-01-01 04:09:59", "2014-01-01 04:12:00", "2014-01-02 00:00:00", None]
    rows = [(venue, "GBP/USD", time, float(i), None if i % 3 else 1.0) for i, time in enumerate(times) for venue in ("LDN", None)]
    rows.append((None, None, times[3], None, float("nan")))
    quotes = spark.createDataFrame(rows, "venue string, currency string, ts string, bid double, ask double").withColumn("ts", F.to_timestamp("ts"))
    one_by_one = (
        assign_windows(quotes, *shape)
        .groupBy("venue", "currency", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("quote_count"), F.sort_array(F.collect_list(F.struct("bid", "ask"))).alias("quotes"))
    )
    gathered = group_by_window(quotes, *shape)
    assert gathered.dtypes == one_by_one.dtypes
    assert sorted(map(str, gathered.collect())) == sorted(map(str, one_by_one.collect()))


def test_series_key_groups_like_the_two_columns(spark):
    rows = [("AA-F5", "GBP/USD", BASE, 1.0, 2.0), ("AA", "F5-GBP/USD", BASE, 1.0, 2.0)]
    labelled = series_key(_quotes(spark, rows))
    assert labelled.select("series").distinct().count() == 1
    assert labelled.select("venue", "currency").distinct().count() == 2


def test_stamp_is_independent_of_session_zone(spark):
    rows = [("LDN", "GBP/USD", 1_615_688_400_000_000, 1.0, 2.0)]  # 2021-03-14 02:20 UTC
    stamps = sorted(r["window_timestamp"] for r in moving_average(_quotes(spark, rows)).collect())
    assert stamps[0] == datetime(2021, 3, 14, 2, 20, 59, 999000)


@pytest.mark.parametrize("shape", [(10, 1), (10, 3), (10, 10), (2, 5), (60, 5)])
def test_pane_plan_equals_direct_plan_on_the_quote_table(spark, small_tables, shape):
    from fxpanes.operators.quotes import drop_unfixable_prices
    from fxpanes.sources.tables import typed_quotes

    quotes = drop_unfixable_prices(typed_quotes(spark, small_tables))
    direct = moving_average(quotes, duration=shape[0], slide=shape[1], scale=5, spread=True)
    panes = moving_average(quotes, duration=shape[0], slide=shape[1], scale=5, spread=True, plan="panes")
    assert direct.count() == panes.count()
    assert direct.exceptAll(panes).count() == 0


@pytest.mark.parametrize("shape", [(10, 1), (10, 3), (60, 5), (2, 5), (2880, 720), (2000, 700)])
def test_pane_plan_keeps_windows_across_midnight_whole(spark, shape):
    times = ["1969-12-31 23:55:30", "1970-01-01 00:03:00", "2014-01-01 23:52:10", "2014-01-01 23:59:59", "2014-01-02 00:00:00", "2014-01-03 00:04:00"]
    rows = [("LDN", "GBP/USD", time, float(2**i), float(i)) for i, time in enumerate(times)]
    quotes = spark.createDataFrame(rows, "venue string, currency string, ts string, bid double, ask double")
    quotes = quotes.withColumn("ts", F.to_timestamp("ts"))
    panes, direct = (
        sorted(map(tuple, window_average(quotes, *shape, count=True, plan=plan).collect())) for plan in ("panes", "direct")
    )
    assert panes == direct and panes
