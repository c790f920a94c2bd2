"""Standing quotes, market prices, sessions and spread quantiles on small made-up quotes and the test tables."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from fxpanes.operators.market import best_price, crossed_venues
from fxpanes.operators.quotes import drop_unfixable_prices, filter_pair
from fxpanes.operators.reports import feed_sessions
from fxpanes.operators.standing import market_price_at, time_weighted_average
from fxpanes.plans.spread_summaries import spread_quantiles, spread_summaries

START = datetime(2021, 3, 1, tzinfo=timezone.utc)
QUOTE = "venue string, currency string, ts timestamp, bid double, ask double"


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def quotes(spark, *rows):
    return spark.createDataFrame([(venue, "GBP/USD", at(s), bid, ask) for venue, s, bid, ask in rows], QUOTE)


def seconds(moment: datetime) -> float:
    return (moment.astimezone(timezone.utc) - START).total_seconds()


def test_market_price_counts_each_venues_last_quote(spark):
    rows = quotes(spark, ("A", 0, 1.0, 2.0), ("A", 0, 3.0, 1.0), ("B", 7200, 5.0, 6.0), ("A", 90000, 7.0, 8.0), ("B", 5, None, 9.0))
    times = [-1, 0, 7199, 7200, 90000, 900_000]
    moments = spark.createDataFrame([(i, at(t)) for i, t in enumerate(times)] + [(9, None), (9, None)], "n int, ts timestamp")
    got = sorted((r.n, r.venue_count, r.avg_bid_value, r.avg_ask_value) for r in market_price_at(moments, rows).collect())
    assert got == [(0, 0, None, None), (1, 1, 3.0, 1.0), (2, 1, 3.0, 1.0), (3, 2, 4.0, 3.5), (4, 2, 6.0, 7.0), (5, 2, 6.0, 7.0)] + [
        (9, 0, None, None)
    ] * 2


def test_a_quote_weighs_as_long_as_it_stood(spark):
    rows = quotes(spark, ("A", 0, 1.0, 1.0), ("A", 30, 4.0, 4.0), ("A", 86_400, 2.0, 2.0))
    got = {seconds(r.window_end): r.avg_bid_value for r in time_weighted_average(rows, 1, 1).collect()}
    # The quote of second 30 stands all night, but only windows with a quote are given.
    assert got == {60: 2.5, 86_460: 2.0}


@pytest.mark.parametrize("shape", [(10, 1), (10, 3), (2, 5), (10, 10)])
def test_time_weights_are_whole_across_midnight(spark, shape):
    duration, slide = (60 * minutes for minutes in shape)
    chance = random.Random(5)
    times = [86_400 + chance.randrange(-3000, 3000) for _ in range(40)] + [200_000, 200_000]
    rows = [(chance.choice(["A", "B", None]), time, chance.random(), 1.0) for time in times]
    standing = defaultdict(dict)
    for venue, time, bid, _ in rows:
        if venue:  # quotes without a venue belong to no series
            standing[venue][time] = max(bid, standing[venue].get(time, 0))
    expected = {}
    for venue, bids in standing.items():
        moments = sorted(bids)
        for start in {s for t in moments for s in range(t // slide * slide, t - duration, -slide) if s <= t < s + duration}:
            ends = [*moments[1:], start + duration]
            stood = [(max(0, min(end, start + duration) - max(t, start)), bids[t]) for t, end in zip(moments, ends)]
            expected[venue, start] = sum(time * bid for time, bid in stood) / sum(time for time, _ in stood)
    result = time_weighted_average(quotes(spark, *rows, ("A", 5, None, 1.0), ("A", 5, 1.0, float("nan"))), *shape)
    got = {(r.venue, seconds(r.window_start)): r.avg_bid_value for r in result.collect()}
    assert got == pytest.approx(expected)


def test_best_price_ends_with_its_quote(spark):
    rows = quotes(spark, ("b", 0, 1.0, 3.0), ("B", 0, 1.0, 2.5), ("A", 599, 2.0, 4.0), ("C", 610, 2.0, 3.0), ("A", 620, 1.5, 4.0))
    got = [(seconds(r.ts), *r[1:]) for r in best_price(rows).orderBy("ts").collect()]
    assert got == [
        (0, 1.0, "B", 3.0, "B"),
        (60, None, None, None, None),
        (599, 2.0, "A", 4.0, "A"),
        (610, 2.0, "A", 3.0, "C"),
        (670, 1.5, "A", 4.0, "A"),
        (680, None, None, None, None),
    ]


def test_crossed_within_exactly_a_second(spark):
    rows = quotes(spark, ("A", 1, 5.0, 1.0), ("B", 2, 0.5, 4.0), ("C", 2.000001, 0.5, 3.0), ("a", 1.5, 0.4, 0.1), ("A", 1, 5.0, 1.0))
    got = {(r.venue, seconds(r.ts), r.bid, r.lowest_ask, r.ask_venue) for r in crossed_venues(rows).collect()}
    assert got == {("A", 1, 5.0, 4.0, "B"), ("B", 2, 0.5, 0.1, "A"), ("C", 2.000001, 0.5, 0.1, "A")}


@pytest.mark.parametrize("reach", [1, 3])
def test_crossed_bids_are_those_found_one_by_one(spark, reach):
    chance = random.Random(8)
    rows = [(chance.choice("aABC"), chance.randrange(-40, 40) / 2, chance.randrange(9) / 4, chance.randrange(4, 12) / 4) for _ in range(90)]
    expected = set()
    for venue, time, bid, _ in rows:
        near = [(ask, other.upper()) for other, t, _, ask in rows if abs(t - time) <= reach and other.upper() != venue.upper()]
        if near and min(near)[0] < bid:
            expected.add((venue.upper(), time, bid, *min(near)))
    # Quotes without a venue or a price neither cross nor are crossed.
    odd = [(None, 0, 9.0, 0.0), ("D", 0, None, 0.0), ("D", 0, 9.0, float("nan"))]
    got = [(r.venue, seconds(r.ts), r.bid, r.lowest_ask, r.ask_venue) for r in crossed_venues(quotes(spark, *rows, *rows, *odd), reach).collect()]
    assert sorted(got) == sorted(expected) and got


def test_sessions_break_at_the_pause(spark):
    rows = quotes(spark, ("a", 0, 1.0, None), ("A", 599, 1.0, 1.0), ("A", 1199, 1.0, 1.0), ("A", 1199, 1.0, 1.0), ("B", 3, None, None))
    got = {(r.venue, seconds(r.session_start), seconds(r.session_end), r.quote_count) for r in feed_sessions(rows).collect()}
    assert got == {("A", 0, 599, 2), ("A", 1199, 1199, 2), ("B", 3, 3, 1)}


@pytest.mark.parametrize("source", ["table", "busy"])
def test_quantiles_stay_within_a_hundredth(spark, small_tables, source):
    if source == "table":
        rows = filter_pair(spark.read.parquet(f"{small_tables}/fx_quotes.parquet"))
    else:
        chance = random.Random(3)
        rows = quotes(spark, *(("A", chance.randrange(1_000_000), 1.0, 1.0 + chance.lognormvariate(-8, 1)) for _ in range(40_000)))
    spreads = defaultdict(list)
    for r in drop_unfixable_prices(rows).collect():
        day = r.ts.astimezone(timezone.utc).date()
        for period in (("day", day), ("week", day - timedelta(day.weekday())), ("all", None)):
            spreads[r.venue, *period].append((round(r.ask - r.bid, 5), day))
    result = spread_quantiles(spread_summaries(rows)).collect()
    assert len(result) == len(spreads)
    for r in result:
        own = sorted(spreads[r.venue, r.period, None if r.period == "all" else r.period_start])
        assert r.quote_count == len(own)
        assert r.period != "all" or r.period_start == min(day for _, day in own)
        values = [round(s, 5) for s, _ in own]
        for q, value in ((0.5, r.median_spread), (0.95, r.p95_spread)):
            assert bisect_left(values, value) <= (q + 0.01) * len(own)
            assert bisect_right(values, value) >= (q - 0.01) * len(own)


def test_no_quotes(spark):
    none = spark.createDataFrame([], QUOTE)
    moments = spark.createDataFrame([(START,)], "ts timestamp")
    for result in (time_weighted_average(none), best_price(none), crossed_venues(none), feed_sessions(none), spread_quantiles(spread_summaries(none))):
        assert result.isEmpty()
    assert market_price_at(moments, none).first().venue_count == 0
