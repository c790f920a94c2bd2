"""The whole market's quotes side by side: its best price, and venues whose prices cross."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanes.operators.quotes import drop_unfixable_prices
from fxpanes.operators.standing import MINUTE, standing_quotes

SECOND = 1_000_000
#: Microseconds of the stretches of time that tasks sweep one by one.
STRETCH = 10 * MINUTE

BEST_PRICE = "at bigint, best_bid double, bid_venue string, best_ask double, ask_venue string"


def same_venue(quotes: DataFrame) -> DataFrame:
    """Venue codes in upper case, so that spellings which differ only in case are one venue."""
    return quotes.withColumn("venue", F.upper("venue"))


def _sweep(key: tuple[pa.Scalar], quotes: pa.Table) -> pa.Table:
    """The changes of the best price within one stretch, from all quotes current at some time in it."""
    opens = key[0].as_py() * STRETCH
    columns = (quotes.column(c).to_pylist() for c in ("start", "end", "venue", "bid", "ask"))
    waiting = sorted(zip(*columns), reverse=True)
    moments = {t for start, end, *_ in waiting for t in (start, end) if opens <= t < opens + STRETCH}
    bids: list[tuple] = []
    asks: list[tuple] = []
    rows = []

    def add_until(time: int) -> None:
        while waiting and waiting[-1][0] <= time:
            _, end, venue, bid, ask = waiting.pop()
            heapq.heappush(bids, (-bid, venue, end))
            heapq.heappush(asks, (ask, venue, end))

    def best(offers: list[tuple]) -> tuple:
        return offers[0][:2] if offers else (None, None)

    add_until(opens - 1)  # these all last into the stretch
    known = best(bids)[0], best(asks)[0]
    for now in sorted(moments):
        add_until(now)
        for offers in (bids, asks):
            while offers and offers[0][2] <= now:
                heapq.heappop(offers)
        (bid, bid_venue), (ask, ask_venue) = best(bids), best(asks)
        if (bid, ask) != known:
            known = bid, ask
            rows.append((now, None if bid is None else -bid, bid_venue, ask, ask_venue))
    names = ("at", "best_bid", "bid_venue", "best_ask", "ask_venue")
    kinds = (pa.int64(), pa.float64(), pa.string(), pa.float64(), pa.string())
    return pa.table({n: pa.array([r[i] for r in rows], kind) for i, (n, kind) in enumerate(zip(names, kinds))})


def best_price(quotes: DataFrame, current_minutes: int = 1) -> DataFrame:
    """``ts, best_bid, bid_venue, best_ask, ask_venue`` at every change of the highest bid or the lowest ask.

    A venue's quote is current until its next one, for ``current_minutes`` at most. Among
    venues with the same price the first by name is given. While no quote is current,
    all four columns are null. Quotes with a null or NaN price are removed.

    Time is cut into stretches that are swept apart from each other, each with all
    quotes that are current in it, so a task holds a few minutes of the market.
    """
    standing = standing_quotes(same_venue(drop_unfixable_prices(quotes)), ("venue",))
    current = standing.withColumn("end", F.least("until", F.col("start") + current_minutes * MINUTE))
    stretches = F.sequence(F.floor(F.col("start") / STRETCH), F.floor(F.col("end") / STRETCH))
    changes = current.withColumn("stretch", F.explode(stretches)).groupBy("stretch").applyInArrow(_sweep, BEST_PRICE)
    return changes.select(F.timestamp_micros("at").alias("ts"), "best_bid", "bid_venue", "best_ask", "ask_venue")


def crossed_venues(quotes: DataFrame, seconds: int = 1) -> DataFrame:
    """``venue, ts, bid, lowest_ask, ask_venue`` for bids above another venue's ask at most ``seconds`` away.

    Repeated quotes count once. Among venues with the same lowest ask the first by name
    is given. Quotes with a null or NaN price are removed.

    Asks and bids meet in buckets of twice that length, a bid in both buckets that it can
    reach. A bucket's two lowest asks of different venues rule out nearly all bids first;
    only the others are compared with single asks.
    """
    length = seconds * SECOND
    quotes = same_venue(drop_unfixable_prices(quotes)).withColumn("at", F.unix_micros("ts"))
    # Without these the joins would add them to some uses of the asks only, and each use would shuffle them anew.
    quotes = quotes.where("venue is not null and at is not null")
    bucket = lambda at: F.floor(at / (2 * length))
    reached = F.explode(F.sequence(bucket(F.col("at") - length), bucket(F.col("at") + length))).alias("bucket")
    bids = quotes.select("venue", "at", "bid", reached)
    asks = quotes.groupBy("venue", "at", bucket(F.col("at")).alias("bucket")).agg(F.min("ask").alias("ask"))

    of_venue = asks.groupBy("bucket", "venue").agg(F.min("ask").alias("ask"))
    lowest = of_venue.groupBy("bucket").agg(F.min(F.struct("ask", "venue")).alias("first"))
    second = (
        of_venue.join(lowest, "bucket")
        .where(F.col("venue") != F.col("first.venue"))
        .groupBy("bucket")
        .agg(F.min("ask").alias("second"))
    )
    lowest = lowest.select("bucket", "first").join(second, "bucket", "left")
    other = F.when(F.col("venue") == F.col("first.venue"), F.col("second")).otherwise(F.col("first.ask"))
    likely = bids.join(lowest, "bucket").where(F.col("bid") > other).select("venue", "at", "bid", "bucket")

    near = F.abs(F.col("b.at") - F.col("a.at")) <= length
    crossed = likely.alias("b").join(asks.alias("a"), "bucket").where(
        near & (F.col("a.venue") != F.col("b.venue")) & (F.col("a.ask") < F.col("b.bid"))
    )
    found = crossed.groupBy("b.venue", "b.at", "b.bid").agg(F.min(F.struct("a.ask", "a.venue")).alias("lowest"))
    return found.select("venue", F.timestamp_micros("at").alias("ts"), "bid", F.col("lowest.ask").alias("lowest_ask"), F.col("lowest.venue").alias("ask_venue"))
