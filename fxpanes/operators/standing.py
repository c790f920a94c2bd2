"""Quotes that stand until the next one: the price in force at any time, and time-weighted means.

A busy venue's quotes are split into blocks of time, so that no task has to hold
a whole series. Only one row per series and block is looked at to carry the
standing quote from a block to the next that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpanes.operators.aggregates import SERIES
from fxpanes.operators.quotes import drop_unfixable_prices
from fxpanes.operators.windows import WindowShape, windows_of_panes

MINUTE = 60_000_000
#: Minutes of a block.
BLOCK = 60
#: Wide enough for any price, exact to ten decimals.
PRICE = "decimal(28,10)"


def _block(micros: Column, minutes: int = BLOCK) -> Column:
    return F.floor(micros / (minutes * MINUTE))


def standing_quotes(quotes: DataFrame, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """``keys, start, until, bid, ask``: how long each quote of a series stood, in epoch microseconds.

    A quote stands until the next later one of its series; ``until`` is null for the
    last. Of quotes with the same time only the one with the highest bid, then the
    highest ask, stands. Prices must not be null.
    """
    start = F.unix_micros("ts")
    blocks = quotes.select(*keys, start.alias("start"), "bid", "ask", _block(start).alias("block"))
    # One exchange serves the grouping, both windows' blocks and the join.
    latest = blocks.repartition(*keys, "block").groupBy(*keys, "block", "start").agg(F.max(F.struct("bid", "ask")).alias("quote"))
    firsts = latest.groupBy(*keys, "block").agg(F.min("start").alias("first"))
    later = F.lead("first").over(Window.partitionBy(*keys).orderBy("block"))
    following = F.lead("start").over(Window.partitionBy(*keys, "block").orderBy("start"))
    return (
        latest.withColumn("following", following)
        .join(firsts.select(*keys, "block", later.alias("later")), [*keys, "block"])
        .select(*keys, "start", F.coalesce("following", "later").alias("until"), "quote.bid", "quote.ask")
    )


def market_price_at(moments: DataFrame, quotes: DataFrame, time: str = "ts") -> DataFrame:
    """``moments`` with ``venue_count, avg_bid_value, avg_ask_value``: the market at their ``time``.

    Both means are over each venue's last quote at or before that time, however old.
    Every quote adds its prices to the market's sums when it comes and takes them back
    when the next one replaces it, so a moment needs running sums only, not a row for
    each venue. Sums are exact to ten decimals. Quotes with a missing or infinite
    price are removed; a moment that is null or has no quote before it gets 0 and nulls.
    """
    finite = (F.abs("bid") < float("inf")) & (F.abs("ask") < float("inf"))
    standing = standing_quotes(drop_unfixable_prices(quotes).where(finite), ("venue",))
    change = lambda at, sign: F.struct(
        F.col(at).alias("at"),
        F.lit(sign).cast("bigint").alias("n"),
        (F.col("bid").cast(PRICE) * sign).cast(PRICE).alias("bid"),
        (F.col("ask").cast(PRICE) * sign).cast(PRICE).alias("ask"),
    )
    changes = standing.select(F.explode(F.array(change("start", 1), change("until", -1))).alias("c")).select("c.*")
    changes = changes.where("at is not null").groupBy(_block(F.col("at")).alias("block"), "at")
    changes = changes.agg(*(F.sum(c).alias(c) for c in ("n", "bid", "ask")))

    at = F.unix_micros(time)
    asked = moments.select(F.struct("*").alias("moment"), at.alias("at"), _block(at).alias("block"))
    nothing = (F.lit(None).cast("bigint").alias("n"), *(F.lit(None).cast("decimal(38,10)").alias(c) for c in ("bid", "ask")))

    # What earlier blocks left standing: one row for each block.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = changes.drop("at").unionByName(asked.select("block", *nothing).distinct()).groupBy("block")
    blocks = blocks.agg(*(F.sum(c).alias(c) for c in ("n", "bid", "ask")))
    carried = blocks.select("block", *(F.sum(c).over(earlier).alias(f"{c}_before") for c in ("n", "bid", "ask")))

    so_far = Window.partitionBy("block").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    rows = changes.withColumn("moment", F.lit(None)).unionByName(asked.select("moment", "at", "block", *nothing))
    rows = rows.select("moment", "block", *(F.sum(c).over(so_far).alias(c) for c in ("n", "bid", "ask")))
    total = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))
    mean = lambda c: F.when(total("n") > 0, total(c).cast("double") / total("n"))
    return rows.where("moment is not null").join(carried, "block", "left").select(
        "moment.*", total("n").alias("venue_count"), mean("bid").alias("avg_bid_value"), mean("ask").alias("avg_ask_value")
    )


def time_weighted_average(quotes: DataFrame, duration: int = 10, slide: int = 1) -> DataFrame:
    """Mean bid and ask per series and window, each quote weighted by the time it stood in the window.

    A quote stands until the next one, also into later windows. The time before a series'
    first quote doesn't count. Only windows that hold a quote of the series are
    returned, with ``window_start`` and ``window_end``. Quotes with a null or NaN price
    are removed.

    Standing times are cut at the borders of panes and summed per pane before windows
    are built. A quote that stood for long is cut only near its ends: no window in
    between holds a quote.
    """
    shape = WindowShape(duration, slide)
    pane, reach = shape.pane * MINUTE, shape.duration // shape.pane
    first, last, next_one = F.floor(F.col("start") / pane), F.floor((F.col("until") - 1) / pane), F.floor(F.col("until") / pane)
    after = F.sequence(first, F.least(first + reach - 1, last))
    before = F.when(F.col("until").isNotNull(), F.sequence(F.least(last, F.greatest(first, next_one - reach + 1)), last))
    panes = standing_quotes(drop_unfixable_prices(quotes)).withColumn(
        "pane", F.explode(F.array_union(after, F.coalesce(before, F.array().cast("array<bigint>"))))
    )
    end = (F.col("pane") + 1) * pane
    stood = (F.least("until", end) - F.greatest(F.col("start"), F.col("pane") * pane)).cast("double")
    sums = ("bid", "ask", "stood", "quotes")
    panes = (
        panes.select(
            *SERIES, "pane", (F.col("bid") * stood).alias("bid"), (F.col("ask") * stood).alias("ask"),
            stood.alias("stood"), (F.col("pane") == first).cast("int").alias("quotes"),
        )
        .groupBy(*SERIES, "pane")
        .agg(*(F.sum(c).alias(c) for c in sums))
        .withColumn("ts", F.timestamp_micros(F.col("pane") * pane))
    )
    windowed, per_window = windows_of_panes(panes, SERIES, shape, "ts")
    windows = windowed.groupBy(*per_window).agg(*(F.sum(c).alias(c) for c in sums))
    start = F.col("window_micros")
    return windows.where("quotes > 0").select(
        *SERIES,
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + shape.duration * MINUTE).alias("window_end"),
        (F.col("bid") / F.col("stood")).alias("avg_bid_value"),
        (F.col("ask") / F.col("stood")).alias("avg_ask_value"),
    )
