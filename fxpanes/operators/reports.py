"""What desks and data teams read beside the moving average: bars, rankings and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxpanes.functions.prices import exact_mean, price_units
from fxpanes.functions.times import minus_one_milli
from fxpanes.operators.aggregates import SERIES
from fxpanes.operators.quotes import drop_bad_prices, drop_unfixable_prices
from fxpanes.operators.windows import assign_windows

_MICROS_PER_MINUTE = 60_000_000


def price_bars(quotes: DataFrame, minutes: int = 10) -> DataFrame:
    """Opening, highest, lowest and closing bid and ask per series and bar, with the quote count.

    A bar's first and last quote are those by time, then bid, then ask, so the
    order of rows doesn't matter. Quotes with a null or NaN price are removed.
    """
    quote = F.struct("ts", "bid", "ask")
    bars = (
        drop_unfixable_prices(quotes)
        .groupBy(*SERIES, F.window("ts", f"{minutes} minutes").alias("bar"))
        .agg(
            F.min(quote).alias("first"),
            F.max(quote).alias("last"),
            *(how(side).alias(f"{name}_{side}") for side in ("bid", "ask") for name, how in (("high", F.max), ("low", F.min))),
            F.count(F.lit(1)).alias("quote_count"),
        )
    )
    prices = [
        F.col(source).alias(f"{name}_{side}")
        for side in ("bid", "ask")
        for name, source in (("open", f"first.{side}"), ("high", f"high_{side}"), ("low", f"low_{side}"), ("close", f"last.{side}"))
    ]
    return bars.select(*SERIES, F.col("bar.start").alias("bar_start"), *prices, "quote_count")


def spread_ranking(quotes: DataFrame, duration: int = 10, slide: int = 1, scale: int = 5) -> DataFrame:
    """Series ranked by mean spread in every window, beside the mean over all the window's quotes.

    Means are exact sums of prices fixed to ``scale`` decimals. The narrowest
    spread has rank 1 and equal ones share a rank. Quotes with a null or NaN
    price are removed. Quotes are summed per minute before they are placed in
    windows; the ranking then sorts one row per series and window.
    """
    spread = price_units("ask", scale) - price_units("bid", scale)
    minute = F.window("ts", "1 minute").getField("start")
    sums = (F.sum("units").alias("units"), F.sum("n").alias("n"))
    panes = (
        drop_unfixable_prices(quotes)
        .select(*SERIES, minute.alias("ts"), spread.alias("units"), F.lit(1).alias("n"))
        .groupBy(*SERIES, "ts")
        .agg(*sums)
    )
    rows = assign_windows(panes, duration, slide).groupBy(*SERIES, "window_end").agg(*sums)
    market = Window.partitionBy("window_end")
    return (
        rows.withColumn("avg_spread", exact_mean(F.col("units"), F.col("n"), scale))
        .withColumn("market_spread", exact_mean(F.sum("units").over(market), F.sum("n").over(market), scale))
        .withColumn("spread_rank", F.rank().over(market.orderBy("avg_spread")))
        .select(
            *SERIES,
            minus_one_milli("window_end").alias("window_timestamp"),
            F.col("n").alias("quote_count"),
            "avg_spread",
            "market_spread",
            "spread_rank",
        )
    )


def average_gaps(quotes: DataFrame, duration: int = 10) -> DataFrame:
    """Runs of windows, one starting every minute, that a series misses between two it has.

    A quote fills the ``duration`` windows that start in its own minute and those
    before, so a gap shows as two neighbouring minutes with quotes that lie more
    than ``duration`` apart. Only distinct minutes are compared; no window is
    built. ``first_missing`` and ``last_missing`` are the last milliseconds of
    the gap's first and last window. Quotes with a null price are removed.
    """
    minute = F.floor(F.unix_micros("ts") / _MICROS_PER_MINUTE).alias("minute")
    minutes = drop_bad_prices(quotes).select(*SERIES, minute).distinct()
    before = F.lag("minute").over(Window.partitionBy(*SERIES).orderBy("minute"))
    missing = F.col("minute") - F.col("before") - duration
    stamp = lambda end: F.timestamp_micros(end * _MICROS_PER_MINUTE - 1000)
    return (
        minutes.withColumn("before", before)
        .filter(missing > 0)
        .select(
            *SERIES,
            stamp(F.col("before") + 1 + duration).alias("first_missing"),
            stamp(F.col("minute")).alias("last_missing"),
            missing.alias("missing_windows"),
        )
    )


def feed_sessions(quotes: DataFrame, pause_minutes: int = 10) -> DataFrame:
    """``venue, session_start, session_end, quote_count``: bursts of quotes ended by a pause.

    A quote that comes ``pause_minutes`` or more after its venue's last one opens a new
    session. Venue codes that differ only in letter case are one venue, in upper case.
    Quotes are first counted per minute, so that a busy venue is a row for each minute.
    """
    minute = F.floor(F.unix_micros("ts") / _MICROS_PER_MINUTE)
    minutes = quotes.groupBy(F.upper("venue").alias("venue"), minute.alias("minute")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("venue").orderBy("minute")
    paused = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) >= pause_minutes * _MICROS_PER_MINUTE
    sessions = minutes.withColumn("opens", F.coalesce(paused, F.lit(False)).cast("int")).withColumn("session", F.sum("opens").over(in_order))
    return (
        sessions.groupBy("venue", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("quote_count"))
        .drop("session")
    )


def utc_day(ts: str) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def spread_report(quotes: DataFrame) -> DataFrame:
    """``venue, currency, day, quote_count, avg_spread_bp`` with all subtotals, columns totalled over being null.

    A quote's spread is relative to its mid price, in hundredths of a per cent.
    Quotes count whose prices are finite, positive and at most twice each other. They
    are summed once; the subtotals add up those sums.
    """
    bid, ask = F.col("bid"), F.col("ask")
    sound = (bid > 0) & (ask > 0) & (bid <= 2 * ask) & (ask <= 2 * bid) & (F.greatest(bid, ask) < float("inf"))
    day = quotes.where(sound).select("venue", "currency", utc_day("ts").alias("day"), (20000 * (ask - bid) / (ask + bid)).alias("spread"))
    sums = day.groupBy("venue", "currency", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("spread").alias("spread"))
    return (
        sums.cube("venue", "currency", "day")
        .agg(F.sum("n").alias("quote_count"), (F.sum("spread") / F.sum("n")).alias("avg_spread_bp"))
        .where("quote_count is not null")
    )


def smoothed_mid_price(quotes: DataFrame, half_life_minutes: int = 10) -> DataFrame:
    """``venue, currency, ts, smoothed_mid``: the mean of all mid prices so far, older ones weighing less.

    A quote's weight halves with every ``half_life_minutes`` of age. Quotes with a missing
    or infinite price are removed.

    A series is cut into blocks of six half-lives. Within a block, weighted sums run on
    from quote to quote; what went before comes from the sums of the last twelve
    blocks, beyond which weights are below 2^-66 of a new quote's.
    """
    block_length = 6 * half_life_minutes * _MICROS_PER_MINUTE
    at = F.unix_micros("ts")
    finite = (F.abs("bid") < float("inf")) & (F.abs("ask") < float("inf"))
    moments = (
        drop_unfixable_prices(quotes)
        .where(finite)
        .groupBy(*SERIES, F.floor(at / block_length).alias("block"), "ts")
        .agg(F.sum((F.col("bid") + F.col("ask")) / 2).alias("mid"), F.count(F.lit(1)).alias("n"))
        .withColumn("growth", F.pow(F.lit(2.0), F.pmod(at, F.lit(block_length)) * 6 / block_length))
        .select(*SERIES, "block", "ts", (F.col("mid") * F.col("growth")).alias("mid"), (F.col("n") * F.col("growth")).alias("n"))
    )
    blocks = moments.groupBy(*SERIES, "block").agg(F.sum("mid").alias("mid"), F.sum("n").alias("n"))
    recent = F.collect_list(F.struct("block", "mid", "n")).over(
        Window.partitionBy(*SERIES).orderBy("block").rangeBetween(-12, -1)
    )
    faded = lambda c: F.aggregate(
        "recent", F.lit(0.0), lambda total, b: total + b[c] * F.pow(F.lit(2.0), (b["block"] - F.col("block")) * 6)
    ).alias(f"{c}_before")
    before = blocks.select(*SERIES, "block", recent.alias("recent")).select(*SERIES, "block", faded("mid"), faded("n"))
    so_far = Window.partitionBy(*SERIES, "block").orderBy("ts")
    running = moments.withColumn("mid", F.sum("mid").over(so_far)).withColumn("n", F.sum("n").over(so_far))
    mean = (F.col("mid") + F.col("mid_before")) / (F.col("n") + F.col("n_before"))
    return running.join(before, [*SERIES, "block"]).select(*SERIES, "ts", mean.alias("smoothed_mid"))
