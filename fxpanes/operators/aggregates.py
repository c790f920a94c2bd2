"""Windowed aggregates of quotes: means, spreads, counts and gathered groups.

Shuffles hash on the window, or on a block of time, as well as the series. A
venue that sends a third of all quotes is therefore still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpanes.functions.prices import exact_mean, price_units
from fxpanes.functions.times import minus_one_milli
from fxpanes.operators.quotes import drop_bad_prices, drop_unfixable_prices
from fxpanes.operators.windows import MICROS_PER_MINUTE, WindowShape, assign_windows, windows_of_panes

SERIES = ("venue", "currency")
WINDOW_BOUNDS = ("window_start", "window_end")
BAD_PRICE_POLICIES = ("fail", "drop")
PLANS = ("direct", "panes")
#: Blocks of time in which quotes are gathered, in window durations.
GATHERED_WINDOWS = 24

MISSING_PRICE_MESSAGE = (
    "a selected quote has a missing bid or ask; "
    "list them with bad_price_quotes or pass on_bad_price='drop'"
)


def require_prices(quotes: DataFrame, numbers: bool = False) -> DataFrame:
    """Fail the job when a quote has a null bid or ask; otherwise pass rows on.

    With ``numbers`` NaN counts as missing too.

    The check is a filter evaluated row by row in the same job that computes
    the means, so it needs no separate pass and no projection can prune it.
    """
    bad = F.col("bid").isNull() | F.col("ask").isNull()
    if numbers:
        bad = bad | F.isnan("bid") | F.isnan("ask")
    return quotes.where(F.when(bad, F.raise_error(F.lit(MISSING_PRICE_MESSAGE))).otherwise(F.lit(True)))


def _prices(quotes: DataFrame, on_bad_price: str, scale: int | None) -> tuple[DataFrame, Column, Column]:
    if on_bad_price not in BAD_PRICE_POLICIES:
        raise ValueError(f"on_bad_price must be one of {BAD_PRICE_POLICIES}, got {on_bad_price!r}")
    # Fixed-point means need numbers: NaN cannot be rounded to an integer.
    fixed = scale is not None
    if on_bad_price == "fail":
        quotes = require_prices(quotes, numbers=fixed)
    else:
        quotes = drop_unfixable_prices(quotes) if fixed else drop_bad_prices(quotes)
    return quotes, F.col("bid"), F.col("ask")


def window_average(
    quotes: DataFrame,
    duration: int = 10,
    slide: int = 1,
    *,
    keys: tuple[str, ...] = SERIES,
    on_bad_price: str = "fail",
    scale: int | None = None,
    spread: bool = False,
    means: bool = True,
    count: bool = False,
    plan: str | None = None,
) -> DataFrame:
    """Mean bid and ask per series and window.

    Returns ``keys``, ``window_start``, ``window_end`` and, as asked,
    ``quote_count``, ``avg_bid_value``, ``avg_ask_value`` and ``avg_spread``
    (mean of ``ask - bid``). Every quote has equal weight and repeats count.

    ``on_bad_price='fail'`` makes the job fail on a null bid or ask;
    ``'drop'`` removes such quotes first, so both means cover the same
    quotes. With ``scale`` the means are exact: integer sums of
    ``round(price * 10^scale)`` divided once, independent of row order; NaN then
    counts as a missing price.

    ``plan='panes'`` sums tumbling panes of ``gcd(duration, slide)`` minutes and
    combines panes into windows, so a quote is not copied into each of its
    windows; ``'direct'`` groups by window at once. Both give the same rows. By
    default overlapping windows use panes, except on streams, where lateness is
    decided per window.
    """
    shape = WindowShape(duration, slide)
    if plan is None:
        plan = "panes" if duration > slide and not quotes.isStreaming else "direct"
    if plan not in PLANS:
        raise ValueError(f"plan must be one of {PLANS}, got {plan!r}")
    quotes, bid, ask = _prices(quotes, on_bad_price, scale)

    if scale is not None:
        # Prices are fixed before windowing, so each quote is rounded once
        # rather than once per window it falls in.
        quotes = quotes.withColumn("_bu", price_units(bid, scale)).withColumn("_au", price_units(ask, scale))
        parts = {
            "b": F.sum("_bu"),
            "a": F.sum("_au"),
            "s": F.sum(F.col("_au") - F.col("_bu")),
        }
    else:
        parts = {"b": F.sum(bid), "a": F.sum(ask), "s": F.sum(ask - bid)}
    wanted = (["b", "a"] if means else []) + (["s"] if spread else [])

    if plan == "direct" and scale is None:
        # Plain means: Spark's own avg keeps sum and count in one buffer.
        windowed = assign_windows(quotes, shape.duration, shape.slide)
        avgs = {"b": F.avg(bid), "a": F.avg(ask), "s": F.avg(ask - bid)}
        cols = [F.count(F.lit(1)).alias("_n")] + [avgs[k].alias(f"_{k}") for k in wanted]
        grouped = windowed.groupBy(*keys, *WINDOW_BOUNDS).agg(*cols)
        return _finish(grouped, keys, wanted, count, means_from="avg")

    if plan == "direct":
        windowed = assign_windows(quotes, shape.duration, shape.slide)
        cols = [F.count(F.lit(1)).alias("_n")] + [parts[k].alias(f"_{k}") for k in wanted]
        grouped = windowed.groupBy(*keys, *WINDOW_BOUNDS).agg(*cols)
        return _finish(grouped, keys, wanted, count, means_from="units", scale=scale)

    # Pane plan: sums and counts per pane, then per window.
    pane = F.window(F.col("ts"), f"{shape.pane} minutes").getField("start")
    cols = [F.count(F.lit(1)).alias("_n")] + [parts[k].alias(f"_{k}") for k in wanted]
    panes = quotes.withColumn("_pane", pane).groupBy(*keys, "_pane").agg(*cols)
    windowed, per_window = windows_of_panes(panes, keys, shape, "_pane")
    sums = [F.sum("_n").alias("_n")] + [F.sum(f"_{k}").alias(f"_{k}") for k in wanted]
    start = F.col("window_micros")
    grouped = windowed.groupBy(*per_window).agg(*sums).withColumns(
        {
            "window_start": F.timestamp_micros(start),
            "window_end": F.timestamp_micros(start + shape.duration * MICROS_PER_MINUTE),
        }
    )
    if scale is None:
        return _finish(grouped, keys, wanted, count, means_from="sums")
    return _finish(grouped, keys, wanted, count, means_from="units", scale=scale)


_NAMES = {"b": "avg_bid_value", "a": "avg_ask_value", "s": "avg_spread"}


def _finish(grouped: DataFrame, keys, wanted, count: bool, means_from: str, scale: int | None = None) -> DataFrame:
    """Name the aggregate columns; ``means_from`` says what ``_b``, ``_a`` and
    ``_s`` hold: finished averages, plain sums, or sums of fixed-point units."""
    out = [F.col(k) for k in keys] + [F.col(c) for c in WINDOW_BOUNDS]
    if count:
        out.append(F.col("_n").alias("quote_count"))
    for k in wanted:
        if means_from == "avg":
            value = F.col(f"_{k}")
        elif means_from == "sums":
            value = F.col(f"_{k}") / F.col("_n")
        else:
            value = exact_mean(F.col(f"_{k}"), F.col("_n"), scale)
        out.append(value.cast("double").alias(_NAMES[k]))
    return grouped.select(*out)


def _minute(ts: str) -> Column:
    """Whole minutes from the epoch to ``ts``."""
    return F.floor(F.unix_micros(ts) / MICROS_PER_MINUTE)


def group_by_window(
    quotes: DataFrame,
    duration: int = 10,
    slide: int = 1,
    keys: tuple[str, ...] = SERIES,
) -> DataFrame:
    """Gather every quote of a series and window, with their count.

    ``quotes`` holds one ``(bid, ask)`` struct per quote, repeats and null
    prices included, sorted by bid then ask with nulls first and NaN last.
    A group is materialised as one array, so it must fit in a task's memory;
    groups are bounded by one series over one window.

    Quotes are shuffled and sorted once, in blocks of a series' time, and gathered
    per pane. Each window is then read off the first pane that it holds and those
    after it, so the copies of a quote in overlapping windows are never held together.
    """
    shape = WindowShape(duration, slide)
    block = GATHERED_WINDOWS * duration
    # Windows that start in a block reach into the next one by their duration.
    near = assign_windows(quotes, block + duration, block).select(
        *keys,
        _minute("window_start").alias("_block"),
        (F.floor(_minute("ts") / shape.pane) * shape.pane).alias("_pane"),
        "bid",
        "ask",
    )
    panes = near.repartition(*keys, "_block").groupBy(*keys, "_block", "_pane")
    panes = panes.agg(F.collect_list(F.struct("bid", "ask")).alias("_quotes"))

    in_order = Window.partitionBy(*keys, "_block").orderBy("_pane")
    within_reach = in_order.rangeBetween(0, duration - shape.pane)
    panes = panes.select(
        *keys,
        "_block",
        "_pane",
        F.lag("_pane").over(in_order).alias("_before"),
        F.collect_list(F.struct("_pane", "_quotes")).over(within_reach).alias("_panes"),
    )

    # A pane is the first one in the windows that start after the pane before it.
    earliest = F.greatest("_block", F.col("_pane") - duration + 1, F.col("_before") + 1)
    latest = F.least("_pane", F.col("_block") + block - 1)
    first, last = F.ceil(earliest / slide), F.floor(latest / slide)
    windows = panes.withColumn("_nth", F.explode(F.when(first <= last, F.sequence(first, last))))
    start = F.col("_nth") * slide
    held = F.filter("_panes", lambda pane: pane["_pane"] < start + duration)
    gathered = windows.select(
        *keys,
        F.timestamp_micros(start * MICROS_PER_MINUTE).alias("window_start"),
        F.timestamp_micros((start + duration) * MICROS_PER_MINUTE).alias("window_end"),
        F.sort_array(F.flatten(held["_quotes"])).alias("quotes"),
    )
    return gathered.select(*keys, *WINDOW_BOUNDS, F.size("quotes").cast("bigint").alias("quote_count"), "quotes")


def format_result(aggregated: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project window means to the result columns.

    ``window_timestamp`` is the window end minus one millisecond, the last
    instant inside the window (``00:09:59.999`` for ``[00:00, 00:10)``).
    """
    return aggregated.select(
        "venue",
        "currency",
        "avg_bid_value",
        "avg_ask_value",
        minus_one_milli("window_end").alias("window_timestamp"),
        *extra,
    )


def format_spread(aggregated: DataFrame) -> DataFrame:
    """Project window spreads to ``venue, currency, avg_spread, window_timestamp``."""
    return aggregated.select(
        "venue",
        "currency",
        "avg_spread",
        minus_one_milli("window_end").alias("window_timestamp"),
    )
