"""Spread quantiles from one small summary per venue and day.

A summary is a KLL sketch: it has a bounded size whatever the number of quotes, and
summaries of days merge into those of weeks without reading quotes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanes.operators.quotes import drop_unfixable_prices
from fxpanes.operators.reports import utc_day

#: Values that a sketch keeps in its levels. At 800 the rank error stays well under one hundredth.
SKETCH_SIZE = 800


def spread_summaries(quotes: DataFrame) -> DataFrame:
    """``venue, day, quote_count, summary`` of the spreads, ask minus bid rounded to five decimals.

    Quotes with a null or NaN price are removed; repeated ones count each time.
    """
    spread = F.round(F.col("ask") - F.col("bid"), 5)
    return (
        drop_unfixable_prices(quotes)
        .groupBy("venue", utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("quote_count"), F.kll_sketch_agg_double(spread, F.lit(SKETCH_SIZE)).alias("summary"))
    )


def spread_quantiles(summaries: DataFrame) -> DataFrame:
    """``venue, period, period_start, quote_count, median_spread, p95_spread`` per day, week and overall.

    Weeks begin on Monday; the period ``all`` begins with the venue's first day.
    """
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("start"))
    day = F.col("day")
    periods = F.explode(F.array(period("day", day), period("week", F.date_sub(day, F.weekday(day))), period("all", F.lit(None))))
    merged = (
        summaries.withColumn("p", periods)
        .groupBy("venue", "p.period", "p.start")
        .agg(F.min("day").alias("first"), F.sum("quote_count").alias("quote_count"), F.kll_merge_agg_double("summary").alias("summary"))
    )
    quantile = lambda q: F.round(F.kll_sketch_get_quantile_double("summary", F.lit(q)), 5)
    return merged.select(
        "venue",
        "period",
        F.coalesce("start", "first").alias("period_start"),
        "quote_count",
        quantile(0.5).alias("median_spread"),
        quantile(0.95).alias("p95_spread"),
    )
