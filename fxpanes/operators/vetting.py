"""Tell trusted quotes from lines to set aside, each line of a landed file being one or the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxpanes.operators.quotes import QUOTE_COLUMNS, missing_price, quote_fields
from fxpanes.operators.reports import utc_day
from fxpanes.runtime import written

MARKET = ("pair", "day")


def market_medians(quotes: DataFrame) -> DataFrame:
    """``pair, day, median_bid, median_ask`` of ``quotes (pair, day, bid, ask)``; of an even number, the middle two's mean.

    Equal prices are counted first, so a busy market comes down to a row for each price.
    """

    def median(side: str) -> DataFrame:
        counts = quotes.groupBy(*MARKET, side).agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy(*MARKET).agg(F.percentile(side, 0.5, F.col("n")).alias(f"median_{side}"))

    return median("bid").join(median("ask"), [*MARKET])


def vet_lines(lines: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """``lines (path, value)`` as typed quotes with the ``reason`` to set them aside, null for trusted ones.

    - ``bad_time``: no valid quote time;
    - ``bad_price``: the bid or ask is missing or not a number;
    - ``off_market``: the bid or ask is more than ``tolerance`` away from the median of
      its pair and UTC day, over all different quotes and ignoring the pair's letter case;
    - ``repeated``: the same quote as another line, which is the trusted one.
    """
    bad_price = missing_price() | F.isnan("bid") | F.isnan("ask")
    reason = F.when(F.col("ts").isNull(), "bad_time").when(bad_price, "bad_price")
    # Headers and other unusable lines are alike in all fields; their own hash keeps them from meeting in one task.
    apart = F.when(F.col("reason").isNotNull(), F.xxhash64("path", "value"))
    same_quote = Window.partitionBy(*QUOTE_COLUMNS, apart).orderBy("path", "value")
    typed = (
        quote_fields(lines.select("path", "value"))
        .withColumn("reason", reason)
        .withColumn("copy", F.row_number().over(same_quote))
        .withColumn("pair", F.upper("currency"))
        .withColumn("day", utc_day("ts"))
    )
    typed = written(typed, "typed-lines")  # the medians and the comparison with them both start here
    medians = market_medians(typed.where("reason is null and copy = 1"))
    off = lambda side: F.abs(F.col(side) - F.col(f"median_{side}")) > tolerance * F.col(f"median_{side}")
    verdict = F.when(off("bid") | off("ask"), "off_market").when(F.col("copy") > 1, "repeated")
    return typed.join(medians, [*MARKET], "left").select(
        "path", "value", *QUOTE_COLUMNS, F.coalesce("reason", verdict).alias("reason")
    )
