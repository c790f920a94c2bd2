"""Line-level checks for landed quote files: reasons, quarantine and reports.

Every line falls into exactly one class:

- ``bad_time``: no valid quote time (headers, blank and junk lines too);
- ``other_pair``: a valid time, but not the selected pair;
- ``bad_price``: the selected pair with a null bid or ask;
- ``kept``: usable by the averaging job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanes.functions.prices import same_pair
from fxpanes.operators.quotes import DEFAULT_PAIR, missing_price, quote_fields

LINE_CLASSES = ("bad_time", "other_pair", "bad_price", "kept")
REJECT_REASONS = ("bad_time", "bad_price")


def classify_lines(lines: DataFrame, pair: str = DEFAULT_PAIR, value_col: str = "value") -> DataFrame:
    """Add ``line_class`` to every line, with the typed quote columns."""
    typed = quote_fields(lines, value_col)
    line_class = (
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(~same_pair("currency", pair), F.lit("other_pair"))
        .when(missing_price(), F.lit("bad_price"))
        .otherwise(F.lit("kept"))
    )
    return typed.withColumn("line_class", line_class)


def quote_line_rejects(lines: DataFrame, pair: str = DEFAULT_PAIR) -> DataFrame:
    """Lines the averaging job cannot use: ``path, value, reason``."""
    classified = classify_lines(lines, pair)
    return classified.where(F.col("line_class").isin(*REJECT_REASONS)).select(
        "path", "value", F.col("line_class").alias("reason")
    )


def ingest_report(lines: DataFrame, pair: str = DEFAULT_PAIR) -> DataFrame:
    """Per file: lines read, and how many are bad_time, other_pair, bad_price, kept.

    Counts are combined map-side before the shuffle on ``path``, so a file
    that holds a large share of the lines adds no skew.
    """
    classified = classify_lines(lines, pair).select("path", "line_class")
    counts = [F.count(F.lit(1)).alias("lines")] + [
        F.count(F.when(F.col("line_class") == c, F.lit(1))).alias(c) for c in LINE_CLASSES
    ]
    return classified.groupBy("path").agg(*counts)
