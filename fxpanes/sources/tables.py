"""Named Parquet tables in one folder, as the jobs read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUOTES = "fx_quotes"
LINES = "quote_lines"
FEED = "quote_feed"
WINDOWED_LINES = "windowed_lines"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed quote lines (``value``, ``path``) kept as a Parquet table."""
    return read_table(spark, folder, LINES).select("value", "path")


def typed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quotes ``venue, currency, ts, bid, ask``."""
    return read_table(spark, folder, QUOTES).select("venue", "currency", "ts", "bid", "ask")
