"""Correct the averages that a stream emitted before all quotes had come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanes.operators.aggregates import format_result, window_average
from fxpanes.operators.quotes import DEFAULT_PAIR, parse_quotes
from fxpanes.runtime import written
from fxpanes.sinks.table import replace_partitions

KEY = ["venue", "currency", "window_timestamp"]


def repaired_averages(
    streamed: DataFrame,
    lines: DataFrame,
    pair: str = DEFAULT_PAIR,
    duration: int = 10,
    slide: int = 1,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The moving average over all ``lines``, keeping ``streamed`` rows that missed nothing.

    ``streamed`` holds the rows a streaming moving average emitted, with their
    ``quote_count``. A row whose count falls short of the window's quotes is
    replaced, and windows without a row are added. ``streamed_count`` is the count
    of the emitted row, 0 where there was none. ``keep`` names further columns of the
    emitted rows; added rows have nulls there.
    """
    quotes = parse_quotes(lines, pair=pair)
    averaged = window_average(quotes, duration, slide, on_bad_price="drop", count=True)
    whole = format_result(averaged, extra=("quote_count",)).alias("whole")
    emitted = streamed.drop("streamed_count").withColumnRenamed("quote_count", "streamed_count").alias("emitted")
    stands = F.col("streamed_count") == F.col("quote_count")
    mean = lambda name: F.when(stands, F.col(f"emitted.{name}")).otherwise(F.col(f"whole.{name}")).alias(name)
    return whole.join(emitted, KEY, "left").select(
        "venue",
        "currency",
        mean("avg_bid_value"),
        mean("avg_ask_value"),
        "window_timestamp",
        "quote_count",
        F.coalesce("streamed_count", F.lit(0).cast("bigint")).alias("streamed_count"),
        *keep,
    )


def repair_table(
    spark: SparkSession, table: str, lines: DataFrame, pair: str = DEFAULT_PAIR, duration: int = 10, slide: int = 1
) -> None:
    """Correct the averages in ``table`` in place, from all ``lines`` that were delivered.

    ``table`` was filled by :func:`fxpanes.streaming.corrections.start_repairable_table`. Only
    the micro-batches with a row that missed quotes are written anew; absent windows are
    added as micro-batch -1. The stream must have stopped. The new rows are complete in the
    shared folder before the table changes. A table is repaired once.
    """
    spark.catalog.refreshTable(table)
    rows = repaired_averages(spark.table(table), lines, pair, duration, slide, keep=("micro_batch",))
    rows = written(rows.fillna(-1, ["micro_batch"]), "repaired-averages")
    short = rows.where("streamed_count < quote_count").select("micro_batch").distinct()
    changed = rows.join(short, "micro_batch", "left_semi").select(spark.table(table).columns)
    replace_partitions(changed, table)
    spark.catalog.refreshTable(table)
