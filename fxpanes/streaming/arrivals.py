"""Streamed quotes stamped with the watermark that held when they arrived.

Spark moves a watermark once per micro-batch. A stream that catches up reads many
arrivals in one micro-batch, so by Spark's watermark alone fewer quotes would be late than in
a stream that keeps up. :func:`start_arrival_stamps` notes each arrival's own watermark
beside its lines; a moving average over the stamped lines then leaves out the same
late quotes however many arrivals share a micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxpanes.operators.quotes import DEFAULT_PAIR, drop_bad_prices, parse_quotes
from fxpanes.runtime import folder_exists, make_folder, one_partition_per_core, publish_folder

MINUTE = 60_000_000

#: The column that holds the watermark of a line's arrival; null before any quote had come.
ARRIVAL_WATERMARK = "arrival_watermark"


def arrival_marks(quotes: DataFrame, latest: int | None, delay_minutes: int) -> DataFrame:
    """``batch_no, mark``: the watermark, in microseconds, of each arrival in ``quotes``.

    ``batch_no`` numbers the arrivals. The watermark of an arrival is the latest
    quote time of all earlier ones minus the delay; ``latest`` is that time, in
    microseconds, for arrivals before these quotes.
    """
    # One row per arrival of this micro-batch: the running maximum needs their order.
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("latest").over(earlier), F.lit(latest).cast("bigint"))
    arrivals = quotes.groupBy("batch_no").agg(F.max(F.unix_micros("ts")).alias("latest"))
    return arrivals.select("batch_no", (before - delay_minutes * MINUTE).alias("mark"))


def latest_before(spark: SparkSession, times: str, micro_batch: int) -> int | None:
    """The latest quote time before ``micro_batch``, as :func:`keep_latest` stored it under ``times``."""
    if micro_batch == 0:
        return None
    known = spark.read.schema("latest bigint").parquet(f"{times}/{micro_batch - 1}")
    return known.agg(F.max("latest")).first()[0]


def keep_latest(quotes: DataFrame, latest: int | None, times: str, micro_batch: int) -> None:
    """Store the latest quote time up to and with ``micro_batch``, whose ``quotes`` these are."""
    now = quotes.select(F.greatest(F.max(F.unix_micros("ts")), F.lit(latest).cast("bigint")).alias("latest"))
    now.write.mode("append").parquet(f"{times}/{micro_batch}")


def start_arrival_stamps(
    lines: DataFrame, folder: str, checkpoint: str, *, pair: str = DEFAULT_PAIR, delay_minutes: int = 5
) -> StreamingQuery:
    """Store the lines of ``pair`` that have a time and both prices under ``folder``, with their arrival's watermark.

    ``lines`` is a stream of ``value, batch_no``; a micro-batch may hold several
    arrivals but no part of one. Each micro-batch becomes one folder, which appears when it is
    complete, so a repeated micro-batch adds nothing. :func:`stamped_lines` reads them as a stream.
    """
    make_folder(lines.sparkSession, folder)
    times, staged = f"{checkpoint.rstrip('/')}-latest-times", f"{checkpoint.rstrip('/')}-staged"
    make_folder(lines.sparkSession, staged)

    def stamp(quotes: DataFrame, micro_batch: int) -> None:
        spark, place = quotes.sparkSession, f"{folder}/{micro_batch}"
        if folder_exists(spark, place):
            return
        quotes = quotes.persist()
        latest = latest_before(spark, times, micro_batch)
        stamped = quotes.join(arrival_marks(quotes, latest, delay_minutes), "batch_no")
        complete = f"{staged}/{micro_batch}-{uuid.uuid4().hex[:12]}"
        stamped.select("value", F.timestamp_micros("mark").alias(ARRIVAL_WATERMARK)).write.parquet(complete)
        keep_latest(quotes, latest, times, micro_batch)
        quotes.unpersist()
        publish_folder(spark, complete, place)

    quotes = drop_bad_prices(parse_quotes(lines, keep=("value", "batch_no"), pair=pair))
    writer = quotes.select("value", "batch_no", "ts").writeStream.option("checkpointLocation", checkpoint)
    with one_partition_per_core(lines.sparkSession):
        return writer.foreachBatch(stamp).start()


def stamped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of ``value, arrival_watermark`` that :func:`start_arrival_stamps` stores under ``folder``."""
    schema = f"value string, {ARRIVAL_WATERMARK} timestamp"
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
