"""Streaming averages that late quotes correct, and a report of the quotes that came too late.

:func:`start_current_averages` never closes a window: later files replace the
rows of the windows they touch. :func:`start_late_report` lists what a moving
average with a watermark leaves out.

Both write each micro-batch as whole partitions of their table, so a
micro-batch that is repeated after a restart changes nothing. A session that has
read such a table before calls ``spark.catalog.refreshTable`` to see its new files.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxpanes.functions.times import minus_one_milli
from fxpanes.operators.quotes import DEFAULT_PAIR, QUOTE_COLUMNS, drop_bad_prices, filter_pair, parse_quotes
from fxpanes.operators.windows import WindowShape, window_column
from fxpanes.runtime import one_partition_per_core, remove_own
from fxpanes.sinks.table import RESULT_SCHEMA, prepare_table, replace_partitions, switch_partitions
from fxpanes.streaming.arrivals import MINUTE, arrival_marks, keep_latest, latest_before

CURRENT_SCHEMA = T.StructType(
    RESULT_SCHEMA.fields
    + [
        T.StructField("quote_count", T.LongType()),
        T.StructField("first_landed", T.DateType()),
        T.StructField("last_landed", T.DateType()),
        T.StructField("window_date", T.DateType()),
    ]
)

LATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("windows_missed", T.IntegerType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)


def watch_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """``value, landed``: lines of the files that arrive under ``root``, with the date of their folder."""
    lines = spark.readStream.schema("value string").option("recursiveFileLookup", "true").text(root)
    date = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/[^/]+$", 1)
    return lines.select("value", F.try_to_timestamp(date, F.lit("yyyy-MM-dd")).cast("date").alias("landed"))


def start_current_averages(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    *,
    pair: str = DEFAULT_PAIR,
    duration: int = 10,
    slide: int = 1,
    database_location: str | None = None,
) -> StreamingQuery:
    """Keep one row per venue, pair spelling and window in ``table``, over all quotes so far.

    ``lines`` is a stream of ``value, landed``. Sums and counts of every window stay
    in the state store, because no quote is too late, and each micro-batch hands
    over only the windows it changed. The table is partitioned by the day of
    ``window_timestamp`` in UTC, so only the days of changed windows are written anew.
    They go to new folders beside the checkpoint, to which the table then switches day
    by day; a stop at any point loses no row. A day's earlier folder is removed once
    replaced, if this run wrote it.
    """
    prepare_table(
        lines.sparkSession, table, CURRENT_SCHEMA, database_location=database_location, partition_by="window_date"
    )
    quotes = drop_bad_prices(parse_quotes(lines, keep=("landed",), pair=pair))
    window = window_column("ts", WindowShape(duration, slide)).alias("window")
    changed = (
        quotes.groupBy("venue", "currency", window)
        .agg(
            F.avg("bid").alias("avg_bid_value"),
            F.avg("ask").alias("avg_ask_value"),
            F.count("*").alias("quote_count"),
            F.min("landed").alias("first_landed"),
            F.max("landed").alias("last_landed"),
        )
        .withColumn("window_timestamp", minus_one_milli(F.col("window.end")))
        .withColumn("window_date", F.date_from_unix_date(F.floor(F.unix_seconds("window_timestamp") / 86400).cast("int")))
        .select(CURRENT_SCHEMA.names)
    )
    key = ["venue", "currency", "window_timestamp", "window_date"]
    values = [name for name in CURRENT_SCHEMA.names if name not in key]

    places: dict[date, str] = {}

    def replace(rows: DataFrame, micro_batch: int) -> None:
        rows = rows.persist()
        rows.sparkSession.catalog.refreshTable(table)
        stored = rows.sparkSession.table(table).join(rows.select("window_date").distinct(), "window_date", "left_semi")
        # Counts only grow, so the row with the larger count covers all quotes so far.
        latest = F.max_by(F.struct(*values), "quote_count").alias("latest")
        merged = stored.select(CURRENT_SCHEMA.names).union(rows).groupBy(*key).agg(latest).select(*key, "latest.*")
        folder = f"{checkpoint.rstrip('/')}-days/{micro_batch}-{uuid.uuid4().hex[:12]}"
        for day, place in switch_partitions(merged.select(CURRENT_SCHEMA.names), table, "window_date", folder).items():
            if day in places:
                remove_own(rows.sparkSession, places[day])
            places[day] = place
        rows.unpersist()

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    with one_partition_per_core(lines.sparkSession):
        return writer.foreachBatch(replace).start()


def start_repairable_table(
    averages: DataFrame, table: str, checkpoint: str, *, database_location: str | None = None
) -> StreamingQuery:
    """Append a streaming moving average with its ``quote_count`` to a table whose rows can be corrected later.

    The table is partitioned by ``micro_batch``; ``streamed_count`` keeps what the stream
    had counted. See :func:`fxpanes.plans.repair.repair_table`.
    """
    rows = averages.withColumn("streamed_count", F.col("quote_count"))
    schema = T.StructType(rows.schema.fields + [T.StructField("micro_batch", T.LongType())])
    prepare_table(averages.sparkSession, table, schema, database_location=database_location, partition_by="micro_batch")

    def store(closed: DataFrame, micro_batch: int) -> None:
        replace_partitions(closed.withColumn("micro_batch", F.lit(micro_batch).cast("bigint")), table)

    with one_partition_per_core(averages.sparkSession):
        return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store).start()


def late_quotes(quotes: DataFrame, latest: int | None, duration: int, slide: int, delay_minutes: int) -> DataFrame:
    """The ``quotes`` that came after a window of theirs had closed, with ``watermark`` and ``windows_missed``.

    ``latest`` and the delay are those of :func:`fxpanes.streaming.arrivals.arrival_marks`.
    Without earlier quotes nothing is late.
    """
    marks = arrival_marks(quotes, latest, delay_minutes)
    whole = lambda time: time - F.pmod(time, F.lit(slide * MINUTE))
    ts, length = F.unix_micros("ts"), duration * MINUTE
    last_closed = F.least(F.col("mark") - length, ts)  # start of the last window that has closed, at most ts
    missed = ((whole(last_closed) - whole(ts - length)) / (slide * MINUTE)).cast("int")
    return (
        quotes.join(marks, "batch_no")
        .withColumn("windows_missed", missed)
        .where("mark is not null and windows_missed > 0")
        .withColumn("watermark", F.timestamp_micros("mark"))
    )


def start_late_report(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    *,
    pair: str = DEFAULT_PAIR,
    duration: int = 10,
    slide: int = 1,
    delay_minutes: int = 5,
    database_location: str | None = None,
) -> StreamingQuery:
    """List in ``table`` the quotes that a moving average with this watermark drops as late.

    ``lines`` is a stream of ``value, batch_no``; a micro-batch may hold several
    arrivals but no part of one. ``windows_missed`` says how many of a quote's
    windows had closed. The latest quote time is kept beside the checkpoint, one
    row for each micro-batch, so a restarted report goes on where it stopped.
    """
    prepare_table(
        lines.sparkSession, table, LATE_SCHEMA, database_location=database_location, partition_by="micro_batch"
    )
    times = f"{checkpoint.rstrip('/')}-latest-times"

    def report(quotes: DataFrame, micro_batch: int) -> None:
        spark = quotes.sparkSession
        quotes = quotes.persist()
        latest = latest_before(spark, times, micro_batch)
        late = late_quotes(quotes, latest, duration, slide, delay_minutes)
        replace_partitions(late.withColumn("micro_batch", F.lit(micro_batch)).select(LATE_SCHEMA.names), table)
        keep_latest(quotes, latest, times, micro_batch)
        quotes.unpersist()

    quotes = drop_bad_prices(filter_pair(parse_quotes(lines, keep=("batch_no",)), pair))
    quotes = quotes.select(*QUOTE_COLUMNS, F.col("batch_no").cast("bigint"))
    with one_partition_per_core(lines.sparkSession):
        return quotes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(report).start()
