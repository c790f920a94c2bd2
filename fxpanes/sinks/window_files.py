"""Per-window text files: one folder per event-time window.

Folders are named ``win=<start>-<end>`` with both bounds as
``yyyyMMdd'T'HHmm`` in UTC, so the same clock hour on two days, or an
hourly and a daily window, never share a folder. Optional sharding splits
each window into at most ``n`` numbered files under ``shard=<k>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanes.functions.times import utc_minute_label

WINDOW_DIR = "win"
SHARD_DIR = "shard"
LINE_SEPARATOR = "\n"

MISSING_WINDOW_MESSAGE = "a row has no window; per-window files need a window start and end"


def window_label(start: Column, end: Column) -> Column:
    """``<start>-<end>`` with both bounds as ``yyyyMMdd'T'HHmm`` in UTC."""
    return F.concat(utc_minute_label(start), F.lit("-"), utc_minute_label(end))


def write_per_window(
    df: DataFrame,
    root: str,
    *,
    window_col: str = "window",
    value_col: str = "value",
    shards: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write each row's ``value`` as a UTF-8 line into its window's folder.

    A row without a window makes the job fail. Without ``shards`` nothing is
    shuffled: each task writes its rows of a window into one file, so a
    window that holds a large share of the rows is still written in
    parallel. With ``shards`` a line goes to shard ``xxhash64(value) mod n``,
    and one shuffle on (window, shard) leaves at most ``n`` files per window.
    """
    window = F.col(window_col)
    start, end = window.getField("start"), window.getField("end")
    missing = window.isNull() | start.isNull() | end.isNull()
    label = F.when(missing, F.raise_error(F.lit(MISSING_WINDOW_MESSAGE))).otherwise(window_label(start, end))
    out = df.select(label.alias(WINDOW_DIR), F.col(value_col).alias("value"))
    partition_cols = [WINDOW_DIR]
    if shards is not None:
        if shards <= 0:
            raise ValueError(f"shards must be positive, got {shards}")
        shard = F.pmod(F.xxhash64("value"), F.lit(shards)).cast("int")
        out = out.withColumn(SHARD_DIR, shard).repartition(WINDOW_DIR, SHARD_DIR)
        partition_cols.append(SHARD_DIR)
    (
        out.write.mode(mode)
        .option("maxRecordsPerFile", 0)
        .option("lineSep", LINE_SEPARATOR)
        .partitionBy(*partition_cols)
        .text(root)
    )


def read_window_files(spark: SparkSession, root: str, sharded: bool = False) -> DataFrame:
    """Read per-window files back: ``window_dir`` (the folder name),
    ``shard`` when ``sharded``, and ``value``."""
    raw = (
        spark.read.format("text")
        .option("recursiveFileLookup", "true")
        .option("lineSep", LINE_SEPARATOR)
        .load(root)
    )
    file_path = F.url_decode(F.col("_metadata.file_path"))
    cols = [F.regexp_extract(file_path, rf"/({WINDOW_DIR}=[^/]+)/", 1).alias("window_dir")]
    if sharded:
        cols.append(F.regexp_extract(file_path, rf"/{SHARD_DIR}=(\d+)/", 1).cast("int").alias("shard"))
    cols.append(F.col("value"))
    return raw.select(*cols)
