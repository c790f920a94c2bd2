"""Streams that late quotes correct, the report of late quotes, and the repair of emitted averages.

All quotes and files here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fxpanes.plans.repair import repaired_averages
from fxpanes.sinks.table import TableSchemaMismatch, prepare_table, switch_partitions
from fxpanes.streaming.corrections import (
    late_quotes,
    start_current_averages,
    watch_landing_folder,
)


def _line(clock: str, bid: int) -> str:
    return f"LDN,GBP/USD,2014-01-01 {clock}.0,{bid},{bid}"


def _land(root, day: str, name: str, *lines: str) -> None:
    folder = root / "landing" / day
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_current_averages_refuse_a_table_with_other_columns(spark, tmp_path):
    spark.sql(f"CREATE DATABASE current_other LOCATION '{tmp_path / 'db'}'")
    spark.range(1).write.saveAsTable("current_other.means")
    _land(tmp_path, "2014-01-01", "a.csv", _line("00:01:00", 1))
    with pytest.raises(TableSchemaMismatch):
        start_current_averages(
            watch_landing_folder(spark, str(tmp_path / "landing")), "current_other.means", str(tmp_path / "checkpoint")
        )


@pytest.mark.parametrize("duration,slide", [(10, 1), (10, 10), (10, 3), (2, 5)])
def test_missed_windows_equal_a_count_over_all_windows(spark, duration, slide):
    minutes = [(1, 30.5), (1, 44.0), (2, 29.0), (2, 38.99), (2, 39.0), (3, 60.0), (4, 31.0), (4, 54.0), (4, 45.5)]
    quotes = spark.createDataFrame(minutes, "batch_no bigint, minute double").withColumn(
        "ts", F.timestamp_micros((F.col("minute") * 60_000_000).cast("bigint"))
    )
    got = {(r.batch_no, r.minute): r.windows_missed for r in late_quotes(quotes, None, duration, slide, 5).collect()}
    expected = {}
    for batch, minute in minutes:
        earlier = [m for b, m in minutes if b < batch]
        starts = [k * slide for k in range(100) if k * slide <= minute < k * slide + duration]
        missed = sum(start + duration <= max(earlier) - 5 for start in starts) if earlier else 0
        if missed:
            expected[batch, minute] = missed
    assert got == expected


def test_repair_replaces_short_rows_and_adds_missing_windows(spark):
    lines = spark.createDataFrame(
        [(_line("00:01:00", 1),), (_line("00:02:00", 3),), (_line("00:11:00", 5),), (_line("00:21:00", 7),)], "value string"
    )
    end = lambda minute: datetime(2014, 1, 1, 0, minute, 59, 999000)
    streamed = spark.createDataFrame(
        [("LDN", "GBP/USD", 1.0, 1.0, end(9), 1), ("LDN", "GBP/USD", 5.5, 5.5, end(19), 1)],
        "venue string, currency string, avg_bid_value double, avg_ask_value double, window_timestamp timestamp, quote_count bigint",
    )
    rows = repaired_averages(streamed, lines, duration=10, slide=10).orderBy("window_timestamp").collect()
    assert [(r.avg_bid_value, r.quote_count, r.streamed_count) for r in rows] == [(2.0, 2, 1), (5.5, 1, 1), (7.0, 1, 0)]


def test_many_tasks_write_a_large_day(spark, scratch):
    """The files of one day are as many as the tasks that held its rows."""
    name = "large_day.results"
    schema = spark.range(0).selectExpr("id", "DATE '2014-01-01' AS day").schema
    prepare_table(spark, name, schema, database_location=str(scratch / "db"), partition_by="day")
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "DATE '2014-01-01' AS day")
    [place] = switch_partitions(rows, name, "day", str(scratch / "days")).values()
    assert len(list(Path(place).glob("*.parquet"))) == 4
    assert spark.table(name).count() == 400
