"""Table and per-window file sinks: creation, refusals, layout and read-back."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pytest
from quotes_input import GOLDEN, lines

from fxpanes.operators.quotes import parse_quotes
from fxpanes.plans.moving_average import moving_average
from fxpanes.sinks.table import RESULT_SCHEMA, TableNotEmpty, TableSchemaMismatch, write_table
from fxpanes.sinks.window_files import read_window_files, write_per_window


def _db() -> str:
    return f"sink_test_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def golden_result(spark):
    return moving_average(parse_quotes(lines(spark, GOLDEN)))


def test_missing_database_and_table_are_created(spark, golden_result, scratch):
    table = f"{_db()}.results"
    write_table(golden_result, table, database_location=str(scratch / "db"))
    assert spark.table(table).count() == 40


def test_empty_table_is_filled(spark, golden_result, scratch):
    table = f"{_db()}.results"
    write_table(spark.createDataFrame([], RESULT_SCHEMA), table, database_location=str(scratch / "db"))
    write_table(golden_result, table)
    assert spark.table(table).count() == 40


def test_table_with_rows_is_refused_and_unchanged(spark, golden_result, scratch):
    table = f"{_db()}.results"
    write_table(golden_result, table, database_location=str(scratch / "db"))
    with pytest.raises(TableNotEmpty):
        write_table(golden_result, table)
    assert spark.table(table).count() == 40


@pytest.mark.parametrize(
    "ddl",
    [
        "venue STRING, pair STRING, avg_bid_value DOUBLE, avg_ask_value DOUBLE, window_timestamp TIMESTAMP",
        "currency STRING, venue STRING, avg_bid_value DOUBLE, avg_ask_value DOUBLE, window_timestamp TIMESTAMP",
        "venue STRING, currency STRING, avg_bid_value FLOAT, avg_ask_value DOUBLE, window_timestamp TIMESTAMP",
    ],
)
def test_differing_schema_is_refused_and_unchanged(spark, golden_result, scratch, ddl):
    db = _db()
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch / 'db'}'")
    spark.sql(f"CREATE TABLE {db}.results ({ddl}) USING parquet")
    with pytest.raises(TableSchemaMismatch):
        write_table(golden_result, f"{db}.results")
    assert spark.table(f"{db}.results").count() == 0


def test_overwrite_replaces_rows_and_append_adds_them(spark, golden_result, scratch):
    table = f"{_db()}.results"
    write_table(golden_result, table, database_location=str(scratch / "db"))
    write_table(golden_result, table, mode="append")
    assert spark.table(table).count() == 80
    write_table(golden_result.limit(3), table, mode="overwrite")
    assert spark.table(table).count() == 3


def _hourly_events(spark, small_tables):
    events = spark.read.parquet(f"{small_tables}/events.parquet")
    return events.where("ts < timestamp_ntz'2024-01-02 00:00:00'").selectExpr(
        "window(make_timestamp(year(ts), month(ts), day(ts), hour(ts), minute(ts), extract(SECOND FROM ts), 'UTC'),"
        " '60 minutes') AS window",
        "CAST(event_id AS STRING) AS value",
    )


def test_one_folder_per_window_with_dates(spark, small_tables, scratch):
    rows = _hourly_events(spark, small_tables)
    root = str(scratch / "files")
    write_per_window(rows, root)
    back = read_window_files(spark, root)
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in rows.collect())
    folders = {r.window_dir for r in back.select("window_dir").distinct().collect()}
    assert len(folders) == rows.select("window").distinct().count()
    assert "win=20240101T0000-20240101T0100" in folders
    assert set(os.listdir(root)) >= folders


def test_shards_cap_files_per_window(spark, small_tables, scratch):
    rows = _hourly_events(spark, small_tables).repartition(8)
    root = str(scratch / "sharded")
    write_per_window(rows, root, shards=3)
    back = read_window_files(spark, root, sharded=True)
    assert back.count() == rows.count()
    assert {r.shard for r in back.select("shard").distinct().collect()} <= {0, 1, 2}
    for folder in os.listdir(root):
        if folder.startswith("win="):
            files = [f for _, _, names in os.walk(os.path.join(root, folder)) for f in names if f.endswith(".txt")]
            assert len(files) <= 3


def test_same_clock_hour_on_two_days_gets_two_folders(spark, scratch):
    df = spark.createDataFrame(
        [(datetime(2014, 1, 1, 9), datetime(2014, 1, 1, 10), "a"), (datetime(2014, 1, 2, 9), datetime(2014, 1, 2, 10), "b")],
        "s timestamp_ntz, e timestamp_ntz, value string",
    ).selectExpr(
        "named_struct('start', make_timestamp(year(s), month(s), day(s), hour(s), 0, 0, 'UTC'),"
        " 'end', make_timestamp(year(e), month(e), day(e), hour(e), 0, 0, 'UTC')) AS window",
        "value",
    )
    root = str(scratch / "two-days")
    write_per_window(df, root)
    dirs = sorted(r.window_dir for r in read_window_files(spark, root).collect())
    assert dirs == ["win=20140101T0900-20140101T1000", "win=20140102T0900-20140102T1000"]


def test_rows_without_a_window_are_refused(spark, scratch):
    df = spark.createDataFrame([("a",)], "value string").selectExpr(
        "CAST(NULL AS STRUCT<start: TIMESTAMP, end: TIMESTAMP>) AS window", "value"
    )
    with pytest.raises(Exception, match="no window"):
        write_per_window(df, str(scratch / "none"))
    with pytest.raises(Exception):
        write_per_window(spark.createDataFrame([("a",)], "value string"), str(scratch / "no-column"))


def test_one_day_of_hourly_windows_gives_one_file_per_window(spark, tables_root, scratch):
    events = spark.read.parquet(str(tables_root / "sf0.01" / "events.parquet"))
    rows = events.where("ts < timestamp_ntz'2024-01-02 00:00:00'").selectExpr(
        "window(make_timestamp(year(ts), month(ts), day(ts), hour(ts), minute(ts), extract(SECOND FROM ts), 'UTC'),"
        " '60 minutes') AS window",
        "CAST(event_id AS STRING) AS value",
    )
    root = scratch / "one-day"
    write_per_window(rows.coalesce(1), str(root))
    files = [f for _, _, names in os.walk(root) for f in names if f.endswith(".txt")]
    assert read_window_files(spark, str(root)).count() == 364
    assert len(files) == 24
