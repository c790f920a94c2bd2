"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a session and the folder that holds ``fx_quotes``,
``quote_lines`` and ``windowed_lines`` and returns a DataFrame. Jobs that
load a table or write files do so under a fresh folder in the session's
shared folder and return what they read back, so their result can be
checked like any query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanes.functions.times import utc_iso_millis
from fxpanes.operators.aggregates import format_result
from fxpanes.operators.aggregates import group_by_window as _group_by_window
from fxpanes.operators.aggregates import window_average as _window_average
from fxpanes.operators.lines import ingest_report, quote_line_rejects as _quote_line_rejects
from fxpanes.operators.quotes import (
    assign_event_time as _assign_event_time,
    bad_price_quotes as _bad_price_quotes,
    drop_unfixable_prices,
    filter_pair as _filter_pair,
    parse_quotes as _parse_quotes,
    series_key as _series_key,
)
from fxpanes.operators.windows import assign_windows as _assign_windows
from fxpanes.operators.market import best_price
from fxpanes.operators.market import crossed_venues as _crossed_venues
from fxpanes.operators.reports import average_gaps, price_bars, spread_ranking
from fxpanes.operators.reports import feed_sessions as _feed_sessions
from fxpanes.operators.reports import smoothed_mid_price as _smoothed_mid_price
from fxpanes.operators.reports import spread_report as _spread_report
from fxpanes.operators.standing import time_weighted_average as _time_weighted_average
from fxpanes.plans.file_to_table import file_to_table as _file_to_table
from fxpanes.plans.file_to_table import file_to_table_by_date
from fxpanes.plans.moving_average import moving_average as _moving_average
from fxpanes.plans.moving_average import moving_spread
from fxpanes.plans.spread_summaries import spread_quantiles as _spread_quantiles
from fxpanes.plans.spread_summaries import spread_summaries
from fxpanes.plans.vetted_quotes import file_to_vetted_quotes as _file_to_vetted_quotes
from fxpanes.runtime import fresh_folder, fresh_name
from fxpanes.sinks.table import RESULT_SCHEMA, write_table
from fxpanes.sinks.window_files import read_window_files, write_per_window
from fxpanes.sources.tables import WINDOWED_LINES, landed_lines, read_table, typed_quotes

# ---------------------------------------------------------------- row level


def parse_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines to typed quotes; lines without a valid time are dropped."""
    return _parse_quotes(landed_lines(spark, tables))


def assign_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines stamped with their quote time: ``value, ts``."""
    return _assign_event_time(landed_lines(spark, tables)).select("value", "ts")


def filter_pair(spark: SparkSession, tables: str, pair: str = "GBP/USD") -> DataFrame:
    """Typed quotes of one pair, ignoring letter case."""
    return _filter_pair(typed_quotes(spark, tables), pair)


def series_key(spark: SparkSession, tables: str) -> DataFrame:
    """Typed quotes with their ``series`` label."""
    return _series_key(typed_quotes(spark, tables))


def bad_price_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD quotes with a null bid or ask."""
    return _bad_price_quotes(typed_quotes(spark, tables))


def quote_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines the averaging job cannot use, with the reason, in a quarantine table read back."""
    return _stored(spark, _quote_line_rejects(landed_lines(spark, tables)), "rejected_lines")


def ingest_report_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: lines, bad_time, other_pair, bad_price, kept; written to a table and read back."""
    return _stored(spark, ingest_report(landed_lines(spark, tables)), "ingest_report")


# ------------------------------------------------------------------ windows


def _windows(spark: SparkSession, tables: str, duration: int, slide: int) -> DataFrame:
    return _assign_windows(typed_quotes(spark, tables), duration, slide)


def assign_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every quote in each 10-minute window sliding by 1 minute."""
    return _windows(spark, tables, 10, 1)


def assign_windows_tumbling(spark: SparkSession, tables: str) -> DataFrame:
    """Every quote in its one 10-minute tumbling window."""
    return _windows(spark, tables, 10, 10)


def assign_windows_uneven(spark: SparkSession, tables: str) -> DataFrame:
    """Every quote in each 10-minute window sliding by 3 minutes."""
    return _windows(spark, tables, 10, 3)


def assign_windows_gapped(spark: SparkSession, tables: str) -> DataFrame:
    """Quotes in 2-minute windows starting every 5 minutes; gaps give no row."""
    return _windows(spark, tables, 2, 5)


# ------------------------------------------------------------- aggregates


def group_by_window(spark: SparkSession, tables: str) -> DataFrame:
    """All GBP/USD quotes per series and 10/1 window, with their count."""
    return _group_by_window(_filter_pair(typed_quotes(spark, tables)))


def window_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean bid, ask and count per series and 10/1 window, for every pair."""
    averaged = _window_average(typed_quotes(spark, tables), on_bad_price="drop", count=True)
    return averaged.select(
        "venue", "currency", "window_start", "window_end", "quote_count", "avg_bid_value", "avg_ask_value"
    )


def window_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Mean GBP/USD spread per series and 10/1 window."""
    return moving_spread(typed_quotes(spark, tables))


def moving_average(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD 10/1 moving average; fails on a missing price."""
    return _moving_average(typed_quotes(spark, tables))


def moving_average_drop_bad_prices(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD 10/1 moving average without quotes missing a price."""
    return _moving_average(typed_quotes(spark, tables), on_bad_price="drop")


def moving_average_fixed_point(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD 10/1 moving average with exact five-decimal means."""
    quotes = drop_unfixable_prices(typed_quotes(spark, tables))
    return _moving_average(quotes, scale=5)


def moving_average_panes(spark: SparkSession, tables: str) -> DataFrame:
    """The exact GBP/USD 10/1 moving average computed through one-minute panes.

    Same rows as :func:`moving_average_fixed_point`; the plan sums each
    series per minute first, which is much cheaper on dense feeds.
    """
    quotes = drop_unfixable_prices(typed_quotes(spark, tables))
    return _moving_average(quotes, scale=5, plan="panes")


def moving_average_tumbling(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD moving average over 10-minute tumbling windows."""
    return _moving_average(typed_quotes(spark, tables), duration=10, slide=10, on_bad_price="drop")


def moving_average_uneven(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD moving average over 10-minute windows sliding by 3 minutes."""
    return _moving_average(typed_quotes(spark, tables), duration=10, slide=3, on_bad_price="drop")


def moving_average_gapped(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD moving average over 2-minute windows starting every 5 minutes."""
    return _moving_average(typed_quotes(spark, tables), duration=2, slide=5, on_bad_price="drop")


def moving_average_pair(spark: SparkSession, tables: str, pair: str = "EUR/USD") -> DataFrame:
    """The 10/1 moving average of another pair, EUR/USD by default."""
    return _moving_average(typed_quotes(spark, tables), pair=pair, on_bad_price="drop")


def moving_average_with_spread(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD 10/1 mean bid, ask and spread."""
    return _moving_average(typed_quotes(spark, tables), on_bad_price="drop", spread=True)


def venue_spread_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Venues ranked by exact mean GBP/USD spread in every 10/1 window."""
    return spread_ranking(_filter_pair(typed_quotes(spark, tables)))


def moving_average_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Spells in which a venue's GBP/USD moving average has no row between two it has."""
    return average_gaps(_filter_pair(typed_quotes(spark, tables)))


# ------------------------------------------------------------------ tables


def _fresh_table(spark: SparkSession, stem: str) -> tuple[str, str]:
    database = fresh_name("fx_results")
    return f"{database}.{stem}", fresh_folder(spark, database)


def _stored(spark: SparkSession, rows: DataFrame, stem: str) -> DataFrame:
    """``rows`` loaded into a new schema-checked table, read back."""
    table, folder = _fresh_table(spark, stem)
    write_table(rows, table, mode="if_empty", database_location=folder)
    return spark.table(table)


def load_moving_average_table(spark: SparkSession, tables: str) -> DataFrame:
    """Typed quotes' GBP/USD moving average loaded into a new table, read back."""
    return _stored(spark, _moving_average(typed_quotes(spark, tables), on_bad_price="drop"), "moving_average")


def file_to_price_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines to a new table of 10-minute price bars of every pair."""
    return _stored(spark, price_bars(_parse_quotes(landed_lines(spark, tables))), "price_bars")


def file_to_vetted_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines to a new table of trusted quotes, each once; all other lines go to a table beside it."""
    table, folder = _fresh_table(spark, "vetted_quotes")
    _file_to_vetted_quotes(landed_lines(spark, tables), table, f"{table}_quarantine", database_location=folder)
    return spark.table(table)


def _file_job(spark: SparkSession, tables: str, **options) -> DataFrame:
    table, folder = _fresh_table(spark, "moving_average")
    _file_to_table(spark, landed_lines(spark, tables), table, database_location=folder, **options)
    return spark.table(table)


def file_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines to a new table; fails on a GBP/USD quote missing a price."""
    return _file_job(spark, tables)


def file_to_table_drop_bad_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines to a new table, removing quotes that miss a price."""
    return _file_job(spark, tables, on_bad_price="drop")


def file_to_table_with_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines to a new table with the mean spread as a sixth column."""
    return _file_job(spark, tables, on_bad_price="drop", spread=True)


def file_to_table_fixed_point(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines to a new table with exact five-decimal means."""
    lines = landed_lines(spark, tables)
    table, folder = _fresh_table(spark, "moving_average")
    # NaN prices cannot be fixed to five decimals; they are removed with nulls.
    _file_to_table(spark, lines, table, database_location=folder, on_bad_price="drop", scale=5)
    return spark.table(table)


def file_to_table_custom_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines to a new table with 60-minute windows sliding every 5."""
    return _file_job(spark, tables, on_bad_price="drop", duration=60, slide=5)


def file_to_table_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite mode: a table already holding rows ends with this run's rows only."""
    table, folder = _fresh_table(spark, "moving_average")
    lines = landed_lines(spark, tables)
    # The table starts with earlier rows, which the overwrite must replace.
    earlier = spark.createDataFrame(
        [("OLD", "GBP/USD", 1.0, 2.0, None)], RESULT_SCHEMA
    )
    write_table(earlier, table, mode="if_empty", database_location=folder)
    _file_to_table(spark, lines, table, on_bad_price="drop", mode="overwrite")
    return spark.table(table)


def file_to_table_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """One run per landing date, in date order, appending to one table."""
    table, folder = _fresh_table(spark, "moving_average")
    lines = landed_lines(spark, tables)
    file_to_table_by_date(spark, lines, table, database_location=folder)
    return spark.table(table)


# ------------------------------------------------------------------- files


def _hourly_window(ts: str = "ts"):
    return F.window(F.col(ts), "60 minutes")


def raw_lines_to_window_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed lines with a valid time archived per clock hour, read back."""
    root = fresh_folder(spark, "raw-lines-by-hour")
    stamped = _assign_event_time(landed_lines(spark, tables)).withColumn("window", _hourly_window())
    write_per_window(stamped, root)
    return read_window_files(spark, root)


def windowed_lines_to_files(spark: SparkSession, tables: str) -> DataFrame:
    """Already windowed lines written one folder per window, read back."""
    root = fresh_folder(spark, "windowed-lines")
    write_per_window(read_table(spark, tables, WINDOWED_LINES), root)
    return read_window_files(spark, root)


def windowed_lines_to_sharded_files(spark: SparkSession, tables: str, shards: int = 3) -> DataFrame:
    """Windowed lines split into at most ``shards`` files per window, read back."""
    root = fresh_folder(spark, "windowed-lines-sharded")
    write_per_window(read_table(spark, tables, WINDOWED_LINES), root, shards=shards)
    return read_window_files(spark, root, sharded=True)


_RESULT_LINE = r"^([^,]*),(.*),([^,]*),([^,]*),([^,]*)$"


def moving_average_to_window_files(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly exact GBP/USD means as text lines, one folder per window, read back."""
    root = fresh_folder(spark, "hourly-means")
    quotes = drop_unfixable_prices(_filter_pair(typed_quotes(spark, tables)))
    hourly = _window_average(quotes, 60, 60, on_bad_price="drop", scale=5)
    window_timestamp = F.timestamp_micros(F.unix_micros("window_end") - F.lit(1000))
    lines = hourly.select(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        F.concat_ws(
            ",",
            "venue",
            "currency",
            F.col("avg_bid_value").cast("string"),
            F.col("avg_ask_value").cast("string"),
            utc_iso_millis(window_timestamp),
        ).alias("value"),
    )
    write_per_window(lines, root)
    back = read_window_files(spark, root)

    def part(i: int):
        return F.regexp_extract("value", _RESULT_LINE, i)

    return back.select(
        "window_dir",
        part(1).alias("venue"),
        part(2).alias("currency"),
        part(3).cast("double").alias("avg_bid_value"),
        part(4).cast("double").alias("avg_ask_value"),
        F.try_to_timestamp(part(5), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")).alias("window_timestamp"),
    )



# ------------------------------------------------------------- whole market


def time_weighted_average(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD mean bid and ask per series and 10/1 window, weighted by the time that quotes stood."""
    return format_result(_time_weighted_average(_filter_pair(typed_quotes(spark, tables))))


def market_best_price(spark: SparkSession, tables: str) -> DataFrame:
    """The market's highest GBP/USD bid and lowest ask at every change."""
    return best_price(_filter_pair(typed_quotes(spark, tables)))


def crossed_venues(spark: SparkSession, tables: str) -> DataFrame:
    """GBP/USD bids above another venue's ask within a second."""
    return _crossed_venues(_filter_pair(typed_quotes(spark, tables)))


def feed_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each venue's bursts of quotes, ended by pauses of ten minutes."""
    return _feed_sessions(typed_quotes(spark, tables))


def spread_report(spark: SparkSession, tables: str) -> DataFrame:
    """Mean relative spread by venue, pair and day, with every subtotal."""
    return _spread_report(typed_quotes(spark, tables))


def smoothed_mid_price(spark: SparkSession, tables: str) -> DataFrame:
    """Each GBP/USD series' mid price, older quotes weighing half as much every ten minutes."""
    return _smoothed_mid_price(_filter_pair(typed_quotes(spark, tables)))


def spread_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 95th percentile of GBP/USD spreads, answered from a stored table of daily summaries."""
    return _spread_quantiles(_stored(spark, spread_summaries(_filter_pair(typed_quotes(spark, tables))), "spread_summaries"))
