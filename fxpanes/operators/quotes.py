"""Row-level quote operators: event time, typed quotes, pair filter, series key.

Each operator is a ``DataFrame -> DataFrame`` function built from Spark
expressions, so it works on batch and streaming DataFrames alike and lets
Catalyst push filters and prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanes.functions.prices import same_pair
from fxpanes.functions.quote_text import (
    ASK,
    BID,
    CURRENCY,
    TIME,
    VENUE,
    field_at,
    price_value,
    quote_time,
    split_fields,
)

QUOTE_COLUMNS = ("venue", "currency", "ts", "bid", "ask")
DEFAULT_PAIR = "GBP/USD"

_FIELDS = "_fields"


def _with_fields(lines: DataFrame, value_col: str) -> DataFrame:
    # The split is its own column so that every field reads one array
    # instead of splitting the line again.
    return lines.withColumn(_FIELDS, split_fields(value_col))


def assign_event_time(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Stamp each line with its quote time ``ts`` and drop lines without one.

    The third field must be a valid quote time (see
    :func:`fxpanes.functions.quote_text.quote_time`); headers, blank and junk
    lines are dropped. All other columns are kept unchanged.
    """
    stamped = _with_fields(lines, value_col).withColumn(
        "ts", quote_time(field_at(F.col(_FIELDS), TIME))
    ).drop(_FIELDS)
    return _keep_parsed(stamped, list(lines.columns) + ["ts"])


def _keep_parsed(typed: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the rows whose ``ts`` parsed, each line giving at most one row.

    This is a generator rather than a filter on purpose: Catalyst pushes a
    filter below the projection that parses the line and would parse it
    again for every predicate, but it cannot push one through a generator's
    output, so every line is split and parsed exactly once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    one = F.when(F.col("ts").isNotNull(), F.array(row))
    return typed.select(F.explode(one).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def quote_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the typed quote columns to every line, without dropping any.

    ``ts`` is null for a line without a valid quote time, ``bid`` and
    ``ask`` are null when their field is missing or not a number.
    """
    withf = _with_fields(lines, value_col)
    fields = F.col(_FIELDS)
    return withf.select(
        "*",
        field_at(fields, VENUE).alias("venue"),
        field_at(fields, CURRENCY).alias("currency"),
        quote_time(field_at(fields, TIME)).alias("ts"),
        price_value(field_at(fields, BID)).alias("bid"),
        price_value(field_at(fields, ASK)).alias("ask"),
    ).drop(_FIELDS)


def parse_quotes(
    lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (), pair: str | None = None
) -> DataFrame:
    """Turn raw lines into typed quotes ``venue, currency, ts, bid, ask``.

    Lines without a valid quote time are dropped; missing or unreadable
    prices become null. ``keep`` names input columns to carry along, such as
    the file path or the micro-batch number. With ``pair`` only that pair's
    lines are parsed, compared as :func:`filter_pair` does: the raw field decides,
    before times and prices are read.
    """
    if pair is not None:
        lines = lines.where(same_pair(field_at(split_fields(value_col), CURRENCY), pair))
    typed = quote_fields(lines, value_col)
    return _keep_parsed(typed, [*QUOTE_COLUMNS, *keep])


def filter_pair(quotes: DataFrame, pair: str = DEFAULT_PAIR, currency_col: str = "currency") -> DataFrame:
    """Keep the quotes of one pair, compared ignoring letter case only."""
    return quotes.where(same_pair(currency_col, pair))


def series_key(quotes: DataFrame, venue_col: str = "venue", currency_col: str = "currency") -> DataFrame:
    """Label each quote with ``series = venue || '-' || currency``.

    The label is never split back: venues may contain hyphens, so grouping
    stays on the two real columns.
    """
    return quotes.withColumn("series", F.concat(F.col(venue_col), F.lit("-"), F.col(currency_col)))


def missing_price(bid_col: str = "bid", ask_col: str = "ask"):
    """True when the bid or the ask is null (NaN is a value, not missing)."""
    return F.col(bid_col).isNull() | F.col(ask_col).isNull()


def bad_price_quotes(quotes: DataFrame, pair: str = DEFAULT_PAIR) -> DataFrame:
    """The quotes of ``pair`` whose bid or ask is null.

    These are the rows that make the default averaging job fail, so a load
    can report them before it is attempted.
    """
    return filter_pair(quotes, pair).where(missing_price())


def drop_bad_prices(quotes: DataFrame) -> DataFrame:
    """Remove every quote whose bid or ask is null."""
    return quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())


def drop_unfixable_prices(quotes: DataFrame) -> DataFrame:
    """Remove quotes whose bid or ask is null or NaN (before fixed-point means)."""
    return drop_bad_prices(quotes).where(~F.isnan("bid") & ~F.isnan("ask"))
