"""Column expressions that read the fields of a raw quote line.

A quote line is ``venue,currency,time,bid,ask``. It is split on every comma,
with no quoting and no trimming; a missing field is null and extra fields are
ignored. Everything here is a built-in Spark expression, so parsing stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions of the fields in a quote line, counted from zero.
VENUE, CURRENCY, TIME, BID, ASK = 0, 1, 2, 3, 4

# A quote time: four-digit year, one or two digits for month, day, hour,
# minute and second, and one to six digits of fraction, nothing around it.
TIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}$"

# The same shape as a Spark datetime pattern. The text is read with a "Z"
# appended, so the instant is UTC whatever the session time zone is. Spark
# accepts one to six fraction digits for SSSSSS when parsing.
TIME_PATTERN = "yyyy-M-d H:m:s.SSSSSSX"

# A price: a decimal number with an optional exponent, or NaN.
PRICE_SHAPE = r"^([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn])$"


def split_fields(value: Column | str = "value") -> Column:
    """All comma-separated fields of a line, empty ones included."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, ",", -1)


def field_at(fields: Column, position: int) -> Column:
    """The field at ``position`` (from zero), or null when the line is shorter."""
    return F.get(fields, position)


def quote_time(text: Column) -> Column:
    """Parse a quote time as UTC, truncated to the millisecond.

    Null when the text does not have the exact shape or names no real
    calendar date and clock time.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TIME_PATTERN))
    return F.when(text.rlike(TIME_SHAPE), F.date_trunc("millisecond", parsed))


def price_value(text: Column) -> Column:
    """Read a price field as a double; null unless it is a number or NaN.

    Surrounding white space is ignored. Spark's own cast would also accept
    forms such as ``1.5f`` or ``inf``, so the shape is checked first.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(PRICE_SHAPE), stripped.try_cast("double"))
