"""Time conversions that do not depend on the session time zone.

Spark formats and shifts ``TIMESTAMP`` values in the session time zone, and
even ``TIMESTAMP_NTZ`` values pass through it in ``date_format``. Quote times
are UTC, so these helpers work from epoch microseconds and calendar fields
instead, which gives the same answer in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC calendar time of an instant, as ``TIMESTAMP_NTZ``."""
    micros = F.unix_micros(_col(ts))
    rest = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    days = ((micros - rest) / F.lit(_MICROS_PER_DAY)).cast("int")
    seconds = rest.cast("decimal(18,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        days, F.lit(0), F.lit(0), seconds
    )


def utc_instant(wall_clock: Column | str) -> Column:
    """Read a ``TIMESTAMP_NTZ`` calendar time as a UTC instant (``TIMESTAMP``)."""
    n = _col(wall_clock)
    return F.make_timestamp(
        F.year(n),
        F.month(n),
        F.dayofmonth(n),
        F.hour(n),
        F.minute(n),
        F.extract(F.lit("SECOND"), n),
        F.lit("UTC"),
    )


def utc_minute_label(ts: Column | str) -> Column:
    """``yyyyMMdd'T'HHmm`` of an instant in UTC, for example ``20210301T0900``."""
    n = utc_wall_clock(ts)
    return F.format_string(
        "%04d%02d%02dT%02d%02d", F.year(n), F.month(n), F.dayofmonth(n), F.hour(n), F.minute(n)
    )


def utc_iso_millis(ts: Column | str) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` of an instant in UTC."""
    n = utc_wall_clock(ts)
    millis = F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(1000)), F.lit(1000))
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%03dZ",
        F.year(n),
        F.month(n),
        F.dayofmonth(n),
        F.hour(n),
        F.minute(n),
        F.second(n),
        millis.cast("int"),
    )


def minus_one_milli(ts: Column | str) -> Column:
    """The instant one millisecond before ``ts`` (exact, zone-free)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) - F.lit(1000))
