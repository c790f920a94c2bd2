"""Column expressions shared by the operators: line fields, times and prices."""

from fxpanes.functions.prices import exact_mean, price_units, same_pair
from fxpanes.functions.quote_text import (
    field_at,
    price_value,
    quote_time,
    split_fields,
)
from fxpanes.functions.times import (
    minus_one_milli,
    utc_instant,
    utc_iso_millis,
    utc_minute_label,
    utc_wall_clock,
)

__all__ = [
    "exact_mean",
    "field_at",
    "minus_one_milli",
    "price_units",
    "price_value",
    "quote_time",
    "same_pair",
    "split_fields",
    "utc_instant",
    "utc_iso_millis",
    "utc_minute_label",
    "utc_wall_clock",
]
