"""fxpanes: windowed averages of foreign-exchange quotes on Spark.

Raw quote lines or typed quotes go in; mean bid, ask and spread per venue,
currency pair and sliding event-time window come out, in batch or as a
stream, into schema-checked tables or per-window files.
"""

from fxpanes.operators import (
    WindowShape,
    assign_event_time,
    assign_windows,
    bad_price_quotes,
    filter_pair,
    format_result,
    group_by_window,
    ingest_report,
    parse_quotes,
    quote_line_rejects,
    series_key,
    window_average,
)
from fxpanes.plans import moving_average, moving_spread
from fxpanes.sinks import prepare_table, read_window_files, write_per_window, write_table
from fxpanes.sources import scan_lines

__all__ = [
    "WindowShape",
    "assign_event_time",
    "assign_windows",
    "bad_price_quotes",
    "filter_pair",
    "format_result",
    "group_by_window",
    "ingest_report",
    "moving_average",
    "moving_spread",
    "parse_quotes",
    "prepare_table",
    "quote_line_rejects",
    "read_window_files",
    "scan_lines",
    "series_key",
    "window_average",
    "write_per_window",
    "write_table",
]
