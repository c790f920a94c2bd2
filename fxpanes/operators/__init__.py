"""DataFrame operators on quote lines and typed quotes."""

from fxpanes.operators.aggregates import (
    format_result,
    format_spread,
    group_by_window,
    window_average,
)
from fxpanes.operators.lines import classify_lines, ingest_report, quote_line_rejects
from fxpanes.operators.quotes import (
    DEFAULT_PAIR,
    QUOTE_COLUMNS,
    assign_event_time,
    bad_price_quotes,
    drop_bad_prices,
    drop_unfixable_prices,
    filter_pair,
    parse_quotes,
    quote_fields,
    series_key,
)
from fxpanes.operators.windows import WindowShape, assign_windows, window_column

__all__ = [
    "DEFAULT_PAIR",
    "QUOTE_COLUMNS",
    "WindowShape",
    "assign_event_time",
    "assign_windows",
    "bad_price_quotes",
    "classify_lines",
    "drop_bad_prices",
    "drop_unfixable_prices",
    "filter_pair",
    "format_result",
    "format_spread",
    "group_by_window",
    "ingest_report",
    "parse_quotes",
    "quote_fields",
    "quote_line_rejects",
    "series_key",
    "window_average",
    "window_column",
]
