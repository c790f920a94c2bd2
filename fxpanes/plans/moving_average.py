"""The moving average of one currency pair, from typed quotes to result rows.

One plan: filter the pair, place quotes in windows, average per series and
window, and stamp each row with the window's last millisecond. Catalyst runs
it as scan, filter, expand, partial aggregate, one shuffle and the final
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxpanes.operators.aggregates import format_result, format_spread, window_average
from fxpanes.operators.quotes import DEFAULT_PAIR, filter_pair


def moving_average(
    quotes: DataFrame,
    pair: str = DEFAULT_PAIR,
    duration: int = 10,
    slide: int = 1,
    *,
    on_bad_price: str = "fail",
    scale: int | None = None,
    spread: bool = False,
    plan: str | None = None,
) -> DataFrame:
    """Mean bid and ask of ``pair`` per venue, pair spelling and window.

    Columns: ``venue, currency, avg_bid_value, avg_ask_value,
    window_timestamp`` and, with ``spread``, ``avg_spread``. See
    :func:`fxpanes.operators.aggregates.window_average` for the options.
    """
    selected = filter_pair(quotes, pair)
    averaged = window_average(
        selected,
        duration,
        slide,
        on_bad_price=on_bad_price,
        scale=scale,
        spread=spread,
        plan=plan,
    )
    return format_result(averaged, extra=("avg_spread",) if spread else ())


def moving_spread(
    quotes: DataFrame,
    pair: str = DEFAULT_PAIR,
    duration: int = 10,
    slide: int = 1,
    *,
    on_bad_price: str = "drop",
) -> DataFrame:
    """Mean spread (ask minus bid) of ``pair`` per venue, pair spelling and window."""
    selected = filter_pair(quotes, pair)
    averaged = window_average(
        selected, duration, slide, on_bad_price=on_bad_price, spread=True, means=False
    )
    return format_spread(averaged)
