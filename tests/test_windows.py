"""Window shapes: sliding, tumbling, uneven and gapped, and invalid sizes."""

from __future__ import annotations

from datetime import datetime

import pytest

from fxpanes.operators.windows import WindowShape, assign_windows


def _starts(spark, when: str, duration: int, slide: int) -> list[str]:
    # Build the instant from UTC text whatever the session zone is.
    df = spark.createDataFrame([(datetime.fromisoformat(when),)], "ts timestamp_ntz").selectExpr(
        "make_timestamp(year(ts), month(ts), day(ts), hour(ts), minute(ts), extract(SECOND FROM ts), 'UTC') AS ts"
    )
    out = assign_windows(df, duration, slide).collect()
    return sorted(r["window_start"].strftime("%H:%M") for r in out)


@pytest.mark.parametrize(
    "when,duration,slide,expected",
    [
        ("2014-01-01 00:07:00", 10, 1, "23:58 23:59 00:00 00:01 00:02 00:03 00:04 00:05 00:06 00:07"),
        ("2014-01-01 00:07:00", 10, 10, "00:00"),
        ("2014-01-01 00:07:00", 10, 3, "00:00 00:03 00:06"),
        ("2014-01-01 00:06:30", 10, 3, "23:57 00:00 00:03 00:06"),
        ("2014-01-01 00:06:30", 2, 5, "00:05"),
        ("2014-01-01 00:07:00", 2, 5, ""),
    ],
)
def test_window_starts(spark, when, duration, slide, expected):
    assert " ".join(sorted(_starts(spark, when, duration, slide))) == " ".join(sorted(expected.split()))


@pytest.mark.parametrize("duration,slide", [(0, 1), (10, 0), (-5, 1), (10, -1)])
def test_non_positive_sizes_raise(duration, slide):
    with pytest.raises(ValueError):
        WindowShape(duration, slide)


def test_shape_facts():
    assert WindowShape(10, 1).windows_per_quote == (10, 10)
    assert WindowShape(10, 3).windows_per_quote == (3, 4)
    assert WindowShape(2, 5).windows_per_quote == (0, 1)
    assert WindowShape(10, 4).pane == 2


def test_window_counts_per_quote(spark, small_tables):
    quotes = spark.read.parquet(f"{small_tables}/fx_quotes.parquet")
    n = quotes.count()
    assert assign_windows(quotes, 10, 1).count() == 10 * n
    assert assign_windows(quotes, 10, 10).count() == n
    uneven = assign_windows(quotes, 10, 3).groupBy("venue", "currency", "ts", "bid", "ask").count()
    assert {r[0] for r in uneven.select("count").distinct().collect()} <= {3, 4, 6, 8, 9, 12}
    gapped = assign_windows(quotes, 2, 5)
    assert gapped.count() <= n
    widths = gapped.selectExpr("unix_micros(window_end) - unix_micros(window_start) AS w").distinct().collect()
    assert [r[0] for r in widths] == [120_000_000]


def test_a_quote_at_a_window_end_belongs_to_later_windows(spark):
    df = spark.createDataFrame([(600_000_000,)], "m long").selectExpr("timestamp_micros(m) AS ts")
    ends = [r["window_end"] for r in assign_windows(df, 10, 10).collect()]
    assert [e.minute for e in ends] == [20]
