"""Event-time windows aligned to the epoch: sliding, tumbling, uneven, gapped.

A quote at time ``ts`` belongs to every window ``[start, start + duration)``
where ``start`` is a whole multiple of ``slide`` counted from 1970-01-01 UTC
and ``start <= ts < start + duration``.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
_MINUTES_PER_DAY = 1440


@dataclass(frozen=True)
class WindowShape:
    """Window duration and slide in whole minutes."""

    duration: int = 10
    slide: int = 1

    def __post_init__(self) -> None:
        for name in ("duration", "slide"):
            value = getattr(self, name)
            if not isinstance(value, int) or isinstance(value, bool) or value <= 0:
                raise ValueError(f"window {name} must be a positive number of minutes, got {value!r}")

    @property
    def gapped(self) -> bool:
        """True when windows start less often than they last, leaving gaps."""
        return self.slide > self.duration

    @property
    def pane(self) -> int:
        """The largest tumbling pane, in minutes, that tiles every window."""
        return gcd(self.duration, self.slide)

    @property
    def windows_per_quote(self) -> tuple[int, int]:
        """Least and most windows a single quote can belong to."""
        if self.gapped:
            return (0, 1)
        return (self.duration // self.slide, -(-self.duration // self.slide))


def _minutes(n: int) -> str:
    return f"{n} minutes"


def window_column(ts: Column | str, shape: WindowShape) -> Column:
    """A ``window`` struct (``start``, ``end``) for a shape that has no gaps.

    This is Spark's own ``window``, so a streaming aggregate can evict state
    by the window end once the watermark passes it.
    """
    if shape.gapped:
        raise ValueError("gapped windows have no single window column; use assign_windows")
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(col, _minutes(shape.duration), _minutes(shape.slide))


def assign_windows(
    df: DataFrame,
    duration: int = 10,
    slide: int = 1,
    ts_col: str = "ts",
) -> DataFrame:
    """One row per input row and window containing it, with ``window_start``
    and ``window_end`` added.

    Spark's ``window`` rejects a slide longer than the duration, so gapped
    shapes tumble by the slide and keep only rows that fall within the first
    ``duration`` minutes of their slot.
    """
    shape = WindowShape(duration, slide)
    if not shape.gapped:
        w = window_column(ts_col, shape)
        return df.withColumn("_w", w).select(
            *[F.col(c) for c in df.columns],
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
        )
    slot = F.window(F.col(ts_col), _minutes(shape.slide))
    start = slot.getField("start")
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(shape.duration * MICROS_PER_MINUTE))
    return (
        df.withColumn("window_start", start)
        .withColumn("window_end", end)
        .where(F.col(ts_col) < F.col("window_end"))
    )


def windows_of_panes(panes: DataFrame, keys: tuple[str, ...], shape: WindowShape, pane_col: str) -> tuple[DataFrame, list[str]]:
    """One row per pane and window containing it, and the columns to group by for one row per ``keys`` and window.

    ``pane_col`` is the start of a pane that tiles the windows. All panes of a series
    and a day go to one task before they are copied into their windows, so the
    copies are summed where they arise and neither shuffled nor held beside other tasks' copies.
    ``window_micros`` is the window's start.
    """
    # Windows that start in a day reach into the next one by their duration.
    day = max(_MINUTES_PER_DAY, shape.duration)
    near = assign_windows(panes, day + shape.duration, day, ts_col=pane_col).withColumnRenamed("window_start", "_day")
    near = near.drop("window_end").repartition(*keys, "_day")
    at, slide = F.unix_micros(pane_col), F.lit(shape.slide * MICROS_PER_MINUTE).cast("bigint")
    first_day = F.unix_micros("_day")
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(shape.windows_per_quote[1] - 1)), lambda i: at - F.pmod(at, slide) - i * slide
    )
    held = F.filter(
        starts,
        lambda s: (s + shape.duration * MICROS_PER_MINUTE > at)
        & (s >= first_day)
        & (s < first_day + day * MICROS_PER_MINUTE),
    )
    return near.withColumn("window_micros", F.explode(held)), [*keys, "_day", "window_micros"]
