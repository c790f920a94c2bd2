"""Running sums and extremes over the items of an array, as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items that are combined in one go. An array grows by being copied, so it grows only to this size.
BLOCK = 256


def before(numbers: Column, combine: Callable[[Column, Column], Column], first: int = 0) -> Column:
    """For each item of an integer array, ``first`` combined with all items before it.

    An empty array gives an empty one. Time grows nearly in proportion to the items.
    """

    def add(state: Column, number: Column) -> Column:
        seen = F.concat(state["seen"], F.array(state["at"]))
        return F.struct(combine(state["at"], number).alias("at"), seen.alias("seen"))

    def all_blocks(named: Column) -> Column:
        def block(state: Column, place: Column) -> Column:
            own = F.slice(named, place * BLOCK + 1, F.lit(BLOCK))
            start = F.struct(state["at"].alias("at"), F.array().cast("array<int>").alias("seen"))
            close = lambda done: F.struct(
                done["at"].alias("at"), F.concat(state["blocks"], F.array(done["seen"])).alias("blocks")
            )
            return F.aggregate(own, start, add, close)

        places = F.sequence(F.lit(0), F.floor(F.size(named) / BLOCK).cast("int"))
        start = F.struct(F.lit(first).alias("at"), F.array().cast("array<array<int>>").alias("blocks"))
        return F.flatten(F.aggregate(places, start, block, lambda state: state["blocks"]))

    return named_once(numbers, all_blocks)


def starts(lengths: Column) -> Column:
    """Where items of these lengths begin if they follow each other: ``[3, 1, 2]`` gives ``[0, 3, 4]``."""
    return before(lengths, lambda at, length: at + length)


def named_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` derived once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]
