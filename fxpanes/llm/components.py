"""Connected components of links between documents, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanes.runtime import written


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return (
        pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node in ``links (a, b)``.

    Each step first ties a node's larger neighbours to its smallest neighbour
    and then does the same for its smaller neighbours. Neither step parts or
    joins components; when links no longer change, each node hangs directly on
    the smallest one. The minima are combined before the shuffle, so a node
    linked with most others is no special case. An empty table gives an empty
    result; links from a node to itself are ignored.
    """
    links = written(_downward(links), "links")
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("far"))
        links = _downward(larger.join(smallest, "a").select(F.col("far").alias("a"), F.col("least").alias("b")))
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(_downward(tied.union(smallest.select("a", F.col("least").alias("b")))), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
