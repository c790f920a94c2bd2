"""Running sums and extremes are right within blocks and across them."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from fxpanes.llm.placing import BLOCK, before, starts


def test_running_values(spark):
    rng = random.Random(11)
    rows = [[rng.randrange(9) for _ in range(n)] for n in (0, 1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK + 7)]
    table = spark.createDataFrame([(row,) for row in rows], "lengths array<int>")
    least = before(table.lengths, F.least, 5)
    for row in table.select("lengths", starts(table.lengths).alias("starts"), least.alias("least")).collect():
        assert row.starts == list(accumulate(row.lengths, initial=0))[:-1]
        assert row.least == list(accumulate(row.lengths, min, initial=5))[:-1]
