"""Number rows, so that stages can drop single rows although ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanes.runtime import written


def numbered(rows: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a unique number, and the name of that new column.

    The numbers are fixed by writing them: every later read sees the same ones.
    """
    name, taken = "row", {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return written(rows.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name
