"""Small quote inputs built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "value string"


def lines(spark: SparkSession, values: list[str], path: str = "landing/fx-quotes/2014-01-01/feed-000-0.csv") -> DataFrame:
    return spark.createDataFrame([(v, path) for v in values], "value string, path string")


# Golden quotes, made up for the tests: prices and means are exact in binary.
GOLDEN = [
    "LDN,GBP/USD,2014-01-01 00:00:00.000000,1.50000,1.75000",
    "LDN,GBP/USD,2014-01-01 00:00:59.999999,1.75000,2.00000",
    "LDN,GBP/USD,2014-01-01 00:05:00.000000,2.00000,2.62500",
    "LDN,GBP/USD,2014-01-01 00:10:00.000000,1.00000,1.12500",
    "NYC,GBP/USD,2014-01-01 00:00:30.000000,1.25000,1.50000",
    "LDN,gbp/usd,2014-01-01 00:00:30.000000,3.00000,3.50000",
    "LDN,EUR/USD,2014-01-01 00:00:30.000000,9.00000,9.50000",
]
