"""Schema-checked table sink.

A load first makes sure the database and table exist with exactly the
declared columns (names, order and types), then writes in one of three
modes: ``if_empty`` (the default: create if needed and write only into an
empty table), ``append`` or ``overwrite``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_MODES = ("if_empty", "append", "overwrite")

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("avg_bid_value", T.DoubleType()),
        T.StructField("avg_ask_value", T.DoubleType()),
        T.StructField("window_timestamp", T.TimestampType()),
    ]
)

SPREAD_RESULT_SCHEMA = T.StructType(RESULT_SCHEMA.fields + [T.StructField("avg_spread", T.DoubleType())])


class TableSchemaMismatch(ValueError):
    """An existing table's columns differ in name, order or type."""


class TableNotEmpty(RuntimeError):
    """A load in ``if_empty`` mode found rows in the table."""


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _split_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def prepare_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    *,
    location: str | None = None,
    database_location: str | None = None,
    source: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Create a missing database and table, or check an existing table.

    Raises :class:`TableSchemaMismatch` when the table exists with other
    column names, order or types; nothing is changed then. Nullability is
    not compared. ``location`` makes a new table external at that path.
    ``partition_by`` names the last column when a new table is partitioned by it.
    """
    database, _ = _split_name(table)
    if database is not None and not spark.catalog.databaseExists(database):
        where = " LOCATION '{}'".format(database_location.replace("'", "\\'")) if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}{where}")
    if spark.catalog.tableExists(table):
        existing = _columns(spark.table(table).schema)
        wanted = _columns(schema)
        if existing != wanted:
            raise TableSchemaMismatch(f"table {table} has columns {existing}, expected {wanted}")
        return
    if partition_by is None:
        spark.catalog.createTable(table, path=location, source=source, schema=schema)
        return
    writer = spark.createDataFrame([], schema).write.format(source).partitionBy(partition_by)
    (writer.option("path", location) if location else writer).saveAsTable(table)


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "if_empty",
    *,
    location: str | None = None,
    database_location: str | None = None,
    source: str = "parquet",
) -> None:
    """Load ``df`` into ``table`` after the schema check.

    ``if_empty`` refuses a table that already holds rows
    (:class:`TableNotEmpty`); the check and the write are two steps, so it
    assumes a single writer. The write itself is one Spark job: a failure in
    it commits no files.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, got {mode!r}")
    spark = df.sparkSession
    prepare_table(
        spark, table, df.schema, location=location, database_location=database_location, source=source
    )
    if mode == "if_empty" and not spark.table(table).isEmpty():
        raise TableNotEmpty(f"table {table} already holds rows")
    df.write.insertInto(table, overwrite=(mode == "overwrite"))


def replace_partitions(df: DataFrame, table: str) -> None:
    """Write ``df`` into the partitioned ``table``, replacing only the partitions that it has rows for.

    Old files go after the new ones are complete, but before those are in place. A caller
    that can't produce the partition's rows again uses :func:`switch_partitions`.
    """
    conf, name = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(name)
    conf.set(name, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        conf.set(name, before)


def switch_partitions(df: DataFrame, table: str, by: str, folder: str) -> dict[date, str]:
    """Write ``df`` to the new ``folder`` and let the date partitions of ``table`` that it has rows for point there.

    Each partition changes in one step of the catalog, and no file of the table is
    removed, so a job that dies on the way leaves every partition old or new, never
    empty. ``df`` may read the table itself. Each of its tasks writes a file for every partition it
    has rows for, so a large day is written by many tasks. Returns the place of each new partition.
    """
    spark = df.sparkSession
    df.write.partitionBy(by).parquet(folder)
    days = [row[0] for row in spark.read.schema(df.schema).parquet(folder).select(by).distinct().collect()]
    places = {day: f"{folder}/{by}={day}" for day in days}
    for day, place in places.items():
        partition = f"PARTITION (`{by}` = DATE '{day}')"
        location = "LOCATION '{}'".format(place.replace("\\", "\\\\").replace("'", "\\'"))
        spark.sql(f"ALTER TABLE {_quoted(table)} ADD IF NOT EXISTS {partition} {location}")
        spark.sql(f"ALTER TABLE {_quoted(table)} {partition} SET {location}")
    spark.catalog.refreshTable(table)
    return places
