"""The cleaning job: landed quote lines to a table of trusted quotes and one of all other lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxpanes.operators.quotes import QUOTE_COLUMNS
from fxpanes.operators.vetting import vet_lines
from fxpanes.sinks.table import TableNotEmpty, prepare_table, write_table

QUOTE_SCHEMA = "venue string, currency string, ts timestamp, bid double, ask double"
QUARANTINE_SCHEMA = "path string, value string, reason string"


def file_to_vetted_quotes(lines: DataFrame, table: str, quarantine: str, *, database_location: str | None = None) -> None:
    """Load each trusted quote of ``lines (path, value)`` once into ``table`` and all other lines into ``quarantine``.

    See :func:`fxpanes.operators.vetting.vet_lines` for the reasons. Missing tables are
    created. If one has other columns or holds rows, the job fails before it reads a
    line and leaves both unchanged. The trusted quotes are written last: while their
    table is empty, a run did not finish, and its quarantine has to be emptied before the next.
    """
    spark = lines.sparkSession
    for name, columns in ((table, QUOTE_SCHEMA), (quarantine, QUARANTINE_SCHEMA)):
        prepare_table(spark, name, spark.createDataFrame([], columns).schema, database_location=database_location)
        if not spark.table(name).isEmpty():
            raise TableNotEmpty(f"table {name} already holds rows")
    vetted = vet_lines(lines)
    write_table(vetted.where("reason is not null").select("path", "value", "reason"), quarantine, mode="append")
    write_table(vetted.where("reason is null").select(*QUOTE_COLUMNS), table, mode="append")
