"""Sinks: schema-checked tables and per-window text files."""

from fxpanes.sinks.table import (
    LOAD_MODES,
    RESULT_SCHEMA,
    SPREAD_RESULT_SCHEMA,
    TableNotEmpty,
    TableSchemaMismatch,
    prepare_table,
    write_table,
)
from fxpanes.sinks.window_files import read_window_files, window_label, write_per_window

__all__ = [
    "LOAD_MODES",
    "RESULT_SCHEMA",
    "SPREAD_RESULT_SCHEMA",
    "TableNotEmpty",
    "TableSchemaMismatch",
    "prepare_table",
    "read_window_files",
    "window_label",
    "write_per_window",
    "write_table",
]
