"""Sources: landed text files and Parquet tables."""

from fxpanes.sources.tables import landed_lines, read_table, typed_quotes
from fxpanes.sources.text import NoInputFiles, relative_path, scan_lines

__all__ = ["NoInputFiles", "landed_lines", "read_table", "relative_path", "scan_lines", "typed_quotes"]
