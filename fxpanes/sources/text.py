"""Landed quote files read as text, one row per line, with their file."""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Scheme and authority at the front of a path or URI, such as "file:" or
# "hdfs://namenode:8020".
_URI_HEAD = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/]*)?"


class NoInputFiles(FileNotFoundError):
    """Raised when a landing root matches no file."""


def _strip_uri_head(path: str) -> str:
    return re.sub(_URI_HEAD, "", path).rstrip("/")


def _glob_base(root: str) -> str:
    """The folder part of ``root`` before its first glob component."""
    parts = _strip_uri_head(root).split("/")
    for i, part in enumerate(parts):
        if any(c in part for c in "*?[{"):
            return "/".join(parts[:i])
    return "/".join(parts)


def relative_path(file_path: Column, root: str) -> Column:
    """The part of ``file_path`` below ``root`` (or below the folder where a
    glob in ``root`` begins), both without scheme and host."""
    bare = F.regexp_replace(F.url_decode(file_path), _URI_HEAD, "")
    prefix = _glob_base(root).rstrip("/") + "/"
    return F.when(bare.startswith(F.lit(prefix)), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)


_UTF8_BOM = b"\xef\xbb\xbf"


def _restore_byte_order_marks(batches):
    """Put back the byte-order mark Hadoop's line reader strips from a file's
    first line. Runs per partition: rows of a split arrive in file order, so
    the first row of the split that starts at offset 0 is the file's first
    line."""
    from urllib.parse import unquote

    import pyarrow.fs as pafs

    marked: dict[str, bool] = {}

    def starts_with_bom(uri: str) -> bool:
        if uri not in marked:
            filesystem, path = pafs.FileSystem.from_uri(unquote(uri))
            with filesystem.open_input_stream(path) as stream:
                marked[uri] = stream.read(3) == _UTF8_BOM
        return marked[uri]

    previous = (None, None)
    for pdf in batches:
        if len(pdf) == 0:
            continue
        files, starts = pdf["_file"], pdf["_start"]
        first = files.ne(files.shift(1)) | starts.ne(starts.shift(1))
        first.iloc[0] = (files.iloc[0], starts.iloc[0]) != previous
        previous = (files.iloc[-1], starts.iloc[-1])
        for i in pdf.index[first & (starts == 0)]:
            if starts_with_bom(pdf.at[i, "_file"]):
                pdf.at[i, "value"] = "\ufeff" + pdf.at[i, "value"]
        yield pdf[["value", "_file"]]


def scan_lines(spark: SparkSession, root: str, recursive: bool = True, keep_bom: bool = False) -> DataFrame:
    """Read every file under ``root`` as text: ``value`` and ``path``.

    ``value`` is a line without its terminator; nothing is parsed, trimmed or
    dropped, and blank lines give empty strings.
    ``path`` is the file's path relative to ``root``. Nested date folders are
    read too. Compressed files are read through their codec. A root that
    matches no file raises :class:`NoInputFiles`.

    Spark's line reader drops a UTF-8 byte-order mark at the start of a
    file, and the scan stays in the JVM. With ``keep_bom`` the mark is put back
    in one ordered pass over each split, in Arrow batches and without a shuffle;
    a mark inside a compressed file is not restored. That pass opens the files
    from Python and so works only on local paths and HDFS.
    """
    if keep_bom and (scheme := re.match(r"([A-Za-z][A-Za-z0-9+.\-]*):", root)) and scheme[1] not in ("file", "hdfs"):
        raise ValueError(f"keep_bom reads local and HDFS files only, not {scheme[1]}:; scan without it")
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        raw = reader.load(root)
    except Exception as err:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise NoInputFiles(f"no input files under {root}") from err
        raise
    if raw.rdd.getNumPartitions() == 0:
        raise NoInputFiles(f"no input files under {root}")
    if not keep_bom:
        return raw.select(F.col("value"), relative_path(F.col("_metadata.file_path"), root).alias("path"))
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    located = raw.select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")
    )
    restored = located.mapInPandas(_restore_byte_order_marks, "value string, _file string")
    return restored.select("value", relative_path(F.col("_file"), root).alias("path"))
