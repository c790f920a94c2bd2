"""Where jobs keep their output and checkpoints: the cluster's shared folder.

Sink jobs write under ``spark.checkpoint.dir``, the folder every executor
can reach. A local session may do without one: it gets a fresh temporary
folder. On a cluster the setting is required, because a temporary folder
would lie on one machine only.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share; "
                f"a session on {sc.master} cannot keep results in a temporary folder"
            )
        configured = tempfile.mkdtemp(prefix="fxpanes-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new identifier usable as a database or table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps then start from files that survive lost executors instead of
    repeating the work behind ``frame``. Texts take a third less room than in Spark's default codec.
    """
    spark = frame.sparkSession
    folder = fresh_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def one_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started inside shuffle into as many partitions as the session runs tasks at once.

    Every partition of a stream costs a task and state files in every micro-batch, however few its
    rows, so the many partitions that suit a large batch job hold a stream up. A smaller
    ``spark.sql.shuffle.partitions`` stands. The number stays with the checkpoint: a session that
    gets most of its executors later sets ``spark.default.parallelism``.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    files, path = _file_system(spark, folder)
    files.delete(path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and those above it, where missing."""
    files, path = _file_system(spark, folder)
    files.mkdirs(path)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    files, path = _file_system(spark, folder)
    return files.exists(path)


def publish_folder(spark: SparkSession, complete: str, place: str) -> None:
    """Rename the folder ``complete``, which the calling job just wrote, to the new ``place``: readers see all or nothing."""
    files, path = _file_system(spark, complete)
    if not files.rename(path, _file_system(spark, place)[1]):
        raise OSError(f"could not rename {complete} to {place}")
