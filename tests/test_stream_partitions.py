"""Streams shuffle into as many partitions as there are cores, whatever suits the session's batch jobs."""

from __future__ import annotations

import pytest

from fxpanes.streaming.corrections import start_current_averages, watch_landing_folder


@pytest.fixture
def many_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    yield
    assert spark.conf.get(name) == "40"
    spark.conf.set(name, before)


def _state_partitions(query) -> int:
    try:
        query.processAllAvailable()
        return query.lastProgress.stateOperators[0].numShufflePartitions
    finally:
        query.stop()


@pytest.mark.parametrize("start", [ start_current_averages])
def test_a_small_micro_batch_has_few_tasks(spark, scratch, many_partitions, start):
    (scratch / "landing" / "2014-01-01").mkdir(parents=True)
    # A quote made up for the test.
    (scratch / "landing" / "2014-01-01" / "a.csv").write_text("LDN,GBP/USD,2014-01-01 00:00:30.0,1,1\n")
    lines = watch_landing_folder(spark, str(scratch / "landing"))
    table = f"few_tasks{start.__name__}.results"
    query = start(lines, table, str(scratch / "ck"), database_location=str(scratch / "db"))
    assert _state_partitions(query) == spark.sparkContext.defaultParallelism
