"""Every ready-made job against its reference SQL, on the small and odd tables."""

from __future__ import annotations

import pytest
from comparison import diff_rows, duck_connection, duck_rows, spark_rows

from fxpanes.plans import jobs
from fxpanes.plans.reference import jobs_with_reference_sql, reference_sql

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, tables_root):
    path = tables_root / request.param
    if not path.exists():
        pytest.skip(f"{path} is not there")
    return str(path)


@pytest.mark.parametrize("job", jobs_with_reference_sql())
def test_job_matches_reference_sql(spark, folder, job):
    got = spark_rows(getattr(jobs, job)(spark, folder))
    expected = duck_rows(duck_connection(folder), reference_sql(job))
    assert diff_rows(got, expected) is None


def test_default_average_fails_exactly_when_bad_prices_exist(spark, folder):
    has_bad = jobs.bad_price_quotes(spark, folder).count() > 0
    if has_bad:
        with pytest.raises(Exception, match="missing bid or ask"):
            jobs.moving_average(spark, folder).collect()
    else:
        assert jobs.moving_average(spark, folder).count() >= 0


def test_sharded_files_hold_the_same_lines(spark, folder):
    plain = jobs.windowed_lines_to_files(spark, folder)
    sharded = jobs.windowed_lines_to_sharded_files(spark, folder)
    assert sharded.select("window_dir", "value").exceptAll(plain).count() == 0
    assert plain.exceptAll(sharded.select("window_dir", "value")).count() == 0
    per_window = sharded.groupBy("window_dir").agg({"shard": "max"}).collect()
    assert all(r[1] <= 2 for r in per_window)


def test_ingest_report_accounts_for_every_line(spark, folder):
    report = jobs.ingest_report_per_file(spark, folder)
    sums = report.selectExpr("sum(lines)", "sum(bad_time + other_pair + bad_price + kept)").first()
    assert sums[0] == sums[1] == spark.read.parquet(f"{folder}/quote_lines.parquet").count()
