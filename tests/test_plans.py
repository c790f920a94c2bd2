"""Physical plans: one shuffle, no Python, filters and columns pushed to the scan."""

from __future__ import annotations

from fxpanes.operators.lines import ingest_report
from fxpanes.plans import jobs
from fxpanes.plans.moving_average import moving_average
from fxpanes.sources.tables import landed_lines, typed_quotes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_direct_plan_has_one_exchange_and_no_python(spark, small_tables):
    plan = _plan(moving_average(typed_quotes(spark, small_tables), on_bad_price="drop", plan="direct"))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert "Expand" in plan
    # The shuffle hashes on the window as well as the series, so one busy
    # venue is spread over as many tasks as it has windows.
    assert "hashpartitioning(venue" in plan and "window_start" in plan.split("hashpartitioning(")[1].split(")")[0]
    pushed = plan[plan.index("PushedFilters: [") :].split("]")[0]
    for column in ("currency", "bid", "ask", "ts"):
        assert f"IsNotNull({column})" in pushed


def test_quote_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(jobs.window_spread(spark, small_tables))
    assert "ReadSchema: struct<venue:string,currency:string,ts:timestamp,bid:double,ask:double>" in plan
    plan = _plan(ingest_report(landed_lines(spark, small_tables)))
    assert "ReadSchema: struct<value:string,path:string>" in plan


def test_overlapping_windows_are_summed_per_pane_first(spark, small_tables):
    plan = _plan(jobs.moving_average_drop_bad_prices(spark, small_tables))
    assert plan.count("Exchange") == 2 and "Python" not in plan
    # Quotes are combined before anything is copied into its ten windows.
    assert plan.rindex("Expand") < plan.rindex("HashAggregate")
    assert _plan(jobs.moving_average_tumbling(spark, small_tables)).count("Exchange") == 1


def test_copies_of_panes_are_not_shuffled(spark, small_tables):
    plan = _plan(jobs.window_average(spark, small_tables))
    # Printed from the result down: panes are copied into their windows after the last shuffle.
    assert plan.index("Generate explode") < plan.index("Exchange")
    assert plan.count("Exchange") == 2
    weighted = _plan(jobs.time_weighted_average(spark, small_tables))
    assert weighted.index("Generate explode") < weighted.index("Exchange")


def test_quotes_are_gathered_before_they_are_copied_into_windows(spark, small_tables):
    plan = _plan(jobs.group_by_window(spark, small_tables))
    # Printed from the result down: windows are made from gathered panes, after the only shuffle.
    assert plan.index("Generate explode") < plan.index("ObjectHashAggregate") < plan.index("Exchange")
    assert plan.count("Exchange") == 1


def test_crossed_venues_shuffles_the_asks_once_for_all_their_uses(spark, small_tables):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows reuse only after it has run
    try:
        plan = _plan(jobs.crossed_venues(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 2


def test_line_parsing_splits_each_line_once(spark, small_tables):
    plan = _plan(jobs.parse_quotes(spark, small_tables))
    assert plan.count("split(value") == 1
