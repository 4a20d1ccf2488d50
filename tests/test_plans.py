"""Plan shape: bounds reach the scan, no Python in the plan, no nested-loop joins over readings."""

import pytest

from pluvio.plans import fleet, replays, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.day_hourly_job, reports.rolling_5min_arrays_job, reports.total_last_hour_job, fleet.fleet_day_hourly_job],
)
def test_time_bounds_are_pushed_to_the_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time" in plan


def test_grid_filters_on_date(spark, sf001):
    plan = _plan(reports.week_5min_arrays_job(spark, sf001))
    assert "GreaterThanOrEqual(date," in plan and "LessThanOrEqual(date," in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.day_hourly_job,
        reports.week_hourly_by_date_job,
        fleet.fleet_week_5min_arrays_job,
        fleet.fleet_rolling_15min_arrays_job,
        replays.replay_day_hourly_job,
        replays.replay_trailing_totals_job,
        replays.late_arrival_impact_job,
    ],
)
def test_no_python_and_no_nested_loop_join(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.day_hourly_job(spark, sf001))
    assert "ReadSchema: struct<measurement:decimal(18,6),date_time:timestamp_ntz>" in plan
