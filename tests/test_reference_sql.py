"""Every report with reference SQL must equal it, on the regular tables and on the odd ones."""

import os
from importlib import resources

import pytest

from pluvio.plans import curation, events, fleet, network, quality, rain, replays, reports
from tests import oracle

JOBS = {}
for module in (reports, curation, fleet, events, quality, rain, network, replays):
    for attr in dir(module):
        if attr.endswith("_job"):
            JOBS[attr[: -len("_job")]] = getattr(module, attr)

NAMES = sorted(
    os.path.splitext(e.name)[0] for e in resources.files("pluvio.plans").joinpath("sql").iterdir() if e.name.endswith(".sql")
)
ORDERED = {"day_hourly", "events_day_hourly", "week_hourly_arrays", "week_15min_arrays", "week_15min_arrays_legacy", "events_week_hourly_arrays"}


def _job(name):
    return JOBS[name]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert oracle.diff(_job(name)(spark, sf001), sf001, oracle.reference_sql(name)) is None


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert oracle.diff(_job(name)(spark, odd), odd, oracle.reference_sql(name)) is None


@pytest.mark.parametrize("name", NAMES)
def test_session_time_zone_does_not_change_results(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        assert oracle.diff(_job(name)(spark, sf001), sf001, oracle.reference_sql(name)) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
