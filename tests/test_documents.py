"""Nested and JSON outputs checked against flat reports that have reference SQL."""

import datetime as dt
import json
from decimal import Decimal

from pluvio.plans import fleet, reports


def test_fleet_document_equals_fleet_arrays(spark, sf001):
    docs = {r.gauge_id: r.by_date for r in fleet.fleet_week_hourly_by_date_job(spark, sf001).collect()}
    arrays = fleet.fleet_week_hourly_arrays_job(spark, sf001).collect()
    assert len(arrays) == 8 * len(docs)
    for row in arrays:
        cells = docs[row.gauge_id][row.date.isoformat()]
        assert [c.hour for c in cells] == row.hours and [c.suma for c in cells] == row["values"]
        assert [c.date_time for c in cells] == [dt.datetime.combine(row.date, dt.time(h)) for h in range(24)]
