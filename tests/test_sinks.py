"""Writers: append-only partitioned storage, quarantine, JSON round trips."""

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pluvio.session import new_work_dir
from pluvio.sources import sinks
from tests.fixtures import BOUNDARY_ROWS, frame


def test_append_keeps_every_row_and_doubles_on_repeat(spark):
    df = frame(spark, BOUNDARY_ROWS)
    path = os.path.join(new_work_dir(spark, "test-append"), "readings")
    sinks.append_readings(df, path)
    once = sinks.read_stored_readings(spark, path)
    assert sorted(map(tuple, once.drop("event_day").collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert once.where(F.col("date_time").isNull()).where(F.col("event_day").isNull()).count() == 1
    sinks.append_readings(df, path)
    assert sinks.read_stored_readings(spark, path).count() == 2 * len(BOUNDARY_ROWS)
    folders = os.listdir(path)
    assert any(f.startswith("event_day=") for f in folders)
    assert "event_day=__HIVE_DEFAULT_PARTITION__" in folders


def test_stored_partitions_prune(spark):
    df = frame(spark, BOUNDARY_ROWS)
    path = os.path.join(new_work_dir(spark, "test-prune"), "readings")
    sinks.append_readings(df, path)
    from pluvio.plans import reports

    plan = reports.day_hourly(sinks.read_stored_readings(spark, path), "2024-01-29 14:37:30")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan


def test_json_export_round_trip(spark):
    df = frame(spark, BOUNDARY_ROWS)
    lines = [json.loads(r.json) for r in sinks.readings_as_json(df).collect()]
    assert all(set(d) == {"id", "gauge_id", "measurement", "date", "time", "date_time", "received_at"} for d in lines)
    by_id = {}
    for d in lines:
        by_id.setdefault(d["id"], d)
    assert by_id[3]["date_time"] == "2024-01-29T14:27:29.999999"
    assert by_id[16]["date_time"] is None and by_id[15]["measurement"] is None
    assert by_id[18]["measurement"] == -0.25
    assert by_id[1]["received_at"].endswith("Z")
    back = {d["id"]: Decimal(str(d["measurement"])) for d in lines if d["measurement"] is not None}
    assert back[14] == 8192
