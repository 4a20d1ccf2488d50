"""A hot gauge holding a third of all rows: results stay exact and the plans split the work."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from pluvio.operators.keys import distinct_keys
from pluvio.plans import replays, reports
from tests.fixtures import frame, reading

AS_OF = "2025-03-10 12:00:00"


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    start = dt.datetime(2025, 3, 9, 12)
    for i in range(3000):
        gauge = "HOT" if i % 3 == 0 else f"G{rnd.randrange(40):02d}"
        t = start + dt.timedelta(seconds=rnd.randrange(24 * 3600))
        late = dt.timedelta(hours=rnd.choice([0, 0, 0, 3, 30]))
        rec = (t + late + dt.timedelta(seconds=5)).replace(tzinfo=dt.timezone.utc)
        rows.append(reading(i, Decimal(rnd.randrange(0, 50)) / 10, t.isoformat(sep=" "), gauge=gauge, received=rec.isoformat()))
    return rows


def test_fleet_day_hourly_is_exact_with_a_hot_gauge(spark, skewed):
    df = frame(spark, skewed).repartition(6)
    out = reports.day_hourly(df, AS_OF, ("gauge_id",), distinct_keys(df, keys=["gauge_id"])).collect()
    got = {}
    for r in out:
        got[r.gauge_id] = got.get(r.gauge_id, Decimal(0)) + r.suma
    lo, hi = dt.datetime(2025, 3, 9, 13), dt.datetime(2025, 3, 10, 13)
    want = {}
    for r in skewed:
        want.setdefault(r[1], Decimal(0))
        if lo <= r[5] < hi:
            want[r[1]] += r[2]
    assert got == want
    assert sum(1 for r in skewed if r[1] == "HOT") == 1000


def test_replay_sweep_is_split_by_arrival_hour(spark, skewed):
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()), T.StructField("route", T.StringType()), T.StructField("gauge_id", T.StringType())]
    )
    at = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame([(1, at, "/lastDay", "HOT"), (2, at, "/lastDay", None)], schema)
    gauges = spark.createDataFrame([], "gauge_id string, time_zone string")
    out = replays.replay_day_hourly(frame(spark, skewed), requests, gauges)
    rows = out.collect()
    assert len(rows) == 48
    # No registry entry: both requests use the fleet zone, Europe/Warsaw (UTC+1 on this date).
    lo, hi = dt.datetime(2025, 3, 9, 14), dt.datetime(2025, 3, 10, 14)
    assert min(r.date_time for r in rows) == lo
    for rid, gauge in ((1, "HOT"), (2, None)):
        total = sum(r.suma for r in rows if r.request_id == rid)
        want = sum(
            (r[2] for r in skewed if (gauge is None or r[1] == gauge) and r[6] <= at and lo <= r[5] < hi),
            Decimal(0),
        )
        assert total == want


def test_sweep_shuffle_includes_the_chunk(spark, skewed):
    from pluvio.operators.replay import running_sums_at_markers
    from pyspark.sql import functions as F

    events = frame(spark, skewed).select(
        F.col("gauge_id").alias("grp"), F.col("received_at").alias("t"), F.lit(0).alias("kind"),
        F.floor(F.unix_micros("received_at") / 3_600_000_000).cast("long").alias("chunk"), F.col("measurement").alias("v"),
    )
    markers = events.limit(3).select("grp", "t", "chunk", F.struct(F.lit(1).alias("id")).alias("tag"))
    captured = []
    original = type(events).checkpoint

    def spy(self, eager=True):
        captured.append(self._jdf.queryExecution().executedPlan().toString())
        return original(self, eager)

    type(events).checkpoint = spy
    try:
        running_sums_at_markers(events, markers, ["grp"]).collect()
    finally:
        type(events).checkpoint = original
    assert any("hashpartitioning(grp" in p and "chunk" in p.split("hashpartitioning(grp", 1)[1].split(")")[0] for p in captured)
