"""Arrays of visible sums against a plain recount over made-up readings."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from pluvio.operators.grid_sweep import visible_grids
from pluvio.plans import replays
from tests.fixtures import frame, reading
from tests.test_replay import REQUESTS, _gauges

START = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)


def test_requests_read_the_sums_of_their_own_grid_as_they_stood(spark):
    rng = random.Random(5)
    most = Decimal("999999999999.999999")
    amounts = [most, -most, Decimal("0.000001"), Decimal("-0.2"), Decimal("4294.967296"), None]
    when = lambda: START + dt.timedelta(seconds=rng.randrange(3600), microseconds=rng.randrange(3))
    readings = [(rng.choice("abc"), rng.randrange(6), when(), rng.choice(amounts)) for _ in range(9000)]
    asks = [(i, rng.choice("abcd"), when(), rng.randrange(-4, 7)) for i in range(300)]
    rows = spark.createDataFrame(readings, "gauge string, slot int, received_at timestamp, measurement decimal(18,6)")
    markers = spark.createDataFrame(asks, "id int, gauge string, requested_at timestamp, first int").withColumn("tag", F.struct("id"))
    asked = markers.select(F.unix_micros("requested_at").alias("t"))
    found = {r.tag.id: r.sums for r in visible_grids(rows, markers, ["gauge"], asked, 6, step=2, count=3).collect()}
    for i, gauge, t, first in asks:
        slots = defaultdict(Decimal)
        for g, slot, received, amount in readings:
            if g == gauge and received <= t:
                slots[slot] += amount or 0
        assert found[i] == [sum(slots[first + 2 * k + j] for j in (0, 1)) for k in range(3)]


def test_a_request_is_one_row_a_day_until_its_values_are_packed(spark):
    rows = frame(spark, [reading(1, 2, "2025-03-09 10:01:00", gauge="G1", received="2025-03-09T10:01:00+00:00")])
    for route, replay in (("/lastWeekArrays5min", replays.replay_week_5min_arrays), ("/interval15min", replays.replay_rolling)):
        asked = spark.createDataFrame([(1, START + dt.timedelta(hours=11), route, "G1")], REQUESTS)
        plan = replay(rows, asked, _gauges(spark))._jdf.queryExecution().optimizedPlan()
        assert "MapInArrow" in plan.toString() and "Window" not in plan.toString()
