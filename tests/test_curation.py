"""The curated table and the alert stream on made-up readings."""

import datetime as dt
import itertools
import os

from pluvio.plans import curation, rain
from pluvio.session import new_work_dir
from pluvio.streaming import alerts, jobs
from tests.fixtures import READING_SCHEMA, frame, reading
from tests.test_rain import made_up

OLD = dt.date(2020, 1, 1)
REGISTRY = [("RG-1", "America/New_York", OLD, None), ("rg-2", "UTC", OLD, dt.date(2024, 1, 28)), ("Rg-2", "UTC", OLD, None), ("RG-Ł", "UTC", dt.date(2024, 1, 29), None)]


def test_curated_readings(spark):
    at = "2024-01-29 10:00:00"
    rows = [
        reading(1, 1, at, gauge="RG-1", received="2024-01-29 15:00:00"),
        reading(1, 1, at, gauge=" rg-1 ", received="2024-01-29 14:59:00"),  # the same gauge, and earlier
        reading(2, 1, at, gauge="RG-2"),  # two gauges are alike
        reading(3, 1, at, gauge="rg-2"),  # exactly one of them, retired the day before
        reading(4, 1, at, gauge="\tRG-1"),  # a tab is no blank
        reading(5, 1, at, gauge="rg-Ł"),
        reading(6, 1, at, gauge="rg-ł"),  # only A-Z are folded
        reading(7, None, None, gauge="RG-1"),
        reading(8, -1, "2024-01-29 11:00:00", gauge="RG-1", received="2024-01-29 15:00:00"),  # one hour ahead exactly
        reading(9, 1, "2024-01-29 11:00:00.000001", gauge="RG-1", received="2024-01-29 15:00:00"),
        reading(None, None, None, gauge=None, received="2024-01-29 15:00:00"),
        reading(None, None, None, gauge=None, received="2024-01-29 16:00:00"),
    ]
    registry = spark.createDataFrame(REGISTRY, "gauge_id string, time_zone string, installed_on date, retired_on date")
    path = new_work_dir(spark, "curated-test")
    curation.write_curated(curation.curated_readings(frame(spark, rows), registry), path)
    got = {r.id: r for r in curation.read_curated(spark, path).collect()}
    assert {i: (r.gauge_id, r.copies, r.problem) for i, r in got.items()} == {
        1: ("RG-1", 2, None), 2: ("RG-2", 1, "unknown_gauge"), 3: ("rg-2", 1, "out_of_service"), 4: ("\tRG-1", 1, "unknown_gauge"),
        5: ("RG-Ł", 1, None), 6: ("rg-ł", 1, "unknown_gauge"), 7: ("RG-1", 1, "no_time"), 8: ("RG-1", 1, None), 9: ("RG-1", 1, "future"),
        None: (None, 2, "unknown_gauge")}
    assert got[1].received_at == dt.datetime(2024, 1, 29, 14, 59)
    usable, apart = (curation.read_curated(spark, path, kind) for kind in (curation.READINGS, curation.QUARANTINE))
    assert {r.id for r in usable.collect()} == {1, 5, 8} and apart.count() == len(got) - 3


def _same(df, other):
    return df.exceptAll(other).isEmpty() and other.exceptAll(df).isEmpty()


def test_alerts_do_not_depend_on_the_order_of_arrival(spark):
    rows = made_up(3, n=240, days=3)
    want = rain.rain_alerts(frame(spark, rows), level=3)
    assert want.count() > 5
    parts = [[r for i, r in enumerate(rows) if i % 3 == part] for part in range(3)]
    for order in list(itertools.permutations(range(3)))[::3]:
        path = new_work_dir(spark, "alerts-test")
        for batch, part in enumerate(order):
            alerts.update_alerts(frame(spark, parts[part]), batch, path, level=3)
        # The stop came after writing and before the batch was marked as done, so it runs again.
        alerts.update_alerts(frame(spark, parts[order[-1]]), 2, path, level=3)
        assert _same(alerts.read_rain_alerts(spark, path), want)


def test_a_late_reading_withdraws_an_alert_and_a_stopped_stream_goes_on(spark):
    work = new_work_dir(spark, "alerts-stream")
    feed, out, checkpoint = (os.path.join(work, n) for n in ("feed", "out", "checkpoint"))

    def send(name, rows):
        frame(spark, rows).write.parquet(os.path.join(feed, name))
        alerts.start_rain_alerts(jobs.parquet_stream(spark, feed, READING_SCHEMA), out, checkpoint).awaitTermination()
        return {(r.started_at.day, r.started_at.hour, float(r.suma)) for r in alerts.read_rain_alerts(spark, out).collect()}

    assert send("a", [reading(1, 12, "2024-01-29 23:30:00")]) == {(29, 23, 12.0)}
    assert send("b", [reading(2, 11, "2024-01-30 00:15:00"), reading(3, 1, None)]) == {(29, 23, 12.0)}
    # A correction makes the first alert void, so that the second one starts by itself.
    assert send("c", [reading(4, -9, "2024-01-29 23:15:00")]) == {(30, 0, 14.0)}
    assert send("d", [reading(5, -9, "2024-01-30 00:15:00")]) == set()
