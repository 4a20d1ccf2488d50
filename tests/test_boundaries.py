"""Boundary, empty and keyed inputs with hand-derived expectations."""

import datetime as dt
from decimal import Decimal

import pytest

from pluvio.operators.keys import distinct_keys
from pluvio.plans import reports
from tests.fixtures import AS_OF, BOUNDARY_ROWS, frame, reading


@pytest.fixture(scope="module")
def readings(spark):
    return frame(spark, BOUNDARY_ROWS).cache()


def _total(rows, col="suma"):
    return sum(r[col] for r in rows)


def _nonzero(hours, values):
    return {h: v for h, v in zip(hours, values) if v != 0}


def test_trailing_totals(readings):
    assert reports.total_last_hour(readings, AS_OF).first().suma == Decimal(111)
    assert reports.total_last_hour(readings, AS_OF, until=AS_OF).first().suma == Decimal(15)
    assert reports.total_last_10min(readings, AS_OF).first().suma == Decimal(99)
    assert reports.total_last_10min(readings, AS_OF, until=AS_OF).first().suma == Decimal(3)


def test_day_hourly(readings):
    rows = reports.day_hourly(readings, AS_OF).collect()
    assert len(rows) == 24
    assert rows[0].date_time == dt.datetime(2024, 1, 28, 15) and rows[-1].date_time == dt.datetime(2024, 1, 29, 14)
    assert [r.date_time for r in rows] == sorted(r.date_time for r in rows)
    got = {r.date_time: r.suma for r in rows if r.suma != 0}
    assert got == {
        dt.datetime(2024, 1, 28, 15): 128,
        dt.datetime(2024, 1, 29, 11): Decimal("-0.5"),
        dt.datetime(2024, 1, 29, 12): 32768,
        dt.datetime(2024, 1, 29, 13): 24,
        dt.datetime(2024, 1, 29, 14): 39,
    }
    assert _total(rows) == Decimal("32958.5")
    packed = reports.day_hourly_arrays(readings, AS_OF).first()
    assert packed.temp == 0.0
    assert packed.hours == [r.hour for r in rows] and packed.values == [r.suma for r in rows]


def test_rolling(readings):
    r15 = reports.rolling_15min_arrays(readings, AS_OF).first()
    assert len(r15.hours) == 97 and r15.hours[0] == "14:37:00" and r15.hours[-1] == "14:37:00"
    assert sum(r15.values) == Decimal("33214.5")
    assert r15.values[0] == 256 and r15.values[1] == 128 and r15.values[-1] == 33
    r5 = reports.rolling_5min_arrays(readings, AS_OF).first()
    assert len(r5.values) == 289 and sum(r5.values) == Decimal("33182.5")
    assert r5.values[0] == 256 and r5.values[-1] == 1


def test_weekly_grids(readings):
    hourly = {r.date: r for r in reports.week_hourly_arrays(readings, AS_OF).collect()}
    assert len(hourly) == 8 and min(hourly) == dt.date(2024, 1, 22) and max(hourly) == dt.date(2024, 1, 29)
    assert sum(sum(r.values) for r in hourly.values()) == Decimal("30654.5")
    assert _nonzero(hourly[dt.date(2024, 1, 25)].hours, hourly[dt.date(2024, 1, 25)].values) == {"00:00:00": 4096, "23:00:00": 8192}
    assert _nonzero(hourly[dt.date(2024, 1, 26)].hours, hourly[dt.date(2024, 1, 26)].values) == {"08:00:00": 16384}
    full = {r.date: r for r in reports.week_5min_arrays(readings, AS_OF, "full").collect()}
    assert all(len(r.values) == 288 for r in full.values())
    assert sum(sum(r.values) for r in full.values()) == Decimal("30654.5")
    assert _nonzero(full[dt.date(2024, 1, 25)].hours, full[dt.date(2024, 1, 25)].values) == {"00:30:00": 4096, "23:55:00": 8192}
    legacy = {r.date: r for r in reports.week_5min_arrays(readings, AS_OF, "legacy").collect()}
    assert all(len(r.values) == 277 and r.hours[:2] == ["00:00:00", "01:00:00"] for r in legacy.values())
    assert all(r.values[-1] == 0 for r in legacy.values())
    assert sum(sum(r.values) for r in legacy.values()) == Decimal("18366.5")
    q15 = reports.week_15min_arrays(readings, AS_OF, "legacy").collect()
    assert [r.date for r in q15] == sorted((r.date for r in q15), reverse=True)
    assert all(len(r.values) == 93 for r in q15)


def test_week_by_date(readings):
    doc = reports.week_hourly_by_date(readings, AS_OF).first().by_date
    assert sorted(doc) == [f"2024-01-{d}" for d in range(22, 30)]
    cells = doc["2024-01-26"]
    assert [c.hour for c in cells] == [f"{h:02d}:00:00" for h in range(24)]
    assert cells[8].suma == 16384 and cells[8].date_time == dt.datetime(2024, 1, 26, 8)


def test_empty_input(spark):
    empty = frame(spark, [])
    assert reports.total_last_hour(empty, AS_OF).collect()[0].suma == 0
    assert [r.suma for r in reports.day_hourly(empty, AS_OF).collect()] == [0] * 24
    assert reports.rolling_5min_arrays(empty, AS_OF).first()["values"] == [0] * 289
    assert len(reports.week_5min_arrays(empty, AS_OF).collect()) == 8
    assert reports.all_readings(empty).count() == 0


def test_keyed_domain_keeps_silent_and_null_keys(spark):
    rows = [
        reading(1, 1, "2024-01-29 10:00:00", gauge="a"),
        reading(2, 2, "2024-01-29 11:00:00", gauge=None),
        reading(3, 4, "2024-01-29 11:30:00", gauge=None),
        reading(4, 8, "2024-01-20 10:00:00", gauge="b"),
    ]
    df = frame(spark, rows)
    domain = distinct_keys(df, keys=["gauge_id"])
    out = reports.day_hourly(df, AS_OF, ("gauge_id",), domain).collect()
    assert len(out) == 72
    by_key = {}
    for r in out:
        by_key.setdefault(r.gauge_id, []).append(r.suma)
    assert sum(by_key["b"]) == 0 and sum(by_key["a"]) == 1 and sum(by_key[None]) == 6


def test_dst_day_is_the_same_in_any_session_zone(spark):
    rows = [reading(1, 1, "2024-03-31 02:30:00")]
    df = frame(spark, rows)
    results = []
    for zone in ("UTC", "Europe/Warsaw"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(sorted((r.date, tuple(r.hours), tuple(r.values)) for r in reports.week_hourly_arrays(df, "2024-04-01 12:00:00").collect()))
            results.append(reports.day_hourly(df, "2024-03-31 12:00:00").collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[2] and results[1] == results[3]
    day = [r for r in results[0] if r[0] == dt.date(2024, 3, 31)][0]
    assert len(set(day[1])) == 24 and day[2][2] == 1
    assert [r.suma for r in results[1] if r.hour == "02:00:00"] == [1]
