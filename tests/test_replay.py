"""The arrival-order sweep against a brute-force replay on small made-up logs."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from pluvio.operators import replay as sweeps
from pluvio.operators.replay import ENTER, EXIT, summed_between_requests
from pluvio.plans import replays
from tests.fixtures import frame, reading

UTC = dt.timezone.utc

GAUGES = T.StructType(
    [
        T.StructField("gauge_id", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("tip_mm", T.DecimalType(6, 3)),
        T.StructField("installed_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)
REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("gauge_id", T.StringType()),
    ]
)


def _gauges(spark):
    rows = [
        ("G1", "one", None, None, "UTC", "tipping", Decimal("0.2"), dt.date(2020, 1, 1), None),
        ("G2", "two", None, None, "America/New_York", "tipping", Decimal("0.2"), dt.date(2020, 1, 1), None),
    ]
    return spark.createDataFrame(rows, GAUGES)


def _readings(spark):
    rows = []
    i = 0
    # A hot gauge: many readings over several arrival days, some arriving days late.
    for day in range(3):
        for k in range(30):
            t = dt.datetime(2025, 3, 8 + day, 0, 0) + dt.timedelta(minutes=47 * k)
            late = dt.timedelta(hours=50) if k % 7 == 0 else dt.timedelta(seconds=30)
            rec = (t + late).replace(tzinfo=UTC)
            rows.append(reading(i, Decimal(k % 5) / 10, t.isoformat(sep=" "), gauge="G1", received=rec.isoformat()))
            i += 1
    rows.append(reading(i, 3, "2025-03-09 12:00:00", gauge="G2", received="2025-03-09T16:59:00+00:00"))
    rows.append(reading(i + 1, 5, "2031-01-01 00:00:00", gauge="X", received="2025-03-09T10:00:00+00:00"))
    rows.append(reading(i + 2, None, "2025-03-09 11:00:00", gauge="G1", received="2025-03-09T11:00:00+00:00"))
    rows.append(reading(i + 3, 7, None, gauge="G1", received="2025-03-09T11:00:00+00:00"))
    return rows


def _at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _requests(spark):
    rows = [
        (1, _at("2025-03-09 12:10:00"), "/lastDay", None),
        (2, _at("2025-03-10 09:00:05"), "/lastday/", "G1"),
        (3, _at("2025-03-09 17:30:00"), "/lastDay?t=1", "G2"),
        (4, _at("2025-03-10 23:59:59"), "/lastHour", None),
        (5, _at("2025-03-09 17:00:00"), "/last10Minutes/", "G2"),
        (6, _at("2025-03-10 12:00:00"), "/interval15min", "G1"),
        (7, _at("2025-03-10 12:00:00"), "/lastWeekArrays", None),
        (8, _at("2025-03-10 12:00:00"), "/lastHour/x", None),
        (9, _at("2025-03-09 10:00:00"), "/LASTHOUR", "X"),
    ]
    return spark.createDataFrame(rows, REQUESTS)


def _local(instant, zone):
    from zoneinfo import ZoneInfo

    return instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def _zone(gauge):
    return {"G1": "UTC", "G2": "America/New_York"}.get(gauge, "Europe/Warsaw")


def _visible(rows, req_at, gauge):
    for r in rows:
        if r[6] <= req_at and (gauge is None or r[1] == gauge) and r[2] is not None:
            yield r


def _answered(rows, req_at, gauge, date, begin, end):
    """Sum of visible readings of a date whose time of day lies in [begin, end) minutes."""
    return sum(
        (r[2] for r in _visible(rows, req_at, gauge) if r[5] is not None and r[5].date() == date and begin <= r[5].hour * 60 + r[5].minute < end),
        Decimal(0),
    )


def test_readings_between_requests_are_summed(spark):
    minute = 60_000_000
    at = {"quiet minute": [5, minute - 1], "busy second": [minute + 2_000_001, minute + 2_000_009], "quiet second": [minute + 7_000_000, minute + 7_999_999]}
    rows = [("a", t, kind, 0, v) for times in at.values() for t in times for kind, v in ((ENTER, 3), (EXIT, -1))]
    events = spark.createDataFrame([*rows, ("b", minute + 2_000_001, ENTER, 0, 9)], "s string, t long, kind int, chunk long, v long")
    asked = spark.createDataFrame([("a", minute + 2_000_005), ("a", minute + 2_000_005)], "s string, t long")
    got = sorted((r.s, r.t, r.kind, r.v) for r in summed_between_requests(events, asked, ["s"]).collect())
    single = [("a", t, kind, v) for t in at["busy second"] for kind, v in ((ENTER, 3), (EXIT, -1))]
    assert got == sorted([("a", 0, ENTER, 4), ("a", minute + 7_000_000, ENTER, 4), *single, ("b", minute, ENTER, 9)])


def test_replay_tells_arrivals_around_a_request_apart(spark):
    # Arrivals a microsecond to a minute before, at and after the request.
    asked = _at("2025-03-09 12:10:30.500000")
    steps = [dt.timedelta(microseconds=n) for n in (-60_000_000, -1_000_000, -500_000, -1, 0, 1, 499_999, 500_000, 60_000_000)]
    rows = [reading(i, 2**i, "2025-03-09 12:01:00", gauge="G1", received=(asked + step).isoformat()) for i, step in enumerate(steps)]
    logged = spark.createDataFrame([(1, asked, "/lastDay", "G1"), (2, asked, "/lastHour", "G1")], REQUESTS)
    hours = replays.replay_day_hourly(frame(spark, rows), logged, _gauges(spark)).where("suma > 0").collect()
    assert [(r.request_id, r.hour, r.suma) for r in hours] == [(1, "12:00:00", 31)]
    assert [r.suma for r in replays.replay_trailing_totals(frame(spark, rows), logged, _gauges(spark)).collect()] == [31]


@pytest.fixture(scope="module")
def inputs(spark):
    return frame(spark, _readings(spark)), _requests(spark), _gauges(spark)


def test_day_hourly_replay(spark, inputs):
    readings, requests, gauges = inputs
    got = {(r.request_id, r.date_time): r.suma for r in replays.replay_day_hourly(readings, requests, gauges).collect()}
    rows = _readings(spark)
    want = {}
    for rid, req_at, route, gauge in _requests(spark).collect():
        if rid not in (1, 2, 3):
            continue
        req_at = req_at.replace(tzinfo=UTC) if req_at.tzinfo is None else req_at
        as_of = _local(req_at, _zone(gauge))
        h = as_of.replace(minute=0, second=0, microsecond=0)
        for k in range(24):
            start = h - dt.timedelta(hours=23 - k)
            want[(rid, start)] = sum(
                (r[2] for r in _visible(rows, req_at, gauge) if r[5] is not None and start <= r[5] < start + dt.timedelta(hours=1)),
                Decimal(0),
            )
    assert got == want


def test_trailing_replay(spark, inputs):
    readings, requests, gauges = inputs
    got = {r.request_id: (r.span_minutes, r.suma) for r in replays.replay_trailing_totals(readings, requests, gauges).collect()}
    rows = _readings(spark)
    want = {}
    for rid, req_at, route, gauge in _requests(spark).collect():
        span = {4: 60, 5: 10, 9: 60}.get(rid)
        if span is None:
            continue
        req_at = req_at.replace(tzinfo=UTC) if req_at.tzinfo is None else req_at
        as_of = _local(req_at, _zone(gauge))
        lo = as_of - dt.timedelta(minutes=span)
        want[rid] = (span, sum((r[2] for r in _visible(rows, req_at, gauge) if r[5] is not None and r[5] >= lo), Decimal(0)))
    assert got == want
    assert got[9][1] == 5  # a far-future reading counts once received


def test_trailing_replay_while_clocks_go_back(spark):
    # Warsaw clocks go from 03:00 back to 02:00 at 01:00 UTC.
    begin = _at("2025-10-25 23:00:00")
    rows = []
    for i in range(60):
        received = begin + dt.timedelta(minutes=5 * i)
        stamped = _local(received, "Europe/Warsaw") - dt.timedelta(minutes=7 * (i % 4))
        rows.append(reading(i, i + 1, stamped.isoformat(sep=" "), gauge="W", received=received.isoformat()))
    logged = [
        (n, begin + dt.timedelta(minutes=5 * n), "/lastHour" if n % 2 else "/last10Minutes", "W" if n % 3 else None) for n in range(60)
    ]
    sums = replays.replay_trailing_totals(frame(spark, rows), spark.createDataFrame(logged, REQUESTS), _gauges(spark))
    want = {}
    for rid, req_at, route, gauge in logged:
        lo = _local(req_at, "Europe/Warsaw") - dt.timedelta(minutes=60 if route == "/lastHour" else 10)
        want[rid] = sum(r[2] for r in _visible(rows, req_at, gauge) if r[5] >= lo)
    assert {r.request_id: r.suma for r in sums.collect()} == want


def test_rolling_replay_and_week_replay_shapes(spark, inputs):
    readings, requests, gauges = inputs
    rolling = replays.replay_rolling(readings, requests, gauges).collect()
    assert [r.request_id for r in rolling] == [6] and len(rolling[0]["values"]) == 97
    rows = _readings(spark)
    req_at = dt.datetime(2025, 3, 10, 12, tzinfo=UTC)
    m = dt.datetime(2025, 3, 10, 12)
    want = []
    for i in range(97):
        s = m - dt.timedelta(hours=24) + dt.timedelta(minutes=15 * i)
        want.append(sum((r[2] for r in _visible(rows, req_at, "G1") if r[5] is not None and s <= r[5].replace(second=0, microsecond=0) < s + dt.timedelta(minutes=15)), Decimal(0)))
    assert rolling[0]["values"] == want
    week = replays.replay_week_hourly_arrays(readings, requests, gauges).collect()
    assert sorted(r.date for r in week) == [dt.date(2025, 3, d) for d in range(3, 11)]
    for r in week:
        assert r["values"] == [_answered(rows, req_at, None, r.date, 60 * h, 60 * h + 60) for h in range(24)]
    assert sum(sum(r["values"]) for r in week) > 0


def test_late_arrivals(spark, inputs):
    readings, requests, gauges = inputs
    out = replays.late_arrival_impact(readings, requests, gauges).collect()
    rows, want = _readings(spark), {}
    for rid, req_at, gauge in ((1, _at("2025-03-09 12:10:00"), None), (2, _at("2025-03-10 09:00:05"), "G1"), (3, _at("2025-03-09 17:30:00"), "G2")):
        last = _local(req_at, _zone(gauge)).replace(minute=0, second=0)
        for start in (last - dt.timedelta(hours=k) for k in range(24)):
            begin = 60 * start.hour
            answered, current = (_answered(rows, seen, gauge, start.date(), begin, begin + 60) for seen in (req_at, _at("2099-01-01")))
            if answered != current:
                want[(rid, start)] = (answered, current, current - answered)
    assert want and {(r.request_id, r.date_time): (r.answered, r.current, r.missed) for r in out} == want


def test_week_document_replay_matches_week_arrays(spark, inputs):
    readings, requests, gauges = inputs
    logged = requests.union(spark.createDataFrame([(10, _at("2025-03-10 12:00:00"), "/lastWeek", "G1")], REQUESTS))
    docs = {r.request_id: r.by_date for r in replays.replay_week_hourly_by_date(readings, logged, gauges).collect()}
    arrays = replays.replay_week_arrays(readings, logged, gauges, "/lastWeek", 60, "full").collect()
    assert set(docs) == {10}
    for row in arrays:
        cells = docs[row.request_id][row.date.isoformat()]
        assert [c.hour for c in cells] == row.hours and [c.suma for c in cells] == row["values"]
        assert all(c.date == row.date for c in cells)


def test_five_minute_week_replay_uses_the_route_layout(spark, inputs):
    readings, requests, gauges = inputs
    logged = requests.union(spark.createDataFrame([(11, _at("2025-03-10 12:00:00"), "/lastWeekArrays5min", None)], REQUESTS))
    rows = replays.replay_week_5min_arrays(readings, logged, gauges).collect()
    assert len(rows) == 8 and all(len(r.hours) == 277 and r["values"][-1] == 0 for r in rows)
    full = replays.replay_week_arrays(readings, logged, gauges, "/lastWeekArrays5min", 5, "full").collect()
    stored, req_at = _readings(spark), _at("2025-03-10 12:00:00")
    assert sum(sum(r["values"]) for r in full) > 0
    for r in full:
        assert r["values"] == [_answered(stored, req_at, None, r.date, 5 * k, 5 * k + 5) for k in range(288)]


@pytest.mark.parametrize("keys", [1, 2**20])
def test_sums_moved_towards_requests_stay_on_their_side(spark, monkeypatch, keys):
    # With a single key all blocks look alike, which may only cost rows.
    monkeypatch.setattr(sweeps, "BLOCK_KEYS", keys)
    hour, rng = 3_600_000_000, random.Random(5)
    asked = [(s, t) for s in "ab" for t in (0, hour - 1, hour, 2 * hour + 60_000_000, 2 * hour + 60_000_007, *(rng.randrange(4 * hour) for _ in range(9)))]
    near = [(s, t + d, 1) for s, t in asked for d in (-1, 0, 1, 20_000, 1_000_000)]
    events = near + [(rng.choice("abc"), rng.randrange(4 * hour), rng.randrange(-9, 99)) for _ in range(3000)]
    requests = spark.createDataFrame(asked, "s string, t long")
    moved = sweeps.summed_towards_requests(spark.createDataFrame(events, "s string, t long, v long"), requests, ["s"]).collect()
    for s, t in asked:
        assert sum(m.v for m in moved if m.s == s and m.t <= t) == sum(v for k, at, v in events if k == s and at <= t)
    assert {s: sum(m.v for m in moved if m.s == s and m.t // hour == 1) for s in "abc"} == {
        s: sum(v for k, at, v in events if k == s and at // hour == 1) for s in "abc"
    }


def test_trailing_replay_sorts_no_more_rows_for_more_readings(spark, monkeypatch):
    # Other gauges are asked about in every minute, G1 only twice.
    begin, swept = _at("2025-03-09 10:00:00"), []
    logged = [(n, begin + dt.timedelta(minutes=n, seconds=30), "/lastHour", "G1" if n in (50, 100) else f"X{n}") for n in range(120)]
    sweep = sweeps.running_sums_at_markers
    monkeypatch.setattr(sweeps, "running_sums_at_markers", lambda events, *rest: swept.append(events.count()) or sweep(events, *rest))
    for every in (20, 4):
        times = [begin + dt.timedelta(seconds=s) for s in range(0, 7200, every)]
        rows = [reading(i, 1, t.replace(tzinfo=None).isoformat(sep=" "), gauge="G1", received=t.isoformat()) for i, t in enumerate(times)]
        sums = replays.replay_trailing_totals(frame(spark, rows), spark.createDataFrame(logged, REQUESTS), _gauges(spark))
        got = {r.request_id: r.suma for r in sums.where("suma > 0").collect()}
        assert got == {n: sum(at - dt.timedelta(hours=1) <= t <= at for t in times) for n, at, _, gauge in logged if gauge == "G1"}
    assert swept[1] <= swept[0] + 2 and swept[0] < 20
