"""Reports on single gauges against plain recounts over made-up readings.

The readings have NULL gauges, times and measurements, corrections, repeats and ties.
"""

import collections
import datetime as dt
import math
import random
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from pluvio.operators import spans
from pluvio.plans import quality, rain
from tests.fixtures import frame, reading

START = dt.datetime(2024, 3, 1)
HOUR = dt.timedelta(hours=1)
MICRO = dt.timedelta(microseconds=1)


def made_up(seed, n=400, days=4):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        t = START + dt.timedelta(minutes=5 * draw.randrange(days * 288), seconds=draw.choice([0, 0, 0, 17]))
        m = draw.choice([None, 0, 0, 0, 0, 0.2, 0.4, 1.6, 5, -0.2])
        gauge = draw.choice(["A", "A", "A", "a", "A ", None])
        received = t + dt.timedelta(seconds=draw.choice([1, 60, 7200]))
        rows.append(reading(i, m, t.isoformat() if draw.random() > 0.03 else None, gauge=gauge, received=received.isoformat()))
    return rows + rows[:40]


def by_gauge(rows):
    """Each gauge's (time, measurement) pairs in order, without those that have no time."""
    out = collections.defaultdict(list)
    for _, gauge, m, _, _, t, _ in rows:
        if t is not None:
            out[gauge].append((t, m))
    return {g: sorted(own, key=lambda r: r[0]) for g, own in out.items()}


def total(own, begin, end):
    """The sum of a gauge's measurements from ``begin`` to before ``end``."""
    return sum((m for t, m in own if begin <= t < end and m is not None), Decimal(0))


def _same(df, want):
    """Equal rows, whatever the scale of their decimals."""
    return collections.Counter(map(tuple, df.collect())) == collections.Counter(want)


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return made_up(request.param)


def test_rain_events(spark, rows):
    want = []
    for gauge, own in by_gauge(rows).items():
        events = []
        for t in [t for t, m in own if m is not None and m > 0]:
            if events and t - events[-1][1] < 6 * HOUR:
                events[-1][1] = t
            else:
                events.append([t, t])
        want += [(gauge, a, b, total(own, a, b + MICRO)) for a, b in events]
    assert len(want) > 10
    assert _same(rain.rain_events(frame(spark, rows)), want)


def test_a_gap_of_exactly_the_dry_time_parts_events_and_midnight_does_not(spark):
    times = {"1": ("2024-01-29 20:00:00", 1), "2": ("2024-01-30 01:59:59.999999", 2), "3": ("2024-01-30 05:00:00", -0.5), "4": ("2024-01-30 07:59:59.999999", 4), "5": ("2024-01-30 09:00:00", -9)}
    events = rain.rain_events(frame(spark, [reading(int(i), m, t) for i, (t, m) in times.items()])).collect()
    assert {(r.started_at.day, r.started_at.hour, r.ended_at.hour, float(r.suma)) for r in events} == {(29, 20, 1, 3.0), (30, 7, 7, 4.0)}
    assert rain.rain_events(frame(spark, [reading(1, 0, "2024-01-29 20:00:00"), reading(2, 1, None)])).isEmpty()


@pytest.mark.parametrize("durations", [rain.DURATIONS, (1, 59, 61, 150, 2000)])
def test_peak_rainfall(spark, rows, durations):
    want = []
    for gauge, own in by_gauge(rows).items():
        starts = sorted({t for t, m in own if m is not None and m > 0})
        for minutes in durations if starts else ():
            peak, at = max(((total(own, t, t + dt.timedelta(minutes=minutes)), t) for t in starts), key=lambda p: (p[0], -p[1].timestamp()))
            want.append((gauge, minutes, peak, at))
    assert _same(rain.peak_rainfall(frame(spark, rows), durations), want)


def test_peaks_are_looked_for_only_in_hours_that_can_hold_them(spark):
    hour = spans.MICROS_PER_HOUR
    # Ten hours of light rain, a shower in hour 20 that a correction halves, and one in hour 40 that is as strong.
    amounts = [(g, i * hour, Decimal(1), True) for g in ("a", None) for i in range(10)]
    amounts += [(g, at, Decimal(m), m > 0) for g in ("a", None) for at, m in [(20 * hour, 8), (21 * hour - 1, -4), (40 * hour + 5, 4)]]
    amounts += [("only corrections", 0, Decimal(-1), False)]
    # The day from hour 0 surely has 10 + 8 - 4; the one from hour 5 has 5 + 8 at most.
    found = rain.peak_hours(spark.createDataFrame(amounts, "gauge_id string, at long, total decimal(28,6), wet boolean"), [5, 1440]).collect()
    assert {(r.gauge_id, r.hour): r.minutes for r in found} == {
        (g, h): minutes for g in ("a", None) for h, minutes in {**{i: [1440] for i in range(5)}, 20: [5], 40: [5]}.items()}


def alerts(rows, level, span=HOUR):
    out = []
    for gauge, own in by_gauge(rows).items():
        sums = {t: total(own, t - span, t + MICRO) for t, _ in own}
        high = {t for t, s in sums.items() if s >= level}
        out += [(gauge, t, sums[t]) for t in high if not any(t - span <= u < t for u in high)]
    return out


def test_rain_alerts(spark, rows):
    want = alerts(rows, 3)
    assert len(want) > 10 and _same(rain.rain_alerts(frame(spark, rows), level=3), want)


def test_alert_lead_time(spark, rows):
    zones = {"A": "America/New_York"}
    want = []
    for gauge, start, suma in alerts(rows, 3):
        own = [(r[6], r[2] or 0) for r in rows if r[1] == gauge and r[5] is not None and start - HOUR <= r[5] <= start]
        raised = min(known for known, _ in own if sum(m for received, m in own if received <= known) >= 3)
        sent = start.replace(tzinfo=ZoneInfo(zones.get(gauge, "Europe/Warsaw")))
        want.append((gauge, start, suma, raised.astimezone().replace(tzinfo=None), (raised - sent).total_seconds()))
    gauges = spark.createDataFrame(list(zones.items()), "gauge_id string, time_zone string")
    assert len(want) > 10 and _same(rain.alert_lead_time(frame(spark, rows), gauges, level=3), want)


def test_spread_hourly(spark, rows):
    end = START + dt.timedelta(days=3)
    want = {}
    for gauge, own in by_gauge(rows).items():
        own = [(t, m) for t, m in own if START <= t < end]
        if gauge is None or not own:
            continue
        floor = [t.replace(minute=0, second=0) for t, _ in own]
        hours = {floor[0] + i * HOUR: 0.0 for i in range((floor[-1] - floor[0]) // HOUR + 1)}
        previous = None
        for t in sorted({t for t, _ in own}):
            fell = float(total(own, t, t + MICRO))
            if previous is None:
                hours[t.replace(minute=0, second=0)] += fell
            else:
                for hour in hours:
                    overlap = min(t, hour + HOUR) - max(previous, hour)
                    if overlap > dt.timedelta(0):
                        hours[hour] += fell * (overlap / (t - previous))
            previous = t
        want |= {(gauge, hour): mm for hour, mm in hours.items()}
    got = {(r.gauge_id, r.hour_start): r.rain_mm for r in rain.spread_hourly(frame(spark, rows), START, end).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=2e-9) for k in want)


def test_hourly_revisions_hold_what_a_report_would_have_given(spark, rows):
    got = rain.hourly_revisions(frame(spark, rows)).collect()
    utc = {r[6] for r in rows}
    for known in random.Random(5).sample(sorted(utc), 12):
        sums = collections.defaultdict(Decimal)
        for _, gauge, m, _, _, t, received in rows:
            if t is not None and received <= known:
                sums[gauge, t.replace(minute=0, second=0)] += m or 0
        at = known.astimezone().replace(tzinfo=None)
        holding = {(r.gauge_id, r.hour_start): r.suma for r in got if r.known_from <= at and (r.known_until is None or at < r.known_until)}
        assert holding == dict(sums)
    assert len(got) == len({(r.gauge_id, r.hour_start, r.known_from) for r in got})


def test_arrival_delays_across_clock_changes(spark):
    zones = {"W": "Europe/Warsaw", "N": "America/New_York"}
    gauges = spark.createDataFrame(list(zones.items()), "gauge_id string, time_zone string")
    draw = random.Random(4)
    # Both clock changes of the year, with skipped and repeated hours, and clocks that are ahead.
    times = [dt.datetime(2024, 3, 31, 1, 30) + i * dt.timedelta(minutes=13) for i in range(12)] + [dt.datetime(2024, 10, 27, 1, 30) + i * dt.timedelta(minutes=13) for i in range(12)]
    rows = []
    for gauge in ("W", "N", None, "other"):
        for t in times * 3:
            sent = t.replace(tzinfo=ZoneInfo(zones.get(gauge, "Europe/Warsaw")))
            rows.append(reading(1, None, t.isoformat(), gauge=gauge, received=(sent.astimezone(dt.timezone.utc) + dt.timedelta(seconds=draw.choice([-5, 1.5, 1.500001, 1.9, 90, 4000]))).isoformat()))
    want = set()
    for gauge in ("W", "N", None, "other"):
        zone = ZoneInfo(zones.get(gauge, "Europe/Warsaw"))
        delays = sorted((r[6] - r[5].replace(tzinfo=zone).astimezone(dt.timezone.utc)).total_seconds() for r in rows if r[1] == gauge)
        want.add((gauge, len(delays), *[delays[math.ceil(p * len(delays) / 100) - 1] for p in (50, 95, 99)]))
    assert set(map(tuple, quality.arrival_delays(frame(spark, [*rows, reading(1, 1, None)]), gauges).collect())) == want


def test_spans_that_start_and_end_on_amounts(spark):
    amounts = spark.createDataFrame([("a", 0, 1), ("a", 0, 2), ("a", spans.MICROS_PER_HOUR, 4), ("a", -5, 8), (None, 0, 16)], "k string, at long, total long")
    hour = spans.MICROS_PER_HOUR
    asked = [("a", 0, hour), ("a", 0, hour + 1), ("a", -5, 0), ("a", 1, hour), ("a", -9 * hour, 9 * hour), (None, 0, 1), ("b", 0, 9), ("a", 0, hour)]
    got = spans.totals_between(amounts, spark.createDataFrame(asked, "k string, begin long, end long"), ["k"]).collect()
    assert {tuple(r) for r in got} == {("a", 0, hour, 3), ("a", 0, hour + 1, 7), ("a", -5, 0, 8), ("a", 1, hour, 0), ("a", -9 * hour, 9 * hour, 15), (None, 0, 1, 16), ("b", 0, 9, 0)}


def test_reading_times_are_dealt_out_before_they_are_summed(spark):
    plan = rain.amounts_by_time(frame(spark, [reading(1, 2, "2024-01-01 10:00:00", gauge="a")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression")
