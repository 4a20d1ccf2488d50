"""Properties of the resampling operators on random readings, against brute force."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pluvio.operators import resample
from pluvio.operators.keys import distinct_keys
from pluvio.plans import reports
from tests.fixtures import frame, reading

ORIGIN = dt.datetime(2024, 1, 28, 22, 0)

row = st.tuples(
    st.integers(min_value=-60, max_value=24 * 60 + 60),  # minutes from ORIGIN
    st.integers(min_value=0, max_value=59_999_999),  # microseconds inside the minute
    st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=6, allow_nan=False)),
    st.sampled_from(["a", "b", None]),
)


def _rows(spec):
    out = []
    for i, (minute, micros, m, key) in enumerate(spec):
        t = ORIGIN + dt.timedelta(minutes=minute, microseconds=micros % 60_000_000)
        out.append(reading(i, m, t.isoformat(sep=" "), gauge=key))
    return out


def _brute(rows, origin, step, n, key=None, keyed=False):
    sums = {}
    for r in rows:
        t, m = r[5], r[2]
        if t is None or m is None:
            continue
        if keyed and r[1] != key:
            continue
        k = int((t - origin).total_seconds() // 60) // step
        if origin <= t < origin + dt.timedelta(minutes=step * n):
            sums[k] = sums.get(k, Decimal(0)) + m
    return [sums.get(i, Decimal(0)) for i in range(n)]


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, max_size=40), st.sampled_from([(5, 289), (15, 97), (60, 24), (7, 30)]))
def test_bucket_totals_match_brute_force(spark, spec, layout):
    step, n = layout
    rows = _rows(spec)
    df = frame(spark, rows)
    got = [r.suma for r in resample.bucket_totals(df, ORIGIN, step, n).orderBy("i").collect()]
    assert got == _brute(rows, ORIGIN, step, n)
    # Repartitioning changes nothing.
    again = [r.suma for r in resample.bucket_totals(df.repartition(7), ORIGIN, step, n).orderBy("i").collect()]
    assert again == got


@SETTINGS
@given(st.lists(row, max_size=40))
def test_keyed_series_add_up_to_the_fleet(spark, spec):
    rows = _rows(spec)
    df = frame(spark, rows)
    domain = distinct_keys(df, keys=["gauge_id"])
    keyed = resample.bucket_series(df, ORIGIN, 15, 97, ("gauge_id",), domain).collect()
    total = resample.bucket_series(df, ORIGIN, 15, 97).first()
    assert len(keyed) == len({r[1] for r in rows})
    summed = [sum(vals) for vals in zip(*[r["values"] for r in keyed])] if keyed else [0] * 97
    assert summed == total["values"]
    for r in keyed:
        assert r["values"] == _brute(rows, ORIGIN, 15, 97, r.gauge_id, keyed=True)


@SETTINGS
@given(st.lists(row, max_size=40))
def test_five_minute_slots_roll_up_to_hours(spark, spec):
    rows = _rows(spec)
    df = frame(spark, rows)
    as_of = "2024-01-29 12:00:00"
    fine = {r.date: r["values"] for r in reports.week_5min_arrays(df, as_of).collect()}
    hourly = {r.date: r["values"] for r in reports.week_hourly_arrays(df, as_of).collect()}
    assert set(fine) == set(hourly)
    for day, values in fine.items():
        assert [sum(values[h * 12 : (h + 1) * 12]) for h in range(24)] == hourly[day]


@SETTINGS
@given(st.lists(row, max_size=40), st.integers(min_value=1, max_value=600))
def test_trailing_total_is_the_unbounded_total_minus_later_rows(spark, spec, span_minutes):
    rows = _rows(spec)
    df = frame(spark, rows)
    as_of = ORIGIN + dt.timedelta(hours=12, seconds=30)
    span = dt.timedelta(minutes=span_minutes)
    unbounded = reports.total_last(df, as_of, span).first().suma
    bounded = reports.total_last(df, as_of, span, until=as_of).first().suma
    later = sum((r[2] for r in rows if r[5] is not None and r[2] is not None and r[5] > as_of), Decimal(0))
    assert bounded == unbounded - later
    expected = sum((r[2] for r in rows if r[5] is not None and r[2] is not None and r[5] >= as_of - span), Decimal(0))
    assert unbounded == expected
