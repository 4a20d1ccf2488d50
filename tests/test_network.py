"""Reports over neighbouring gauges, on made-up gauges and readings."""

import datetime as dt
import math
import random

import pytest

from pluvio.operators.components import connected_components
from pluvio.operators.nearby import nearest, within_reach
from pluvio.plans import network
from tests.fixtures import frame, reading

DAY = dt.date(2024, 1, 1)


def km(a, b):
    """Great-circle distance through the angle between two unit vectors."""
    u, v = ([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)] for lat, lon in (map(math.radians, p) for p in (a, b)))
    cross = [u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0]]
    return 6371 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v, strict=True)))


def scattered(seed, n):
    """Positions in a small region, in a dense spot, at one point, across the date line and at the poles."""
    draw = random.Random(seed)
    region = [(draw.uniform(49, 55), draw.uniform(14, 24)) for _ in range(n)]
    spot = [(52 + draw.uniform(0, 0.001), 20 + draw.uniform(0, 0.001)) for _ in range(n // 4)]
    far = [(draw.uniform(-1, 1), draw.choice([179.9, -179.9])) for _ in range(6)] + [(90.0, 0.0), (89.9, 120.0), (-90.0, 5.0)]
    return {i: p for i, p in enumerate(region + spot + [(50.0, 15.0)] * 9 + far)}


def positions(spark, where):
    return spark.createDataFrame([(i, *p) for i, p in where.items()], "id long, latitude double, longitude double")


@pytest.mark.parametrize(("n", "k"), [(60, 5), (60, 1), (0, 30), (12, 100)])
def test_nearest_equals_comparing_all(spark, n, k):
    where = scattered(n, n)
    got = {(r.id, r.rank): (r.place, r.km) for r in nearest(positions(spark, where), positions(spark, where), k, others_only=True).collect()}
    for i, p in where.items():
        order = sorted((round(km(p, q), 6), j) for j, q in where.items() if j != i)[:k]
        assert [got[i, rank][0] for rank in range(1, len(order) + 1)] == [j for _, j in order]
        assert all(abs(got[i, rank + 1][1] - d) < 1e-5 for rank, (d, _) in enumerate(order))
    assert len(got) == len(where) * min(k, len(where) - 1)


@pytest.mark.parametrize("reach", [0.05, 40, 700, 25000])
def test_pairs_within_reach(spark, reach):
    where = scattered(3, 40)
    got = {(r.id, r.place) for r in within_reach(positions(spark, where), reach).collect()}
    assert got == {(i, j) for i, p in where.items() for j, q in where.items() if i != j and km(p, q) <= reach}


def gauges(spark, where, zone="UTC"):
    rows = [(g, *(p or (None, 20.0)), zone) for g, p in where.items()]
    return spark.createDataFrame(rows, "gauge_id string, latitude double, longitude double, time_zone string")


LINE = {f"g{i}": (50.0 + i / 10, 20.0) for i in range(8)}


def test_neighbours_that_do_not_report_are_not_replaced(spark):
    rows = [reading(1, i, "2024-01-01 10:00:00", gauge=f"g{i}") for i in range(5)] + [reading(1, None, "2024-01-01 10:00:00", gauge="g5"), reading(2, 3, "2024-01-01 11:00:00", gauge="g0")]
    rows += [reading(1, 1, "2024-01-02 00:00:00", gauge="g7"), reading(1, 1, "2024-01-01 10:00:00", gauge="nowhere"), reading(1, 1, "2024-01-01 10:00:00", gauge=None)]
    got = network.neighbour_comparison(frame(spark, rows), gauges(spark, LINE | {"nowhere": None}), DAY, DAY + dt.timedelta(days=1), k=2).collect()
    assert {(r.gauge_id, r.day.day): (float(r.suma), r.neighbours, r.neighbour_median) for r in got} == {
        ("g0", 1): (3, 2, 1.5), ("g1", 1): (1, 2, 2.5), ("g2", 1): (2, 2, 2.0), ("g3", 1): (3, 2, 3.0), ("g4", 1): (4, 1, 3.0), ("g7", 2): (1, 0, None)}


def test_a_planted_change_of_scale_is_found_on_its_day(spark):
    draw = random.Random(9)
    rows = []
    for day in range(28):
        rain = draw.choice([2, 5, 9])
        for g in LINE:
            scale = 0.4 if g == "g3" and day >= 17 else 1
            rows.append(reading(1, round(rain * scale * draw.uniform(0.9, 1.1), 3), f"2024-01-{day + 1:02} 10:00:00", gauge=g))
    got = {r.gauge_id: r for r in network.gauge_drift(frame(spark, rows), gauges(spark, LINE), DAY, dt.date(2024, 1, 28)).collect()}
    assert got["g3"].changed_on == dt.date(2024, 1, 18) and got["g3"].shift == -17 * 11 and got["g3"].p_value < 0.001
    assert all(r.p_value > 0.01 for g, r in got.items() if g != "g3") and len(got) == 8


def test_map_takes_a_gauges_own_total_at_its_position(spark):
    where = {"a": (50.0, 20.0), "b": (50.0, 20.0), "c": (50.2, 20.0), "silent": (50.1, 20.0)}
    rows = [reading(1, m, "2024-01-01 12:00:00", gauge=g) for g, m in (("a", 1), ("b", 4), ("c", 7))]
    area = {"south": "50.0", "north": "50.2", "west": "20.0", "east": "20.0"}
    got = network.rainfall_map(frame(spark, rows), gauges(spark, where), "2024-01-02 12:00:00", **area).collect()
    cells = {str(r.latitude): r.rain_mm for r in got}
    assert cells["50.0"] == 2.5 and cells["50.2"] == 7 and cells["50.1"] == pytest.approx(4)
    nothing = network.rainfall_map(frame(spark, rows), gauges(spark, where), "2024-02-01 12:00:00", **area).collect()
    assert len(nothing) == 3 and all(r.rain_mm is None for r in nothing)


def test_planted_storms_come_back_whole_and_apart(spark):
    where = {f"s{i}": (50.0, 15.0 + i / 2) for i in range(10)} | {"far": (54.0, 15.0), "nowhere": None}
    # Made-up storm: it moves east by a gauge an hour, about 36 km; another one rains at the same time far away.
    rows = [reading(1, 3, f"2024-01-01 {10 + i}:30:00", gauge=f"s{i}") for i in range(10)]
    rows += [reading(1, 1, "2024-01-01 10:10:00", gauge="far"), reading(1, 1, "2024-01-01 10:59:59", gauge="far"), reading(1, 9, "2024-01-01 10:00:00", gauge="nowhere")]
    # After a dry hour the same gauge starts a new storm; too little rain links nothing.
    rows += [reading(1, 2, "2024-01-01 21:00:00", gauge="s9"), reading(1, 1.9, "2024-01-01 20:00:00", gauge="s9")]
    got = network.storms(frame(spark, rows), gauges(spark, where)).collect()
    assert {(r.gauge_id, r.started_at.hour, r.ended_at.hour, r.gauges, float(r.suma)) for r in got} == {
        ("s0", 10, 20, 10, 30.0), ("far", 10, 11, 1, 2.0), ("s9", 21, 22, 1, 2.0)}


def test_spikes_beside_a_dry_and_a_wet_neighbourhood(spark):
    rows = [reading(7, 50, "2024-01-01 12:00:00", gauge="g0")] * 2 + [reading(8, 50, None, gauge="g0"), reading(9, 50, "2024-01-01 12:00:00", gauge="nowhere")]
    rows += [reading(1, m, f"2024-01-01 {t}", gauge=g) for g, t, m in (("g1", "11:00:00", 2), ("g1", "13:00:00", 4), ("g1", "13:00:01", 9), ("g2", "12:30:00", 0), ("g3", "10:59:59", 9), ("g4", "12:00:00", None))]
    got = network.spike_check(frame(spark, rows), gauges(spark, LINE | {"nowhere": None})).collect()
    assert sorted((r.id, r.neighbours, r.neighbour_median) for r in got) == [(7, 2, 3.0), (7, 2, 3.0), (8, 0, None), (9, 0, None)]


def test_hours_without_a_measurement_are_estimated(spark):
    rows = [("a", 0.0, "Europe/Warsaw", None), ("b", 0.1, "UTC", None), ("c", 0.3, "UTC", dt.date(2024, 1, 1)), ("twin", 0.0, "UTC", None), ("far", None, "UTC", None)]
    registry = spark.createDataFrame(
        [(g, None if up is None else 50.0 + up, 20.0, zone, gone) for g, up, zone, gone in rows],
        "gauge_id string, latitude double, longitude double, time_zone string, retired_on date")
    sent = [
        reading(1, 1, "2024-01-01 21:30:00", gauge="a"),  # 20:30 in UTC
        reading(2, None, "2024-01-01 22:30:00", gauge="a"),  # no measurement
        reading(3, 4, "2024-01-01 21:00:00", gauge="b"),
        reading(4, 8, "2024-01-01 21:59:59", gauge="c"),
        reading(5, 2, "2024-01-01 22:10:00", gauge="b"),
        reading(6, 3, "2024-01-01 22:20:00", gauge="twin"),
        reading(7, 90, "2024-01-01 21:00:00", gauge="far"),  # its place isn't known
        reading(8, 90, "2024-01-02 02:00:00", gauge="b"),  # after the range
    ]
    got = {(r.gauge_id, r.hour): (r.rain_mm, r.estimated, r.neighbours) for r in network.filled_hourly(frame(spark, sent), registry, "2024-01-01 20:00:00", "2024-01-02 02:00:00")
           .selectExpr("*", "unix_seconds(hour_start) DIV 3600 - 473352 AS hour").collect()}
    hours = {g: sorted(h for gauge, h in got if gauge == g) for g, *_ in rows}
    # The third gauge is retired at midnight.
    assert hours == {"a": [*range(20, 26)], "b": [*range(21, 26)], "c": [21, 22, 23], "twin": [*range(22, 26)], "far": []}
    # The second neighbour is three times as far away as the first.
    assert got["a", 21] == (pytest.approx((4 * 9 + 8) / 10), True, 2)
    # A gauge at the same place settles it.
    assert got["a", 22] == (3, True, 2) and got["a", 20] == (1, False, 0) and got["a", 23] == (None, True, 0)
    assert got["c", 22] == (pytest.approx((2 * 9 + 3 * 4) / 13), True, 2)


def test_long_rain_links_gauges_once_and_not_every_hour(spark, monkeypatch):
    links = []
    monkeypatch.setattr(network, "connected_components", lambda found: links.append(found.count()) or connected_components(found))
    where = {"a": (50.0, 20.0), "b": (50.1, 20.0), "c": (50.2, 20.0)}
    # Made-up rain: two days at a and b, and one hour at c just after it ended there.
    rows = [reading(1, 3, f"2024-01-0{1 + h // 24} {h % 24:02d}:30:00", gauge=g) for h in range(48) for g in "ab"]
    rows += [reading(1, 3, "2024-01-03 00:10:00", gauge="c"), reading(1, 3, "2024-01-03 02:10:00", gauge="c")]
    got = network.storms(frame(spark, rows), gauges(spark, where)).collect()
    assert sorted((r.gauge_id, r.gauges, float(r.suma)) for r in got) == [("a", 3, 291.0), ("c", 1, 3.0)]
    assert links and links[0] <= 6
