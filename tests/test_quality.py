"""Data-quality reports on small made-up tables, with results worked out by hand."""

import datetime as dt

from pluvio.plans import quality
from tests.fixtures import frame, reading

OLD = dt.date(2020, 1, 1)


def _gauges(spark, *ids, retired=()):
    rows = [(g, OLD, None) for g in ids] + [(g, OLD, dt.date(2024, 1, 28)) for g in retired]
    return spark.createDataFrame(rows, "gauge_id string, installed_on date, retired_on date")


def _t(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def test_longest_gap_within_an_hour_across_hours_and_at_the_edges(spark):
    times = {"hours": ["02:00", "02:30", "10:00", "21:00"], "tie": ["08:00", "16:00"], "late": ["23:00"], "gone": ["12:00"]}
    rows = [reading(1, 1, f"2024-01-29 {t}:00", gauge=g) for g, ts in times.items() for t in ts]
    gauges = _gauges(spark, "hours", "tie", "late", "none", retired=["gone"])
    found = quality.reading_gaps(frame(spark, rows), gauges, "2024-01-29 00:00:00", "2024-01-30 00:00:00").collect()
    hour = 3_600_000_000
    assert {r.gauge_id: tuple(r)[1:] for r in found} == {
        "hours": (4, _t("29 10:00"), _t("29 21:00"), 11 * hour),
        "tie": (2, _t("29 00:00"), _t("29 08:00"), 8 * hour),
        "late": (1, _t("29 00:00"), _t("29 23:00"), 23 * hour),
        "none": (0, _t("29 00:00"), _t("30 00:00"), 24 * hour),
    }
    found = quality.reading_gaps(frame(spark, rows), _gauges(spark, "hours"), "2024-01-29 01:55:00", "2024-01-29 02:35:00").collect()
    assert [tuple(r) for r in found] == [("hours", 2, _t("29 02:00"), _t("29 02:30"), hour // 2)]


def test_silent_gauges(spark):
    last = {"bound": "28 12:00:00", "silent": "28 11:59:59", "future": "30 00:00:00", "gone": "20 00:00:00"}
    rows = [reading(1, None, f"2024-01-{t}", gauge=g) for g, t in last.items()]
    gauges = _gauges(spark, "bound", "silent", "future", "none", retired=["gone"])
    found = quality.silent_gauges(frame(spark, rows), gauges, "2024-01-29 12:00:00").collect()
    assert {r.gauge_id: r.last_seen for r in found} == {"silent": _t("28 11:59:59"), "future": None, "none": None}


def test_duplicates_tell_double_inserts_from_sends_repeated_later(spark):
    at = "2024-01-29 10:00:00"
    rows = [reading(1, 1, at), reading(1, 1, at), reading(2, 1, at), reading(2, 1, at, received="2024-01-29 11:00:00"), reading(3, 1, at), reading(3, 2, at)]
    rows += [reading(4, None, None, gauge=None)] * 3
    found = quality.duplicate_readings(frame(spark, rows)).collect()
    assert {r.id: (r.copies, r.arrivals) for r in found} == {1: (2, 1), 2: (2, 2), 4: (3, 1)}


def test_unknown_gauge_ids_match_exactly(spark):
    rows = [reading(1, 1, f"2024-01-{t}", gauge=g) for g, t in (("A", "01 00:00:00"), ("a", "02 00:00:00"), ("a", "03 00:00:00"), (None, "04 00:00:00"))]
    requests = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "request_id long, gauge_id string")
    found = quality.unknown_gauge_ids(frame(spark, rows), requests, _gauges(spark, "A")).collect()
    assert {tuple(r) for r in found} == {("a", 2, 0, _t("02 00:00"), _t("03 00:00")), ("B", 0, 1, None, None)}


def test_disagreements_between_date_and_time_and_date_time(spark):
    at = "2024-01-29 10:00:00"
    rows = [reading(1, 1, at), reading(2, 1, at, time="10:00:01.5"), reading(3, 1, at, time="25:00:00"), reading(4, 1, at, date="2024-01-28"), reading(5, 1, at, time=None)]
    found = quality.date_time_disagreements(frame(spark, rows)).collect()
    assert {r.id: r.offset_us for r in found} == {2: 1_500_000, 3: None, 4: -86_400_000_000}
