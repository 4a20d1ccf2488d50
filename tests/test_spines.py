"""Generated spines, gap filling and index functions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pluvio.functions.clock import parse_wall_clock
from pluvio.operators import spines
from tests.fixtures import BOUNDARY_ROWS, frame


def test_time_spine_includes_both_ends(spark):
    rows = spines.time_spine(spark, "2024-01-28 14:37:00", "2024-01-29 14:37:00", 15).collect()
    assert len(rows) == 97 and rows[0].ts == dt.datetime(2024, 1, 28, 14, 37) and rows[-1].ts == dt.datetime(2024, 1, 29, 14, 37)
    assert spines.time_spine(spark, "2024-01-29 00:00:00", "2024-01-28 00:00:00", 5).count() == 0


def test_date_and_slot_spines(spark):
    dates = [r.date for r in spines.date_spine(spark, "2024-01-29 14:37:30").collect()]
    assert dates == [dt.date(2024, 1, 22) + dt.timedelta(days=k) for k in range(8)]
    assert spines.slot_spine(spark, 5).count() == 288 and spines.slot_spine(spark, 5, "legacy").count() == 277
    grid = spines.calendar_grid(spark, "2024-01-29 14:37:30", 7, 15, "legacy")
    assert grid.count() == 8 * 93
    assert grid.where("slot = 4").select("hour").distinct().first().hour == "01:00:00"


def test_bucket_index_and_fill_gaps_reproduce_bucket_totals(spark):
    from pluvio.operators import resample

    df = frame(spark, BOUNDARY_ROWS)
    origin, step, n = "2024-01-28 14:37:00", 15, 97
    idx = spines.bucket_index(F.col("date_time"), origin, step)
    sums = df.where(idx.between(0, n - 1)).groupBy(idx.alias("i")).agg(F.sum("measurement").alias("suma"))
    filled = spines.fill_gaps(spines.time_spine(spark, origin, "2024-01-29 14:37:00", step), sums, ["i"])
    got = {r.i: r.suma for r in filled.collect()}
    want = {r.i: r.suma for r in resample.bucket_totals(df, origin, step, n).collect()}
    assert got == want and sum(got.values()) == Decimal("33214.5")


def test_slot_index(spark):
    df = spark.createDataFrame([("00:04:59.5",), ("23:55:00",), ("7:5:0",), (None,)], "time string")
    assert [r.s for r in df.select(spines.slot_index(F.col("time"), 5).alias("s")).collect()] == [0, 287, None, None]


def test_now_is_read_once_in_a_zone():
    a = parse_wall_clock("now@Europe/Warsaw")
    b = parse_wall_clock("now")
    assert a.tzinfo is None and b.tzinfo is None and abs((a - b).total_seconds()) <= 3 * 3600
