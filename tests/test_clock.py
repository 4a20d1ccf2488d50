"""Wall-clock helpers across clock changes and session zones."""

import datetime as dt

from pyspark.sql import functions as F

from pluvio.functions.clock import (
    instant_to_utc_wall,
    iso_instant_text,
    ntz_micros,
    to_wall_clock,
    truncate_hour,
)

UTC = dt.timezone.utc


def _instants(spark):
    rows = []
    for zone in ("Europe/Warsaw", "America/New_York", "Asia/Tokyo", "UTC"):
        for text in ("2025-03-09 06:59:59.999999", "2025-03-09 07:00:00", "2025-03-30 00:59:59", "2025-03-30 01:30:00", "2025-10-26 00:30:00", "2025-10-26 01:30:00"):
            rows.append((zone, dt.datetime.fromisoformat(text).replace(tzinfo=UTC)))
    return spark.createDataFrame(rows, "zone string, at timestamp")


def test_spring_change_in_warsaw(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 30, 1, 30, tzinfo=UTC),)], "at timestamp")
    assert df.select(to_wall_clock(F.col("at"), "Europe/Warsaw").alias("w")).first().w == dt.datetime(2025, 3, 30, 3, 30)


def test_helpers_ignore_the_session_zone(spark):
    df = _instants(spark).select("at", instant_to_utc_wall(F.col("at")).alias("w"))
    results = []
    for zone in ("UTC", "Europe/Warsaw", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(
                df.select(
                    "w",
                    iso_instant_text(F.col("at")).alias("iso"),
                    ntz_micros(F.col("w")).alias("us"),
                    truncate_hour(F.lit("2025-03-30 02:30:15").cast("timestamp_ntz")).alias("h"),
                ).collect()
            )
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert results[0][0].h == dt.datetime(2025, 3, 30, 2, 0)
    first = results[0][0]
    assert first.iso == "2025-03-09T06:59:59.999999Z" and first.us == 1741503599999999
