"""Small reading tables built by the tests, with boundary and odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("gauge_id", T.StringType()),
        T.StructField("measurement", T.DecimalType(18, 6)),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

AS_OF = "2024-01-29 14:37:30"


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def reading(id, m, date_time, date=..., time=..., gauge="RG-000001", received=None):
    t = _ts(date_time)
    if date is ...:
        date = t.date() if t else None
    elif isinstance(date, str):
        date = dt.date.fromisoformat(date)
    if time is ...:
        time = t.strftime("%H:%M:%S") + (f".{t.microsecond:06d}" if t and t.microsecond else "") if t else None
    rec = _ts(received) if received else (t or dt.datetime(2024, 1, 29)).replace(tzinfo=dt.timezone.utc)
    if rec is not None and rec.tzinfo is None:
        rec = rec.replace(tzinfo=dt.timezone.utc)
    return (id, gauge, None if m is None else Decimal(str(m)), date, time, t, rec)


# Powers of two, so a wrong total names the misplaced row.  The year is 2024 and
# the clock is AS_OF; date and time agree with date_time unless stated.
BOUNDARY_ROWS = [
    reading(1, 1, "2024-01-29 14:37:30"),  # exactly as_of
    reading(2, 2, "2024-01-29 14:27:30"),  # on the 10-minute bound
    reading(3, 4, "2024-01-29 14:27:29.999999"),  # just before it
    reading(4, 8, "2024-01-29 13:37:30"),  # on the 1-hour bound
    reading(5, 16, "2024-01-29 13:37:29.999999"),  # just before it
    reading(6, 32, "2024-01-29 14:45:00"),  # future: in the last 15-minute bucket, past the last 5-minute one
    reading(7, 64, "2024-02-05 00:00:00"),  # far future: only open-ended totals see it
    reading(8, 128, "2024-01-28 15:00:00"),  # start of the first hourly bucket
    reading(9, 256, "2024-01-28 14:37:00"),  # start of the first rolling bucket
    reading(10, 512, "2024-01-28 14:36:59"),  # one second before it
    reading(11, 1024, "2024-01-22 00:00:00"),  # first cell of the week
    reading(12, 2048, "2024-01-21 23:59:59"),  # before the week
    reading(13, 4096, "2024-01-25 00:30:00"),  # a slot the legacy grid lacks
    reading(14, 8192, "2024-01-25 23:57:00"),  # the legacy slot that always reads 0
    reading(15, None, "2024-01-29 10:10:00"),  # all-NULL bucket reads 0
    reading(16, 16384, None, date="2024-01-26", time="08:00:00"),  # weekly grids only
    reading(17, 32768, "2024-01-29 12:00:00", date=None, time=None),  # not in weekly grids
    reading(18, -0.25, "2024-01-29 11:20:00"),  # negative and fractional
    reading(18, -0.25, "2024-01-29 11:20:00"),  # exact duplicate, counted again
]


def frame(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)
