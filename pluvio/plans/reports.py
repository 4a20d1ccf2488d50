"""The service's report routes as DataFrame plans over the readings table.

Every report takes an explicit ``as_of`` wall clock; ``H``, ``M`` and ``D`` are
``as_of`` truncated to the hour, the minute and the day.  All reports accept
``keys`` and ``key_domain`` so the same plan serves one gauge, the whole fleet
as one series, or one series per gauge (see :mod:`pluvio.plans.fleet`).

========================  ===================================================
report                    what it returns
========================  ===================================================
all_readings              every stored reading, unchanged
total_last_hour/_10min    sum over ``date_time >= as_of - span`` (no upper bound)
day_hourly(_arrays)       24 hourly buckets starting H-23h ... H
week_hourly_by_date       8 dates x 24 hourly cells, nested by date text
week_hourly_arrays        8 rows (newest first) of 24-element arrays
week_5min/15min_arrays    8 rows of 288 / 96 slots; ``slots='legacy'`` 277 / 93
rolling_15min/5min        97 / 289 buckets from M-24h, anchored at the minute
rolling_2h_15min          9 buckets from M-2h
aligned_5h_15min          21 quarter-hours from H-5h
========================  ===================================================
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.clock import parse_wall_clock, truncate
from pluvio.operators import grids, resample
from pluvio.operators.filters import since, within
from pluvio.plans.defaults import HOUR, REPORT_CLOCK, TEN_MINUTES
from pluvio.sources.tables import READING_COLUMNS, read_readings


def _clock(as_of) -> tuple[dt.datetime, dt.datetime, dt.datetime, dt.date]:
    t = parse_wall_clock(as_of)
    return t, truncate(t, "hour"), truncate(t, "minute"), t.date()


# ---------------------------------------------------------------- listings


def all_readings(readings: DataFrame) -> DataFrame:
    """Every stored reading with its seven columns, repeated rows and NULLs kept."""
    return readings.select(*READING_COLUMNS)


def readings_since(readings: DataFrame, as_of, span: dt.timedelta = HOUR, until=None) -> DataFrame:
    """Readings with ``date_time >= as_of - span`` (and ``<= until`` when given)."""
    return since(readings, as_of, span, until).select(*READING_COLUMNS)


def readings_within(readings: DataFrame, start, end) -> DataFrame:
    """Readings with ``start <= date_time < end``."""
    return within(readings, start, end).select(*READING_COLUMNS)


# ---------------------------------------------------------------- trailing totals


def total_last(readings: DataFrame, as_of, span: dt.timedelta, until=None, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    """Trailing total over ``[as_of - span, until]``, ``until`` open-ended by default."""
    return resample.trailing_total(readings, as_of, span, until, keys, key_domain)


def total_last_hour(readings: DataFrame, as_of, until=None, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return total_last(readings, as_of, HOUR, until, keys, key_domain)


def total_last_10min(readings: DataFrame, as_of, until=None, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return total_last(readings, as_of, TEN_MINUTES, until, keys, key_domain)


# ---------------------------------------------------------------- last day, hourly


def day_hourly(readings: DataFrame, as_of, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    """Zero-filled hourly totals for the 24 clock hours H-23h ... H, ascending."""
    _, hour, _, _ = _clock(as_of)
    out = resample.bucket_totals(readings, hour - dt.timedelta(hours=23), 60, 24, keys, key_domain)
    out = out.select(*keys, F.col("bucket_start").alias("date_time"), "hour", "suma")
    return out if keys else out.orderBy("date_time")


def day_hourly_arrays(readings: DataFrame, as_of, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    """The 24 hourly totals of :func:`day_hourly` packed as (temp, hours, values)."""
    _, hour, _, _ = _clock(as_of)
    return resample.bucket_series(readings, hour - dt.timedelta(hours=23), 60, 24, keys, key_domain)


# ---------------------------------------------------------------- rolling buckets


def rolling_arrays(
    readings: DataFrame,
    as_of,
    step_minutes: int,
    span: dt.timedelta,
    anchor: str = "minute",
    keys: Sequence[str] = (),
    key_domain=None,
) -> DataFrame:
    """Buckets of ``step`` minutes from ``anchor(as_of) - span`` up to and including ``anchor(as_of)``.

    The bucket count is ``span / step + 1``: the last bucket starts at the
    anchor and extends past the clock, so it counts readings dated up to one
    step later.
    """
    t = parse_wall_clock(as_of)
    end = truncate(t, anchor)
    minutes = int(span.total_seconds() // 60)
    if minutes % step_minutes:
        raise ValueError("span must be a whole number of steps")
    n = minutes // step_minutes + 1
    return resample.bucket_series(readings, end - span, step_minutes, n, keys, key_domain)


def rolling_15min_arrays(readings: DataFrame, as_of, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return rolling_arrays(readings, as_of, 15, dt.timedelta(hours=24), "minute", keys, key_domain)


def rolling_5min_arrays(readings: DataFrame, as_of, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return rolling_arrays(readings, as_of, 5, dt.timedelta(hours=24), "minute", keys, key_domain)


def rolling_2h_15min_arrays(readings: DataFrame, as_of, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return rolling_arrays(readings, as_of, 15, dt.timedelta(hours=2), "minute", keys, key_domain)


def aligned_5h_15min_arrays(readings: DataFrame, as_of, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return rolling_arrays(readings, as_of, 15, dt.timedelta(hours=5), "hour", keys, key_domain)


# ---------------------------------------------------------------- weekly grids


def week_hourly_by_date(readings: DataFrame, as_of, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    """Dates D-7 ... D x 24 hours, nested as a map date text -> 24 hourly records."""
    _, _, _, day = _clock(as_of)
    return grids.calendar_by_date(readings, day, 7, 60, keys, key_domain)


def week_arrays(
    readings: DataFrame,
    as_of,
    step: int,
    slots: str = "full",
    newest_first: bool = False,
    keys: Sequence[str] = (),
    key_domain=None,
) -> DataFrame:
    """One row per date D-7 ... D with aligned (hours, values) arrays of ``step``-minute slots."""
    _, _, _, day = _clock(as_of)
    out = grids.calendar_series(readings, day, 7, step, keys, key_domain, slots)
    if not keys and newest_first:
        out = out.orderBy(F.col("date").desc())
    return out


def week_hourly_arrays(readings: DataFrame, as_of, keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return week_arrays(readings, as_of, 60, "full", True, keys, key_domain)


def week_5min_arrays(readings: DataFrame, as_of, slots: str = "full", keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return week_arrays(readings, as_of, 5, slots, False, keys, key_domain)


def week_15min_arrays(readings: DataFrame, as_of, slots: str = "full", keys: Sequence[str] = (), key_domain=None) -> DataFrame:
    return week_arrays(readings, as_of, 15, slots, True, keys, key_domain)


# ---------------------------------------------------------------- jobs over the stored tables


def all_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_readings(read_readings(spark, tables_dir))


def readings_since_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, span: dt.timedelta = HOUR, until=None) -> DataFrame:
    return readings_since(read_readings(spark, tables_dir), as_of, span, until)


def readings_since_until_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, span: dt.timedelta = HOUR, until=None) -> DataFrame:
    """Readings from ``as_of - span`` up to ``until`` (``as_of`` unless given), both included."""
    return readings_since_job(spark, tables_dir, as_of, span, as_of if until is None else until)


def readings_within_job(
    spark: SparkSession, tables_dir: str, start="2025-03-29 14:37:00", end="2025-03-30 14:37:00"
) -> DataFrame:
    return readings_within(read_readings(spark, tables_dir), start, end)


def total_last_hour_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return total_last_hour(read_readings(spark, tables_dir), as_of)


def total_last_hour_until_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return total_last_hour(read_readings(spark, tables_dir), as_of, until=as_of)


def total_last_10min_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return total_last_10min(read_readings(spark, tables_dir), as_of)


def total_last_10min_until_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return total_last_10min(read_readings(spark, tables_dir), as_of, until=as_of)


def day_hourly_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return day_hourly(read_readings(spark, tables_dir), as_of)


def day_hourly_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return day_hourly_arrays(read_readings(spark, tables_dir), as_of)


def rolling_15min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return rolling_15min_arrays(read_readings(spark, tables_dir), as_of)


def rolling_5min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return rolling_5min_arrays(read_readings(spark, tables_dir), as_of)


def rolling_2h_15min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return rolling_2h_15min_arrays(read_readings(spark, tables_dir), as_of)


def aligned_5h_15min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return aligned_5h_15min_arrays(read_readings(spark, tables_dir), as_of)


def week_hourly_by_date_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return week_hourly_by_date(read_readings(spark, tables_dir), as_of)


def week_hourly_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return week_hourly_arrays(read_readings(spark, tables_dir), as_of)


def week_5min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return week_5min_arrays(read_readings(spark, tables_dir), as_of, "full")


def week_5min_arrays_legacy_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return week_5min_arrays(read_readings(spark, tables_dir), as_of, "legacy")


def week_15min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return week_15min_arrays(read_readings(spark, tables_dir), as_of, "full")


def week_15min_arrays_legacy_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return week_15min_arrays(read_readings(spark, tables_dir), as_of, "legacy")


def bucket_totals_job(
    spark: SparkSession, tables_dir: str, origin="2025-03-29 00:00:00", step_minutes: int = 60, n: int = 72
) -> DataFrame:
    """Zero-filled totals in ``n`` buckets of ``step`` minutes from ``origin``: (i, bucket_start, hour, suma)."""
    return resample.bucket_totals(read_readings(spark, tables_dir), origin, step_minutes, n)


def bucket_totals_5min_job(spark: SparkSession, tables_dir: str, origin="2025-03-30 14:37:00", n: int = 289) -> DataFrame:
    """Five-minute buckets from any minute; 289 cover a day and the bucket a day after the first."""
    return bucket_totals_job(spark, tables_dir, origin, 5, n)


def calendar_totals_job(
    spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, days_back: int = 7, step: int = 30
) -> DataFrame:
    """Grid rows (date, slot, hour, suma) for dates D-days_back ... D and ``step``-minute slots."""
    day = parse_wall_clock(as_of).date()
    return grids.calendar_totals(read_readings(spark, tables_dir), day, days_back, step)
