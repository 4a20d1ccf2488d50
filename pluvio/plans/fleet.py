"""Per-gauge reports for the whole fleet.

The key domain is every gauge of the registry plus every gauge id the readings
name, compared exactly (case and padding matter) with NULL as one key.  Every
key gets its full series, zeros where it was silent, so summing a fleet report
over keys gives the single-series report.

At scale the key domain can come from the small gauge-id table the ingest
job keeps (``gauge_ids=`` on every job) instead of a scan of the readings'
``gauge_id`` column; both give the same keys.

Skew: one gauge may send a large share of all readings.  The plans aggregate
per (gauge, bucket) with partial aggregation in every task before the
shuffle, so the hot gauge contributes at most one row per bucket per task;
after that each key holds at most ``n`` buckets, a bound set by the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.clock import parse_date, parse_wall_clock
from pluvio.operators import resample
from pluvio.operators.keys import gauge_domain
from pluvio.plans import reports
from pluvio.plans.defaults import FIRST_DAY, LAST_DAY, RANGE_END, RANGE_START, REPORT_CLOCK
from pluvio.sources.tables import read_gauges, read_readings

KEYS = ("gauge_id",)


def _inputs(spark: SparkSession, tables_dir: str, gauge_ids: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Readings and the key domain; ``gauge_ids`` is the path of an id table kept by the ingest job."""
    readings = read_readings(spark, tables_dir)
    ids = spark.read.parquet(gauge_ids) if gauge_ids else None
    return readings, gauge_domain(readings, read_gauges(spark, tables_dir), ids)


def daily_totals(readings: DataFrame, domain: DataFrame, start_date, end_date) -> DataFrame:
    """Per key and day in [start_date, end_date]: the sum over rows whose date_time falls on that day."""
    first, last = parse_date(start_date), parse_date(end_date)
    days = (last - first).days + 1
    out = resample.bucket_totals(readings, dt.datetime(first.year, first.month, first.day), 1440, max(days, 0), KEYS, domain)
    return out.select("gauge_id", F.col("bucket_start").cast("date").alias("day"), "suma")


def hourly_totals(readings: DataFrame, domain: DataFrame, start, end) -> DataFrame:
    """Per key and hour start h in [start, end): the sum over rows with h <= date_time < h + 1 hour."""
    lo, hi = parse_wall_clock(start), parse_wall_clock(end)
    if lo.minute or lo.second or lo.microsecond or hi.minute or hi.second or hi.microsecond:
        raise ValueError("start and end must fall on whole hours")
    hours = max(int((hi - lo).total_seconds() // 3600), 0)
    out = resample.bucket_totals(readings, lo, 60, hours, KEYS, domain)
    return out.select("gauge_id", F.col("bucket_start").alias("hour_start"), "suma")


def fleet_total_last_hour_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.total_last_hour(readings, as_of, keys=KEYS, key_domain=domain)


def fleet_total_last_10min_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.total_last_10min(readings, as_of, keys=KEYS, key_domain=domain)


def fleet_day_hourly_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.day_hourly(readings, as_of, KEYS, domain)


def fleet_day_hourly_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.day_hourly_arrays(readings, as_of, KEYS, domain)


def fleet_week_hourly_by_date_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.week_hourly_by_date(readings, as_of, KEYS, domain)


def fleet_week_hourly_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.week_hourly_arrays(readings, as_of, KEYS, domain)


def fleet_week_5min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.week_5min_arrays(readings, as_of, "full", KEYS, domain)


def fleet_week_15min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.week_15min_arrays(readings, as_of, "full", KEYS, domain)


def fleet_rolling_15min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.rolling_15min_arrays(readings, as_of, KEYS, domain)


def fleet_rolling_5min_arrays_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return reports.rolling_5min_arrays(readings, as_of, KEYS, domain)


def fleet_daily_totals_job(spark: SparkSession, tables_dir: str, start_date=FIRST_DAY, end_date=LAST_DAY, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return daily_totals(readings, domain, start_date, end_date)


def fleet_hourly_totals_job(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END, gauge_ids: str | None = None) -> DataFrame:
    readings, domain = _inputs(spark, tables_dir, gauge_ids)
    return hourly_totals(readings, domain, start, end)
