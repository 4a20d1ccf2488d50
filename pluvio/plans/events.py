"""The rain reports run over a generic event table.

Any event stream with an id, a timestamp and a numeric value can feed the
reports once projected onto the reading columns
(:func:`pluvio.sources.tables.events_as_readings`).  Keyed variants use every
distinct key of the table (NULL included) as the domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators.keys import distinct_keys
from pluvio.plans import reports
from pluvio.plans.defaults import EVENTS_CLOCK
from pluvio.sources.tables import events_as_readings, read_events


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_as_readings(read_events(spark, tables_dir))


def events_as_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings(spark, tables_dir)


def events_day_hourly_job(spark: SparkSession, tables_dir: str, as_of=EVENTS_CLOCK) -> DataFrame:
    return reports.day_hourly(_readings(spark, tables_dir), as_of)


def events_day_hourly_by_type_job(spark: SparkSession, tables_dir: str, as_of=EVENTS_CLOCK) -> DataFrame:
    readings = _readings(spark, tables_dir)
    keys = ("event_type",)
    return reports.day_hourly(readings, as_of, keys, distinct_keys(readings, keys=keys))


def events_total_last_hour_by_type_job(spark: SparkSession, tables_dir: str, as_of=EVENTS_CLOCK) -> DataFrame:
    readings = _readings(spark, tables_dir)
    keys = ("event_type",)
    return reports.total_last_hour(readings, as_of, keys=keys, key_domain=distinct_keys(readings, keys=keys))


def events_rolling_15min_arrays_job(spark: SparkSession, tables_dir: str, as_of=EVENTS_CLOCK) -> DataFrame:
    return reports.rolling_15min_arrays(_readings(spark, tables_dir), as_of)


def events_rolling_5min_by_user_job(spark: SparkSession, tables_dir: str, as_of=EVENTS_CLOCK) -> DataFrame:
    readings = _readings(spark, tables_dir)
    keys = ("user_id",)
    return reports.rolling_5min_arrays(readings, as_of, keys, distinct_keys(readings, keys=keys))


def events_week_hourly_arrays_job(spark: SparkSession, tables_dir: str, as_of=EVENTS_CLOCK) -> DataFrame:
    return reports.week_hourly_arrays(_readings(spark, tables_dir), as_of)


def events_week_5min_arrays_job(spark: SparkSession, tables_dir: str, as_of=EVENTS_CLOCK) -> DataFrame:
    return reports.week_5min_arrays(_readings(spark, tables_dir), as_of, "full")
