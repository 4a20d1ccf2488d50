"""Readers for the tables the jobs work on.

All readers are lazy ``spark.read`` scans: later filters and projections are
pushed into the Parquet reader by Catalyst, so a report that needs two columns
of one day reads only those.  ``format`` lets the same jobs run over any
source Spark can read (``parquet``, ``orc``, ``delta`` when its package is on
the classpath, ``jdbc`` with options).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.clock import time_label
from pluvio.functions.sums import MEASUREMENT_TYPE

# The seven columns of a stored reading, in their stored order.
READING_COLUMNS = ["id", "gauge_id", "measurement", "date", "time", "date_time", "received_at"]


def table_path(tables_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` under ``tables_dir`` (a file or a folder)."""
    direct = os.path.join(tables_dir, f"{name}{suffix}")
    if "://" in tables_dir or os.path.exists(direct):
        return direct
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str, format: str = "parquet", **options) -> DataFrame:
    """Lazily scan table ``name`` stored under ``tables_dir``.

    For ``format="jdbc"`` ``tables_dir`` is the JDBC URL and ``name`` the
    table; connection options (user, password, driver, ...) go in ``options``.
    """
    reader = spark.read.format(format).options(**options)
    if format == "jdbc":
        return reader.option("url", tables_dir).option("dbtable", name).load()
    suffix = f".{format}" if format in ("parquet", "orc", "json", "csv") else ""
    return reader.load(table_path(tables_dir, name, suffix))


def read_readings(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """The stored readings: id, gauge_id, measurement, date, time, date_time, received_at."""
    return read_table(spark, tables_dir, "rain_readings", format)


def read_gauges(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """The gauge registry (one row per gauge_id)."""
    return read_table(spark, tables_dir, "rain_gauges", format)


def read_requests(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """The log of report requests the service answered."""
    return read_table(spark, tables_dir, "report_requests", format)


def read_posts(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """Raw JSON reading bodies as received (seq, received_at, value)."""
    return read_table(spark, tables_dir, "reading_posts", format)


def read_events(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """A generic event table (event_id, ts, user_id, event_type, value, props)."""
    return read_table(spark, tables_dir, "events", format)


def as_readings(
    df: DataFrame,
    id_col: str,
    value_col: str,
    ts_col: str,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Project any event table onto the reading columns.

    ``measurement`` is the value rounded half away from zero to 6 decimals, and
    NULL when the value is NULL, NaN, infinite or 10^12 or more in size (it
    would not fit ``decimal(18,6)``).  ``date`` and ``time`` are derived from
    the timestamp, ``time`` as HH:mm:ss plus any non-zero fraction.
    """
    value = F.col(value_col).cast("double")
    ts = F.col(ts_col).cast("timestamp_ntz")
    fits = F.abs(value) < F.lit(1e12)  # false for NaN and infinities as well
    return df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.when(fits, value.cast(MEASUREMENT_TYPE)).alias("measurement"),
        ts.cast("date").alias("date"),
        time_label(ts).alias("time"),
        ts.alias("date_time"),
        *[F.col(c) for c in carry],
    )


def events_as_readings(events: DataFrame) -> DataFrame:
    """The shared event table viewed as readings, event_type and user_id carried along."""
    return as_readings(events, "event_id", "value", "ts", carry=("event_type", "user_id"))
