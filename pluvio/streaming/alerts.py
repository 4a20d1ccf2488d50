"""Rain alerts kept right while readings still arrive.

A late reading can add an alert, move it or make it void.  How far that reaches is
known: a reading changes trailing totals for one span and, through the rule that an
alert goes on while totals stay high, alerts for two.  Each batch therefore stores its
readings, finds the gauges and days whose alerts they may change, and works those out
again from the stored readings by the rule of the batch report.

Both tables are logs with a folder for each batch.  A batch that is run again after a
stop replaces its own folders, so nothing is lost or counted twice.  The latest batch
that worked out a gauge's day holds its alerts, or one row without a time if none is left.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.plans.defaults import HOUR
from pluvio.plans.rain import ALERT_LEVEL, rain_alerts
from pluvio.session import intermediates_removed

READINGS = "gauge_id string, date_time timestamp_ntz, measurement decimal(18,6), day date, batch_id long"
ALERTS = "gauge_id string, day date, started_at timestamp_ntz, suma decimal(28,6), batch_id long"


def days_between(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))


def same_gauge_and_day(left: DataFrame, right: DataFrame) -> Column:
    return left["gauge_id"].eqNullSafe(right["gauge_id"]) & (left["day"] == right["day"])


def update_alerts(batch: DataFrame, batch_id: int, path: str, span: dt.timedelta = HOUR, level: float = ALERT_LEVEL) -> None:
    """Store the readings of a batch under ``path`` and the alerts of every gauge and day that they may change."""
    spark = batch.sparkSession
    readings_path, alerts_path = os.path.join(path, "readings"), os.path.join(path, "alerts")
    own_path = os.path.join(readings_path, f"batch_id={batch_id}")
    timed = batch.where(F.col("date_time").isNotNull()).select("gauge_id", "date_time", "measurement", F.col("date_time").cast("date").alias("day"))
    # Few files a day, but a busy day is still written by several tasks.
    timed.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(own_path)
    stored = spark.read.schema(READINGS).option("basePath", readings_path).parquet(readings_path).where(F.col("batch_id") <= batch_id)
    own, reach, time = stored.where(F.col("batch_id") == batch_id), F.lit(2 * span), F.col("date_time")
    touched = own.select("gauge_id", days_between(time, time + reach).alias("day")).distinct()
    midnight = F.col("day").cast("timestamp_ntz")
    needed = touched.select("gauge_id", days_between(midnight - reach, midnight).alias("day")).distinct()
    # One batch touches few days; listing them keeps the others' folders unread.
    days = [r.day for r in needed.select("day").distinct().collect()]
    rows = stored.where(F.col("day").isin(days))
    # A stream runs on for long, so what a batch stores on the way goes with it.
    with intermediates_removed(spark):
        alerts = rain_alerts(rows.join(needed, same_gauge_and_day(rows, needed), "left_semi"), span, level)
        alerts = alerts.withColumn("day", F.col("started_at").cast("date"))
        found = touched.join(alerts, same_gauge_and_day(touched, alerts), "left").select(touched["gauge_id"], touched["day"], "started_at", "suma")
        found.write.mode("overwrite").parquet(os.path.join(alerts_path, f"batch_id={batch_id}"))


def start_rain_alerts(
    readings: DataFrame, path: str, checkpoint: str, span: dt.timedelta = HOUR, level: float = ALERT_LEVEL, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts under ``path`` current from a stream of readings, however late they arrive."""
    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: update_alerts(batch, batch_id, path, span, level))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rain_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that hold now: ``gauge_id``, ``started_at`` and ``suma``."""
    alerts_path = os.path.join(path, "alerts")
    log = spark.read.schema(ALERTS).option("basePath", alerts_path).parquet(alerts_path)
    latest = F.max("batch_id").over(Window.partitionBy("gauge_id", "day"))
    current = log.withColumn("latest", latest).where((F.col("batch_id") == F.col("latest")) & F.col("started_at").isNotNull())
    return current.select("gauge_id", "started_at", "suma")
