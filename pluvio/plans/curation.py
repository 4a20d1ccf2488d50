"""The clean readings table that analyses start from.

The service stores whatever a gauge sends.  Here every reading is assigned to its gauge
in the registry, repeats are merged, and readings that no analysis should use are set
apart with the reason.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.clock import to_wall_clock
from pluvio.session import new_work_dir
from pluvio.sources.tables import READING_COLUMNS, read_gauges, read_readings

READINGS, QUARANTINE = "readings", "quarantine"
CONTENT = [c for c in READING_COLUMNS if c != "received_at"]
CURATED_COLUMNS = [*READING_COLUMNS, "copies", "problem"]


def folded(gauge_id: Column) -> Column:
    """A gauge id without surrounding blanks and with A-Z in lower case."""
    return F.translate(F.trim(gauge_id), string.ascii_uppercase, string.ascii_lowercase)


def curated_readings(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """One row per distinct reading, with its registered gauge, ``copies`` stored and its ``problem``, if any.

    A reading belongs to the gauge with exactly its id or, failing that, to the only one
    with that id but for case and surrounding blanks.  ``received_at`` is the earliest of
    the copies.  Problems, the first that applies: ``unknown_gauge``; ``no_time``;
    ``out_of_service``, before the gauge was installed or after it was retired; and
    ``future``, more than an hour ahead of its arrival by the gauge's own clock.
    """
    row = F.struct("gauge_id", "time_zone", "installed_on", "retired_on")
    exact = gauges.select(F.col("gauge_id").alias("__sent"), row.alias("__exact"))
    alike = gauges.groupBy(folded(F.col("gauge_id")).alias("__folded")).agg(F.count("*").alias("__n"), F.any_value(row).alias("__alike"))
    sent = readings.select(*READING_COLUMNS, folded(F.col("gauge_id")).alias("__folded"))
    matched = sent.join(exact, sent["gauge_id"] == exact["__sent"], "left").join(alike.where("__n = 1"), "__folded", "left")
    resolved = matched.withColumn("gauge", F.coalesce("__exact", "__alike")).withColumn("gauge_id", F.coalesce("gauge.gauge_id", "gauge_id"))
    merged = resolved.groupBy(*CONTENT).agg(F.min("received_at").alias("received_at"), F.count("*").alias("copies"), F.any_value("gauge").alias("gauge"))
    time, day = F.col("date_time"), F.col("date_time").cast("date")
    problem = (
        F.when(F.col("gauge").isNull(), "unknown_gauge")
        .when(time.isNull(), "no_time")
        .when((day < F.col("gauge.installed_on")) | (day > F.col("gauge.retired_on")), "out_of_service")
        .when(time > to_wall_clock(F.col("received_at"), F.col("gauge.time_zone")) + F.expr("INTERVAL 1 HOUR"), "future")
    )
    return merged.withColumn("problem", problem).select(*CURATED_COLUMNS)


def write_curated(curated: DataFrame, path: str) -> None:
    """Store usable readings under ``path/kind=readings`` and the others under ``path/kind=quarantine``, in one pass.

    Both are partitioned by day.  Rows are dealt out by day, gauge and time, so a busy day
    is written by several tasks, and each file holds few gauges.
    """
    kind = F.when(F.col("problem").isNull(), READINGS).otherwise(QUARANTINE)
    order = ["kind", "event_day", "gauge_id", "date_time"]
    rows = curated.withColumns({"kind": kind, "event_day": F.col("date_time").cast("date")})
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("kind", "event_day").parquet(path)


def read_curated(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """The curated table at ``path``: all of it, or only its ``readings`` or ``quarantine``."""
    rows = spark.read.parquet(path)
    return (rows if kind is None else rows.where(F.col("kind") == kind)).select(*CURATED_COLUMNS)


def curated_readings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate all stored readings into a new folder (or ``out_dir``) and return what was written."""
    path = out_dir or new_work_dir(spark, "curated")
    write_curated(curated_readings(read_readings(spark, tables_dir), read_gauges(spark, tables_dir)), path)
    return read_curated(spark, path)
