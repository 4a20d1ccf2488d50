"""Writers: the stored readings table, the quarantine, and JSON exports.

The readings table is Parquet partitioned by ``event_day`` (the date of
``date_time``) and by ``date`` (the date the gauge sent), so that reports
reading ``date_time`` and reports reading ``date`` both prune folders.  The
two normally agree, giving one leaf folder per day.  NULL values form their
own partition.  Writes only ever append: nothing is replaced or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.clock import iso_instant_text, iso_wall_text
from pluvio.session import intermediate_dir
from pluvio.sources.tables import READING_COLUMNS

PARTITIONS = ("event_day", "date")
STORED_COLUMNS = [*READING_COLUMNS, "event_day"]


def with_event_day(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_COLUMNS, F.col("date_time").cast("date").alias("event_day"))


def append_readings(readings: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Append readings to the partitioned table at ``path``.

    Rows are sorted by partition inside each task (no shuffle), so every task
    writes each of its partition folders once; a hot day is spread over as
    many writers as there are tasks instead of landing on one.
    """
    (
        with_event_day(readings)
        .sortWithinPartitions(*PARTITIONS)
        .write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def read_stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its columns in stored order plus ``event_day``."""
    df = spark.read.option("basePath", path).parquet(path)
    # Partition values come back through type inference, which a session may
    # turn off; the casts keep the stored types either way.
    return df.select(*[F.col(c).cast("date").alias(c) if c in PARTITIONS else F.col(c) for c in STORED_COLUMNS])


def append_gauge_ids(readings: DataFrame, path: str) -> None:
    """Append the distinct gauge ids of a batch (NULL included) to the id table at ``path``.

    The readings table only grows, so the distinct ids over all appended
    batches are exactly the distinct ids of the stored readings; fleet reports
    can read this small table instead of scanning every reading.
    """
    readings.select("gauge_id").distinct().write.mode("append").parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected bodies (seq, received_at, value, error) to ``path``."""
    rejected.select("seq", "received_at", "value", "error").write.mode("append").parquet(path)


def readings_as_json(readings: DataFrame) -> DataFrame:
    """One JSON object per reading, every key present (NULL as ``null``).

    ``date_time`` is wall clock without a zone suffix and ``received_at`` the
    UTC instant ending in Z, both with six fraction digits when the fraction
    is not zero; numbers stay numbers.
    """
    doc = F.struct(
        F.col("id"),
        F.col("gauge_id"),
        F.col("measurement"),
        F.col("date").cast("string").alias("date"),
        F.col("time"),
        iso_wall_text(F.col("date_time")).alias("date_time"),
        iso_instant_text(F.col("received_at")).alias("received_at"),
    )
    return readings.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(docs: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON text per line (a folder of text part files)."""
    docs.select(column).write.mode("overwrite").text(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared working folder, for results that several later steps read.

    They are computed once, and a lost executor costs a later step only a re-read.
    """
    path = intermediate_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
