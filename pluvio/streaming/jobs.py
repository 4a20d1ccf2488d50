"""Streaming jobs: keep totals current as readings arrive.

The service recomputed every report on each request, so a late reading simply
showed up in the next answer.  The streaming jobs keep results current
incrementally instead:

* :func:`stream_ingest` - parse posted bodies continuously and append accepted
  readings (however late) to the stored table, rejected ones to a quarantine;
* :func:`windowed_totals` - tumbling or sliding event-time windows with a
  watermark (append mode emits a window once, when the watermark closes it;
  update mode re-emits it whenever rows arrive);
* :func:`start_minute_upsert` - per-gauge minute sums with no lateness limit,
  upserted into a day-partitioned table.

Every query runs with a checkpoint, so a stopped query resumes where it left
off; sinks are either Spark's file sink (exactly-once through its log) or
``foreachBatch`` writers that are idempotent per batch id.

Event time: ``date_time`` is wall clock without a zone and watermarks need a
``timestamp``; it is read as a UTC instant for windowing and window bounds are
turned back into wall clock, so windows are whole wall-clock minutes and hours.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.functions.clock import instant_to_utc_wall, truncate_minute, wall_as_utc_instant
from pluvio.functions.sums import SUM_TYPE, zero_sum
from pluvio.sources import payloads

EVENT_TIME = "event_time"


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files (searched recursively) read as a stream, oldest files first.

    Files count however old they are: Spark would skip those dated a week before
    the newest one it has seen.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_event_time(readings: DataFrame) -> DataFrame:
    """Readings with a usable event time; rows without ``date_time`` never count."""
    return readings.where(F.col("date_time").isNotNull()).withColumn(EVENT_TIME, wall_as_utc_instant(F.col("date_time")))


def windowed_totals(
    readings: DataFrame,
    window: str = "5 minutes",
    slide: str | None = None,
    lateness: str = "10 minutes",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Streaming sums per event-time window (and keys): window_start, window_end, suma.

    Rows later than the watermark (greatest event time seen, minus
    ``lateness``) may be dropped; every other row counts.
    """
    timed = with_event_time(readings).withWatermark(EVENT_TIME, lateness)
    win = F.window(EVENT_TIME, window, slide) if slide else F.window(EVENT_TIME, window)
    agg = timed.groupBy(*keys, win.alias("w")).agg(F.sum("measurement").cast(SUM_TYPE).alias("suma"))
    return agg.select(
        *keys,
        instant_to_utc_wall(F.col("w.start")).alias("window_start"),
        instant_to_utc_wall(F.col("w.end")).alias("window_end"),
        F.coalesce(F.col("suma"), zero_sum()).alias("suma"),
    )


def start_append(frame: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Run ``frame`` in append mode into a Parquet file sink (exactly-once through its log)."""
    writer = frame.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def start_update_log(frame: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``frame`` in update mode, storing each batch's updated rows under ``batch_id=N``.

    A batch that is run again after a failure overwrites its own folder, so
    rows are never stored twice.  :func:`latest_values` reads the current value
    per key.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    writer = frame.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_values(spark: SparkSession, out_path: str, keys: list[str], value: str = "suma") -> DataFrame:
    """The latest stored value per key from an update log written by :func:`start_update_log`."""
    log = spark.read.parquet(out_path)
    return log.groupBy(*keys).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))


def minute_sums(readings: DataFrame) -> DataFrame:
    """Per-gauge, per-minute sums of readings that have a time."""
    rows = readings.where(F.col("date_time").isNotNull())
    return rows.groupBy("gauge_id", truncate_minute(F.col("date_time")).alias("minute")).agg(
        F.coalesce(F.sum("measurement").cast(SUM_TYPE), zero_sum()).alias("suma")
    )


MINUTE_TABLE = "gauge_id string, minute timestamp_ntz, suma decimal(28,6), day date"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _merged_days(updates: DataFrame, table_path: str, add: bool) -> DataFrame:
    """All rows of the days that ``updates`` touch: the updates, added to what is stored or in its place, and all other minutes."""
    stored = _stored(updates.sparkSession, table_path, MINUTE_TABLE)
    if stored is None:
        return updates
    # The days one batch touches are few; listing them lets the read prune
    # to those partition folders instead of scanning the whole table.
    touched = [r.day for r in updates.select("day").distinct().collect()]
    known = stored.where(F.col("day").isin(touched))
    if add:
        return with_stored_minutes(updates, known)
    keys = updates.select(F.col("gauge_id").alias("__g"), F.col("minute").alias("__m"))
    same = [known["gauge_id"].eqNullSafe(keys["__g"]), known["minute"] == keys["__m"]]
    return known.join(keys, same, "left_anti").unionByName(updates)


def with_stored_minutes(added: DataFrame, known: DataFrame) -> DataFrame:
    """The minutes of ``added`` and of ``known``, with the sums of a minute that both have added up."""
    return added.unionByName(known).groupBy("gauge_id", "minute", "day").agg(F.sum("suma").cast(SUM_TYPE).alias("suma"))


def add_minutes_of(readings: DataFrame, batch_id: int, table_path: str, merged_path: str) -> None:
    """Add a batch of readings to the stored minutes; a batch that is run again counts once."""
    upsert_minutes(minute_sums(readings), batch_id, table_path, merged_path, add=True)


def _is_merged(spark: SparkSession, batch_id: int, merged_path: str) -> bool:
    mark = _stored(spark, os.path.join(merged_path, "batch"), "batch_id long")
    return mark is not None and not mark.where(F.col("batch_id") == batch_id).isEmpty()


def replace_merged_days(spark: SparkSession, table_path: str, merged_path: str) -> None:
    merged = spark.read.schema(MINUTE_TABLE).parquet(os.path.join(merged_path, "rows"))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path)


def upsert_minutes(batch: DataFrame, batch_id: int, table_path: str, merged_path: str, add: bool = False) -> None:
    """Replace the stored rows of the minutes in ``batch`` (day-partitioned table), or with ``add`` add to their sums.

    Only the day partitions the batch touches are read and rewritten.  Their
    merged rows are stored under ``merged_path`` with the batch id before a day
    is replaced.  A batch that was stopped while replacing days takes them from
    there when it is run again, so minutes it doesn't touch are not lost.
    """
    spark = batch.sparkSession
    rows_path, mark_path = os.path.join(merged_path, "rows"), os.path.join(merged_path, "batch")
    if not _is_merged(spark, batch_id, merged_path):
        updates = batch.select("gauge_id", "minute", "suma", F.col("minute").cast("date").alias("day")).persist()
        try:
            # Rows of a day go to few tasks, so that its folder gets few files.
            _merged_days(updates, table_path, add).hint("rebalance", "day").write.mode("overwrite").parquet(rows_path)
        finally:
            updates.unpersist()
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(mark_path)
    replace_merged_days(spark, table_path, merged_path)


def start_minute_upsert(readings: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a per-gauge, per-minute table current, upserting minutes as late rows arrive.

    The table itself holds the sums so far, so the stream keeps no state however many
    minutes there are.  The merged rows of the latest batch are kept inside
    ``checkpoint``, since batch ids only mean something together with it.
    """
    merged_path = os.path.join(checkpoint, "merged")
    writer = (
        readings.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_minutes_of(batch, batch_id, table_path, merged_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_minute_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per-gauge, per-minute table written by :func:`start_minute_upsert`."""
    return spark.read.parquet(table_path).select("gauge_id", "minute", "suma")


STORED_STREAM_COLUMNS = ["seq", "received_at", "id", "gauge_id", "measurement", "date", "time", "date_time"]


def stream_ingest(
    posts: DataFrame,
    readings_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
    gauge_ids_path: str | None = None,
) -> list[StreamingQuery]:
    """Parse posted bodies continuously; accepted readings and rejected bodies go to two file sinks.

    No watermark is involved: a late reading is stored like any other.  Each
    sink has its own checkpoint, so both resume without losing or repeating a
    post.  The readings sink is partitioned by ``event_day`` and ``date``.
    With ``gauge_ids_path`` a third query keeps the table of gauge ids the
    readings name (each id written once; its state holds one row per id).
    """
    outcomes = payloads.ingest_outcomes(posts)
    accepted = outcomes.where(F.col("success")).select(
        *STORED_STREAM_COLUMNS, F.col("date_time").cast("date").alias("event_day")
    )
    rejected = outcomes.where(~F.col("success")).select("seq", "received_at", "value", "error")
    queries = [
        start_append(accepted, readings_path, os.path.join(checkpoint_root, "readings"), available_now, ("event_day", "date")),
        start_append(rejected, quarantine_path, os.path.join(checkpoint_root, "quarantine"), available_now),
    ]
    if gauge_ids_path:
        ids = accepted.select("gauge_id").dropDuplicates(["gauge_id"])
        queries.append(start_append(ids, gauge_ids_path, os.path.join(checkpoint_root, "gauge_ids"), available_now))
    return queries


def ingest_folder(spark: SparkSession, posts_path: str, out_path: str, available_now: bool = True) -> list[StreamingQuery]:
    """:func:`stream_ingest` of the Parquet files that arrive under ``posts_path``, into folders of ``out_path``."""
    posts = parquet_stream(spark, posts_path, "seq long, received_at timestamp, value string")
    readings, quarantine, checkpoints, gauge_ids = (os.path.join(out_path, n) for n in ("readings", "quarantine", "checkpoints", "gauge_ids"))
    return stream_ingest(posts, readings, quarantine, checkpoints, available_now, gauge_ids)


def read_stream_store(spark: SparkSession, readings_path: str) -> DataFrame:
    """The readings stored by :func:`stream_ingest` (partition columns cast back to their types)."""
    df = spark.read.parquet(readings_path)
    return df.select(*[F.col(c).cast("date").alias(c) if c == "date" else F.col(c) for c in STORED_STREAM_COLUMNS])
