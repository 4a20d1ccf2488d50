"""Rainfall of single gauges: events, peaks, evenly spread hours and revised totals.

Gauges are told apart by ``gauge_id`` exactly as stored, and readings without one form
a series of their own.  Repeated readings count again, as in every report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.clock import micros_to_ntz, ntz_micros, to_instant, truncate_hour
from pluvio.functions.sums import SUM_TYPE, exact_sum
from pluvio.operators.filters import within
from pluvio.operators.replay import hour_chunk
from pluvio.operators.spans import MICROS_PER_HOUR, totals_between, with_previous
from pluvio.plans.defaults import FLEET_ZONE, HOUR, RANGE_END, RANGE_START
from pluvio.sources.sinks import stored
from pluvio.sources.tables import read_gauges, read_readings

GAUGE = ("gauge_id",)
DRY = dt.timedelta(hours=6)
DURATIONS = (5, 10, 15, 60, 1440)
ALERT_LEVEL = 10


def micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def amounts_by_time(readings: DataFrame) -> DataFrame:
    """One row per gauge and reading time: ``at``, the ``total`` of its readings, and whether one of them is ``wet``.

    Summing equal times first keeps repeated rows out of every later step.  Most times
    are a gauge's only ones, so rows are dealt out before they are summed: a task that
    summed what it reads would hold nearly all of it, however large its files are.
    """
    timed = readings.where(F.col("date_time").isNotNull()).select("gauge_id", "date_time", "measurement").repartition("gauge_id", "date_time")
    sums = timed.groupBy("gauge_id", "date_time").agg(exact_sum().alias("total"), F.coalesce(F.max(F.col("measurement") > 0), F.lit(False)).alias("wet"))
    return sums.select("gauge_id", ntz_micros(F.col("date_time")).alias("at"), "total", "wet")


def rain_by_time(readings: DataFrame) -> DataFrame:
    """The times of :func:`amounts_by_time` that matter to sums, stored.

    Most readings report no rain, so they are left out before any row is dealt out.
    """
    return stored(amounts_by_time(readings.where("measurement <> 0")).where("wet OR total <> 0"), "rain-by-time")


def rain_events(readings: DataFrame, dry: dt.timedelta = DRY) -> DataFrame:
    """Each gauge's rainfall events, which ``dry`` or more without rain sets apart.

    An event runs from its first reading with rain to its last one and may span days;
    ``suma`` sums all readings in between, corrections included.
    """
    amounts = rain_by_time(readings)
    wet = amounts.where("wet").select("gauge_id", "at")
    starts = with_previous(wet, GAUGE).where(F.col("previous").isNull() | (F.col("at") - F.col("previous") >= micros(dry)))
    # An event ends with the last rain before the next one starts; a row after all others stands for the end of the series.
    last = wet.groupBy("gauge_id").agg(F.max("at").alias("previous")).withColumn("at", F.lit(None).cast("long"))
    following = Window.partitionBy("gauge_id").orderBy(F.asc_nulls_last("at"))
    events = starts.unionByName(last).select("gauge_id", F.col("at").alias("begin"), (F.lead("previous").over(following) + 1).alias("end")).where(F.col("begin").isNotNull())
    found = totals_between(amounts, events, GAUGE)
    return found.select("gauge_id", micros_to_ntz(F.col("begin")).alias("started_at"), micros_to_ntz(F.col("end") - 1).alias("ended_at"), F.col("total").alias("suma"))


def peak_hours(amounts: DataFrame, durations: Sequence[int]) -> DataFrame:
    """The hours in which a gauge's peak may begin: ``gauge_id``, ``hour``, and which of the durations as ``minutes``.

    A window that begins in an hour has at most the rain of all hours it can touch.  One of
    them surely has the hour's greatest amount, and the one from the hour's first rain has
    that of all hours it covers, both less any corrections.  An hour whose most is below
    what another hour surely has can't hold the peak.
    """
    rain, correction = F.greatest("total", F.lit(0)), F.least("total", F.lit(0))
    hours = amounts.groupBy("gauge_id", hour_chunk(F.col("at")).alias("hour")).agg(
        F.sum(rain).alias("rain"), F.sum(correction).alias("corrections"), F.max(F.when(F.col("wet"), F.col("total"))).alias("greatest")
    )
    gauge, following = Window.partitionBy("gauge_id"), Window.partitionBy("gauge_id").orderBy("hour")
    most, sure = {}, {}
    for d in durations:
        covered, touched = d // 60, following.rangeBetween(0, -(-d // 60))
        least = F.greatest("greatest", F.sum("rain").over(following.rangeBetween(0, covered - 1))) if covered else F.col("greatest")
        most[d] = F.sum("rain").over(touched).alias(f"most_{d}")
        sure[d] = F.when(F.col("greatest").isNotNull(), least + F.sum("corrections").over(touched)).alias(f"sure_{d}")
    bounds = hours.select("gauge_id", "hour", *most.values(), *sure.values())
    may = [F.when(F.col(f"most_{d}") >= F.max(f"sure_{d}").over(gauge), F.lit(d)) for d in durations]
    return bounds.select("gauge_id", "hour", F.array_compact(F.array(*may)).alias("minutes")).where(F.size("minutes") > 0)


def peak_rainfall(readings: DataFrame, durations: Sequence[int] = DURATIONS) -> DataFrame:
    """The most rain that each gauge had within each of ``durations`` (minutes), and when that began.

    Windows start at any reading with rain, so they follow the rain and not the clock.
    Of equal peaks the earliest is given.
    """
    amounts = rain_by_time(readings)
    hours = peak_hours(amounts, durations)
    same_hour = F.col("gauge_id").eqNullSafe(F.col("gauge")) & (hour_chunk(F.col("at")) == F.col("hour"))
    begins = amounts.where("wet").join(hours.withColumnRenamed("gauge_id", "gauge"), same_hour).select("gauge_id", F.col("at").alias("begin"), F.explode("minutes").alias("minutes"))
    windows = stored(begins.withColumn("end", F.col("begin") + F.col("minutes").cast("long") * 60_000_000), "peak-windows")
    totals = totals_between(amounts, windows, GAUGE)
    peak = F.max(F.struct(F.col("total").alias("suma"), (-F.col("begin")).alias("early"))).alias("peak")
    return totals.groupBy("gauge_id", "minutes").agg(peak).select("gauge_id", "minutes", "peak.suma", micros_to_ntz(-F.col("peak.early")).alias("started_at"))


def rain_alerts(readings: DataFrame, span: dt.timedelta = HOUR, level: float = ALERT_LEVEL) -> DataFrame:
    """When each gauge's rainfall over the last ``span`` reached ``level`` mm, and that rainfall.

    The total is taken at each of the gauge's readings.  While it stays high, or comes
    back within ``span``, the alert goes on and no new one starts.
    """
    amounts, reach = stored(amounts_by_time(readings), "reading-times"), micros(span)
    trailing = amounts.select("gauge_id", (F.col("at") - reach).alias("begin"), (F.col("at") + 1).alias("end"))
    high = totals_between(amounts, trailing, GAUGE).where(F.col("total") >= level).select("gauge_id", (F.col("end") - 1).alias("at"), "total")
    starts = with_previous(high, GAUGE).where(F.col("previous").isNull() | (F.col("at") - F.col("previous") > reach))
    return starts.select("gauge_id", micros_to_ntz(F.col("at")).alias("started_at"), F.col("total").alias("suma"))


def alert_lead_time(readings: DataFrame, gauges: DataFrame, span: dt.timedelta = HOUR, level: float = ALERT_LEVEL, default_zone: str = FLEET_ZONE) -> DataFrame:
    """For each of the :func:`rain_alerts`, when the rain that raises it was known, and the ``delay`` since its start in seconds.

    ``raised_at`` is the first arrival with which the readings received for the alert's
    trailing ``span`` sum to ``level``, which must be above 0.  Late readings make for
    long delays; a negative one means that the gauge's clock is ahead.  ``started_at`` is
    read in the gauge's zone, or ``default_zone`` where the gauge is not registered.
    """
    reach, at = micros(span), F.col("at")
    end = ntz_micros(F.col("started_at"))
    # A gauge's readings meet its alerts hour by hour, so a busy gauge is spread over many tasks.
    hours = F.explode(F.sequence(F.floor((end - reach) / MICROS_PER_HOUR), F.floor(end / MICROS_PER_HOUR)))
    alerts = rain_alerts(readings, span, level).select(F.col("gauge_id").alias("gauge"), "started_at", "suma", end.alias("end"), hours.alias("alert_hour"))
    amounts = readings.where("date_time IS NOT NULL AND measurement <> 0").select("gauge_id", ntz_micros(F.col("date_time")).alias("at"), "received_at", "measurement")
    same_hour = F.col("gauge_id").eqNullSafe(F.col("gauge")) & (F.floor(at / MICROS_PER_HOUR) == F.col("alert_hour"))
    inside = amounts.join(alerts, same_hour & at.between(F.col("end") - reach, F.col("end")))
    arrivals = inside.groupBy("gauge_id", "started_at", "suma", "received_at").agg(exact_sum().alias("added"))
    known = F.sum("added").over(Window.partitionBy("gauge_id", "started_at").orderBy("received_at"))
    raised = arrivals.withColumn("known", known).where(F.col("known") >= level).groupBy("gauge_id", "started_at", "suma").agg(F.min("received_at").alias("raised_at"))
    zone = F.coalesce("time_zone", F.lit(default_zone))
    delay = (F.unix_micros("raised_at") - F.unix_micros(to_instant(F.col("started_at"), zone))) / 1_000_000
    return raised.join(gauges.select("gauge_id", "time_zone"), "gauge_id", "left").select("gauge_id", "started_at", "suma", "raised_at", delay.alias("delay"))


def spread_hourly(readings: DataFrame, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Hourly rainfall per gauge, with each reading's rain spread over the time since the gauge's previous reading.

    A reading says how much fell since the one before, so after an outage its rain
    belongs to many hours.  The first reading's rain stays in its own hour.  Hours run
    from the gauge's first reading in ``[start, end)`` to its last, none missing.
    Readings without a gauge are left out, since they have no common previous reading.
    """
    amounts = with_previous(amounts_by_time(within(readings, start, end).where(F.col("gauge_id").isNotNull())), GAUGE)
    at, before = F.col("at"), F.col("previous")
    hour = F.floor(at / MICROS_PER_HOUR)
    # A time on the hour closes the hour before it.
    first, last = F.floor(before / MICROS_PER_HOUR), F.floor((at - 1) / MICROS_PER_HOUR)
    rain = F.col("total").cast("double")
    hours = F.when(before.isNull(), F.array(hour)).otherwise(F.sequence(first, last))
    spread = amounts.where("total <> 0").select("gauge_id", "at", "previous", "total", F.explode(hours).alias("hour"))
    overlap = F.least(at, (F.col("hour") + 1) * MICROS_PER_HOUR) - F.greatest(before, F.col("hour") * MICROS_PER_HOUR)
    shares = spread.select("gauge_id", "hour", F.when(before.isNull(), rain).otherwise(rain * overlap / (at - before)).alias("rain"))
    every = amounts.groupBy("gauge_id").agg(F.min(hour).alias("a"), F.max(hour).alias("b")).select("gauge_id", F.explode(F.sequence("a", "b")).alias("hour"))
    sums = every.withColumn("rain", F.lit(0.0)).unionByName(shares).groupBy("gauge_id", "hour").agg(F.sum("rain").alias("rain"))
    rain_mm = F.when(F.abs("rain") <= 1e-9, 0.0).otherwise(F.col("rain"))
    return sums.select("gauge_id", micros_to_ntz(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), rain_mm.alias("rain_mm"))


def hourly_revisions(readings: DataFrame) -> DataFrame:
    """Every value that each gauge's hourly total has had, with the time from and until which it held.

    The total changes when readings for the hour arrive; those that arrive together
    count together, and arrivals that leave it as it was start no new value.  The rows
    that hold at an instant are the hourly totals a report would have given then.
    """
    hour = truncate_hour(F.col("date_time"))
    arrivals = readings.where(F.col("date_time").isNotNull()).groupBy("gauge_id", hour.alias("hour_start"), "received_at").agg(exact_sum().alias("added"))
    order = Window.partitionBy("gauge_id", "hour_start").orderBy("received_at")
    totals = arrivals.select("gauge_id", "hour_start", "received_at", "added", F.sum("added").over(order).cast(SUM_TYPE).alias("suma"), F.row_number().over(order).alias("n"))
    changes = totals.where("n = 1 OR added <> 0")
    return changes.select("gauge_id", "hour_start", F.col("received_at").alias("known_from"), F.lead("received_at").over(order).alias("known_until"), "suma")


def rain_events_job(spark: SparkSession, tables_dir: str, dry: dt.timedelta = DRY) -> DataFrame:
    return rain_events(read_readings(spark, tables_dir), dry)


def peak_rainfall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_rainfall(read_readings(spark, tables_dir))


def rain_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rain_alerts(read_readings(spark, tables_dir))


def alert_lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_lead_time(read_readings(spark, tables_dir), read_gauges(spark, tables_dir))


def spread_hourly_job(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return spread_hourly(read_readings(spark, tables_dir), start, end)


def hourly_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_revisions(read_readings(spark, tables_dir))
