"""Data-quality and registry reports over the stored readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.clock import date_lit, ntz_lit, ntz_micros, parse_wall_clock, time_of_day_seconds, to_instant, to_wall_clock, truncate_hour, valid_time
from pluvio.plans.defaults import FLEET_ZONE, RANGE_END, RANGE_START, REPORT_CLOCK
from pluvio.sources.tables import READING_COLUMNS, read_gauges, read_readings, read_requests

MICROS_PER_DAY = 86_400_000_000


def date_time_disagreements(readings: DataFrame) -> DataFrame:
    """Readings whose sent ``date`` and ``time`` disagree with their sent ``date_time``.

    Only rows with all three set are examined.  A row is listed when ``time``
    is not a valid HH:mm:ss[.ffffff] or when date plus time differs from
    date_time; ``offset_us`` is (date + time) - date_time in microseconds,
    NULL for an invalid time.  The difference is computed from calendar days
    and seconds of the day, so no time zone is involved.
    """
    dtc = F.col("date_time")
    ok = valid_time(F.col("time"))
    time_secs = time_of_day_seconds(F.col("time"))
    dt_secs = (F.hour(dtc) * 3600 + F.minute(dtc) * 60).cast("decimal(11,6)") + F.date_part(F.lit("SECOND"), dtc)
    offset = F.datediff(F.col("date"), dtc.cast("date")).cast("bigint") * F.lit(MICROS_PER_DAY) + (
        (time_secs - dt_secs) * F.lit(1_000_000)
    ).cast("bigint")
    complete = F.col("date").isNotNull() & F.col("time").isNotNull() & dtc.isNotNull()
    return (
        readings.where(complete)
        .select(*READING_COLUMNS, F.when(ok, offset).alias("offset_us"))
        .where(F.col("offset_us").isNull() | (F.col("offset_us") != 0))
    )


def silent_gauges(readings: DataFrame, gauges: DataFrame, as_of) -> DataFrame:
    """Registered, in-service gauges with no reading dated in [as_of - 24h, as_of].

    In service means installed on or before D and not retired before D.
    ``last_seen`` is the latest reading time at or before as_of - 24h (NULL when
    the gauge was never heard).  Reading values do not matter: any row counts.
    """
    t = parse_wall_clock(as_of)
    lo = t - dt.timedelta(hours=24)
    day = t.date()
    in_service = gauges.where(
        (F.col("installed_on") <= date_lit(day)) & (F.col("retired_on").isNull() | (F.col("retired_on") >= date_lit(day)))
    ).select("gauge_id")
    dtc = F.col("date_time")
    heard = (
        readings.where(dtc <= ntz_lit(t))
        .groupBy("gauge_id")
        .agg(
            F.max(F.when(dtc >= ntz_lit(lo), F.lit(1))).alias("heard"),
            F.max(F.when(dtc <= ntz_lit(lo), dtc)).alias("last_seen"),
        )
    )
    return in_service.join(heard, "gauge_id", "left").where(F.col("heard").isNull()).select("gauge_id", "last_seen")


def request_zones(requests: DataFrame, gauges: DataFrame, default_zone: str = FLEET_ZONE) -> DataFrame:
    """Requests with the zone that anchors their report and their wall-clock time.

    The zone is the requested gauge's ``time_zone``; fleet-wide requests (NULL
    gauge) and unregistered gauges use ``default_zone``.  ``local_time`` follows
    the zone's clock changes.
    """
    zones = gauges.select("gauge_id", F.col("time_zone").alias("__zone"))
    joined = requests.join(zones, "gauge_id", "left")
    zone = F.coalesce(F.col("__zone"), F.lit(default_zone))
    return joined.select(
        *requests.columns,
        zone.alias("time_zone"),
        to_wall_clock(F.col("requested_at"), zone).alias("local_time"),
    )


def to_wall_clock_report(requests: DataFrame, gauges: DataFrame, default_zone: str = FLEET_ZONE) -> DataFrame:
    return request_zones(requests, gauges, default_zone).select("request_id", "time_zone", "local_time")


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings stored more than once: same id, gauge, measurement, date, time and date_time.

    One row per repeated reading with ``copies`` (rows stored), ``arrivals``
    (distinct received_at: 1 for a pure double insert, more for re-sends) and
    the first and last arrival.  NULLs compare equal, as in grouping.  The
    grouping is aggregated map-side first, so a gauge that repeats a lot does
    not concentrate raw rows in one task.
    """
    content = ["id", "gauge_id", "measurement", "date", "time", "date_time"]
    return (
        readings.groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("received_at").alias("arrivals"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


def unknown_gauge_ids(readings: DataFrame, requests: DataFrame, gauges: DataFrame) -> DataFrame:
    """Gauge ids that readings or requests name but the registry lacks (exact match).

    Per id: how many readings and requests name it, and the first and last
    reading time.  NULL ids (fleet requests, readings without a gauge) are not
    listed.
    """
    from_readings = readings.where(F.col("gauge_id").isNotNull()).groupBy("gauge_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("date_time").alias("first_date_time"),
        F.max("date_time").alias("last_date_time"),
    )
    from_requests = requests.where(F.col("gauge_id").isNotNull()).groupBy("gauge_id").agg(F.count(F.lit(1)).alias("requests"))
    named = from_readings.join(from_requests, "gauge_id", "full_outer")
    unknown = named.join(gauges.select("gauge_id"), "gauge_id", "left_anti")
    return unknown.select(
        "gauge_id",
        F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
        F.coalesce(F.col("requests"), F.lit(0)).alias("requests"),
        "first_date_time",
        "last_date_time",
    )


def reading_gaps(readings: DataFrame, gauges: DataFrame, start, end) -> DataFrame:
    """Per gauge in service during [start, end): the longest stretch with no reading.

    Gaps run between consecutive reading times of the gauge (exact id match),
    from ``start`` to its first reading and from its last reading to ``end``;
    a gauge with no reading has the whole range as its gap.  Ties go to the
    earliest gap.  Columns: gauge_id, readings, gap_start, gap_end, gap_micros.

    The ordering work is split so that a hot gauge never sits whole in one
    task: consecutive gaps are found inside each (gauge, hour) with a window,
    then one row per (gauge, hour) - first and last reading, best inner gap -
    is swept per gauge to add the gaps that cross the hour.
    """
    lo, hi = parse_wall_clock(start), parse_wall_clock(end)
    first_day, last_day = lo.date(), (hi - dt.timedelta(microseconds=1)).date()
    in_service = gauges.where(
        (F.col("installed_on") <= date_lit(last_day)) & (F.col("retired_on").isNull() | (F.col("retired_on") >= date_lit(first_day)))
    ).select("gauge_id")
    t = F.col("date_time")
    rows = readings.where((t >= ntz_lit(lo)) & (t < ntz_lit(hi))).join(in_service, "gauge_id", "left_semi")
    rows = rows.select("gauge_id", t.alias("t"), truncate_hour(t).alias("hour"))

    def candidate(a, b):
        # Order gaps by length, then by an earlier start.
        return F.struct((ntz_micros(b) - ntz_micros(a)).alias("len"), (-ntz_micros(a)).alias("early"), a.alias("start"), b.alias("end"))

    within = Window.partitionBy("gauge_id", "hour").orderBy("t")
    inner = rows.select("gauge_id", "hour", "t", F.lag("t").over(within).alias("prev"))
    hours = inner.groupBy("gauge_id", "hour").agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("prev").isNotNull(), candidate(F.col("prev"), F.col("t")))).alias("best"),
    )
    across = Window.partitionBy("gauge_id").orderBy("hour")
    edges = hours.select(
        "gauge_id",
        "n",
        "first",
        "last",
        F.greatest(
            F.col("best"),
            F.when(F.lag("last").over(across).isNotNull(), candidate(F.lag("last").over(across), F.col("first"))),
        ).alias("best"),
    )
    per_gauge = edges.groupBy("gauge_id").agg(
        F.sum("n").alias("readings"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("best").alias("best"),
    )
    lo_c, hi_c = ntz_lit(lo), ntz_lit(hi)
    joined = in_service.join(per_gauge, "gauge_id", "left")
    best = F.when(
        F.col("readings").isNull(), candidate(lo_c, hi_c)
    ).otherwise(F.greatest(F.col("best"), candidate(lo_c, F.col("first")), candidate(F.col("last"), hi_c)))
    return joined.select(
        "gauge_id",
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
        best["start"].alias("gap_start"),
        best["end"].alias("gap_end"),
        best["len"].alias("gap_micros"),
    )


def arrival_delays(readings: DataFrame, gauges: DataFrame, default_zone: str = FLEET_ZONE) -> DataFrame:
    """Per gauge id, how long after their time readings arrived: the delays in seconds that 50, 95 and 99 percent don't exceed.

    ``date_time`` is read in the gauge's zone, or ``default_zone`` for readings of no
    registered gauge.  Delays are exact, never interpolated, and negative where a gauge's
    clock is ahead.

    No gauge's readings are sorted in one place: they are counted by second of delay,
    running counts of those seconds show in which one a percentile lies, and only that
    second is looked into.
    """
    zone = F.coalesce("time_zone", F.lit(default_zone))
    timed = readings.where(F.col("date_time").isNotNull()).join(gauges.select("gauge_id", "time_zone"), "gauge_id", "left")
    delay = F.unix_micros("received_at") - F.unix_micros(to_instant(F.col("date_time"), zone))
    counts = timed.groupBy("gauge_id", delay.alias("delay")).agg(F.count("*").alias("n")).withColumn("second", F.floor(F.col("delay") / 1_000_000))
    gauge = Window.partitionBy("gauge_id")
    seconds = counts.groupBy("gauge_id", "second").agg(F.sum("n").alias("n")).select(
        F.col("gauge_id").alias("key"), "second", "n", F.sum("n").over(gauge).alias("readings"), F.sum("n").over(gauge.orderBy("second")).alias("reached"))
    wanted = seconds.select("*", F.explode(F.array(*[F.lit(p) for p in (50, 95, 99)])).alias("percent"))
    place = F.ceil(F.col("percent") * F.col("readings") / 100)
    wanted = wanted.select("key", "second", "readings", "percent", (F.col("reached") - F.col("n")).alias("before"), place.alias("place")).where((F.col("before") < F.col("place")) & (F.col("place") <= F.col("reached")))
    inside = counts.join(wanted, counts["gauge_id"].eqNullSafe(wanted["key"]) & (counts["second"] == wanted["second"]))
    running = F.col("before") + F.sum("n").over(Window.partitionBy("gauge_id", "percent").orderBy("delay"))
    found = inside.withColumn("reached", running).where(F.col("reached") >= F.col("place"))
    columns = [(F.min(F.when(F.col("percent") == p, F.col("delay"))) / 1_000_000).alias(f"p{p}") for p in (50, 95, 99)]
    return found.groupBy("gauge_id", "readings").agg(*columns)


def duplicate_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_readings(read_readings(spark, tables_dir))


def arrival_delays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_delays(read_readings(spark, tables_dir), read_gauges(spark, tables_dir))


def reading_gaps_job(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return reading_gaps(read_readings(spark, tables_dir), read_gauges(spark, tables_dir), start, end)


def unknown_gauge_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_gauge_ids(read_readings(spark, tables_dir), read_requests(spark, tables_dir), read_gauges(spark, tables_dir))


def date_time_disagreements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_time_disagreements(read_readings(spark, tables_dir))


def silent_gauges_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return silent_gauges(read_readings(spark, tables_dir), read_gauges(spark, tables_dir), as_of)


def to_wall_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_wall_clock_report(read_requests(spark, tables_dir), read_gauges(spark, tables_dir))
