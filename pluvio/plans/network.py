"""The gauges as a network: each set beside its neighbours, and rain between the gauges.

Only gauges whose position is registered take part, and readings belong to a gauge by
exact id.  Neighbours are found by position once (``operators.nearby``) and then joined
with sums that are small already: one row per gauge and day, hour or time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.clock import parse_date, parse_wall_clock, to_instant
from pluvio.functions.sums import SUM_TYPE, exact_sum
from pluvio.operators.components import connected_components
from pluvio.operators.filters import since, within
from pluvio.operators.nearby import nearest, within_reach
from pluvio.operators.spans import MICROS_PER_HOUR, totals_between
from pluvio.plans.defaults import FIRST_DAY, HOUR, LAST_DAY, RANGE_END, RANGE_START, REPORT_CLOCK
from pluvio.sources.sinks import stored
from pluvio.sources.tables import read_gauges, read_readings

NEIGHBOURS = 5


def placed(gauges: DataFrame) -> DataFrame:
    """Gauges with a registered position: ``id``, ``latitude`` and ``longitude``."""
    return gauges.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(F.col("gauge_id").alias("id"), "latitude", "longitude")


def neighbours(gauges: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` other placed gauges nearest to each: ``gauge_id`` and ``neighbour``."""
    places = placed(gauges)
    return nearest(places, places, k, others_only=True).select(F.col("id").alias("gauge_id"), F.col("place").alias("neighbour"))


def daily_totals(readings: DataFrame, start_date, end_date) -> DataFrame:
    """``gauge_id``, ``day`` and ``suma`` for the days on which a gauge sent a measurement; other days have no row."""
    after = parse_date(end_date) + dt.timedelta(days=1)
    rows = within(readings, parse_date(start_date), after).where(F.col("measurement").isNotNull())
    return rows.groupBy("gauge_id", F.col("date_time").cast("date").alias("day")).agg(exact_sum().alias("suma"))


def neighbour_comparison(readings: DataFrame, gauges: DataFrame, start_date, end_date, k: int = NEIGHBOURS) -> DataFrame:
    """Each gauge's daily rainfall beside the median of its ``k`` nearest neighbours that reported the same day."""
    totals = stored(daily_totals(readings, start_date, end_date), "daily-totals")
    theirs = neighbours(gauges, k).join(totals.withColumnRenamed("gauge_id", "neighbour"), "neighbour")
    medians = theirs.groupBy("gauge_id", "day").agg(F.count("*").cast("int").alias("neighbours"), F.median(F.col("suma").cast("double")).alias("neighbour_median"))
    own = totals.join(placed(gauges).select(F.col("id").alias("gauge_id")), "gauge_id")
    return own.join(medians, ["gauge_id", "day"], "left").select("gauge_id", "day", "suma", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_median")


def gauge_drift(readings: DataFrame, gauges: DataFrame, start_date, end_date, k: int = NEIGHBOURS) -> DataFrame:
    """The day on which each gauge most likely began to read more or less than its neighbours (Pettitt's test).

    A day's ratio is the gauge's rainfall over its neighbours' median.  ``shift`` counts
    how many pairs of days, one before ``changed_on`` and one from then on, have the
    greater ratio later, less those that have it earlier; a small ``p_value`` says that
    chance rarely shifts so much.  Days on which the gauge or its neighbours reported no
    rain to compare are skipped.
    """
    compared = neighbour_comparison(readings, gauges, start_date, end_date, k).where("neighbour_median > 0")
    ratios = compared.select("gauge_id", "day", F.round(F.col("suma").cast("double") / F.col("neighbour_median"), 6).alias("ratio"))
    gauge, n = Window.partitionBy("gauge_id"), F.col("days")
    # Days with a greater ratio than this one, less those with a smaller; among earlier days such counts cancel out.
    above = F.rank().over(gauge.orderBy(F.desc("ratio"))) - F.rank().over(gauge.orderBy("ratio"))
    ranked = ratios.select("gauge_id", "day", F.count("*").over(gauge).alias("days"), above.cast("long").alias("above"))
    shifts = ranked.select("gauge_id", "day", "days", F.sum("above").over(gauge.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("shift"))
    largest = F.min_by(F.struct("day", "shift"), F.struct(-F.abs("shift"), F.col("day")))
    found = shifts.where(F.col("shift").isNotNull()).groupBy("gauge_id", "days").agg(largest.alias("change"))
    shift, cubes = F.col("change.shift").cast("double"), F.pow(n.cast("double"), 3) + F.pow(n.cast("double"), 2)
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * shift * shift / cubes))
    return found.select("gauge_id", n.cast("int").alias("days"), F.col("change.day").alias("changed_on"), "change.shift", p_value.alias("p_value"))


def rainfall_map(
    readings: DataFrame,
    gauges: DataFrame,
    as_of,
    south: str = "49.0",
    north: str = "55.0",
    west: str = "14.0",
    east: str = "24.0",
    k: int = NEIGHBOURS,
) -> DataFrame:
    """The last 24 hours' rainfall at every tenth of a degree, estimated from the ``k`` nearest gauges that reported.

    Nearer gauges count more, by the inverse square of their distance; at a gauge's own
    position its total holds.  Without any reporting gauge the map is NULL.
    """
    rows = since(readings, as_of, dt.timedelta(hours=24), until=as_of).where(F.col("measurement").isNotNull())
    totals = rows.groupBy(F.col("gauge_id").alias("id")).agg(exact_sum().cast("double").alias("total"))
    sources = placed(gauges).join(totals, "id")
    bottom, top, left, right = (int(Decimal(v) * 10) for v in (south, north, west, east))
    width = max(0, right - left + 1)
    tenths = {"latitude": F.lit(bottom) + F.floor(F.col("id") / max(width, 1)), "longitude": F.lit(left) + F.col("id") % max(width, 1)}
    grid = readings.sparkSession.range(max(0, top - bottom + 1) * width).withColumns({c: (v.cast("decimal(5,0)") / 10).cast("decimal(4,1)") for c, v in tenths.items()})
    near = nearest(grid.select("id", *[F.col(c).cast("double").alias(c) for c in tenths]), sources, k)
    weight = 1 / (F.col("km") * F.col("km"))
    here = F.avg(F.when(F.col("km") == 0, F.col("total")))
    around = F.sum(F.when(F.col("km") > 0, F.col("total") * weight)) / F.sum(F.when(F.col("km") > 0, weight))
    rain = near.groupBy("id").agg(F.coalesce(here, around).alias("rain_mm"))
    return grid.join(rain, "id", "left").select("latitude", "longitude", "rain_mm")


def filled_hourly(readings: DataFrame, gauges: DataFrame, start, end, k: int = NEIGHBOURS) -> DataFrame:
    """Hourly rainfall of each gauge without holes: hours without a measurement are estimated from its neighbours.

    An estimate weighs those of the ``k`` nearest gauges that measured in that hour by the
    inverse square of their distance; gauges at the same place come first.  ``neighbours``
    says how many there were; without any, ``rain_mm`` is NULL.  Gauges may lie in
    different zones, so hours are instants, as are ``start`` and ``end`` (in UTC).  A gauge
    has hours from its first measurement in the range until the range ends or it is retired.
    """
    lo, hi = parse_wall_clock(start), parse_wall_clock(end)
    first, last = ((t - dt.datetime(1970, 1, 1)) // HOUR for t in (lo, hi))
    day, hour, km = dt.timedelta(days=1), F.col("hour"), F.col("km")
    places = placed(gauges)
    known = places.select(F.col("id").alias("gauge_id")).join(gauges.select("gauge_id", "time_zone", "retired_on"), "gauge_id")
    # No zone is more than a day from UTC, so whole days outside the range are never read.
    rows = within(readings, lo - day, hi + day).where(F.col("measurement").isNotNull()).join(known, "gauge_id")
    sent = F.unix_micros(to_instant(F.col("date_time"), F.col("time_zone")))
    sums = rows.groupBy("gauge_id", F.floor(sent / MICROS_PER_HOUR).alias("hour")).agg(exact_sum().cast("double").alias("rain_mm"))
    hourly = stored(sums.where(hour.between(first, last - 1)), "hourly-totals")

    retired = F.unix_micros(to_instant(F.date_add("retired_on", 1).cast("timestamp_ntz"), F.col("time_zone")))
    until = F.least(F.lit(last), F.ceil(retired / MICROS_PER_HOUR)) - 1
    lives = hourly.groupBy("gauge_id").agg(F.min("hour").alias("first")).join(known, "gauge_id").select("gauge_id", "first", until.alias("until"))
    every = lives.where(F.col("first") <= F.col("until")).select("gauge_id", F.explode(F.sequence("first", "until")).alias("hour"))
    missing = every.join(hourly, ["gauge_id", "hour"], "left_anti")

    near = nearest(places, places, k, others_only=True).select(F.col("id").alias("gauge_id"), F.col("place").alias("neighbour"), "km")
    theirs = missing.join(near, "gauge_id").join(hourly.withColumnRenamed("gauge_id", "neighbour"), ["neighbour", "hour"])
    weight = F.when(km > 0, 1 / (km * km))
    estimate = F.coalesce(F.avg(F.when(km == 0, F.col("rain_mm"))), F.sum(F.col("rain_mm") * weight) / F.sum(weight))
    estimates = theirs.groupBy("gauge_id", "hour").agg(estimate.alias("rain_mm"), F.count("*").cast("int").alias("neighbours"))
    filled = missing.join(estimates, ["gauge_id", "hour"], "left").select("gauge_id", "hour", "rain_mm", F.lit(True).alias("estimated"), F.coalesce("neighbours", F.lit(0)).alias("neighbours"))
    found = hourly.select("gauge_id", "hour", "rain_mm", F.lit(False).alias("estimated"), F.lit(0).alias("neighbours")).unionByName(filled)
    return found.select("gauge_id", F.timestamp_micros(hour * MICROS_PER_HOUR).alias("hour_start"), "rain_mm", "estimated", "neighbours")


def rainfall_variogram(readings: DataFrame, gauges: DataFrame, start_date, end_date, width: int = 25, reach: int = 300) -> DataFrame:
    """How much daily rainfall at two gauges differs, by classes of their distance ``width`` km wide and up to ``reach`` km.

    The estimate (Cressie and Hawkins) rests on square roots of the differences, so a
    few spikes don't govern it.
    """
    totals = stored(daily_totals(readings, start_date, end_date).select("gauge_id", "day", F.col("suma").cast("double").alias("suma")), "daily-totals")
    pairs = within_reach(placed(gauges), reach).where((F.col("id") < F.col("place")) & (F.col("km") < reach))
    one, other = (totals.select(F.col("gauge_id").alias(c), "day", F.col("suma").alias(f"{c}_suma")) for c in ("id", "place"))
    both = pairs.join(one, "id").join(other, ["place", "day"])
    classes = both.groupBy((F.floor(F.col("km") / width) * width).cast("int").alias("distance_km")).agg(
        F.count("*").alias("pairs"), F.avg(F.sqrt(F.abs(F.col("id_suma") - F.col("place_suma")))).alias("m"))
    return classes.select("distance_km", "pairs", (F.pow("m", F.lit(4)) / (2 * (0.457 + 0.494 / F.col("pairs")))).alias("semivariance"))


def with_instant(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Readings of placed gauges that have a time, with ``at``: its instant in microseconds, by the gauge's own zone."""
    zones = gauges.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("gauge_id", "time_zone")
    return readings.where(F.col("date_time").isNotNull()).join(zones, "gauge_id").withColumn("at", F.unix_micros(to_instant(F.col("date_time"), F.col("time_zone"))))


def spike_check(readings: DataFrame, gauges: DataFrame, level: float = 10, span: dt.timedelta = HOUR, k: int = NEIGHBOURS) -> DataFrame:
    """Every reading of ``level`` mm or more, beside what the gauge's neighbours recorded at most ``span`` before or after.

    A cloudburst shows at neighbours too, a faulty sensor doesn't.  Readings without a
    time or of a gauge without a position have no neighbours.
    """
    heavy = readings.where(F.col("measurement") >= level)
    reach = span // dt.timedelta(microseconds=1)
    # Repeated readings ask the same question once.
    asked = with_instant(heavy, gauges).select("gauge_id", "date_time", "at").distinct()
    spans = asked.join(neighbours(gauges, k), "gauge_id").select("neighbour", "gauge_id", "date_time", (F.col("at") - reach).alias("begin"), (F.col("at") + reach + 1).alias("end"))
    measured = with_instant(readings.where(F.col("measurement").isNotNull()), gauges)
    amounts = measured.groupBy(F.col("gauge_id").alias("neighbour"), "at").agg(exact_sum().alias("total"), F.count("*").alias("n"))
    theirs = totals_between(amounts, spans, ["neighbour"], ["total", "n"]).where("n > 0")
    found = theirs.groupBy("gauge_id", "date_time").agg(F.count("*").cast("int").alias("neighbours"), F.median(F.col("total").cast("double")).alias("neighbour_median"))
    joined = heavy.select("id", "gauge_id", "date_time", "measurement").join(found, ["gauge_id", "date_time"], "left")
    return joined.select("id", "gauge_id", "date_time", "measurement", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_median")


def storms(readings: DataFrame, gauges: DataFrame, level: float = 2, reach: float = 50) -> DataFrame:
    """Heavy rain at gauges near each other in place and time, joined into storms.

    A gauge is wet in a clock hour (UTC) with ``level`` mm or more.  Wet hours belong to
    one storm when a chain of them links the two, each at most ``reach`` km and one hour
    from the next.  A storm is told by its first hour and the first gauge wet in it.
    """
    hour = F.floor(F.col("at") / MICROS_PER_HOUR).alias("hour")
    sums = with_instant(readings, gauges).groupBy("gauge_id", hour).agg(exact_sum().alias("suma")).where(F.col("suma") >= level)
    # A gauge's wet hours in a row belong together anyway, so only such spells are linked, each told by its first hour.
    by_hour = Window.partitionBy("gauge_id").orderBy("hour")
    begins = F.when(F.coalesce(F.lag("hour").over(by_hour) < F.col("hour") - 1, F.lit(True)), F.col("hour"))
    spells = sums.withColumn("begins", begins).withColumn("spell", F.max("begins").over(by_hour))
    wet = stored(spells.select("gauge_id", "hour", "suma", "begins", F.concat_ws(" ", "spell", "gauge_id").alias("node")), "wet-hours")
    pairs = within_reach(placed(gauges), reach).select(F.col("id").alias("gauge_id"), F.col("place").alias("other"))
    # Of two spells that touch, the later one begins while the other lasts or in the hour after it.
    begun_in = F.explode(F.array(F.col("hour") - 1, F.col("hour"))).alias("hour")
    reached = wet.where(F.col("begins").isNotNull()).join(pairs, "gauge_id").select(F.col("node").alias("a"), F.col("other").alias("gauge_id"), begun_in)
    roots = connected_components(reached.join(wet, ["gauge_id", "hour"]).select("a", F.col("node").alias("b")))
    member = wet.join(roots, "node", "left").withColumn("storm", F.coalesce("root", "node"))
    # A gauge's hours are summed first: a storm's row then comes from one row per gauge.
    by_gauge = member.groupBy("storm", "gauge_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("suma").cast(SUM_TYPE).alias("suma"))
    found = by_gauge.groupBy("storm").agg(F.min(F.struct("first", "gauge_id")).alias("start"), F.max("last").alias("last"), F.count("*").alias("gauges"), F.sum("suma").cast(SUM_TYPE).alias("suma"))
    begun, over = (F.timestamp_micros(h * MICROS_PER_HOUR) for h in (F.col("start.first"), F.col("last") + 1))
    return found.select(begun.alias("started_at"), "start.gauge_id", over.alias("ended_at"), "gauges", "suma")


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_readings(spark, tables_dir), read_gauges(spark, tables_dir)


def neighbour_comparison_job(spark: SparkSession, tables_dir: str, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return neighbour_comparison(*_tables(spark, tables_dir), start_date, end_date)


def gauge_drift_job(spark: SparkSession, tables_dir: str, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return gauge_drift(*_tables(spark, tables_dir), start_date, end_date)


def rainfall_map_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return rainfall_map(*_tables(spark, tables_dir), as_of)


def rainfall_variogram_job(spark: SparkSession, tables_dir: str, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return rainfall_variogram(*_tables(spark, tables_dir), start_date, end_date)


def spike_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spike_check(*_tables(spark, tables_dir))


def storms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storms(*_tables(spark, tables_dir))


def filled_hourly_job(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return filled_hourly(read_readings(spark, tables_dir), read_gauges(spark, tables_dir), start, end)
