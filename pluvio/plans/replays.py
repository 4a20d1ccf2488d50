"""Replays of logged report requests: what each request was answered.

Each request is replayed with its own clock and scope:

* ``as_of`` is ``requested_at`` on the wall clock of the zone that anchors the
  report (the gauge's zone; the fleet zone for fleet-wide requests and
  unregistered gauges);
* only readings received by ``requested_at`` are visible;
* a request for a gauge sees that gauge's readings (exact id match); a
  request without a gauge sees the whole fleet as one series.

Readings are copied once into their gauge's series and once into the fleet
series, restricted to the series that requests ask about, and to the time
range the requests cover.  Visibility is resolved by the arrival-order sweep
of :mod:`pluvio.operators.replay`, which never pairs readings with requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.clock import (
    MINUTES_PER_DAY,
    add_minutes,
    ntz_lit,
    ntz_micros,
    time_of_day_minutes,
    truncate_hour,
    truncate_minute,
    wall_label,
)
from pluvio.functions.sums import SUM_TYPE, zero_sum
from pluvio.operators import grids
from pluvio.operators.grid_sweep import visible_grids
from pluvio.operators.keys import BROADCAST_ROW_LIMIT, spread
from pluvio.operators.replay import interval_sums_at_markers, route_matches, visible_cell_sums
from pluvio.plans.defaults import FLEET_ZONE
from pluvio.plans.quality import request_zones
from pluvio.session import shared_root
from pluvio.sources.tables import read_gauges, read_readings, read_requests

SERIES = ["fleet", "grp"]


def logged_requests(requests: DataFrame, gauges: DataFrame, paths: dict[str, int | None], default_zone: str = FLEET_ZONE) -> DataFrame:
    """Requests for the given routes with their series, zone, ``as_of`` and route parameter.

    ``paths`` maps a route path to a parameter carried as ``param`` (the span
    in minutes of a trailing total, for instance).  Other routes are skipped.
    """
    rq = request_zones(requests, gauges, default_zone)
    param = F.lit(None).cast("int")
    matched = F.lit(False)
    for path, value in paths.items():
        hit = route_matches(F.col("route"), path)
        param = F.when(hit, F.lit(value).cast("int")).otherwise(param)
        matched = matched | hit
    return rq.where(F.coalesce(matched, F.lit(False))).select(
        "request_id",
        "requested_at",
        F.col("gauge_id").isNull().alias("fleet"),
        F.col("gauge_id").alias("grp"),
        "time_zone",
        F.col("local_time").alias("as_of"),
        param.alias("param"),
    )


def series_copies(readings: DataFrame, requested: DataFrame, small: bool = True) -> DataFrame:
    """Readings copied into the series requests ask about: their gauge's and the fleet's.

    ``requested`` holds distinct (fleet, grp) pairs plus any columns to carry;
    the join is an equi-join (null-safe on ``grp``) against a table of at most
    one row per requested gauge, broadcast when ``small`` (its counted size,
    see :func:`request_summary`, is within the broadcast limit).
    """
    copies = spread(readings).select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit(False).alias("fleet"), F.col("gauge_id").alias("grp")),
                F.struct(F.lit(True).alias("fleet"), F.lit(None).cast("string").alias("grp")),
            )
        ).alias("__s"),
    ).select("*", F.col("__s.fleet").alias("fleet"), F.col("__s.grp").alias("grp")).drop("__s")
    tagged = requested.select(*[requested[c].alias(f"__r_{c}") for c in requested.columns])
    if small:
        tagged = F.broadcast(tagged)
    cond = [copies["fleet"] == tagged["__r_fleet"], copies["grp"].eqNullSafe(tagged["__r_grp"])]
    joined = copies.join(tagged, cond, "inner")
    extra = [F.col(f"__r_{c}").alias(c) for c in requested.columns if c not in SERIES]
    return joined.select(*[copies[c] for c in copies.columns], *extra)


def asked_at(rq: DataFrame) -> DataFrame:
    """When requests were made (``t``, in microseconds), fleet-wide ones apart from those for a gauge."""
    return rq.select("fleet", F.unix_micros("requested_at").alias("t"))


def request_summary(rq: DataFrame, lo: Column, hi: Column) -> tuple:
    """One small job over the request frame: the smallest ``lo``, the largest
    ``hi``, and whether the requested series fit a broadcast."""
    row = rq.agg(
        F.min(lo).alias("lo"),
        F.max(hi).alias("hi"),
        F.count_distinct(F.col("fleet"), F.coalesce(F.col("grp"), F.lit(""))).alias("series"),
    ).first()
    return row["lo"], row["hi"], row["series"] <= BROADCAST_ROW_LIMIT


def _hour_cells(readings: DataFrame, rq: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings keyed by (series, hour of date_time) and markers for 24 hourly cells per request."""
    hour = truncate_hour(F.col("as_of"))
    lo, hi, small = request_summary(rq, add_minutes(hour, -23 * 60), add_minutes(hour, 60))
    if lo is None:
        lo, hi = dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1)
    visible = readings.where((F.col("date_time") >= ntz_lit(lo)) & (F.col("date_time") < ntz_lit(hi)))
    cells = series_copies(visible, rq.select(*SERIES).distinct(), small).select(
        *SERIES,
        truncate_hour(F.col("date_time")).alias("cell"),
        "received_at",
        "measurement",
    )
    k = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("k")
    markers = rq.select("request_id", "requested_at", *SERIES, hour.alias("__h"), k).select(
        *SERIES,
        add_minutes(F.col("__h"), (F.col("k") - 23) * 60).alias("cell"),
        "requested_at",
        F.struct(F.col("request_id"), add_minutes(F.col("__h"), (F.col("k") - 23) * 60).alias("start")).alias("tag"),
    )
    return cells, markers


def replay_day_hourly(readings: DataFrame, requests: DataFrame, gauges: DataFrame) -> DataFrame:
    """Per /lastDay request, the 24 hourly totals it was answered (readings received by then)."""
    rq = logged_requests(requests, gauges, {"/lastDay": None})
    cells, markers = _hour_cells(readings, rq)
    sums = visible_cell_sums(cells, markers, [*SERIES, "cell"], asked_at(rq))
    return sums.select(
        F.col("tag.request_id").alias("request_id"),
        F.col("tag.start").alias("date_time"),
        wall_label(F.col("tag.start")).alias("hour"),
        "suma",
    )


def late_arrival_impact(readings: DataFrame, requests: DataFrame, gauges: DataFrame) -> DataFrame:
    """Hourly buckets of /lastDay requests whose answer changed because readings arrived later.

    ``answered`` counts readings received by the request; ``current`` counts all
    readings of the bucket; rows are listed where they differ.  Both come from
    the same sweep: ``current`` is the bucket's total over all arrival hours.
    """
    rq = logged_requests(requests, gauges, {"/lastDay": None})
    cells, markers = _hour_cells(readings, rq)
    sums = visible_cell_sums(cells, markers, [*SERIES, "cell"], asked_at(rq))
    return sums.where(F.col("total") != F.col("suma")).select(
        F.col("tag.request_id").alias("request_id"),
        F.col("tag.start").alias("date_time"),
        F.col("suma").alias("answered"),
        F.col("total").alias("current"),
        (F.col("total") - F.col("suma")).cast(SUM_TYPE).alias("missed"),
    )


def replay_rolling(readings: DataFrame, requests: DataFrame, gauges: DataFrame, path: str = "/interval15min", step: int = 15, span_minutes: int = 24 * 60) -> DataFrame:
    """Per rolling request: ``span/step + 1`` buckets from M - span, as it was answered.

    Buckets are anchored at each request's own minute, so grids are days of minutes.
    A request reads the two or three days it covers, each summed by its own buckets;
    a bucket that spans midnight is the sum of both days' parts.
    """
    n = span_minutes // step + 1
    rq = logged_requests(requests, gauges, {path: None})
    start = add_minutes(truncate_minute(F.col("as_of")), -span_minutes)
    end = add_minutes(truncate_minute(F.col("as_of")), step)
    lo, hi, small = request_summary(rq, start, end)
    if lo is None:
        lo, hi = dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1)
    visible = readings.where((F.col("date_time") >= ntz_lit(lo)) & (F.col("date_time") < ntz_lit(hi)))
    minute = (F.hour("date_time") * 60 + F.minute("date_time")).alias("slot")
    cells = series_copies(visible, rq.select(*SERIES).distinct(), small).select(
        F.col("date_time").cast("date").alias("date"), minute, *SERIES, "received_at", "measurement"
    )
    days = F.sequence(start.cast("date"), add_minutes(end, -1).cast("date"))
    covered = rq.select("*", start.alias("__start"), F.posexplode(days).alias("part", "date"))
    first = F.hour("__start") * 60 + F.minute("__start") - F.col("part") * MINUTES_PER_DAY
    markers = covered.select("date", *SERIES, "requested_at", first.alias("first"), F.struct("request_id", "as_of", "part").alias("tag"))
    sums = visible_grids(cells, markers, ["date", *SERIES], asked_at(rq), MINUTES_PER_DAY, step, n)
    parts = range((span_minutes + step - 2) // MINUTES_PER_DAY + 2)
    per_day = [F.any_value(F.when(F.col("tag.part") == p, F.col("sums")), F.lit(True)).alias(f"part{p}") for p in parts]
    joined = sums.groupBy("tag.request_id", "tag.as_of").agg(*per_day)
    values = F.col("part0")
    for p in parts[1:]:
        values = F.when(F.col(f"part{p}").isNull(), values).otherwise(F.zip_with(values, f"part{p}", lambda a, b: (a + b).cast(SUM_TYPE)))
    return joined.select(
        "request_id",
        "as_of",
        F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: wall_label(add_minutes(start, i * step))).alias("hours"),
        values.alias("values"),
    )


def _grid_replay(readings: DataFrame, requests: DataFrame, gauges: DataFrame, path: str, step: int, slots: str) -> tuple[DataFrame, grids.SlotLayout]:
    """Per (request, date) of D-7 ... D: the visible sums of all its slots of ``step`` minutes."""
    layout = grids.SlotLayout.build(step, slots)
    rq = logged_requests(requests, gauges, {path: None})
    day = F.col("as_of").cast("date")
    lo, hi, small = request_summary(rq, F.date_sub(day, 7), day)
    if lo is None:
        lo = hi = dt.date(1970, 1, 1)
    minutes = time_of_day_minutes(F.col("time"))
    visible = readings.where(
        F.col("date").between(F.lit(lo.isoformat()).cast("date"), F.lit(hi.isoformat()).cast("date")) & minutes.isNotNull()
    )
    cells = series_copies(visible, rq.select(*SERIES).distinct(), small).select(
        "date",
        *SERIES,
        F.floor(time_of_day_minutes(F.col("time")) / step).cast("int").alias("slot"),
        "received_at",
        "measurement",
    )
    dates = F.explode(F.sequence(F.date_sub(day, 7), day)).alias("date")
    markers = rq.select("request_id", "requested_at", *SERIES, dates).select(
        "date", *SERIES, "requested_at", F.lit(0).alias("first"), F.struct("request_id", "date").alias("tag")
    )
    sums = visible_grids(cells, markers, ["date", *SERIES], asked_at(rq), MINUTES_PER_DAY // step)
    return sums.select("tag.request_id", "tag.date", "sums"), layout


def _slot_values(layout: grids.SlotLayout) -> Column:
    def value(k: Column) -> Column:
        v = F.get("sums", k)
        return F.when(k.isin(list(layout.zeroed)), zero_sum()).otherwise(v) if layout.zeroed else v

    return F.transform(F.lit(list(layout.slots)).cast("array<int>"), value)


def replay_week_arrays(
    readings: DataFrame, requests: DataFrame, gauges: DataFrame, path: str = "/lastWeekArrays", step: int = 60, slots: str = "full"
) -> DataFrame:
    """Per weekly-grid request: one row per date D-7 ... D with the (hours, values) it was answered.

    Cells read ``date`` and ``time``; ``slots='legacy'`` gives the layout the
    service's sub-hour weekly grid had.
    """
    days, layout = _grid_replay(readings, requests, gauges, path, step, slots)
    return days.select(
        "request_id",
        "date",
        F.lit(layout.labels).cast("array<string>").alias("hours"),
        _slot_values(layout).alias("values"),
    )


def replay_week_hourly_arrays(readings: DataFrame, requests: DataFrame, gauges: DataFrame) -> DataFrame:
    """Per /lastWeekArrays request: 8 dates x 24 hourly cells from ``date`` and ``time``, as answered."""
    return replay_week_arrays(readings, requests, gauges, "/lastWeekArrays", 60, "full")


def replay_week_5min_arrays(readings: DataFrame, requests: DataFrame, gauges: DataFrame, slots: str = "legacy") -> DataFrame:
    """Per /lastWeekArrays5min request: 8 dates of 5-minute cells as answered (the route's 277-slot layout by default)."""
    return replay_week_arrays(readings, requests, gauges, "/lastWeekArrays5min", 5, slots)


def replay_week_hourly_by_date(readings: DataFrame, requests: DataFrame, gauges: DataFrame) -> DataFrame:
    """Per /lastWeek request: the date-keyed document of 24 hourly records per date, as answered."""
    days, layout = _grid_replay(readings, requests, gauges, "/lastWeek", 60, "full")

    def cell(k: Column) -> Column:
        return F.struct(
            F.col("date").alias("date"),
            F.format_string("%02d:00:00", k).alias("hour"),
            (F.col("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), k)).alias("date_time"),
            F.get("sums", k).alias("suma"),
        )

    per_date = days.select("request_id", F.col("date").cast("string").alias("day"), F.transform(F.lit(list(layout.slots)).cast("array<int>"), cell).alias("cells"))
    return per_date.groupBy("request_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("day", "cells")))).alias("by_date"))


def replay_day_hourly_arrays(readings: DataFrame, requests: DataFrame, gauges: DataFrame) -> DataFrame:
    """Per /lastDayArrays request: (temp, hours, values) of its 24 hourly buckets, as answered."""
    rq = logged_requests(requests, gauges, {"/lastDayArrays": None})
    cells, markers = _hour_cells(readings, rq)
    sums = visible_cell_sums(cells, markers, [*SERIES, "cell"], asked_at(rq))
    packed = sums.groupBy(F.col("tag.request_id").alias("request_id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("tag.start").alias("start"), F.col("suma").alias("suma")))).alias("__p")
    )
    return packed.select(
        "request_id",
        F.lit(0.0).alias("temp"),
        F.transform("__p", lambda x: wall_label(x["start"])).alias("hours"),
        F.transform("__p", lambda x: x["suma"]).alias("values"),
    )


def replay_trailing_totals(readings: DataFrame, requests: DataFrame, gauges: DataFrame) -> DataFrame:
    """Per /lastHour or /last10Minutes request: the trailing total it was answered.

    A reading counts for a request when it was received by then and
    ``date_time >= as_of - span`` (no upper bound).  So it is live from its
    arrival until the clock shows ``date_time + span``, and the answer is the sum
    of readings live at the request.  The instant at which a clock shows a time
    depends on its UTC offset, and comes twice when clocks go back; requests made
    under different offsets are therefore swept apart, each with its own exits.
    """
    offset = ntz_micros(F.col("as_of")) - F.unix_micros("requested_at")
    rq = logged_requests(requests, gauges, {"/lastHour": 60, "/last10Minutes": 10}).select(
        "*", F.col("param").alias("span"), offset.alias("utc_offset"), F.unix_micros("requested_at").alias("axis")
    )
    # The log is read once; its few columns are needed many times.
    shared_root(requests.sparkSession)
    rq = rq.checkpoint()
    lo, _, small = request_summary(rq, add_minutes(F.col("as_of"), -F.col("span")), F.col("as_of"))
    if lo is None:
        lo = dt.datetime(1970, 1, 1)
    visible = readings.where((F.col("date_time") >= ntz_lit(lo)) & F.col("measurement").isNotNull() & F.col("received_at").isNotNull())
    part = [*SERIES, "span", "utc_offset"]
    asked = rq.groupBy(*part).agg(F.min("axis").alias("first_asked"), F.max("axis").alias("last_asked"))
    # Clock times are converted once for each reading, not for each series, span and offset.
    timed = spread(visible).select(
        "gauge_id", F.unix_micros("received_at").alias("received"), ntz_micros(F.col("date_time")).alias("shown"), F.col("measurement").alias("v")
    )
    # Only the time between the first and the last request of an offset matters to its sweep.
    events = series_copies(timed, asked, small).select(
        *part,
        F.greatest("received", "first_asked").alias("enter"),
        F.least(F.col("shown") + F.col("span") * F.lit(60_000_000).cast("long") - F.col("utc_offset"), "last_asked").alias("exit"),
        "v",
    )
    markers = rq.select(*part, "axis", F.struct("request_id").alias("tag"))
    sums = interval_sums_at_markers(events, markers, part)
    return rq.select("request_id", F.col("param").alias("span_minutes"), "as_of").join(
        sums.select(F.col("tag.request_id").alias("request_id"), "suma"), "request_id", "left"
    ).select("request_id", "span_minutes", "as_of", F.coalesce(F.col("suma"), zero_sum()).alias("suma"))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_readings(spark, tables_dir), read_requests(spark, tables_dir), read_gauges(spark, tables_dir)


def replay_day_hourly_arrays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_day_hourly_arrays(*_inputs(spark, tables_dir))


def replay_rolling_5min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_rolling(*_inputs(spark, tables_dir), path="/interval5min", step=5)


def replay_week_5min_arrays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_week_5min_arrays(*_inputs(spark, tables_dir))


def replay_week_hourly_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_week_hourly_by_date(*_inputs(spark, tables_dir))


def replay_day_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_day_hourly(*_inputs(spark, tables_dir))


def replay_rolling_15min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_rolling(*_inputs(spark, tables_dir))


def replay_week_hourly_arrays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_week_hourly_arrays(*_inputs(spark, tables_dir))


def replay_trailing_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_trailing_totals(*_inputs(spark, tables_dir))


def late_arrival_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_impact(*_inputs(spark, tables_dir))
