"""Time filters over readings.

Bounds are literals, so Catalyst pushes them into the scan (``PushedFilters``
in ``explain``).  When the readings are a table written by
:func:`pluvio.sources.sinks.append_readings`, the matching ``event_day``
bound is added as well, which prunes whole partition folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.clock import date_lit, ntz_lit, parse_wall_clock


def _day_bounds(df: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    if "event_day" not in df.columns:
        return df
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("event_day") >= date_lit(lo.date()))
    if hi is not None:
        cond = cond & (F.col("event_day") <= date_lit(hi.date()))
    return df.where(cond)


def since(
    readings: DataFrame,
    as_of,
    span: dt.timedelta,
    until=None,
    ts_col: str = "date_time",
) -> DataFrame:
    """Rows with ``ts >= as_of - span`` and, when ``until`` is given, ``ts <= until``.

    Bounds are untruncated and inclusive.  Without ``until`` there is no upper
    bound: later-dated rows are kept.  NULL times never pass.
    """
    lo = parse_wall_clock(as_of) - span
    out = readings.where(F.col(ts_col) >= ntz_lit(lo))
    hi = None
    if until is not None:
        hi = parse_wall_clock(until)
        out = out.where(F.col(ts_col) <= ntz_lit(hi))
    return _day_bounds(out, lo, hi)


def within(readings: DataFrame, start, end, ts_col: str = "date_time") -> DataFrame:
    """Rows with ``start <= ts < end`` (empty when ``end <= start``)."""
    lo, hi = parse_wall_clock(start), parse_wall_clock(end)
    out = readings.where((F.col(ts_col) >= ntz_lit(lo)) & (F.col(ts_col) < ntz_lit(hi)))
    return _day_bounds(out, lo, hi - dt.timedelta(microseconds=1) if hi > lo else lo)


def on_dates(readings: DataFrame, first: dt.date, last: dt.date, date_col: str = "date") -> DataFrame:
    """Rows whose stored ``date`` lies in ``[first, last]`` (a partition column when stored)."""
    return readings.where(F.col(date_col).between(date_lit(first), date_lit(last)))
