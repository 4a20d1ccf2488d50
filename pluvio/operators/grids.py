"""Calendar grids: dates x time-of-day slots, read from the stored ``date`` and ``time``.

The weekly reports bucket readings by the ``date`` and ``time`` the gauge sent,
not by ``date_time``.  A reading counts in cell (date, slot) when its date is
that date and its time - a valid HH:mm:ss[.ffffff] - falls in
``[slot * step, (slot + 1) * step)`` minutes of the day.  Slots are integer
indices, so every day has the same slots whatever the clock changes do.

Plan: filter on ``date`` (a partition column of stored tables), compute the
slot from the time text, sum per (keys, date, slot), collect one sparse map
per (keys, date), then generate the dense rows or arrays.  Dates are expanded
from the key domain with ``explode(sequence(...))``; no cross join is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.clock import (
    MINUTES_PER_DAY,
    date_lit,
    minute_label,
    parse_date,
    time_of_day_minutes,
)
from pluvio.functions.sums import SUM_TYPE, zero_sum
from pluvio.operators.filters import on_dates


@dataclass(frozen=True)
class SlotLayout:
    """Which slots of the day a grid shows, and which read as zero.

    ``full`` shows every slot.  ``legacy`` reproduces the service's own sub-hour
    grids, whose time series ran from 01:00 of the previous day to midnight:
    the slots strictly between 00:00 and 01:00 are missing, and the last slot,
    whose end wrapped to 00:00, always reads 0.  Hourly grids are complete
    either way.
    """

    step: int
    slots: tuple[int, ...]
    zeroed: tuple[int, ...] = ()

    @property
    def labels(self) -> list[str]:
        return [minute_label(k * self.step) for k in self.slots]

    @classmethod
    def build(cls, step: int, slots: str = "full") -> "SlotLayout":
        if int(step) != step or step <= 0 or MINUTES_PER_DAY % step:
            raise ValueError("slot width must be a whole number of minutes dividing 1440")
        count = MINUTES_PER_DAY // step
        if slots == "full" or step >= 60:
            return cls(step, tuple(range(count)))
        if slots == "legacy":
            kept = tuple([0] + [k for k in range(count) if k * step >= 60])
            return cls(step, kept, (count - 1,))
        raise ValueError(f"unknown slot layout {slots!r}")


def grid_dates(as_of_date, days_back: int) -> tuple[dt.date, dt.date]:
    last = parse_date(as_of_date)
    return last - dt.timedelta(days=days_back), last


def sparse_grid_sums(
    readings: DataFrame,
    first: dt.date,
    last: dt.date,
    step: int,
    keys: Sequence[str] = (),
    value_col: str = "measurement",
) -> DataFrame:
    """Sums per (keys, date, slot) for readings with a date in [first, last] and a valid time."""
    minutes = time_of_day_minutes(F.col("time"))
    rows = on_dates(readings, first, last).where(minutes.isNotNull())
    slot = F.floor(minutes / F.lit(step)).cast("int")
    return rows.groupBy(*keys, "date", slot.alias("slot")).agg(F.sum(value_col).cast(SUM_TYPE).alias("suma"))


def grid_sum_maps(
    readings: DataFrame,
    first: dt.date,
    last: dt.date,
    step: int,
    keys: Sequence[str] = (),
    key_domain: DataFrame | None = None,
    value_col: str = "measurement",
) -> DataFrame:
    """One row per (key, date) of the grid, with a map slot -> sum (NULL map when empty).

    Every key of ``key_domain`` (or the single unkeyed series) gets every date.
    """
    sparse = sparse_grid_sums(readings, first, last, step, keys, value_col)
    maps = sparse.groupBy(*keys, "date").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "suma"))).alias("sums")
    )
    dates = F.explode(F.sequence(date_lit(first), date_lit(last), F.expr("INTERVAL 1 DAY"))).alias("date")
    if keys:
        if key_domain is None:
            key_domain = maps.select(*keys).distinct()
        frame = key_domain.select(*keys, dates)
    else:
        frame = readings.sparkSession.range(1).select(dates)
    # Both sides hold one row per (key, date): a plain equi-join, null-safe on keys.
    tagged = maps.select(
        *[maps[k].alias(f"__key{j}") for j, k in enumerate(keys)],
        F.col("date").alias("__date"),
        "sums",
    )
    cond = [frame[k].eqNullSafe(tagged[f"__key{j}"]) for j, k in enumerate(keys)]
    cond.append(frame["date"] == tagged["__date"])
    if not keys:
        tagged = F.broadcast(tagged)  # at most one row per grid date
    return frame.join(tagged, cond, "left").select(*keys, "date", "sums")


def _cell_value(layout: SlotLayout, slot: Column) -> Column:
    value = F.coalesce(F.try_element_at(F.col("sums"), slot), zero_sum())
    if layout.zeroed:
        value = F.when(slot.isin(list(layout.zeroed)), zero_sum()).otherwise(value)
    return value


def _slot_array(layout: SlotLayout) -> Column:
    return F.lit(list(layout.slots)).cast("array<int>")


def calendar_totals(
    readings: DataFrame,
    as_of_date,
    days_back: int = 7,
    step: int = 60,
    keys: Sequence[str] = (),
    key_domain: DataFrame | None = None,
    slots: str = "full",
    value_col: str = "measurement",
) -> DataFrame:
    """Dense grid rows: (keys, date, slot, hour, suma) for dates D-days_back ... D."""
    layout = SlotLayout.build(step, slots)
    first, last = grid_dates(as_of_date, days_back)
    maps = grid_sum_maps(readings, first, last, step, keys, key_domain, value_col)
    slot = F.col("slot")
    return maps.select(*keys, "date", "sums", F.explode(_slot_array(layout)).alias("slot")).select(
        *keys,
        "date",
        slot,
        F.format_string("%02d:%02d:00", F.floor(slot * step / 60).cast("int"), (slot * step) % 60).alias("hour"),
        _cell_value(layout, slot).alias("suma"),
    )


def calendar_series(
    readings: DataFrame,
    as_of_date,
    days_back: int = 7,
    step: int = 60,
    keys: Sequence[str] = (),
    key_domain: DataFrame | None = None,
    slots: str = "full",
    value_col: str = "measurement",
) -> DataFrame:
    """Packed grid: per (key, date) one row of (hours, values), arrays in slot order."""
    layout = SlotLayout.build(step, slots)
    first, last = grid_dates(as_of_date, days_back)
    maps = grid_sum_maps(readings, first, last, step, keys, key_domain, value_col)
    return maps.select(
        *keys,
        "date",
        F.lit(layout.labels).cast("array<string>").alias("hours"),
        F.transform(_slot_array(layout), lambda k: _cell_value(layout, k)).alias("values"),
    )


def calendar_by_date(
    readings: DataFrame,
    as_of_date,
    days_back: int = 7,
    step: int = 60,
    keys: Sequence[str] = (),
    key_domain: DataFrame | None = None,
    value_col: str = "measurement",
) -> DataFrame:
    """Nested grid: per key one row with ``by_date``, a map from date text to its cells.

    Each date maps to an array of structs (date, hour, date_time, suma) in slot
    order, ``date_time`` being the date plus the slot start.  This is the shape
    the service's weekly document had after grouping its rows by date.
    """
    layout = SlotLayout.build(step, "full")
    first, last = grid_dates(as_of_date, days_back)
    maps = grid_sum_maps(readings, first, last, step, keys, key_domain, value_col)

    def cell(k: Column) -> Column:
        start = k * F.lit(step)
        return F.struct(
            F.col("date").alias("date"),
            F.format_string("%02d:%02d:00", F.floor(start / 60).cast("int"), start % 60).alias("hour"),
            (F.col("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), start)).alias("date_time"),
            _cell_value(layout, k).alias("suma"),
        )

    per_date = maps.select(*keys, F.col("date").cast("string").alias("day"), F.transform(_slot_array(layout), cell).alias("cells"))
    entries = F.map_from_entries(F.collect_list(F.struct("day", "cells"))).alias("by_date")
    if keys:
        return per_date.groupBy(*keys).agg(entries)
    return per_date.agg(entries)


def nest_by(df: DataFrame, key: str, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Group whole rows under the text of ``key``: a map key -> rows sorted by ``order``.

    Rows keep every column, the key included.  Use it on result-sized frames
    (a report's rows); each map value holds one group's rows.
    """
    cols = [c for c in df.columns if c not in by]
    ordered = F.struct(*[F.col(c).alias(f"__o{j}") for j, c in enumerate(order)], F.struct(*cols).alias("row"))
    grouped = df.groupBy(*by, F.col(key).cast("string").alias("__k")).agg(
        F.transform(F.array_sort(F.collect_list(ordered)), lambda x: x["row"]).alias("rows")
    )
    entries = F.map_from_entries(F.collect_list(F.struct("__k", "rows"))).alias("by_" + key)
    if by:
        return grouped.groupBy(*by).agg(entries)
    return grouped.agg(entries)


def pack_series(df: DataFrame, order: str, label: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Pack a result-sized series into aligned arrays, ordered by ``order`` (never by label)."""
    entry = F.struct(F.col(order).alias("o"), F.col(label).alias("l"), F.col(value).alias("v"))
    packed = F.array_sort(F.collect_list(entry))
    out = df.groupBy(*by).agg(packed.alias("__p")) if by else df.agg(packed.alias("__p"))
    return out.select(
        *by,
        F.transform("__p", lambda x: x["l"]).alias("hours"),
        F.transform("__p", lambda x: x["v"]).alias("values"),
    )
