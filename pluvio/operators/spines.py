"""Generated series: timestamps, dates, time-of-day slots and calendar grids.

Spines are generated with ``spark.range`` or ``explode(sequence(...))``; their
size is set by the parameters, never by the data.  The reports do not join
readings against a spine row by row (they aggregate first and fill gaps), but
the spines are useful on their own - e.g. to give a custom aggregate its full
set of buckets with :func:`fill_gaps`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.clock import (
    MINUTES_PER_DAY,
    add_minutes,
    date_lit,
    minutes_since,
    ntz_lit,
    parse_wall_clock,
    time_of_day_minutes,
)
from pluvio.functions.sums import SUM_TYPE, zero_sum


def time_spine(spark: SparkSession, start, stop, step_minutes: int) -> DataFrame:
    """Timestamps ``start, start + step, ...`` up to and including ``stop``: (i, ts)."""
    lo, hi = parse_wall_clock(start), parse_wall_clock(stop)
    if step_minutes <= 0:
        raise ValueError("step must be positive")
    n = max(int((hi - lo).total_seconds() // (60 * step_minutes)) + 1, 0) if hi >= lo else 0
    return spark.range(n).select(
        F.col("id").cast("int").alias("i"), add_minutes(ntz_lit(lo), F.col("id") * step_minutes).alias("ts")
    )


def date_spine(spark: SparkSession, as_of, days_back: int = 7) -> DataFrame:
    """The dates ``D - days_back ... D`` of the wall clock ``as_of`` (both ends included)."""
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        last = as_of
    else:
        last = parse_wall_clock(as_of).date()
    first = last - dt.timedelta(days=days_back)
    return spark.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last), F.expr("INTERVAL 1 DAY"))).alias("date"))


def slot_spine(spark: SparkSession, step: int, slots: str = "full") -> DataFrame:
    """Time-of-day slots of ``step`` minutes: (slot, hour label), in the given layout."""
    from pluvio.operators.grids import SlotLayout

    layout = SlotLayout.build(step, slots)
    rows = list(zip(layout.slots, layout.labels))
    return spark.createDataFrame(rows, "slot int, hour string")


def calendar_grid(spark: SparkSession, as_of, days_back: int = 7, step: int = 60, slots: str = "full") -> DataFrame:
    """Dates x slots as (date, slot, hour), generated per date - no cross join."""
    from pluvio.operators.grids import SlotLayout

    layout = SlotLayout.build(step, slots)
    labels = F.lit(layout.labels).cast("array<string>")
    return (
        date_spine(spark, as_of, days_back)
        .select("date", F.posexplode(F.lit(list(layout.slots)).cast("array<int>")).alias("__p", "slot"))
        .select("date", "slot", F.element_at(labels, F.col("__p") + 1).alias("hour"))
    )


def bucket_index(ts: Column, origin, step_minutes: int) -> Column:
    """Index of the ``step``-minute bucket from ``origin`` that ``ts`` (truncated to the minute) falls in.

    Negative before the origin; zone-free.  Filtering ``0 <= index < n``
    replaces a range join against a spine.
    """
    return F.floor(minutes_since(ts, parse_wall_clock(origin)) / F.lit(step_minutes)).cast("int")


def slot_index(time: Column, step: int) -> Column:
    """Slot of a stored time-of-day text in ``step``-minute slots; NULL when the text is invalid."""
    if MINUTES_PER_DAY % step:
        raise ValueError("slot width must divide 1440")
    return F.floor(time_of_day_minutes(time) / F.lit(step)).cast("int")


def fill_gaps(frame: DataFrame, sums: DataFrame, on: Sequence[str], value: str = "suma") -> DataFrame:
    """Left-join sparse ``sums`` onto a generated ``frame`` on ``on`` (NULL-safe); missing values read 0.

    ``sums`` must hold at most one row per ``on`` tuple (an aggregate), so the
    join never multiplies frame rows.
    """
    on = list(on)
    tagged = sums.select(*[F.col(c).alias(f"__on_{c}") for c in on], F.col(value).alias("__value"))
    cond = [frame[c].eqNullSafe(tagged[f"__on_{c}"]) for c in on]
    joined = frame.join(tagged, cond, "left")
    return joined.select(*frame.columns, F.coalesce(F.col("__value").cast(SUM_TYPE), zero_sum()).alias(value))

