"""Zero-filled time-bucket totals and trailing totals.

Plan shape (the same for one series or a fleet of keyed series):

1. Filter the raw time column to the spine's extent.  The bounds are literals,
   so they reach the Parquet scan and prune row groups and partitions.
2. Compute an integer bucket index with wall-clock arithmetic (no range join:
   a ``BETWEEN`` join against the spine would make Spark plan a nested-loop
   join that broadcasts the readings).
3. ``groupBy(keys, bucket).sum`` - partial aggregation map-side, so a hot
   key or a hot bucket is collapsed inside each task before the shuffle.
4. Dense rows: generate (key, bucket index) from the key domain with
   ``explode(sequence(0, n-1))`` and equi-join the sparse sums on it.
   Packed arrays: collect each key's sparse sums into a map (at most ``n``
   entries, a bound fixed by the parameters, not by the data), join the key
   domain (null-safe) and build the arrays with ``transform``.
   Empty buckets read 0 either way.

The spine is never materialised as a table and never joined row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.clock import (
    MINUTES_PER_DAY,
    add_minutes,
    minute_label,
    minute_of_day,
    minutes_since,
    ntz_lit,
    parse_wall_clock,
)
from pluvio.functions.sums import SUM_TYPE, exact_sum, zero_sum
from pluvio.operators.filters import since, within
from pluvio.operators.keys import BROADCAST_ROW_LIMIT, attach_to_domain


# Largest single series densified from a one-row map (map lookups are linear).
SMALL_SERIES = 512


def _check_spine(origin: dt.datetime, step_minutes: int, n: int) -> None:
    if int(step_minutes) != step_minutes or step_minutes <= 0:
        raise ValueError("step must be a positive whole number of minutes")
    if origin.second or origin.microsecond:
        raise ValueError("origin must fall on a whole minute")
    if n < 0:
        raise ValueError("bucket count must not be negative")


def _indices(n: int) -> Column:
    if n <= 0:
        return F.array().cast("array<int>")
    return F.sequence(F.lit(0), F.lit(n - 1))


def sparse_bucket_sums(
    readings: DataFrame,
    origin,
    step_minutes: int,
    n: int,
    keys: Sequence[str] = (),
    ts_col: str = "date_time",
    value_col: str = "measurement",
) -> DataFrame:
    """Sums per (keys, bucket index) for buckets ``[origin + i*step, origin + (i+1)*step)``.

    Only buckets holding at least one row appear.  A row counts in bucket ``i``
    when its time, truncated to the minute, lies in the bucket; since bucket
    edges are whole minutes this is the same as comparing the untruncated time.
    """
    origin = parse_wall_clock(origin)
    _check_spine(origin, step_minutes, n)
    end = origin + dt.timedelta(minutes=step_minutes * n)
    rows = within(readings, origin, end, ts_col)
    index = F.floor(minutes_since(F.col(ts_col), origin) / F.lit(step_minutes)).cast("int")
    return rows.groupBy(*keys, index.alias("i")).agg(F.sum(value_col).cast(SUM_TYPE).alias("suma"))


def _maps(sparse: DataFrame, keys: Sequence[str], index_col: str = "i", group: Sequence[str] = ()) -> DataFrame:
    entries = F.map_from_entries(F.collect_list(F.struct(F.col(index_col), F.col("suma"))))
    by = [*keys, *group]
    if by:
        return sparse.groupBy(*by).agg(entries.alias("sums"))
    return sparse.agg(entries.alias("sums"))


def bucket_sum_maps(
    readings: DataFrame,
    origin,
    step_minutes: int,
    n: int,
    keys: Sequence[str] = (),
    key_domain: DataFrame | None = None,
    ts_col: str = "date_time",
    value_col: str = "measurement",
) -> DataFrame:
    """One row per key (one row in all without keys) with a map bucket -> sum."""
    sparse = sparse_bucket_sums(readings, origin, step_minutes, n, keys, ts_col, value_col)
    return attach_to_domain(_maps(sparse, keys), keys, key_domain)


def _value_at(index: Column) -> Column:
    return F.coalesce(F.try_element_at(F.col("sums"), index), zero_sum())


def bucket_totals(
    readings: DataFrame,
    origin,
    step_minutes: int,
    n: int,
    keys: Sequence[str] = (),
    key_domain: DataFrame | None = None,
    ts_col: str = "date_time",
    value_col: str = "measurement",
) -> DataFrame:
    """Dense, zero-filled totals: ``n`` rows per key of (i, bucket_start, hour, suma).

    ``bucket_start = origin + i * step``; ``hour`` is its time of day as
    HH:mm:ss.  With ``key_domain`` every key of the domain gets all ``n``
    buckets, zeros where it was silent.

    The dense frame (keys x bucket indices) is generated and equi-joined with
    the sparse sums on (keys, i): a hash join, linear in the output, where a
    lookup into a per-key map would be quadratic in ``n``.  Every key has
    exactly ``n`` generated rows, so the join has no hot key.
    """
    origin = parse_wall_clock(origin)
    sparse = sparse_bucket_sums(readings, origin, step_minutes, n, keys, ts_col, value_col)
    if not keys and n <= SMALL_SERIES:
        # One series of a few buckets: its sums fit one row; expand it directly.
        dense = _maps(sparse, keys).select("sums", F.explode(_indices(n)).alias("i")).select(
            "i", _value_at(F.col("i")).alias("suma")
        )
    else:
        tagged = sparse.select(*[F.col(k).alias(f"__key{j}") for j, k in enumerate(keys)], F.col("i").alias("__i"), "suma")
        if keys:
            domain = key_domain if key_domain is not None else sparse.select(*keys).distinct()
            frame = domain.select(*keys, F.explode(_indices(n)).alias("i"))
        else:
            frame = readings.sparkSession.range(n).select(F.col("id").cast("int").alias("i"))
            if n <= BROADCAST_ROW_LIMIT:
                tagged = F.broadcast(tagged)  # at most n rows, a bound set by the caller
        cond = [frame[k].eqNullSafe(tagged[f"__key{j}"]) for j, k in enumerate(keys)] + [frame["i"] == tagged["__i"]]
        dense = frame.join(tagged, cond, "left")
    i = F.col("i")
    offset = i * F.lit(step_minutes)
    label_minutes = F.pmod(offset + F.lit(minute_of_day(origin)), F.lit(MINUTES_PER_DAY))
    return dense.select(
        *keys,
        i,
        add_minutes(ntz_lit(origin), offset).alias("bucket_start"),
        F.format_string("%02d:%02d:00", F.floor(label_minutes / 60).cast("int"), label_minutes % 60).alias("hour"),
        F.coalesce(F.col("suma"), zero_sum()).alias("suma"),
    )


def bucket_labels(origin, step_minutes: int, n: int) -> list[str]:
    """HH:mm:ss labels of the bucket starts, in bucket order."""
    origin = parse_wall_clock(origin)
    first = minute_of_day(origin)
    return [minute_label(first + i * step_minutes) for i in range(n)]


def bucket_series(
    readings: DataFrame,
    origin,
    step_minutes: int,
    n: int,
    keys: Sequence[str] = (),
    key_domain: DataFrame | None = None,
    ts_col: str = "date_time",
    value_col: str = "measurement",
) -> DataFrame:
    """Packed totals: per key one row of (temp, hours, values), arrays in bucket order.

    ``hours[i]`` labels ``values[i]``.  Labels may cross midnight and repeat, so
    order always follows the bucket index, never the label.  ``temp`` is the
    constant 0.0 the service reported next to its arrays.
    """
    origin = parse_wall_clock(origin)
    maps = bucket_sum_maps(readings, origin, step_minutes, n, keys, key_domain, ts_col, value_col)
    labels = bucket_labels(origin, step_minutes, n)
    return maps.select(
        *keys,
        F.lit(0.0).alias("temp"),
        F.lit(labels).cast("array<string>").alias("hours"),
        F.transform(_indices(n), _value_at).alias("values"),
    )


def trailing_total(
    readings: DataFrame,
    as_of,
    span: dt.timedelta,
    until=None,
    keys: Sequence[str] = (),
    key_domain: DataFrame | None = None,
    ts_col: str = "date_time",
    value_col: str = "measurement",
) -> DataFrame:
    """Sum over rows with ``ts >= as_of - span`` (and ``ts <= until`` when given).

    Without keys the result is always exactly one row, 0 when nothing matches.
    With keys and a domain, every key of the domain gets a row.
    """
    rows = since(readings, as_of, span, until, ts_col)
    if not keys:
        return rows.agg(exact_sum(value_col).alias("suma"))
    sums = rows.groupBy(*keys).agg(F.sum(value_col).cast(SUM_TYPE).alias("suma"))
    return attach_to_domain(sums, keys, key_domain).select(
        *keys, F.coalesce(F.col("suma"), zero_sum()).alias("suma")
    )
