"""Sums over arbitrary spans of time, and times paired with the one before.

Windows that follow the rain rather than the clock overlap freely, so no grouping
gives their totals.  Here a series is summed once, in time order, and the running
total is read where each span begins and ends; their difference is the span's total.
The cost doesn't depend on how long the spans are.

Series are cut by hour, so a gauge that sends a large part of all readings is spread
over many tasks.  What the earlier hours hand over to an hour, their total or their last
time, enters it as one more row, so nothing is joined.

Times are microseconds (``functions.clock.ntz_micros``), in columns called ``at``,
``begin`` and ``end``.  NULL keys form a series of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.replay import hour_chunk

MICROS_PER_HOUR = 3_600_000_000


def with_previous(times: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``times`` with ``previous``, the ``at`` of the same series before its own (NULL for the first).

    Each series has a time once at most.
    """
    cut = times.withColumn("__hour", hour_chunk(F.col("at")))
    hours = cut.groupBy(*keys, "__hour").agg(F.max("at").alias("at"))
    handed_over = hours.select(*keys, "__hour", F.lag("at").over(Window.partitionBy(*keys).orderBy("__hour")).alias("at"), F.lit(True).alias("__handed_over"))
    own = Window.partitionBy(*keys, "__hour").orderBy("at")
    joined = cut.unionByName(handed_over.where(F.col("at").isNotNull()), allowMissingColumns=True)
    return joined.withColumn("previous", F.lag("at").over(own)).where(F.col("__handed_over").isNull()).select(*times.columns, "previous")


def totals_between(amounts: DataFrame, spans: DataFrame, keys: Sequence[str], values: Sequence[str] = ("total",)) -> DataFrame:
    """``spans`` with the sums of ``values`` over the rows of ``amounts`` in their series with ``begin <= at < end``.

    ``amounts`` has the keys, ``at`` and the values; rows may share a time.  ``spans``
    has the keys, ``begin``, ``end`` and any further columns; equal rows become one.
    Spans without a row sum to 0.
    """
    begin, end = F.struct(F.col("begin").alias("at"), F.lit(-1).alias("__sign")), F.struct(F.col("end").alias("at"), F.lit(1).alias("__sign"))
    edges = spans.select("*", F.inline(F.array(begin, end)))
    rows = amounts.select(*keys, "at", *values).unionByName(edges, allowMissingColumns=True).withColumn("__hour", hour_chunk(F.col("at")))
    hours = rows.groupBy(*keys, "__hour").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    handed_over = hours.select(*keys, "__hour", (F.col("__hour") * MICROS_PER_HOUR - 1).alias("at"), *[F.sum(v).over(earlier).alias(v) for v in values])
    before = Window.partitionBy(*keys, "__hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    others = [c for c in edges.columns if c not in (*keys, "at")]
    read = rows.unionByName(handed_over, allowMissingColumns=True).select(*keys, *others, *[F.sum(v).over(before).alias(v) for v in values])
    # Equal spans read the same totals, so the greatest is any of them.
    at_edge = {(v, sign): F.coalesce(F.max(F.when(F.col("__sign") == sign, F.col(v))), F.lit(0)) for v in values for sign in (-1, 1)}
    differences = [(at_edge[v, 1] - at_edge[v, -1]).cast(amounts.schema[v].dataType).alias(v) for v in values]
    return read.where(F.col("__sign").isNotNull()).groupBy(*spans.columns).agg(*differences)
