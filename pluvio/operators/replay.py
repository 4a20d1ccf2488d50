"""Exact "as it was answered" sums: readings visible at a request's instant.

A replayed report sees only readings with ``received_at <= requested_at``.
For a request and one of its cells (a bucket of date_time, a calendar cell)
the answer is a prefix sum over the cell's readings in arrival order.  That is
computed without pairing requests with readings:

* readings and request markers are unioned, partitioned by cell and sorted by
  time (markers after readings received at the same instant); a running sum
  read at each marker is the answer (one shuffle and sort, no join fan-out);
* to keep a hot cell (one gauge sending a third of the rows, or the whole fleet
  as one series) out of a single task, the sweep is split by arrival hour: the
  running sum only spans one (cell, hour), and the totals of earlier hours are
  added from a small per-(cell, hour) table swept the same way;
* the order of arrival matters only around requests, so readings that arrive in a
  minute or second without any are summed before they are sorted: see
  :func:`summed_between_requests`.

The same sweep with entry and exit events answers open-ended windows
(``date_time >= as_of - span`` with no upper bound): see
:func:`interval_sums_at_markers`.  There, what lies between two requests of one
series is summed beforehand: see :func:`summed_towards_requests`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.sums import SUM_TYPE, zero_sum
from pluvio.session import shared_root

# Order of rows that share a sort time: entries, then markers, then exits.
ENTER, MARK, EXIT = 0, 1, 2

# Steps towards the next request, as (slot width in microseconds, slots in a block): the minutes
# of an hour, the seconds of a minute, the 20 ms slots of a second.
STEPS = ((60_000_000, 60), (1_000_000, 60), (20_000, 50))
# Most blocks that a table of when requests were made tells apart, so that it can be broadcast.
BLOCK_KEYS = 1 << 20


def route_matches(route: Column, path: str) -> Column:
    """A logged route matches ``path`` after dropping any query string and one
    trailing slash, ignoring case."""
    base = F.regexp_replace(F.regexp_replace(route, r"\?.*$", ""), "/$", "")
    return F.lower(base) == F.lit(path.lower())


def hour_chunk(micros: Column) -> Column:
    """UTC hours since 1970 of an instant in microseconds, the split key of the sweep.

    Hour-sized chunks keep each window group small enough to stay in the
    window operator's in-memory buffer and spread a hot series over many tasks.
    """
    return F.floor(micros / F.lit(3_600_000_000)).cast("long")


def instant_chunk(ts: Column) -> Column:
    """The split key of a timestamp: its UTC hour."""
    return hour_chunk(F.unix_micros(ts))


def summed_between_requests(events: DataFrame, asked: DataFrame, part: Sequence[str]) -> DataFrame:
    """Events with one row for all those of a partition that no request tells apart.

    ``events``: part cols, ``t`` (microseconds since 1970), ``kind``, ``chunk``, ``v``.
    ``asked``: ``t`` of every request and, to tell requests apart, any of the part
    cols.  Events in a minute without requests move to its start and are summed;
    so are those in a second without requests, within busy minutes.  Only events
    that share their second with a request stay single.  Sums are partial before
    the shuffle, so a busy series (the whole fleet, or one hot gauge) sends at most
    one row for each cell and quiet second from each task.

    The busy minutes are one row for each minute of the log at most (and value of
    the part cols in ``asked``), however many requests it holds, so Spark broadcasts
    them unless the log covers many years.
    """
    minute, second = 60_000_000, 1_000_000
    by = [c for c in asked.columns if c != "t"]
    within = F.pmod("t", F.lit(minute))
    second_no = F.floor(within / second).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), second_no)
    busy = asked.groupBy(*by, (F.col("t") - within).alias("__minute")).agg(F.bit_or(bit).alias("__seconds"))
    marked = events.withColumn("__minute", F.col("t") - within).join(busy, [*by, "__minute"], "left")
    single = F.coalesce(F.getbit("__seconds", second_no) == 1, F.lit(False))
    start = F.when(F.col("__seconds").isNull(), F.col("__minute")).when(single, F.col("t")).otherwise(F.col("t") - F.pmod("t", F.lit(second)))
    kind = F.when(single, F.col("kind")).otherwise(ENTER)
    placed = marked.select(*part, "chunk", start.alias("t"), kind.alias("kind"), "v")
    return placed.groupBy(*part, "chunk", "t", "kind").agg(F.sum("v").alias("v"))


def summed_towards_requests(events: DataFrame, requests: DataFrame, part: Sequence[str]) -> DataFrame:
    """Events moved on towards the next request of their partition, and summed where they meet.

    ``events``: part cols, ``t`` (microseconds since 1970), ``v``; a request counts those
    with a ``t`` up to its own.  ``requests``: part cols and ``t``.  An event moves to the
    start of the next slot with a request, or to the end of its block if none follows there:
    first by minutes, then by seconds, then by 20 ms.  It never passes a request and never
    leaves its UTC hour.  So the rows left grow with the requests and the hours of each
    partition, hardly with the events.  Sums are partial before the shuffle.

    The slots of a block are bits of one number, found by a hash of partition and block.
    Blocks that share a hash share their bits: events then stop at more slots than they
    need to, which changes no sum and keeps the tables small enough to broadcast.
    """
    for width, slots in STEPS:
        within = F.pmod("t", F.lit(width * slots))
        start = F.col("t") - within
        slot = F.floor(within / width).cast("int")
        key = F.pmod(F.xxhash64(*part, start), F.lit(BLOCK_KEYS)).alias("__key")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot)
        asked = requests.groupBy(key).agg(F.bit_or(bit).alias("__asked"))
        placed = events.select(*part, "t", "v", key).join(F.broadcast(asked), "__key", "left")
        later = F.call_function("shiftright", F.coalesce("__asked", F.lit(0).cast("long")), slot)
        # The zeros below the lowest bit, 64 if there is no bit.
        ahead = F.bit_count(later.bitwiseAND(-later) - 1)
        moved = F.least(start + (slot + ahead) * F.lit(width).cast("long"), start + (width * slots - 1))
        events = placed.select(*part, F.when(ahead == 0, F.col("t")).otherwise(moved).alias("t"), "v")
    return events.groupBy(*part, "t").agg(F.sum("v").alias("v"))


def running_sums_at_markers(
    events: DataFrame,
    markers: DataFrame,
    part: Sequence[str],
    order: str = "t",
    chunk: str = "chunk",
    fine_parts: bool = False,
) -> DataFrame:
    """For every marker, the sum of ``v`` over events of its partition ordered before it.

    ``events``: part cols, ``order``, ``kind`` (ENTER or EXIT), ``chunk``, ``v``.
    ``markers``: part cols, ``order``, ``chunk`` and a struct column ``tag``
    identifying the marker.  Rows are ordered by (order, kind), markers having
    kind MARK.  ``chunk`` must be a non-decreasing function of ``order``
    (an hour number); it splits each partition so that no task sweeps more than
    one chunk of one partition.  Returns markers' ``part``, ``tag``, ``suma``
    and ``total`` (the sum over all events of the partition, in any order).

    One shuffle on (part, chunk) feeds a single window pass that yields both
    the running sum at each marker and the total of each chunk; the chunk
    totals (one row per partition and chunk) are then swept per partition to
    give the sum of all earlier chunks.  Needs the session's checkpoint folder
    (``spark.checkpoint.dir``).

    ``fine_parts``: the partitions are small cells (a bucket of one series), so
    the earlier-chunk sums are taken by one window per cell over its markers
    and chunk totals, without a join.  For coarse partitions (a whole series)
    the chunk totals are swept on their own and joined to the markers by
    (part, chunk), which keeps a busy series' markers spread over tasks.
    """
    part = list(part)
    tag_type = markers.schema["tag"].dataType
    ev = events.select(*part, chunk, order, "kind", F.col("v").cast(SUM_TYPE).alias("v"), F.lit(None).cast(tag_type).alias("tag"))
    mk = markers.select(*part, chunk, order, F.lit(MARK).alias("kind"), F.lit(None).cast(SUM_TYPE).alias("v"), "tag")
    ordered = Window.partitionBy(*part, chunk).orderBy(order, "kind")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part, chunk)
    swept = ev.unionByName(mk).select(
        *part,
        chunk,
        "kind",
        "tag",
        F.sum("v").over(running).alias("within"),
        F.sum("v").over(whole).alias("chunk_total"),
        F.row_number().over(ordered).alias("__rn"),
    )
    # Keep the markers and one total per (part, chunk); checkpointing these few
    # rows to the shared checkpoint folder lets both levels read them without
    # sweeping the events a second time.
    shared_root(events.sparkSession)
    kept = swept.where((F.col("kind") == MARK) | (F.col("__rn") == 1)).checkpoint(eager=True)
    if fine_parts:
        first = F.when(F.col("__rn") == 1, F.col("chunk_total"))
        cell = Window.partitionBy(*part)
        before = cell.orderBy(chunk).rangeBetween(Window.unboundedPreceding, -1)
        marked = kept.select(
            *part, "kind", "tag", "within", F.sum(first).over(before).alias("prior"), F.sum(first).over(cell).alias("part_total")
        ).where(F.col("kind") == MARK)
        return marked.select(
            *part,
            "tag",
            (F.coalesce(F.col("within"), zero_sum()) + F.coalesce(F.col("prior"), zero_sum())).cast(SUM_TYPE).alias("suma"),
            F.coalesce(F.col("part_total"), zero_sum()).cast(SUM_TYPE).alias("total"),
        )
    # Level 1: the sum of all earlier chunks, per (part, chunk) - a table of one row per hour with data.
    earlier = Window.partitionBy(*[f"__p_{k}" for k in part]).orderBy("__p_chunk").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*[f"__p_{k}" for k in part])
    prior = (
        kept.where(F.col("__rn") == 1)
        .select(*[F.col(k).alias(f"__p_{k}") for k in part], F.col(chunk).alias("__p_chunk"), "chunk_total")
        .select("*", F.sum("chunk_total").over(earlier).alias("prior"), F.sum("chunk_total").over(everything).alias("part_total"))
    )
    marks = kept.where(F.col("kind") == MARK)
    cond = [marks[k].eqNullSafe(prior[f"__p_{k}"]) for k in part] + [marks[chunk] == prior["__p_chunk"]]
    joined = marks.join(prior, cond, "left")
    return joined.select(
        *[marks[k] for k in part],
        marks["tag"],
        (F.coalesce(marks["within"], zero_sum()) + F.coalesce(prior["prior"], zero_sum())).cast(SUM_TYPE).alias("suma"),
        F.coalesce(prior["part_total"], zero_sum()).cast(SUM_TYPE).alias("total"),
    )


def arrival_events(readings: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Readings as events of their cell at the instant they were received."""
    return readings.where(F.col("measurement").isNotNull()).select(
        *cell,
        F.unix_micros("received_at").alias("t"),
        F.lit(ENTER).alias("kind"),
        instant_chunk(F.col("received_at")).alias("chunk"),
        F.col("measurement").alias("v"),
    )


def visible_cell_sums(
    readings: DataFrame,
    markers: DataFrame,
    cell: Sequence[str],
    asked: DataFrame,
) -> DataFrame:
    """Sum of readings per marker over its cell, counting readings received by the marker's instant.

    ``readings``: cell cols, ``received_at``, ``measurement``.
    ``markers``: cell cols, ``requested_at``, ``tag``.
    ``asked``: the requests behind the markers, see :func:`summed_between_requests`.
    """
    events = arrival_events(readings, cell)
    marks = markers.select(
        *cell,
        F.unix_micros("requested_at").alias("t"),
        instant_chunk(F.col("requested_at")).alias("chunk"),
        "tag",
    )
    return running_sums_at_markers(summed_between_requests(events, asked, cell), marks, cell, fine_parts=True)


def interval_sums_at_markers(events: DataFrame, markers: DataFrame, part: Sequence[str]) -> DataFrame:
    """Sums of values whose [enter, exit] interval contains the marker.

    ``events``: part cols, ``enter``, ``exit`` (both in microseconds since 1970), ``v``.
    A value counts for markers with enter <= axis <= exit; values whose exit
    precedes their entry never count.  ``markers``: part cols, ``axis``, ``tag``.
    """
    live = events.where(F.col("exit") >= F.col("enter"))
    # A value is taken off again in the microsecond after its exit.
    both = F.array(
        F.struct(F.col("enter").alias("t"), F.col("v").alias("v")),
        F.struct((F.col("exit") + 1).alias("t"), (-F.col("v")).alias("v")),
    )
    flows = live.select(*part, F.explode(both).alias("__e")).select(*part, "__e.t", "__e.v")
    marks = markers.select(*part, F.col("axis").alias("t"), hour_chunk(F.col("axis")).alias("chunk"), "tag")
    sums = summed_towards_requests(flows, marks, part).select(*part, "t", F.lit(ENTER).alias("kind"), hour_chunk(F.col("t")).alias("chunk"), "v")
    return running_sums_at_markers(sums, marks, part)
