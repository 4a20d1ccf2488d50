"""Whole grids of sums as they stood at an instant, one array for each request.

A weekly report in 5-minute slots has 2,216 cells.  A row for each of them and request
would be far more rows than there are readings, so a request stays one row for each of
its days here.  A day's readings and requests pass by in time order while an array keeps
the sums of its slots; each request is given the array as it stands.

Tasks hold the sums of one day and a piece of its requests, however long the day's rows run on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.sums import SUM_TYPE
from pluvio.operators.replay import MARK, arrival_events, summed_between_requests

# Rows swept at a time: each request among them needs an array of all slots.
PIECE = 1024
LOW = 0xFFFFFFFF


def decimal_halves(column: pa.Array) -> np.ndarray:
    """Decimals as exact pairs of integers, in units of 2^32 and of 1; NULL is 0.

    Pairs are added like numbers, and stay exact over two billion rows.
    """
    words = np.frombuffer(column.buffers()[1], "<i8")[2 * column.offset : 2 * (column.offset + len(column))].reshape(-1, 2)
    pairs = np.stack([(words[:, 1] << 32) | ((words[:, 0] >> 32) & LOW), words[:, 0] & LOW])
    return np.where(column.is_valid().to_numpy(zero_copy_only=False), pairs, 0)


def halves_to_decimals(pairs: np.ndarray) -> pa.Array:
    high = pairs[0] + (pairs[1] >> 32)
    words = np.stack([(high << 32) | (pairs[1] & LOW), high >> 32], axis=-1)
    kind = pa.decimal128(SUM_TYPE.precision, SUM_TYPE.scale)
    return pa.Array.from_buffers(kind, len(words), [None, pa.py_buffer(np.ascontiguousarray(words))])


def sweep(slots: int, step: int, count: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that carries slot sums along rows sorted by grid and time, and reads them at each request."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, sums = None, np.zeros((2, slots), "i8")
        for batch in batches:
            for at in range(0, batch.num_rows, PIECE):
                rows = batch.slice(at, PIECE)
                keys, n = rows["grid"], rows.num_rows
                starts = np.empty(n, bool)
                starts[0] = keys[0].as_py() != grid
                starts[1:] = pc.not_equal(keys.slice(1), keys.slice(0, n - 1)).to_numpy(zero_copy_only=False)
                grid, no = keys[n - 1].as_py(), np.cumsum(starts)
                asking = rows["kind"].to_numpy() == MARK
                asks = np.flatnonzero(asking)
                # Every reading goes to the next request of its grid; the last row is for those that still wait for one.
                target = np.cumsum(asking)
                owner = np.append(no[asks], no[-1])
                counts = ~asking & (owner[target] == no)
                slot, pairs = rows["slot"].fill_null(0).to_numpy(), decimal_halves(rows["v"])
                state = np.zeros((2, len(owner), slots), "i8")
                for half in (0, 1):
                    np.add.at(state[half], (target[counts], slot[counts]), pairs[half][counts])
                if owner[0] == 0:
                    state[:, 0] += sums
                np.cumsum(state, axis=1, out=state)
                # A grid starts from nothing: what the grids before it left is taken off again.
                first = np.searchsorted(owner, owner)
                before = state[:, np.maximum(first - 1, 0)] * (first > 0)[:, None]
                state -= before
                sums = state[:, -1].copy()
                if len(asks):
                    yield answers(rows["tag"].take(pa.array(asks)), state[:, :-1], rows["first"].take(pa.array(asks)).to_numpy())

    def answers(tags: pa.Array, state: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        until = np.concatenate([np.zeros((2, len(first), 1), "i8"), np.cumsum(state, axis=2)], axis=2)
        edges = np.clip(first[:, None] + step * np.arange(count + 1), 0, slots)
        runs = np.diff(np.take_along_axis(until, edges[None], axis=2), axis=2)
        values = halves_to_decimals(runs.reshape(2, -1))
        offsets = pa.array(np.arange(len(first) + 1, dtype="i4") * count)
        return pa.RecordBatch.from_arrays([tags, pa.ListArray.from_arrays(offsets, values)], ["tag", "sums"])

    return run


def visible_grids(readings: DataFrame, markers: DataFrame, grid: Sequence[str], asked: DataFrame, slots: int, step: int = 1, count: int | None = None) -> DataFrame:
    """For every marker, the sums of its grid's slots over the readings received by the marker's instant.

    ``readings``: grid cols (none of them NULL but the last), ``slot`` (from 0, below
    ``slots``), ``received_at``, ``measurement``.  ``markers``: grid cols,
    ``requested_at``, ``first`` and a struct ``tag``.  Returns ``tag`` and ``sums``:
    ``count`` sums (as many as slots by default) of ``step`` slots each, from slot
    ``first`` on.  Slots outside the grid sum to 0.
    ``asked``: the requests behind the markers, see :func:`summed_between_requests`.
    """
    tag = markers.schema["tag"].dataType
    key = F.concat_ws(" ", *grid).alias("grid")
    events = summed_between_requests(arrival_events(readings, [*grid, "slot"]), asked, [*grid, "slot"])
    events = events.select(key, "t", "kind", "slot", F.col("v").cast(SUM_TYPE).alias("v"), F.lit(None).cast("int").alias("first"), F.lit(None).cast(tag).alias("tag"))
    marks = markers.select(
        key, F.unix_micros("requested_at").alias("t"), F.lit(MARK).alias("kind"), F.lit(None).cast("int").alias("slot"), F.lit(None).cast(SUM_TYPE).alias("v"), F.col("first").cast("int").alias("first"), "tag"
    )
    # A request's row grows to an array of all slots, so tasks aren't merged by what they read.
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = events.unionByName(marks).repartition(tasks, "grid").sortWithinPartitions("grid", "t", "kind")
    return rows.mapInArrow(sweep(slots, step, count or slots), f"tag {tag.simpleString()}, sums array<{SUM_TYPE.simpleString()}>")
