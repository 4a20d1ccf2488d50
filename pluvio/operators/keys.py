"""Key domains: which series a keyed report must contain.

A keyed report (one series per gauge, per event type, ...) must also list keys
that were silent in the window, with zeros.  The domain is a DataFrame of
distinct key tuples; it is joined null-safely (``<=>``) so that a NULL key is
one key of its own, as in SQL ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Largest table the operators hint Spark to broadcast, in rows.
BROADCAST_ROW_LIMIT = 200_000


def distinct_keys(*frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples over several frames (NULL counts as a key).

    Each frame is reduced with a partial (map-side) aggregation before the
    shuffle, so a hot key costs one row per task, not one per reading.
    """
    keys = list(keys)
    out = None
    for frame in frames:
        part = frame.select(*keys).distinct()
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def gauge_domain(readings: DataFrame, gauges: DataFrame, gauge_ids: DataFrame | None = None) -> DataFrame:
    """Every registered gauge plus every gauge id that readings name, exactly as sent.

    ``gauge_ids``, when given, is a table of the ids the readings name (as kept
    by the ingest job) and replaces the scan of the readings' ``gauge_id``.
    """
    return distinct_keys(gauges, readings if gauge_ids is None else gauge_ids, keys=["gauge_id"])


def attach_to_domain(values: DataFrame, keys: Sequence[str], key_domain: DataFrame | None) -> DataFrame:
    """Left-join per-key values onto the key domain, matching NULL keys to NULL.

    ``values`` holds at most one row per key.  Without a domain the keys that
    have values are returned as they are.
    """
    keys = list(keys)
    if not keys or key_domain is None:
        return values
    tagged = values.select(
        *[values[k].alias(f"__key{j}") for j, k in enumerate(keys)],
        *[c for c in values.columns if c not in keys],
    )
    domain = key_domain.select(*keys)
    cond = [domain[k].eqNullSafe(tagged[f"__key{j}"]) for j, k in enumerate(keys)]
    joined = domain.join(tagged, cond, "left")
    return joined.select(*keys, *[c for c in values.columns if c not in keys])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` when it has fewer partitions than the session has cores.

    A small table stored as one Parquet row group is scanned by one task; a
    frame about to go through heavy per-row work (JSON parsing, copying into
    series, zone conversion) is then spread over all cores first.  Large
    inputs already have at least that many splits and are left as they are.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
