"""Near-duplicate vectors by a pivot-permutation index.

A bounded sample of vectors serves as reference points, or pivots.  Each vector
is described by its nearest pivots, and an inverted list holds the vectors for
each pair of pivots, so two vectors meet in a list exactly when their
descriptions share two pivots or more.  Vectors that meet are verified by cosine
in double precision.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.components import connected_components
from pluvio.llm.tables import read_table, share, written

COSINE = 0.98
NEAREST = 6
MOST_PIVOTS = 2048
BLOCK = 1024
GROUP = 4096
PIVOTS_APART = 0.9


def unit(vectors) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def apart(vectors: list) -> list:
    """The vectors less those in nearly the same direction as an earlier one.

    Pivots from one dense group would be near-equally far from all its vectors,
    which would then be described by chance.
    """
    kept: list = []
    for vector in vectors:
        same = [k for k in kept if len(k) == len(vector)]
        if not same or (unit(same) @ unit([vector])[0]).max() < PIVOTS_APART:
            kept.append(vector)
    return kept


def links_in_list(group: pd.DataFrame, pair: tuple[int, int], cosine: float) -> pd.DataFrame:
    """Verified links among the vectors of one inverted list, or between two blocks of a long one.

    Returns for each vector how many others it is linked to here, copies
    included, and the smallest id it is connected to through links found here.
    A pair that meets in several lists is counted in the first of them only.
    """
    first = group["side"].to_numpy() != 2
    second = group["side"].to_numpy() != 1
    rows, ids, copies = unit(group["vector"]), group["id"].to_numpy(), group["copies"].to_numpy()
    near = np.stack([np.sort(n) for n in group["near"]])
    left, right = np.flatnonzero(first), np.flatnonzero(second)
    u, v = np.nonzero(rows[left] @ rows[right].T >= cosine)
    u, v = left[u], right[v]
    u, v = (u[u < v], v[u < v]) if first.all() and second.all() else (u, v)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for begin in range(0, len(u), 1 << 16):
        a, b = u[begin : begin + (1 << 16)], v[begin : begin + (1 << 16)]
        common = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
        lowest = np.argsort(~common, axis=1, kind="stable")[:, :2]
        mine = (np.take_along_axis(near[a], lowest, axis=1) == pair).all(axis=1)
        np.add.at(links, a[mine], copies[b[mine]])
        np.add.at(links, b[mine], copies[a[mine]])
    rank = np.argsort(np.argsort(ids))
    root = rank.copy()
    while len(u):
        least = np.minimum(root[u], root[v])
        before = root.copy()
        np.minimum.at(root, u, least)
        np.minimum.at(root, v, least)
        if (root == before).all():
            break
    found = pd.DataFrame({"id": ids, "links": links, "root": np.sort(ids)[root]})
    return found[(found["links"] > 0) | (found["id"] != found["root"])]


def linked(classes: DataFrame, cosine: float = COSINE, nearest: int = NEAREST) -> DataFrame:
    """``id, links, root`` rows from every inverted list, for distinct vectors ``id, label, vector, copies``.

    The number of pivots grows with the square root of the number of vectors, up
    to ``MOST_PIVOTS``, which keeps lists short.  A list longer than ``BLOCK`` is
    split, and each pair of its blocks is verified by itself.  Lists are dealt out
    to groups of about ``GROUP`` rows.

    Vectors that all point in nearly one direction leave a single pivot apart from
    the others.  A second one is then taken from the sample, so that all vectors
    share one list and every pair is verified.
    """
    count = classes.count()
    n_pivots = int(min(MOST_PIVOTS, max(4 * nearest, count**0.5)))
    sampled = [r[0] for r in classes.orderBy(share("id", "pivot"), "id").limit(n_pivots).select("vector").collect()]
    drawn = apart(sampled)
    if len(drawn) < 2:
        drawn = sampled[:2]
    if len(drawn) < 2:
        # A single vector has no other to be linked to.
        return classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root")).limit(0)
    by_size: dict[int, list] = {}
    for vector in drawn:
        by_size.setdefault(len(vector), []).append(vector)
    pivots = {size: unit(rows) for size, rows in by_size.items()}
    keep = min(nearest, len(drawn))

    @F.pandas_udf("array<int>")
    def describe(vectors: pd.Series) -> pd.Series:
        # Vectors without a pivot of their own dimension share one description.
        out = [np.arange(keep, dtype=np.int32)] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in set(sizes.tolist()) & set(pivots):
            own = np.flatnonzero(sizes == size)
            near = np.argsort(-(unit(vectors.iloc[own]) @ pivots[size].T), axis=1, kind="stable")[:, :keep].astype(np.int32)
            for i, n in zip(own, near, strict=True):
                # Places without a pivot are numbered apart, so that no vector is twice in one list.
                out[i] = np.append(n, np.arange(len(n) - keep, 0, dtype=np.int32))
        return pd.Series(out, dtype=object)

    described = written(classes.select("*", F.array_sort(describe("vector")).alias("near")), "described")
    pairs = F.array(*[F.struct(F.col("near")[i].alias("p"), F.col("near")[j].alias("q")) for i, j in combinations(range(keep), 2)])
    keys = ["label", "size", "p", "q"]
    listed = described.select("id", "label", F.size("vector").alias("size"), "vector", "copies", "near", F.inline(pairs))
    lengths = written(listed.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "list-lengths")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A row takes part in the tasks of its block with every block: as the first side, the second, or both.
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, own).alias("i"), F.greatest(other, own).alias("j"), F.when(other == own, 0).when(own < other, 1).otherwise(2).alias("side")))
    placed = listed.join(lengths, keys).select(*keys, "id", "vector", "copies", "near", F.inline(tasks))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        lists = [links_in_list(rows, key[2:4], cosine) for key, rows in group.groupby([*keys, "i", "j"], sort=False)]
        return pd.concat(lists)

    groups = max(1, count * keep * (keep - 1) // 2 // GROUP)
    return placed.withColumn("group", F.pmod(F.xxhash64(*keys, "i", "j"), F.lit(groups))).groupBy("group").applyInPandas(verify, "id long, links long, root long")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors``: ``id``, ``links`` and ``component``.

    Only vectors with equal labels are compared.  ``links`` counts the other
    vectors at ``cosine`` or above that the index finds, and ``component`` is the
    smallest id reachable over such links.  Equal vectors are compared once,
    whatever their number.  Vectors that are NULL, empty or all zero, or hold a
    NULL, infinite or undefined component, and those without a label or an id,
    are linked to nothing.
    """
    item = F.col("vector")
    broken = F.exists(item, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("id").isNotNull() & ~broken & F.exists(item, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    classes = written(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    found = written(linked(classes, cosine), "vector-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    components = roots.join(least, "root").select(F.col("node").alias("id"), "component")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "id", "left").join(components, "id", "left").select(
        F.col("label").alias("__label"), F.col("vector").alias("__vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    known = written(known, "vector-components")
    joined = rows.join(known, (rows["label"] == known["__label"]) & (rows["vector"] == known["__vector"]) & rows["id"].isNotNull(), "left")
    return joined.select("id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates every vector has, and the smallest vec_id of its group, which is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
