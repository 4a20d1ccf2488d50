"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.sources.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``).

    Nodes that are connected share a root, itself one of them.  In each round
    every node moves to the neighbour that comes first in a hashed order, and
    links between the places moved to make the next, smaller graph; hashing
    keeps long chains from shrinking one node at a time.  Rounds are aggregates
    and joins over stored tables, so no component is ever held in one place.
    Links with a NULL end and links from a node to itself are ignored.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("node"))
        move = ends.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own)["node"].alias("root"))
        move = stored(move, "moves")
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = move.select(F.col("node").alias("b"), F.col("root").alias("y"))
        moved = links.join(left, "a").join(right, "b").where("x <> y")
        links = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("via"), F.col("root").alias("end"))
        step = moves.pop()
        roots = step.join(later, step["root"] == later["via"], "left").select("node", F.coalesce("end", "root").alias("root"))
    return roots
