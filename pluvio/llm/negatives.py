"""Hard negatives for contrastive training, mined by a vertical scan of the vectors.

An anchor's positives are the vectors of its own label that are nearest to it.  The
hard negatives of such a pair are vectors of other labels that are almost as near as
the positive, but not nearer: nearer ones are likely to be mislabelled.

Vectors are held by column.  For each anchor the columns are read in the descending
order of the anchor's own components, so the largest contributions to an inner product
come first.  What the columns not yet read can add at least and at most then rules out
most vectors after a few columns, and exact scores are left for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table, top_ranked, written

# Anchors that one scan of the vectors serves, on average, and columns read between two looks at the candidates.
ANCHORS, COLUMNS = 2048, 8
ENDLESS = np.iinfo(np.int64).max


@dataclass
class Block:
    """Vectors by column, shorter ones filled up with zeros, and the least and greatest component of each column."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @staticmethod
    def of(batch: pd.DataFrame) -> Block:
        sizes = batch["vector"].map(len).to_numpy()
        rows = np.zeros((len(batch), sizes.max(initial=0)), np.int64)
        for size in set(sizes.tolist()):
            own = np.flatnonzero(sizes == size)
            rows[own, :size] = np.stack(batch["vector"].iloc[own])
        columns = np.ascontiguousarray(rows.T)
        return Block(batch["id"].to_numpy(), batch["label"].to_numpy(), columns, columns.min(axis=1), columns.max(axis=1))

    def scan(self, anchor: np.ndarray, alive: np.ndarray, windows: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``alive`` whose score may count in a window ``(low, high)``, and their exact scores.

        A window without an upper end only needs its ``k`` highest scores, so its low
        end rises as soon as ``k`` candidates are sure to lie above it.
        """
        anchor = anchor[: len(self.columns)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least[: len(anchor)], anchor * self.most[: len(anchor)]])[:, order]
        # What the columns from each place on can still add at least and at most.
        rest_least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        rest_most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        scores = np.zeros(len(alive), np.int64)
        for begin in range(0, len(order), COLUMNS):
            read = order[begin : begin + COLUMNS]
            scores += anchor[read] @ self.columns[np.ix_(read, alive)]
            after = min(begin + COLUMNS, len(order))
            least, most = scores + rest_least[after], scores + rest_most[after]
            keep = np.zeros(len(alive), bool)
            for low, high in windows:
                if high == ENDLESS and len(alive) > k:
                    low = max(low, np.partition(least, -k)[-k])
                keep |= (most >= low) & (least <= high)
            alive, scores = alive[keep], scores[keep]
        return alive, scores


@dataclass
class Best:
    """The ``k`` highest scores seen, equal ones by ascending id, with the ids they belong to."""

    k: int
    ids: np.ndarray
    scores: np.ndarray

    @staticmethod
    def none(k: int) -> Best:
        return Best(k, np.zeros(0, np.int64), np.zeros(0, np.int64))

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]

    def floor(self, low: int) -> int:
        """The least score that can still enter, ``low`` at least."""
        return max(low, int(self.scores[-1])) if len(self.scores) == self.k else low


def nearest_of_label(rows: DataFrame, anchors: list, k: int) -> DataFrame:
    """``anchor`` (a place in ``anchors``), ``id`` and ``score`` of the ``k`` nearest other vectors of its label, from every task."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [Best.none(k) for _ in anchors]
        for batch in batches:
            block = Block.of(batch)
            same = {label: np.flatnonzero(block.labels == label) for label in set(block.labels.tolist())}
            for (anchor, label, vector), best in zip(anchors, found, strict=True):
                own = same.get(label, np.zeros(0, np.int64))
                own, scores = block.scan(vector, own[block.ids[own] != anchor], [(best.floor(-ENDLESS), ENDLESS)], k)
                best.add(block.ids[own], scores)
        for place, best in enumerate(found):
            if len(best.ids):
                yield pd.DataFrame({"anchor": place, "id": best.ids, "score": best.scores})

    return rows.mapInPandas(scan, "anchor int, id long, score long")


def nearest_in_windows(rows: DataFrame, anchors: list, windows: list[list[tuple[int, int]]], k: int) -> DataFrame:
    """``anchor``, ``window`` (a place in its list), ``id`` and ``score`` of the ``k`` highest scores of other labels within each window, from every task."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [[Best.none(k) for _ in own] for own in windows]
        for batch in batches:
            block = Block.of(batch)
            others = {label: np.flatnonzero(block.labels != label) for label in {label for _, label, _ in anchors}}
            for (_, label, vector), ranges, bests in zip(anchors, windows, found, strict=True):
                if not ranges:
                    continue
                open_ranges = [(best.floor(low), high) for (low, high), best in zip(ranges, bests, strict=True)]
                own, scores = block.scan(vector, others[label], open_ranges, k)
                for (low, high), best in zip(open_ranges, bests, strict=True):
                    inside = (scores >= low) & (scores <= high)
                    best.add(block.ids[own[inside]], scores[inside])
        for place, bests in enumerate(found):
            for window, best in enumerate(bests):
                if len(best.ids):
                    yield pd.DataFrame({"anchor": place, "window": window, "id": best.ids, "score": best.scores})

    return rows.mapInPandas(scan, "anchor int, window int, id long, score long")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    margin: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    A score is the inner product of two vectors whose components were multiplied by
    ``scale`` and rounded down to whole numbers, so scores are exact; equal ones are
    ranked by id.  ``is_anchor`` says which rows are anchors.  Negatives score from
    ``margin`` percent of the positive's score up to that score.  Pairs without any
    negative in that range give no row, and so do positives that score below 0.

    Rows without an id, a label or a vector, or with a NULL or non-finite component,
    take no part.  A shorter vector reads as if zeros followed.  Rows that repeat an
    id are candidates each by itself, but never for that id as the anchor.

    The anchors are served in blocks of about ``ANCHORS``, each by two scans of all
    vectors, and only a block's vectors and positives pass through the driver.
    """
    item = F.col("vector")
    broken = F.exists(item, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~broken, F.lit(False)))
    rows = written(rows.withColumn("vector", F.transform(item, lambda x: F.floor(x * scale))), "whole-vectors")
    chosen = rows.where("is_anchor").select("id", "label", "vector")
    blocks = -(-chosen.count() // ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = vectors.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).distinct().collect()
        anchors = [(r.id, r.label, np.array(r.vector, np.int64)) for r in own]
        near = top_ranked(nearest_of_label(rows, anchors, positives), ["anchor"], [F.desc("score"), F.asc("id")], positives)
        pairs: list[list] = [[] for _ in anchors]
        for r in near.where("score >= 0").orderBy("anchor", "rank").collect():
            pairs[r.anchor].append((r.id, r.score))
        windows = [[(-(-margin * score // 100), score) for _, score in own] for own in pairs]
        found = top_ranked(nearest_in_windows(rows, anchors, windows, negatives), ["anchor", "window"], [F.desc("score"), F.asc("id")], negatives)
        named = [(place, window, anchors[place][0], *pair) for place, own in enumerate(pairs) for window, pair in enumerate(own)]
        names = vectors.sparkSession.createDataFrame(named, "anchor int, window int, anchor_id long, positive_id long, positive_score long")
        found = found.join(names, ["anchor", "window"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        out = out.unionByName(written(found, "hard-negatives") if blocks > 1 else found)
    return out


def mine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, after each seventh has moved to the next of ten labels to stand in for wrong labels."""
    vectors = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
