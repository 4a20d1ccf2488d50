"""Ranked lexical search by one automaton over whole texts.

The terms of all queries are compiled into an Aho-Corasick automaton, each guarded
by a blank on both sides so that it only matches whole terms.  Running a text
through it counts every query term at once, so the corpus needs no index: one scan
counts documents and terms, and a second one ranks.  Each task keeps the best
documents of each query, and only those are sent on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table, top_ranked

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_TO_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# Queries are searched for in blocks of so many query-term cells, which bounds an automaton and its table of weights.
BLOCK_CELLS = 1 << 22
# Cells of documents times terms that are scored at a time.
BATCH_CELLS = 1 << 20


def normalised(text: str | None) -> bytes:
    """The terms of a text between single blanks or more, with a blank at either end; NULL has no terms."""
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(_TO_TERMS) + b" "


def count_terms(data: bytes) -> int:
    """How many terms a normalised text has."""
    filled = np.frombuffer(data, np.uint8) != 32
    return int(np.count_nonzero(filled[1:] & ~filled[:-1]))


@dataclass
class Queries:
    """A block of queries: their ids, the terms they hold, and how often each query holds each term."""

    ids: list
    terms: list[bytes]
    counts: np.ndarray = field(repr=False)


def automaton_of(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds every term with a blank on both sides; texts and terms are read as Latin-1, one character a byte."""
    out = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        out.add_word(f" {term.decode('latin-1')} ", number)
    out.make_automaton()
    return out


def query_blocks(rows: list[tuple]) -> Iterator[Queries]:
    """Queries that have terms, in blocks of at most ``BLOCK_CELLS`` cells of queries times terms, or one query each."""
    block: list[tuple] = []
    terms: set[bytes] = set()
    for query, text in rows:
        counted = Counter(normalised(text).split())
        if not counted:
            continue
        if block and (len(block) + 1) * len(terms | counted.keys()) > BLOCK_CELLS:
            yield _queries(block, terms)
            block, terms = [], set()
        block.append((query, counted))
        terms |= counted.keys()
    if block:
        yield _queries(block, terms)


def _queries(block: list[tuple], terms: set[bytes]) -> Queries:
    listed = sorted(terms)
    place = {term: i for i, term in enumerate(listed)}
    counts = np.zeros((len(listed), len(block)), np.int32)
    for column, (_, counted) in enumerate(block):
        for term, n in counted.items():
            counts[place[term], column] = n
    return Queries([query for query, _ in block], listed, counts)


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the documents that hold each query term."""

    documents: int
    terms: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        rarity = (2 * self.documents + 2) / (2 * self.holders + 1)
        return np.floor(1000 * np.log(rarity)).astype(np.int64)


def corpus_statistics(docs: DataFrame, text_col: str, listed: list[bytes]) -> Statistics:
    """One scan of all texts; every task sends a row for each of the ``listed`` terms at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = automaton_of(listed)
        held, documents, terms = np.zeros(len(listed), np.int64), 0, 0
        for batch in batches:
            for text in batch[text_col]:
                data = normalised(text)
                n = count_terms(data)
                documents, terms = documents + (n > 0), terms + n
                found = {term for _, term in automaton.iter(data.decode("latin-1"))}
                held[list(found)] += 1
        places = np.flatnonzero(held)
        yield pd.DataFrame({"place": np.append(places, [-2, -1]), "n": np.append(held[places], [documents, terms])})

    sums = dict(docs.select(text_col).mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    held = np.zeros(len(listed), np.int64)
    for place, n in sums.items():
        if place >= 0:
            held[place] = n
    return Statistics(sums.get(-2, 0), sums.get(-1, 0), held)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest positive scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return order[scores[order] > 0]


def rank_block(docs: DataFrame, queries: Queries, k: int, id_col: str, text_col: str) -> DataFrame:
    """``query`` (its place in the block), ``id`` and ``score`` of the best ``k`` documents of every task."""
    known = corpus_statistics(docs, text_col, queries.terms)
    weights = known.weights()
    # A term adds less than 2^36 to a score, so doubles hold the sums of queries below 2^17 terms exactly.
    exact = np.float64 if queries.counts.sum(axis=0).max() < 1 << 17 else np.int64
    step = max(1, BATCH_CELLS // len(queries.terms))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, counts = automaton_of(queries.terms), queries.counts.astype(exact)
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        least = np.ones(len(queries.ids), np.int64)
        for batch in batches:
            for begin in range(0, len(batch), step):
                part = batch.iloc[begin : begin + step]
                gains = np.zeros((len(part), len(queries.terms)), exact)
                for row, text in enumerate(part[text_col]):
                    data = normalised(text)
                    found = Counter(term for _, term in automaton.iter(data.decode("latin-1")))
                    if found:
                        terms, tf = np.fromiter(found.keys(), np.int64), np.fromiter(found.values(), np.int64)
                        length = 25 + 75 * count_terms(data) * known.documents // known.terms
                        gains[row, terms] = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
                ids, scores = part[id_col].to_numpy(np.int64), (gains @ counts).astype(np.int64)
                for query in np.flatnonzero((scores >= least).any(axis=0)):
                    own = np.flatnonzero(scores[:, query] >= least[query])
                    old_ids, old_scores = kept[query]
                    all_ids, all_scores = np.append(old_ids, ids[own]), np.append(old_scores, scores[own, query])
                    order = best(all_ids, all_scores, k)
                    kept[query] = all_ids[order], all_scores[order]
                    if len(order) == k:
                        least[query] = all_scores[order[-1]]
        for query, (ids, scores) in enumerate(kept):
            if len(ids):
                yield pd.DataFrame({"query": query, "id": ids, "score": scores})

    # Documents without an id count in the statistics above but can't be listed.
    listed = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias(id_col), text_col)
    return listed.mapInPandas(rank, "query int, id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best: ``query``, ``rank`` from 1, ``id`` and ``score``.

    A term counts by how rare it is among the documents and how often the document
    holds it, less so in long documents.  Only scores above 0 are listed; equal
    scores are ranked by id.  Whole texts are read.  NULL, empty and term-free texts
    match nothing, and rows that repeat an id are ranked each by itself; so are
    queries that repeat one, in the order of their texts.

    Queries are few beside the documents: they pass through the driver, and the
    documents are scanned twice for each block of them (see ``BLOCK_CELLS``).
    """
    rows = sorted(map(tuple, queries.select(F.col(query_col), F.coalesce(query_text_col, F.lit(""))).collect()), key=lambda r: (r[0] is None, r[0], r[1]))
    kind = queries.schema[query_col].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"query {kind}, rank int, id long, score long")
    for block in query_blocks(rows):
        near = top_ranked(rank_block(docs, block, k, id_col, text_col), ["query"], [F.desc("score"), F.asc("id")], k)
        ids = F.array(*[F.lit(i).cast(kind) for i in block.ids])
        found = found.unionByName(near.select(ids[F.col("query")].alias("query"), "rank", "id", "score"))
    return found


def search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return search(docs, items).select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
