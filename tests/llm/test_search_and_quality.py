"""Hard negatives, lexical search and text quality against plain recounts and held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import lexical, negatives, quality

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, queries, k):
    """The ranking worked out one document and one query term at a time."""
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, all_terms = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(term for _, c in held for term in c)
    out = set()
    for query, text in queries:
        scored = []
        for i, c in held:
            length = 25 + 75 * sum(c.values()) * n_docs // all_terms
            gains = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in TERM.findall((text or "").translate(LOWER)) if c[t]]
            if sum(gains) > 0 and i is not None:
                scored.append((-sum(gains), i))
        out |= {(query, place + 1, i, -s) for place, (s, i) in enumerate(sorted(scored)[:k])}
    return out


QUERIES = [(1, "quick FOX fox river"), (2, "Señor está"), (3, "nothingofthis"), (4, None), (5, "..."), (6, "word x"), (None, "lazy dog")]


@pytest.mark.parametrize("cells", [lexical.BLOCK_CELLS, 1])
def test_search_equals_a_recount(spark, odd_docs, monkeypatch, cells):
    monkeypatch.setattr(lexical, "BLOCK_CELLS", cells)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    found = lexical.search(odd_docs, queries, k=3).collect()
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert {tuple(r) for r in found} == ranked(docs, QUERIES, 3)


def test_search_of_stored_documents(spark, stored_docs, data_root):
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    found = lexical.search_job(spark, f"{data_root}/sf0.001").collect()
    want = ranked([(r.doc_id, r.text) for r in stored_docs.collect()], [tuple(r) for r in items.collect()], 10)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_search_without_documents_or_queries(spark, no_docs, odd_docs):
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert lexical.search(no_docs, queries).isEmpty()
    assert lexical.search(odd_docs, queries.limit(0)).isEmpty()


def mined(rows, k_positive, k_negative, margin):
    """Hard negatives by scoring every anchor against every row."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, v in sorted({(i, label, tuple(v)) for i, label, v in usable if i % 10 == 0}):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in usable)
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:k_positive]:
            near = [x for x in scored if x[2] != label and margin * -s <= 100 * -x[0] <= 100 * -s][:k_negative]
            out += [(anchor, positive, place + 1, i, -s, -t) for place, (t, i, _) in enumerate(near)]
    return sorted(out)


VECTORS = "vec_id long, embedding array<float>, label int, id long, vector string, is_anchor string"


@pytest.mark.parametrize("per_scan", [negatives.ANCHORS, 5])
def test_hard_negatives_equal_a_recount(spark, monkeypatch, per_scan):
    monkeypatch.setattr(negatives, "ANCHORS", per_scan)
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(0.3, 0.5, 20).astype("float32")], int(draw.integers(0, 3))) for i in range(300)]
    # Equal vectors (ties), short and empty ones, and rows that take no part.
    rows += [(i, rows[10][1], i % 3) for i in range(300, 330)]
    rows += [(330, rows[0][1][:7], 0), (331, [], 1), (340, None, 1), (350, rows[0][1], None), (360, [1.0, None], 0), (370, [math.inf, 1.0], 0), (None, rows[0][1], 0), (380, [-1.0] * 20, 2)]
    table = spark.createDataFrame([(i, v, label, 0, "clash", "clash") for i, v, label in rows], VECTORS).repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, margin=90)
    want = mined(rows, 3, 4, 90)
    assert len(want) > 50 and sorted(map(tuple, found.collect())) == want


def test_hard_negatives_of_too_few_vectors(spark):
    one = spark.createDataFrame([(10, [1.0, 2.0], 1, 0, "", "")], VECTORS)
    assert negatives.hard_negatives(one.limit(0), F.col("vec_id") % 10 == 0).isEmpty()
    assert negatives.hard_negatives(one, F.col("vec_id") % 10 == 0).isEmpty()


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality is not null")
    rows = quality.score_job(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out").collect()
    bad = [r.predicted for r in rows if r.quality == 0]
    good = [r.predicted for r in rows if r.quality == 1]
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean(good) > 0.97 and len(bad) > 5 and np.mean(bad) < 0.35


def test_quality_of_odd_texts_and_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    # Made-up labels: NULLs, an unknown value, a document without a text and one that isn't stored.
    few = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (5, None), (6, 7), (99, 0)], none.schema)
    for labels in (none, few, few.where("quality = 1")):
        model = quality.train(odd_docs, labels)
        scores = odd_docs.select("doc_id", quality.score(F.col("text"), model).alias("score")).collect()
        assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert [r.score for r in odd_docs.select(quality.score(F.col("text"), quality.train(odd_docs, none)).alias("score")).distinct().collect()] == [0.5]
    assert no_docs.select(quality.score(F.col("text"), quality.train(no_docs, few))).isEmpty()


def test_a_long_text_is_measured_to_its_end():
    good, bad = (quality.compressor(quality.build_dictionary([w * 40] * 20)) for w in (b"calm sea and fair wind ", b"### $$$ %%% !!! @@@ &&& "))
    calm, loud = "calm sea and fair wind " * 2000, "### $$$ %%% !!! @@@ &&& " * 4000
    assert quality.measures(calm, good, bad)[0] > 0 > quality.measures(calm + loud, good, bad)[0]
