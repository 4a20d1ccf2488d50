"""What the jobs return, worked out again in plain Python from the same tables."""

import collections
import math
import random
import re

import numpy as np
import pytest
import xxhash

from pluvio.llm import language, mixing, simhash, vectors

WORD = re.compile("[^\x20\x09-\x0d]+")


def smallest_reachable(ids, linked):
    """For each id the smallest one reachable over links, by a plain search."""
    out = {}
    for start in sorted(ids):
        if start not in out:
            out[start], todo = start, [start]
            while todo:
                for other in linked[todo.pop()]:
                    if other not in out:
                        out[other] = start
                        todo.append(other)
    return out


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, data_root, stored_docs):
    marks = {r.doc_id: fingerprint(r.text) for r in stored_docs.collect()}
    linked = {i: [j for j, b in marks.items() if i != j and (a ^ b).bit_count() <= 2] for i, a in marks.items()}
    component = smallest_reachable(marks, linked)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates_job(spark, f"{data_root}/sf0.001").collect()}
    assert len(set(component.values())) < len(component)
    assert got == {i: (f"{mark:016x}", component[i]) for i, mark in marks.items()}


def test_near_duplicate_vectors(spark, tmp_path):
    draw = np.random.default_rng(8)
    rows = []
    # Made-up vectors around a few centres, some nearer than the limit and some not, with copies and broken ones.
    for i in range(240):
        centre = np.random.default_rng(i // 12).normal(size=16)
        v = centre + draw.normal(size=16) * draw.choice([0.02, 0.12, 0.3])
        rows.append((i, [float(x) for x in v.astype("float32")], i % 5 if i % 24 == 0 else 1))
    rows += [(240, rows[3][1], 1), (241, rows[3][1], None), (242, None, 1), (243, [0.0] * 16, 1), (244, [1.0, None], 1), (245, [math.nan] * 16, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    usable = {i: (label, np.array(v) / np.linalg.norm(v)) for i, v, label in rows if label is not None and i < 241}
    linked = collections.defaultdict(list)
    for i, (label, v) in usable.items():
        linked[i] = [j for j, (other, w) in usable.items() if i != j and label == other and v @ w >= 0.98]
    component = smallest_reachable([i for i, *_ in rows], linked)
    assert sum(map(len, linked.values())) > 200
    got = {tuple(r) for r in vectors.near_duplicates_job(spark, str(tmp_path)).collect()}
    assert got == {(i, len(linked[i]), component[i], component[i] == i) for i, *_ in rows}


def shared_targets(sources):
    """Fill the sources by weight; one that would pass twice its size stops there, and the others share what it leaves."""
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ones, left = {}, set(order), 1.5 * sum(sources.values())
    while open_ones:
        each = left / sum(weight[s] for s in open_ones)
        full = {s for s in open_ones if each * weight[s] > 2 * sources[s]}
        target |= {s: 2 * sources[s] for s in full} if full else {s: each * weight[s] for s in open_ones}
        left -= sum(2 * sources[s] for s in full)
        open_ones = open_ones - full if full else set()
    return target


def check_mix(rows, size):
    """``rows`` of a mix against the ``size`` of each document: its source and number of words."""
    sources, longest, taken = collections.Counter(), collections.defaultdict(int), collections.Counter()
    for source, n in size.values():
        sources[source] += n
        longest[source] = max(longest[source], n)
    target = shared_targets(sources)
    assert sorted(r.doc_id for r in rows) == sorted(size)
    for r in rows:
        source, n = size[r.doc_id]
        assert (r.size, r.source_size) == (n, sources[source]) and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 2 * n
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sources)


def test_mix_of_sources(spark, data_root, stored_docs):
    size = {r.doc_id: (r.source, len(WORD.findall(r.text or ""))) for r in stored_docs.collect()}
    check_mix(mixing.mix_job(spark, f"{data_root}/sf0.001").collect(), size)


def test_mix_of_thousands_of_sources(spark, tmp_path):
    draw = random.Random(4)
    # Made-up documents: one source holds a third of them, and most others have two or three.
    size = {i: (None if i % 50 == 0 else "hot" if i % 3 == 0 else f"site-{draw.randrange(2500)}.example", draw.randrange(40)) for i in range(9000)}
    rows = [(i, source, "w " * n) for i, (source, n) in size.items()]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    check_mix(mixing.mix_job(spark, str(tmp_path)).collect(), size)


def test_number_signs_are_no_letters(odd_docs):
    model = language.train(odd_docs)
    draw = random.Random(1)
    for text in ("½", "²", "Ⅷ", "".join(draw.choices("0123½²³ .,!", k=50))):
        assert model.predict(text) == ("und", 0.0)
    assert model.predict("½ the")[0] in ("en", "es")
