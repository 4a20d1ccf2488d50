"""Personal data, licences, passages, vectors and the mix of sources, against plain recounts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pluvio.llm import licenses, mixing, passages, personal, vectors

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up addresses and numbers, some of them broken on purpose.
SPOTS = [
    "write to a.b@c.org, x@y or x@y@z.com; a@b.c_d@e.f!", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 012.0.0.255", "4111 1111 1111 1111 and 4111 1111 1111 1112",
    "🙂 +1 (555) 010-9999 +12345 ++4912345678901", "7" * 5000, "a" * 50000, "1.1.1.1 " * 700, 'token = "abc123def456"', "card 9355130512476002.", None, "",
]


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if fits:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


def test_fixed_patterns_against_plain_search(spark, stored_docs):
    made = spark.createDataFrame(list(enumerate(SPOTS)), "doc_id long, text string")
    for docs in (made, stored_docs.select("doc_id", "text")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        found = personal.find(docs).select("id", personal._listed(F.col("base")).alias("base"), personal._listed(F.concat("base", "added")).alias("all")).collect()
        assert len(found) == len(texts)
        for row in found:
            assert row.base == ",".join(plain_spans(texts[row.id]))
            assert set(filter(None, row.base.split(","))) <= set(row.all.split(","))


def test_many_spans_in_one_text(spark):
    # Made-up addresses and numbers: fixed and looser patterns in turn, some of them overlapping.
    text = " ".join(f"mail a{i}@b.org or 555 01{i % 90 + 10} {i % 9000 + 1000}, +1 555 010 {i % 9000 + 1000}" for i in range(5_000))
    found = personal.find(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(personal._listed(F.col("base")).alias("base"), F.size("base").alias("n"), "added", "base").first()
    assert found[0] == ",".join(plain_spans(text)) and found.n >= 10_000 and len(found.added) == 5_000
    taken = sorted((s.start, s.end) for s in [*found[3], *found.added])
    assert all(a[1] <= b[0] for a, b in zip(taken, taken[1:]))


def test_personal_data_digest_and_empty_table(spark, data_root, no_docs):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in personal.find_job(spark, folder).collect():
        spans = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_card == sum(s.startswith("card") for s in spans)
    assert personal.find(no_docs).count() == 0


def test_reliable_labelers_are_recognised():
    counts = {("card", 1, 1, 1): 90, ("card", 1, 1, -1): 60, ("card", 0, 0, -1): 200, ("card", 0, 1, -1): 20}
    chance = personal.reliabilities(counts)
    assert chance["card", 1, 1, 1] > 0.9 > 0.1 > chance["card", 0, 0, -1]


def test_the_span_classifier_learns_from_traits_too():
    # Made-up counts: without a vote either way, long card numbers are mostly real and short ones are not.
    counts = {("card", 1, 1, 1, 4, 16, 0): 90, ("card", 0, 0, -1, 3, 13, 0): 200, ("card", 1, 0, -1, 4, 16, 0): 10, ("card", 1, 0, -1, 3, 13, 0): 10}
    weights = personal.fit_classifier(counts, {("card", 1, 1, 1): 0.99, ("card", 0, 0, -1): 0.01, ("card", 1, 0, -1): 0.5})
    score = lambda key: sum(weights[f] for f in personal._features(key))
    assert score(("card", 1, 0, -1, 4, 16, 0)) > score(("card", 1, 0, -1, 3, 13, 0))
    assert score(("card", 1, 1, 1, 4, 16, 0)) > 0 > score(("card", 0, 0, -1, 3, 13, 0))


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), {label: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for p, label in licenses.PHRASES.items()}


def test_phrases_against_plain_search(spark, stored_docs, odd_docs):
    made = ["CC-BY cc by cc by", "All rights\nreserved.", "gnu General Public  License, v3", "K cc byK", "ccc by", "cc by " * 900]
    frames = [spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), stored_docs, odd_docs.where("doc_id is not null")]
    for docs in frames:
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        for row in licenses.scan(docs).collect():
            assert (row.n_words, row.places.asDict()) == phrase_places(texts[row.id])


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("GNU Affero General Public License v3", ["agpl-3.0"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
    ("Creative Commons Attribution-NonCommercial 4.0", ["cc-by-nc"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["mit"]),
    ("Apache License, 2-clause BSD license", ["apache", "bsd-2-clause"]),
    ("GPLv2", ["gpl"]),
    ("GPLv3", ["gpl"]),
    ("LGPLv3", ["lgpl"]),
    ("AGPLv3", ["agpl-3.0"]),
    ("OpenRAIL", ["openrail"]),
    ("0BSD license", ["bsd-0-clause"]),
    ("PSF license", ["python-2.0"]),
    ("not without prior written consent", ["proprietary"]),
    ("we admit the license plate", []),
    ("Apache-2.0", ["apache-2.0"]),
    ("MPL-2.0 or BSD-3-Clause, else WTFPL", ["mpl-2.0", "bsd-3-clause", "wtfpl"]),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["apache-2.0", "mit"]),
    ("SPDX-License-Identifier: MIT", ["mit"]),
    ("fahr mit dem Rad", []),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License", ["gpl-3.0"]),
    (None, []),
])
def test_rules(spark, text, labels):
    found = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().found
    assert [f.label for f in found] == labels


def plain_detections(text):
    """The rules' matches that lie within no other, compared one with another."""
    spaced = f" {re.sub(licenses.NOT_A_WORD, ' ', text or '').strip(' ')} "
    found = []
    for priority, (label, keywords, pattern, _) in enumerate(licenses.rules()):
        if set(keywords.split()) & set(spaced.lower().split()):
            found += [(m.start(), m.end(), priority, label) for m in re.finditer(f"(?i) {pattern}(?= )(?! clause bsd )", spaced)]
    within = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b[2] < a[2])
    return [(a[0], a[3]) for a in sorted(found) if not any(within(a, b) for b in found)]


def test_detections_against_comparing_all(spark, odd_docs):
    # Made-up notices, put together so that names overlap, repeat and lie within others.
    parts = ["Licensed under the Apache License, Version 2.0", "MIT License", "GNU Affero General Public License v3", "see the", "BSD-3-Clause", "or", "2-clause BSD license", "GPL 2.0", "CC-BY-SA 4.0", "spdx-license-identifier: mit", "x"]
    draw = random.Random(2)
    made = [" ".join(draw.choices(parts, k=draw.choice([3, 12, 400]))) for _ in range(30)]
    for docs in (spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), odd_docs.where("doc_id is not null")):
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        for row in licenses.scan(docs).collect():
            assert [(f.start, f.label) for f in row.found] == plain_detections(texts[row.id])


def test_licence_digest(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in licenses.scan_job(spark, folder).collect():
        n_words, places = phrase_places(texts[row.doc_id])
        starts, base = sorted(i for own in places.values() for i in own), {label for label, own in places.items() if own}
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n_words, len(starts), *((starts[0], starts[-1]) if starts else (None, None)))
        labels = base | {label for _, label in plain_detections(texts[row.doc_id])}
        assert (row.base_labels, row.labels) == (",".join(sorted(base)), ",".join(sorted(labels))) and 0 <= row.score <= 1


def phrases(pattern):
    """Every text that a rule's pattern matches, with repeats taken once and any stretch left out."""
    found = [""]
    while pattern:
        if pattern.startswith("(?:"):
            depth = end = 0
            for end, c in enumerate(pattern):
                depth += (c == "(") - (c == ")")
                if not depth:
                    break
            parts, depth = [""], 0
            for c in pattern[3:end]:
                depth += (c == "(") - (c == ")")
                parts = [*parts, ""] if c == "|" and not depth else [*parts[:-1], parts[-1] + c]
            options, pattern = [p for part in parts for p in phrases(part)], pattern[end + 1 :]
        elif stretch := re.match(r"\.\{\d+,\d+\}\?", pattern):
            options, pattern = ["x"], pattern[stretch.end() :]
        elif pattern[0] == "[":
            options, pattern = list(pattern[1 : pattern.index("]")]), pattern[pattern.index("]") + 1 :]
        else:
            options, pattern = [pattern[0]], pattern[1:]
        if pattern[:1] in ("?", "+"):
            options, pattern = options + [""] * (pattern[0] == "?"), pattern[1:]
        found = [f + o for f in found for o in options]
    return found


def test_every_phrase_of_a_rule_holds_its_keyword():
    for label, keywords, pattern, _ in licenses.rules():
        made = phrases(pattern)
        assert re.fullmatch(pattern, made[0]) and re.fullmatch(pattern, made[-1])
        assert [p for p in made if not set(p.split()) & set(keywords.split())] == [], label


def test_there_are_hundreds_of_rules():
    assert len(set(licenses.rules())) == len(licenses.rules()) > 200


def test_targets_are_shared_by_weight_up_to_a_limit(spark):
    def targets(sizes):
        return {r.source: r.target for r in mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, words long")).collect()}

    goal = targets({"a": 100, "b": 1000, None: 500})
    assert goal["a"] == 200 and abs(sum(goal.values()) - 2400) < 1e-6 and abs(goal["b"] - 2 * goal[None]) < 1e-6
    assert targets({}) == {} and targets({"a": 0}) == {"a": 0}


def test_mix_meets_targets(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = mixing.mix_job(spark, folder).collect()
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    assert len(rows) == len(source) and all(r.taken <= 2 * r.size for r in rows)
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.05 * own[0].target
    assert sorted(rows) == sorted(mixing.mix_job(spark, folder).collect())


def test_mix_of_odd_rows(odd_docs, no_docs):
    taken = mixing.take_mix(odd_docs)
    assert taken.columns == odd_docs.columns and taken.where("text = ''").count() == 1
    assert mixing.take_mix(no_docs).count() == 0


def test_chunks_resist_insertions():
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(400)]
    text = " ".join(words)
    before, after = (set(passages.chunks_of(t)[0].tolist()) for t in (text, f"{text[:900]} new words {text[900:]}"))
    assert len(before) > 40 and len(before - after) <= 3
    digests, ends, counted = passages.chunks_of(f"é🙂 {text}")
    assert ends[-1] == len(text) + 3 and counted.sum() == 401 and len(digests) == len(ends)


def test_every_passage_of_51_words_holds_common_chunks():
    rng = np.random.default_rng(3)
    prose = lambda n, most=9: ["".join(rng.choice(list("abcdefghij"), rng.integers(1, most))) for _ in range(n)]
    shared = [prose(51, most) for most in (2, 3, 9) for _ in range(700)]
    shared += [(prose(period) * 51)[:51] for period in (1, 2, 3, 5, 9) for _ in range(100)]
    for passage in shared:
        one, other = (passages.chunks_of(" ".join([*prose(20), *passage, *prose(20)])) for _ in range(2))
        common = np.isin(one[0], other[0])
        assert one[2][common].sum() >= passages.MIN_WORDS, passage


def test_repeated_passages(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(n))
    shared = prose(60)
    texts = {i: f"{prose(80)} {shared} {prose(50)}" if i % 4 == 0 else prose(150) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert sorted(r.id for r in found) == [i for i in texts if i % 4 == 0]
    for row in found:
        begin = texts[row.id].index(shared)
        assert begin <= row.begin + 1 and row.end <= begin + len(shared) + 1 and row.words >= 30 and row.first_id == 0
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert left[0] == texts[0] and left[1] == texts[1] and len(left[4]) < len(texts[4]) - 150 and left[4][:300] == texts[4][:300]
    assert passages.repeated_passages(no_docs).count() == 0
    assert {r.id for r in passages.repeated_passages(odd_docs).collect()} <= {1, 2, 6, 7}


def test_phrases_from_several_documents_make_no_passage(spark):
    rng = np.random.default_rng(6)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(n))
    # Each inner chunk of one text also stands in another text, with a few words before it.
    clean, lent = prose(60), []
    digests, ends, _ = passages.chunks_of(clean)
    for digest, begin, end in zip(digests[1:-1], ends, ends[1:-1]):
        while digest not in passages.chunks_of(text := f"{prose(12)} {clean[max(0, begin - 16) : end]}{prose(12)}")[0]:
            pass
        lent.append(text)
    docs = spark.createDataFrame(list(enumerate([*lent, clean])), "doc_id long, text string")
    assert passages.repeated_passages(docs).count() == 0
    # Of two passages side by side, the one that stands there first is kept.
    old, new = prose(60), prose(60)
    docs = spark.createDataFrame([(1, old), (2, f"{old} {new}"), (3, new)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert left[1] == old and new[20:] in left[2] and len(left[2]) < len(new) + 100 and len(left[3]) < 100


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * (0.08 if i % 3 else 0.3)).tolist(), i % 2) for i in range(600)]
    rows += [(600 + i, rows[5][1], 1) for i in range(30)] + [(700, None, 1), (701, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, rows[5][1], None), (704, [1.0], 1), (705, [], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.id: r for r in vectors.near_duplicates(frame).collect()}
    assert len(found) == len(rows)
    usable = [(i, v, y) for i, v, y in rows if i < 700]
    unit = vectors.unit([v for _, v, _ in usable])
    near = (unit @ unit.T >= 0.98) & np.equal.outer([y for *_, y in usable], [y for *_, y in usable])
    want = near.sum(axis=1) - 1
    links = np.array([found[i].links for i, *_ in usable])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert all(found[i].links == 0 and found[i].component == i for i in range(700, 706))
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def in_a_cone(count, size):
    """Made-up vectors in nearly one direction, some pairs of them at cosine 0.98 or above."""
    rng = np.random.default_rng(size)
    return np.eye(size)[0] + rng.normal(size=(count, size)) * 0.05


@pytest.mark.parametrize("groups", [
    [np.array([[1.0, 0.0], [0.99, 0.14]])],
    [in_a_cone(500, 16)],
    [in_a_cone(100, 16), np.random.default_rng(5).normal(size=(100, 3))],
], ids=["two vectors", "one cone", "a cone among vectors of another size"])
def test_every_link_in_a_narrow_cone_is_found(spark, groups):
    rows, want = [], {}
    for group in groups:
        unit = vectors.unit(group)
        links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
        assert links.any()
        want |= {len(rows) + i: n for i, n in enumerate(links.tolist())}
        rows += [(len(rows) + i, v, 1) for i, v in enumerate(group.tolist())]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.id: r.links for r in found.collect()} == want


def test_pipeline_over_stored_and_odd_documents(spark, data_root, odd_docs):
    folder = f"{data_root}/sf0.001"
    assert corpus_pipeline.run(spark, folder).where("size(token_ids) > 0").count() > 50
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == odd_docs.columns
