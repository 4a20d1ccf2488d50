"""Tokens, languages and toxicity: exact round trips and held-out accuracy."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pluvio.llm import bpe, language, toxicity


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def machine():
    return bpe.Automaton(bpe.read_tokenizer(bpe.default_tokenizer()))


def test_automaton_encodes_as_the_tokenizer_does(tokenizer, machine):
    rng = random.Random(1)
    pieces = [label.decode("utf-8", "ignore") for label in machine.labels.values()]
    texts = ["", "aaaaaaa" * 9, "a<|endoftext|>  <|endoftext|>", " \n\n  x", "é🙂\x1c\x85 İ", "oooooooooooooooosolete"]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(5000)]
    texts += ["".join(rng.choices("abcdeinorst 0é\n", k=rng.randint(1, 40))) for _ in range(5000)]
    for text in texts:
        ids = machine.encode(text).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert machine.decode(ids) == text


def test_broken_bytes_decode_to_replacement_characters(tokenizer, machine):
    ids = [machine.bytes[0xE2], machine.bytes[0x41], machine.bytes[0xFF]]
    assert machine.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_odd_rows(odd_docs, no_docs, tokenizer):
    want = sorted((r.doc_id or 0, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect())
    assert sorted((r.doc_id or 0, r.token_ids) for r in bpe.encode_documents(odd_docs).collect()) == want
    assert bpe.encode_documents(no_docs).count() == 0


def test_round_trip_digests(spark, data_root, tokenizer):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in bpe.round_trip_job(spark, folder).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language.predict_job(spark, folder).collect() if r.held_out]
    assert len(held) > 200 and all(0 <= r.score <= 1 for r in held)
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.98 * len(held)


def test_languages_of_odd_rows(odd_docs, no_docs):
    model = language.train(odd_docs)
    assert model.languages == ["en", "es"]
    assert model.predict(None) == model.predict("") == model.predict("12 !?") == ("und", 0.0)
    assert language.train(no_docs).predict("some text") == ("und", 0.0)
    assert odd_docs.select(language.predict(odd_docs.text, model).alias("p")).where("p.lang is not null").count() == odd_docs.count()


def test_marginals_against_all_tag_sequences():
    rng = np.random.default_rng(0)
    for _ in range(20):
        sizes = rng.integers(1, 6, 3)
        begins = np.zeros(sizes.sum(), bool)
        begins[np.cumsum([0, *sizes[:-1]])] = True
        scores, moves = rng.normal(size=sizes.sum()) * 2, rng.normal(size=(2, 2))
        total, tag, went = 0.0, np.zeros(len(scores)), np.zeros((2, 2))
        for code in range(1 << len(scores)):
            tags = [code >> i & 1 for i in range(len(scores))]
            steps = [(a, b) for a, b, new in zip(tags[:-1], tags[1:], begins[1:], strict=True) if not new]
            weight = np.exp(scores @ tags + sum(moves[s] for s in steps))
            total += weight
            tag += weight * np.array(tags)
            for s in steps:
                went[s] += weight
        chance, moved = toxicity.marginals(scores, begins, moves)
        assert np.allclose(chance, tag / total) and np.allclose(moved, went / total)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in toxicity.score_job(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    caught = sum(r.predicted for r in held if toxic[r.doc_id])
    assert caught >= 0.8 * sum(toxic[r.doc_id] for r in held)
    assert sum(r.predicted for r in held if not toxic[r.doc_id]) <= 0.01 * len(held)


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    # Made-up insults and neutral texts.
    rows = [(i, f"you are a {'blockhead' if i % 2 else 'neighbour'} number {i} of {i * 7}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    (low, none), (high, spans), (empty, _), (null, _) = model.score(["a neighbour", "what a Blockhead!", "", None])
    assert low < 0.5 < high and none == [] and empty == null < 0.5
    assert [(s["start"], s["end"]) for s in spans] == [(7, 16)]
    assert toxicity.drop_toxic(odd_docs, docs, labels).count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, no_docs, labels).count() == 0
