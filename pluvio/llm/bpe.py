"""Byte-level BPE encoding and decoding with a tokenization automaton.

The merges of a tokenizer are compiled one after another into a deterministic
automaton over tokens that accepts exactly the token sequences BPE produces.
There is one state for each token, reached by reading it.  A merge of ``u`` and
``v`` is one gadget: the state after ``u`` loses its arc for ``v``, and wherever
``u`` could be read, the new token can be read as well, leading to a copy of the
state after ``v``.  Copies keep the arcs their original had at that time, so an
arc is stored as the time at which it was lost, not spelled out.

A word is encoded by running the automaton over its bytes.  Every prefix of a
word has one accepted sequence, so each position gets one state, and the arc
that led there carries the token.  Decoding joins the byte labels of the arcs.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table

# How byte-level tokenizers split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# State before the first token of a word.
START = (1 << 31) - 1
CACHED_WORDS = 150_000
CACHED_BYTES = 64
# Rows whose ids are held at once.
_ROWS = 500
CACHED_ARCS = 250_000


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(path: str) -> str:
    """What the automaton needs of a tokenizer file in JSON, as JSON text; raises for kinds it can't reproduce."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    model, split = found["model"], found.get("pre_tokenizer") or {}
    plain = not found.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if model["type"] != "BPE" or not plain or model.get("ignore_merges") or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"):
        raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    added = {t["content"]: t["id"] for t in found.get("added_tokens", [])}
    return json.dumps({"vocab": model["vocab"], "merges": merges, "added": added})


class Automaton:
    """The compiled merges, with methods that encode and decode whole texts."""

    def __init__(self, tokenizer: str):
        found = json.loads(tokenizer)
        to_byte = _byte_characters()
        vocab, self.added = found["vocab"], found["added"]
        label = {i: bytes(to_byte[c] for c in t) for t, i in vocab.items() if t not in self.added}
        self.labels = label | {i: t.encode() for t, i in self.added.items()}
        self.bytes = {label[i][0]: i for i in label if len(label[i]) == 1}
        # For each token the merge that made it, and its halves; for each pair the merge that removed its arc.
        self.made = dict.fromkeys(self.bytes.values(), -1)
        self.left, self.right, self.lost = {}, {}, {}
        self.starts: dict[bytes, int] = {b"": -1} | {bytes([b]): i for b, i in self.bytes.items()}
        for time, (a, b) in enumerate(found["merges"]):
            self._merge(time, vocab[a], vocab[b], vocab[a + b])
        self.sizes = {t: len(self.labels[t]) for t in self.made}
        # For each prefix of a token the longest token it starts with, and for each token the next shorter one.
        self.best: dict[bytes, int] = {}
        for name in sorted(self.starts, key=len):
            if name:
                self.best[name] = self.starts[name] if self.starts[name] >= 0 else self.best[name[:-1]]
        self.shorter = {t: self.best[self.labels[t][:-1]] if self.sizes[t] > 1 else -1 for t in self.made}
        del self.starts
        self.cache: dict[str, bytes] = {}
        self.arcs: dict[int, bool] = {}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def _merge(self, time: int, u: int, v: int, token: int) -> None:
        """Add one merge gadget; a merge whose arc is already gone can never apply and adds nothing."""
        if u not in self.made or v not in self.made or not self.has_arc(u, v):
            return
        self.lost[u, v] = time
        self.made[token], self.left[token], self.right[token] = time, u, v
        name = self.labels[token]
        for end in range(1, len(name)):
            self.starts.setdefault(name[:end], -1)
        self.starts[name] = token

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can be read in the state after ``state``.

        The state is a copy of the one after its right half, made before that merge
        took an arc away.  The token came with the arc for its left half, after that
        merge took one away.  So a lost arc of theirs is missing here if it was lost
        before the copy was made, and no later than the token was.
        """
        lost, made = self.lost, self.made
        before_copy = None
        while True:
            before_token, part = None, token
            while True:
                time = lost.get((state, part))
                if time is not None and (before_copy is None or time < before_copy) and (before_token is None or time <= before_token):
                    return False
                if part not in self.left:
                    break
                before_token, part = made[part], self.left[part]
            if state not in self.right:
                return True
            before_copy, state = made[state], self.right[state]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word.

        The run takes the longest arc first.  A position can be reached by one
        accepted sequence only, so one that leads nowhere is never tried again.
        """
        best, shorter, sizes, arcs, size = self.best, self.shorter, self.sizes, self.arcs, len(word)
        tokens: list[int] = []
        dead: set[int] = set()
        at, last, token = 0, START, -1
        while True:
            if token < 0:
                # The longest token here: prefixes of tokens are walked to the end of the longest.
                end = at + 1
                while end <= size and (found := best.get(word[at:end])) is not None:
                    token = found
                    end += 1
            while token >= 0:
                if at + sizes[token] not in dead:
                    pair = last << 32 | token
                    known = arcs.get(pair)
                    if known is None:
                        known = self._remember(pair, last == START or self.has_arc(last, token))
                    if known:
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                at += sizes[token]
                if at == size:
                    return tokens
                last, token = token, -1
                continue
            while token < 0:
                dead.add(at)
                wrong = tokens.pop()
                at -= sizes[wrong]
                last = tokens[-1] if tokens else START
                token = shorter[wrong]

    def _remember(self, pair: int, known: bool) -> bool:
        if len(self.arcs) >= CACHED_ARCS:
            self.arcs.clear()
        self.arcs[pair] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; added tokens are cut out before it is split into words."""
        out = []
        for part in self.split.split(text) if self.split and any(t in text for t in self.added) else [text]:
            if part in self.added:
                out.append(np.array([self.added[part]], "<u4").tobytes())
            else:
                out += map(self._known, WORDS.findall(part))
        return np.frombuffer(b"".join(out), "<u4")

    def _known(self, word: str) -> bytes:
        """A word's ids as bytes.  Frequent words are short: those are remembered, up to a fixed number."""
        ids = self.cache.get(word)
        if ids is None:
            ids = struct.pack(f"<{len(tokens := self.encode_word(word.encode()))}I", *tokens)
            if len(word) <= CACHED_BYTES:
                if len(self.cache) >= CACHED_WORDS:
                    self.cache.clear()
                self.cache[word] = ids
        return ids

    def decode(self, ids) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def automaton(tokenizer: str) -> Automaton:
    """The automaton of a tokenizer, compiled once in each Python worker."""
    return Automaton(tokenizer)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of an array of token ids; NULL gives an empty text."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        machine = automaton(tokenizer)
        return pd.Series([machine.decode([] if r is None else r) for r in rows], dtype=object)

    return text(ids)


def round_trip(text: Column, tokenizer: str) -> Column:
    """Number of tokens, digest of the ids and digest of the text decoded from them, without moving the ids."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        machine = automaton(tokenizer)
        rows = []
        for t in texts:
            ids = machine.encode(t or "")
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(machine.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``token_ids`` of every row of ``docs``; a NULL text counts as empty."""
    tokenizer = read_tokenizer(tokenizer_path or default_tokenizer())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = automaton(tokenizer)
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                rows = batch.iloc[begin : begin + _ROWS]
                yield pd.DataFrame({"id": rows["id"], "token_ids": [machine.encode(t or "").astype("int32") for t in rows["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(encode, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    tokenizer = read_tokenizer(tokenizer_path or default_tokenizer())
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), tokenizer).alias("r")).select("doc_id", "r.*")
