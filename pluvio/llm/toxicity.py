"""Toxicity of texts by a linear-chain conditional random field over words.

Documents are labelled as a whole, so words are labelled first: a small set of
words that explains the toxic documents is found, and its words count as toxic
where they stand in toxic documents.  The random field learns from these tags.
It looks at each word and its neighbours and at how tags follow one another.
Forward-backward marginals give every word's chance of being toxic.  They add up
to a document's score, and the words above one half are the offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import fold, read_table, share, written

WORD = re.compile(r"[^\W_]+")
# Labelled documents of either kind that the model is fitted to, at most (in expectation).
SAMPLE = 1000
STEM = 5
# Kinds of words: any other, one that starts like a listed word, and listed words by how telling they are.
OTHER, SIMILAR, LISTED = 0, 1, 2
KINDS = 6
_CACHED = 100_000
_BATCH = 100_000
_CHARACTERS = 500_000


def marginals(scores: np.ndarray, begins: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of tag 1 at each position of a chain, and summed chances of the four moves between tags.

    ``scores`` favours tag 1 at each position, ``moves[i, j]`` the step from tag
    ``i`` to ``j``, and ``begins`` marks where a new document starts, which
    nothing before it affects.  The chain is laid out in rows of equal length.
    The rows' transfer matrices are multiplied side by side, so the work takes as
    many steps as a row is long rather than as the chain is.
    """
    n = len(scores)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    m = np.ones((2, 2, rows * width))
    up = np.exp(np.clip(scores, -30, 30))
    for i in (0, 1):
        m[i, 0, :n] = np.where(begins, 1.0, np.exp(moves[i, 0]))
        m[i, 1, :n] = np.where(begins, 1.0, np.exp(moves[i, 1])) * up
    m = m.reshape(2, 2, rows, width).transpose(3, 0, 1, 2).copy()
    whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, rows)).copy()
    for step in m:
        whole = np.stack([whole[:, 0] * step[0, j] + whole[:, 1] * step[1, j] for j in (0, 1)], axis=1)
        whole /= whole.sum(axis=(0, 1))
    ahead, behind = np.ones((2, rows)), np.ones((2, rows))
    for r in range(1, rows):
        a = ahead[:, r - 1] @ whole[:, :, r - 1]
        ahead[:, r] = a / a.sum()
    for r in range(rows - 2, -1, -1):
        b = whole[:, :, r + 1] @ behind[:, r + 1]
        behind[:, r] = b / b.sum()
    left, right = np.empty((width + 1, 2, rows)), np.empty((width + 1, 2, rows))
    left[0], right[width] = ahead, behind
    for k in range(width):
        a = left[k, 0] * m[k, 0] + left[k, 1] * m[k, 1]
        left[k + 1] = a / a.sum(axis=0)
        b = m[width - 1 - k, :, 0] * right[width - k, 0] + m[width - 1 - k, :, 1] * right[width - k, 1]
        right[width - 1 - k] = b / b.sum(axis=0)
    tag = left[1:] * right[1:]
    chance = (tag[:, 1] / tag.sum(axis=1)).T.reshape(-1)[:n]
    pair = left[:-1, :, None] * m * right[1:, None]
    pair = (pair / pair.sum(axis=(1, 2), keepdims=True)).transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]
    return chance, pair[:, :, ~begins].sum(axis=2)


@dataclass
class Model:
    """Word kinds, the random field's weights and the curve from a document's marginals to its score."""

    listed: dict[str, int]
    emit: np.ndarray
    moves: np.ndarray
    curve: np.ndarray
    kinds: dict[str, int] = field(default_factory=dict, repr=False)

    def kind(self, word: str) -> int:
        found = self.kinds.get(word)
        if found is None:
            if len(self.kinds) >= _CACHED:
                self.kinds.clear()
            found = self.kinds[word] = kind_of(word, self.listed)
        return found

    def score(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """For each text its score and its toxic spans (start and end in code points, and chance)."""
        codes = [np.fromiter(map(self.kind, WORD.findall((t or "").lower())), np.uint8) for t in texts]
        scores, begins = chain(codes, self.emit)
        chance, _ = marginals(scores, begins, self.moves)
        out, at = [], 0
        for text, code in zip(texts, codes, strict=True):
            own = chance[at : at + len(code)]
            at += len(code)
            out.append((float(_logistic(summary(own) @ self.curve)), self._spans(text, own)))
        return out

    @staticmethod
    def _spans(text: str | None, chance: np.ndarray) -> list[dict]:
        hits = set(np.flatnonzero(chance >= 0.5).tolist())
        if not hits:
            return []
        return [{"start": m.start(), "end": m.end(), "chance": float(chance[i])} for i, m in enumerate(WORD.finditer(text.lower())) if i in hits]


def kind_of(word: str, listed: dict[str, int]) -> int:
    """The kind of a lower-case word; stems of listed words are listed with a trailing ``*``."""
    return listed.get(word) or (SIMILAR if len(word) > STEM and f"{word[:STEM]}*" in listed else OTHER)


def chain(codes: list[np.ndarray], emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All documents' word kinds as one chain: scores for tag 1, and where documents begin."""
    codes = [c for c in codes if len(c)]
    if not codes:
        return np.zeros(0), np.zeros(0, bool)
    own = np.concatenate(codes)
    begins = np.zeros(len(own), bool)
    begins[np.cumsum([0] + [len(c) for c in codes[:-1]])] = True
    before, after = _neighbours(own, begins)
    return emit[0][own] + emit[1][before] + emit[2][after], begins


def _neighbours(own: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    before = np.where(begins, OTHER, np.roll(own, 1))
    after = np.where(np.roll(begins, -1), OTHER, np.roll(own, -1))
    return before, after


def summary(chance: np.ndarray) -> np.ndarray:
    """What a document's marginals say: the odds of its likeliest word, and how many likely words there are."""
    most = chance.max(initial=0.0)
    return np.array([np.log((most + 1e-4) / (1 - most + 1e-4)), np.log1p(chance[chance > 0.1].sum()), 1.0])


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def telling_words(documents: list[set], odds: dict[str, float], least: float = 3, cover: int = 2) -> dict[str, int]:
    """A small set of words that explains the toxic documents, with the kind of each.

    ``documents`` holds the candidate words of each, with their log odds to stand
    in toxic rather than clean documents in ``odds``.  Words are taken in order of
    how many documents they newly explain, down to ``least``, until every document
    is explained ``cover`` times.
    """
    open_ = [[words, cover] for words in documents]
    gain = Counter(w for words in documents for w in words)
    found: dict[str, int] = {}
    while gain:
        word, n = max(gain.items(), key=lambda x: (x[1], odds[x[0]], x[0]))
        if n < least:
            break
        found[word] = min(KINDS - 1, LISTED + int(max(odds[word] - 2, 0) // 2))
        del gain[word]
        for row in open_:
            if row[1] and word in row[0]:
                row[1] -= 1
                if not row[1]:
                    gain.subtract(w for w in row[0] if w in gain)
    return found | {f"{w[:STEM]}*": SIMILAR for w in found if len(w) >= STEM}


def _batches(codes: list[np.ndarray]) -> list[slice]:
    """Runs of documents with about ``_BATCH`` words each."""
    ends, begin, words = [], 0, 0
    for i, code in enumerate(codes, 1):
        words += len(code)
        if words >= _BATCH or i == len(codes):
            ends.append(slice(begin, i))
            begin, words = i, 0
    return ends


def fit_field(codes: list[np.ndarray], tags: list[np.ndarray], steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights under which the tags are likeliest, by gradient steps with a rate of its own for each weight."""
    emit, moves = np.zeros((3, KINDS)), np.zeros((2, 2))
    parts, seen = [], np.zeros((2, 2))
    for batch in _batches(codes):
        _, begins = chain(codes[batch], emit)
        if len(begins):
            own, truth = np.concatenate(codes[batch]), np.concatenate(tags[batch])
            follow = ~begins[1:]
            seen += np.bincount(truth[:-1][follow] * 2 + truth[1:][follow], minlength=4).reshape(2, 2)
            parts.append(((own, *_neighbours(own, begins)), begins, truth))
    speed_e, speed_m = np.full_like(emit, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps if parts else 0):
        slope_e, slope_m = -0.1 * emit, seen - 0.1 * moves
        for views, begins, truth in parts:
            chance, went = marginals(sum(weights[v] for weights, v in zip(emit, views, strict=True)), begins, moves)
            slope_e += [np.bincount(v, truth - chance, KINDS) for v in views]
            slope_m -= went
        speed_e += slope_e**2
        speed_m += slope_m**2
        emit = emit + slope_e / np.sqrt(speed_e)
        moves = moves + slope_m / np.sqrt(speed_m)
    return emit, moves


def fit_curve(x: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression of document labels on their summaries, by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ w)
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w)), x.T @ (labels - p) - 0.1 * w)
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> Model:
    """A model fitted to at most about ``sample`` toxic and as many clean documents of ``labels``, drawn by id.

    The sample's whole texts are turned into word sets and kinds by Spark.  Rows
    without a label or a text teach nothing; without toxic examples every text
    scores low.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
    sizes = {r[0]: r[1] for r in known.groupBy("__label").count().collect()}
    chance = F.when(F.col("__label") == 1, sample / max(sizes.get(1, 0), 1)).otherwise(sample / max(sizes.get(0, 0), 1))
    drawn = F.broadcast(known.where(share("__id", "toxicity") < chance))
    texts = docs.join(drawn, F.col(id_col) == F.col("__id")).where(F.col(text_col).isNotNull()).select("__id", "__label", F.col(text_col).alias("__text"))

    @F.pandas_udf("words array<string>, longest string")
    def word_set(batch: pd.Series) -> pd.DataFrame:
        sets = [sorted(set(WORD.findall(t.lower())), key=lambda w: (-len(w), w)) for t in batch]
        return pd.DataFrame({"words": sets, "longest": [" ".join(words[:3]) for words in sets]})

    # Documents that share their three longest words are taken as copies and count once.
    every = texts.select("__id", "__label", word_set("__text").alias("s")).groupBy("__label", "s.longest").agg(F.min_by("s.words", "__id").alias("words"))
    every = written(every, "word-sets")
    n = {r[0]: r[1] for r in every.groupBy("__label").count().collect()}
    words = every.select("__label", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.sum("__label").alias("toxic"), F.sum(1 - F.col("__label")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (n.get(0, 0) + 1))
    likely = written(counts.where("toxic >= 3").select("word", odds.alias("odds")).where("odds > 2"), "likely-words")
    chosen = every.where("__label = 1").select("longest", F.explode("words").alias("word")).join(likely, "word")
    sets = chosen.groupBy("longest").agg(F.collect_set("word")).orderBy("longest").collect()
    listed = telling_words([set(r[1]) for r in sets], dict(likely.collect()), max(3, 0.01 * n.get(1, 0)))

    @F.pandas_udf("binary")
    def kinds(batch: pd.Series) -> pd.Series:
        return pd.Series([bytes(kind_of(w, listed) for w in WORD.findall(t.lower())) for t in batch], dtype=object)

    rows = texts.select("__id", "__label", kinds("__text").alias("kinds")).orderBy("__id").collect()
    codes = [np.frombuffer(bytes(r[2]), np.uint8) for r in rows]
    truth = np.array([r[1] for r in rows], float)
    tags = [((c >= LISTED) & bool(y)).astype(int) for c, y in zip(codes, truth, strict=True)]
    emit, moves = fit_field(codes, tags)
    summaries = []
    for batch in _batches(codes):
        scores, begins = chain(codes[batch], emit)
        chance, _ = marginals(scores, begins, moves)
        summaries += [summary(own) for own in np.split(chance, np.cumsum([len(c) for c in codes[batch]])[:-1])]
    summaries = np.array(summaries).reshape(-1, 3)
    return Model(listed, emit, moves, fit_curve(summaries, truth))


def score(text: Column, model: Model) -> Column:
    """A struct of a text's toxicity ``score`` and its toxic ``spans``; NULL and empty texts score as texts without toxic words."""

    @F.pandas_udf("score double, spans array<struct<start: int, end: int, chance: double>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        # Few texts at a time: the chain's arrays take far more room than the texts.
        rows, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text or "")
            if size > _CHARACTERS:
                rows += model.score(part)
                part, size = [], 0
        rows += model.score(part)
        return pd.DataFrame(rows, columns=["score", "spans"])

    return of(text)


def score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents teach the model nothing and are marked as held out."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = train(docs, labels.where(fold("doc_id", 5) != 0))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score(F.col("text"), model).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.spans")


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame, limit: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``limit`` under a model fitted to ``labelled`` documents and their ``labels``."""
    model = train(labelled, labels)
    return docs.where(score(F.col(f"`{text_col}`"), model)["score"] < limit)
