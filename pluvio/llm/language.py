"""Language identification from character n-grams.

Texts become TF-IDF vectors of hashed character pairs and triples.  Document
frequencies are counted over all labelled training documents.  A multinomial
logistic regression is fitted to a bounded sample of them by
follow-the-regularised-leader with elastic-net penalties, which leaves most
weights at exactly zero, and a temperature fitted on documents set aside makes
its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import fold, read_table, share

FEATURES = 1 << 16
UNKNOWN = "und"
# Labelled documents of each language that the model is fitted to, at most (in expectation).
SAMPLE = 1000
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x3000)])
_SCALE = 20.0
_PART = 1 << 20


def grams(text: str) -> np.ndarray:
    """Feature numbers of all character pairs and triples of a text that end in a letter; other characters read as one kind of gap."""
    chars = np.frombuffer(f"  {text.lower()}".encode("utf-32-le"), "<u4")
    letter = _IS_LETTER[np.minimum(chars, len(_IS_LETTER) - 1)] | (chars >= len(_IS_LETTER))
    chars = np.where(letter, chars, 0)
    pair = chars[1:-1] * np.uint32(0x9E3779B1) + chars[2:] * np.uint32(0x85EBCA6B)
    triple = pair ^ (chars[:-2] * np.uint32(0xC2B2AE35) + np.uint32(1))
    ends = letter[2:]
    return np.concatenate([pair[ends] >> 16, triple[ends] >> 16])


@dataclass
class Model:
    """Languages, the TF-IDF weights of each n-gram for each language, and the temperature."""

    languages: list[str]
    weights: np.ndarray = field(repr=False)
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        sums, n = np.zeros(len(self.languages)), 0
        for begin in range(0, len(text), _PART):
            found = grams(text[begin : begin + _PART])
            sums += self.weights.take(found, axis=0).sum(axis=0, dtype=np.float64)
            n += len(found)
        odds = _softmax(sums * (_SCALE / max(n, 1) / self.temperature))
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text_col: str) -> np.ndarray:
    """In how many documents each feature occurs; every task sends one row a feature at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, bool)
        for batch in batches:
            for text in batch[text_col]:
                seen[:] = False
                for begin in range(0, len(text or ""), _PART):
                    seen[grams(text[begin : begin + _PART])] = True
                total += seen
        found = np.flatnonzero(total)
        yield pd.DataFrame({"feature": found, "n": total[found]})

    sums = docs.select(text_col).mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    out = np.zeros(FEATURES, np.int64)
    for feature, n in sums:
        out[feature] = n
    return out


def fit_ftrl(rows: list, classes: int, idf: np.ndarray, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.01, passes: int = 4) -> np.ndarray:
    """Weights of n-gram features from (class, features, relative counts), by follow-the-regularised-leader.

    Each weight has its own learning rate, and stays at zero until its summed
    gradients outweigh the ``l1`` penalty.
    """
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            label, features, counts = rows[i]
            x, zs, ns = counts * idf[features] * _SCALE, z[features], n[features]
            w = weights(zs, ns)
            error = _softmax(x @ w)
            error[label] -= 1
            slope = x[:, None] * error
            grown = ns + slope * slope
            z[features] = zs + slope - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[features] = grown
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the scores' probabilities fit the labels best."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Model:
    """A model of the languages in ``lang_col``; rows without a text or a language teach nothing.

    ``sample`` bounds the documents of a language that are fitted to.  They are
    drawn by id and reach the driver as n-gram counts.  Without labelled rows the
    model knows no language and predicts ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32))
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(known, text_col))) + 1

    @F.pandas_udf("features array<int>, counts array<float>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        pairs = [np.unique(grams(t), return_counts=True) for t in texts]
        return pd.DataFrame({"features": [f.astype("int32") for f, _ in pairs], "counts": [(c / max(c.sum(), 1)).astype("float32") for _, c in pairs]})

    chance = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))])
    drawn = known.where(share(id_col, "language") < chance[F.col(lang_col)])
    rows = drawn.select(lang_col, share(id_col, "set aside").alias("aside"), counted(text_col).alias("x")).select(lang_col, "aside", "x.*").orderBy("aside").collect()
    data = [(languages.index(r[0]), np.array(r[2], np.int64), np.array(r[3]), r[1]) for r in rows]
    weights = fit_ftrl([d[:3] for d in data if d[3] >= 0.2], len(languages), idf) * idf[:, None]
    aside = [d for d in data if d[3] < 0.2]
    scores = np.array([(d[2] * _SCALE) @ weights[d[1]] for d in aside]).reshape(-1, len(languages))
    return Model(languages, weights.astype(np.float32), fit_temperature(scores, np.array([d[0] for d in aside], int)))


def predict(text: Column, model: Model) -> Column:
    """A struct of the predicted ``lang`` and its ``score`` (see ``Model.predict``)."""

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return of(text)


def predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents teach the model nothing and are marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
