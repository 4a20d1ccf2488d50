"""Text quality by how well a text compresses with examples of good and of bad writing.

Two zstandard dictionaries are built, one from pieces of good documents and one from
pieces of bad ones.  A text resembles the kind whose dictionary makes it smaller, so
the normalised difference of its two compressed sizes tells quality.  A logistic curve,
fitted to documents that neither dictionary has seen, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import fold, read_table, share

# Texts are compressed in pieces of so many bytes, so that a dictionary counts as much at the end of a long text as at its beginning.
PIECE = 2048
DICTIONARY = 1 << 16
# Documents of each label that a dictionary is built from, pieces taken from each, and documents that the curve is fitted to, at most (in expectation).
SAMPLE, PIECES_EACH, CURVE_SAMPLE = 4000, 2, 5000
LEVEL = 3


def build_dictionary(pieces: list[bytes]) -> bytes:
    """A zstandard dictionary of what the pieces have in common; few or tiny pieces serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data is not None:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def measures(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """How much smaller the good dictionary makes a text than the bad one (-1 to 1), and the smaller size as a share of the text's (1 at most).

    Both are 0 for NULL and empty texts.
    """
    data = (text or "").encode()
    if not data:
        return 0.0, 0.0
    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
    with_good, with_bad = (sum(len(c.compress(p)) for p in pieces) for c in (good, bad))
    return (with_bad - with_good) / max(with_bad, with_good), min(1.0, min(with_bad, with_good) / len(data))


def _terms(x: np.ndarray) -> np.ndarray:
    difference, size = x[:, 0], x[:, 1]
    return np.stack([np.ones(len(x)), difference, size, difference * size], axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_curve(x: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression of labels on the measures, by Newton steps with a small penalty."""
    terms = _terms(x)
    w = np.zeros(terms.shape[1])
    for _ in range(steps):
        p = _logistic(terms @ w)
        w += np.linalg.solve(terms.T @ (terms * (p * (1 - p))[:, None]) + 0.01 * np.eye(len(w)), terms.T @ (labels - p) - 0.01 * w)
    return w


@dataclass
class Model:
    """The two dictionaries and the curve from a text's measures to its score."""

    good: bytes
    bad: bytes
    curve: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return _logistic(_terms(x) @ self.curve)


def measured(text: Column, good: bytes, bad: bytes) -> Column:
    """The two ``measures`` of each text as a struct."""

    @F.pandas_udf("difference double, size double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair = compressor(good), compressor(bad)
        for texts in batches:
            yield pd.DataFrame([measures(t, *pair) for t in texts], columns=["difference", "size"])

    return of(text)


def drawn_pieces(docs: DataFrame, id_col: str, text_col: str) -> list[bytes]:
    """``PIECES_EACH`` pieces of every document of a bounded sample, drawn from its whole text."""

    @F.pandas_udf("array<binary>")
    def pieces(texts: pd.Series, seeds: pd.Series) -> pd.Series:
        out = []
        for text, seed in zip(texts, seeds, strict=True):
            data = text.encode()
            places = np.random.default_rng(seed).permutation(-(-len(data) // PIECE))[:PIECES_EACH]
            out.append([data[i * PIECE : (i + 1) * PIECE] for i in sorted(places)])
        return pd.Series(out, dtype=object)

    seed = F.xxhash64(id_col).bitwiseAND((1 << 62) - 1)
    rows = docs.select(seed.alias("seed"), F.explode(pieces(text_col, seed)).alias("piece")).collect()
    return [bytes(r.piece) for r in sorted(rows)]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """A model of what ``labels`` marks as good (1) and bad (0).

    Half of the labelled documents may go into the dictionaries and the other half
    into the curve; ``SAMPLE`` and ``CURVE_SAMPLE`` bound how many do.  Rows without a
    label or a text teach nothing.  With examples of one label or none, every text
    gets the share of good documents among the labels (0.5 without labels).
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
    sizes = {r[0]: r[1] for r in known.groupBy("__label").count().collect()}
    total = sum(sizes.values())
    if len(sizes) < 2:
        good = sizes.get(1, 0)
        return Model(b"", b"", np.array([np.log((good + 0.5) / (total - good + 0.5)), 0, 0, 0]))
    draw, in_curve = share("__id", "quality"), share("__id", "quality curve") < 0.5
    chance = F.when(F.col("__label") == 1, 2 * SAMPLE / sizes[1]).otherwise(2 * SAMPLE / sizes[0])
    drawn = known.select("*", in_curve.alias("__curve")).where(F.when(in_curve, draw < 2 * CURVE_SAMPLE / total).otherwise(draw < chance))
    # The sample is bounded, so its ids can go to every task.
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(F.broadcast(drawn), "__id")
    good, bad = (build_dictionary(drawn_pieces(rows.where(~F.col("__curve") & (F.col("__label") == label)), "__id", "__text")) for label in (1, 0))
    points = rows.where("__curve").select("__id", "__label", measured(F.col("__text"), good, bad).alias("m")).select("__id", "__label", "m.*").collect()
    points = np.array(sorted(points), float).reshape(-1, 4)
    return Model(good, bad, fit_curve(points[:, 2:], points[:, 1]))


def score(text: Column, model: Model) -> Column:
    """The probability that a text is good; NULL and empty texts all score alike, by the curve's value for no text."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = compressor(model.good), compressor(model.bad)
        for texts in batches:
            yield pd.Series(model.score(np.array([measures(t, *pair) for t in texts]).reshape(-1, 2)))

    return of(text)


def score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the documents teach the model nothing and are marked as held out.

    Few documents are bad, so one counts as good from a score of 0.3.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))
