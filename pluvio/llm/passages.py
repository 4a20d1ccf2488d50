"""Passages that repeat across documents, by content-defined chunking.

A gear rolling hash runs over the bytes of each text.  A chunk may end before any
word, and ends where the hash is the smallest among ``WINDOW`` such places in a
row.  The hash depends on the last 16 bytes only, so an insertion moves the chunk
ends around it and no others: a passage is cut alike wherever it stands.  As every
window has a smallest hash, no chunk is longer than a window, and a passage of
fifty words always holds whole chunks, also if it repeats one word.

Stretches of neighbouring chunks are compared by digest.  Each is just long enough
to count as a passage, so common short phrases that stand side by side by chance
don't make one.  Overlapping stretches that stand in other documents too are joined
to a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table, written

# A random number for each byte value.
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)
WINDOW = 8
# Bytes that the hash sees.  Where they hold no blank, as in scripts without spaces,
# chunks may also end inside a word, at places where these bits of the hash are zero.
SEEN = 16
INNER_BITS = np.uint32(0b111 << 13)
MIN_WORDS = 15


def is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of ``data`` (bytes), the last one at its length.

    The rolling hash is ``h = 2 h + gear[byte]``.  Its value after each byte is a
    sum over the bytes before it, built for all places at once by doubling.  Of
    equal hashes in a window the last one counts.
    """
    h = GEAR[data]
    for width in (1, 2, 4, 8):
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
    blank = is_blank(data)
    at = np.arange(len(data))
    unbroken = at - np.maximum.accumulate(np.where(blank, at, -1)) >= SEEN
    places = np.flatnonzero((blank[:-1] & ~blank[1:]) | (unbroken & ((h & INNER_BITS) == 0))[:-1]) + 1
    # The hash above, and below it a number that falls from place to place.
    least = (h[places - 1].astype(np.uint64) << np.uint64(32)) | np.arange(len(places), 0, -1, dtype=np.uint64)
    for width in (1, 2, 4):
        least = np.minimum(least[:-width], least[width:])
    chosen = len(places) - np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64)[::-1]
    return np.append(places[chosen], len(data))


def chunks_of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, end (in code points) and number of word beginnings of each chunk of a text."""
    raw = (text or "").encode()
    if not raw:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    data = np.frombuffer(raw, np.uint8)
    ends = chunk_ends(data)
    begins = np.concatenate([[0], ends[:-1]])
    digest = xxhash.xxh64_intdigest
    digests = np.fromiter((digest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)), np.uint64, len(ends)).view(np.int64)
    blank = is_blank(data)
    word = ~blank & np.concatenate([[True], blank[:-1]])
    return digests, np.add.reduceat((data & 0xC0) != 0x80, begins, dtype=np.int32).cumsum(dtype=np.int32), np.add.reduceat(word, begins, dtype=np.int32)


def stretches_of(text: str | None, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Digest, begin, end (in code points), first word and word after the last of the stretches of a text.

    From each chunk on, a stretch takes as few chunks as hold ``min_words`` words.
    One more reaches back from the end of the text, so that copies are covered whole.
    """
    digests, ends, words = chunks_of(text)
    begins = np.append(np.int32(0), ends)
    before = np.append(np.int32(0), words.cumsum(dtype=np.int32))
    last = np.searchsorted(before, before + min_words)
    first = np.flatnonzero(last < len(before))
    last = last[first]
    if len(first) and last[-1] < len(digests):
        first, last = np.append(first, first[-1]), np.append(last, len(digests))
    raw = digests.tobytes()
    joined = (xxhash.xxh64_intdigest(raw[8 * a : 8 * b]) for a, b in zip(first.tolist(), last.tolist(), strict=True))
    return np.fromiter(joined, np.uint64, len(first)).view(np.int64), begins[first], begins[last], before[first], before[last]


def stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All stretches of all documents: ``id, digest, begin, end, first_word`` and ``next_word``."""
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["digest", "begin", "end", "first_word", "next_word"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.iloc[part : part + 500]
                found = [stretches_of(t, min_words) for t in rows["text"]]
                columns = {name: np.concatenate(values) for name, values in zip(names, zip(*found, strict=True), strict=True)}
                yield pd.DataFrame({"id": rows["id"].repeat([len(f[0]) for f in found]).to_numpy(), **columns})

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, f"id {kind}, digest long, begin int, end int, first_word int, next_word int")


def repeated_stretches(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """The stretches that stand in other documents too, with ``first_id``, the smallest id that has them."""
    cut = stretches(docs, id_col, text_col, min_words)
    repeated = cut.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id <> last_id").select("digest", "first_id")
    found = cut.join(written(repeated, "repeated-stretches"), "digest").select("id", "begin", "end", "first_word", "next_word", "first_id")
    return written(found.distinct(), "repeated-places")


def passages_of(found: DataFrame) -> DataFrame:
    """``id, begin, end, words, first_id`` of the passages that overlapping stretches make up."""
    order = Window.partitionBy("id").orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.coalesce(F.col("begin") >= reached, F.lit(True)).cast("int"))
    runs = apart.withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    words = (F.max("next_word") - F.min("first_word")).cast("long")
    return runs.groupBy("id", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end"), words.alias("words"), F.min("first_id").alias("first_id")).drop("run")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``id, begin, end, words, first_id`` of every passage that stands in other documents too.

    Passages are joined from overlapping stretches of at least ``min_words`` words,
    each of which stands as a whole in another document.  A passage of fifty words
    is found although the chunks at its edges reach beyond it, and common short
    phrases are not.  ``begin`` and ``end`` are in code points.  ``first_id`` is the
    smallest id with a stretch of the passage: where it equals ``id``, the passage
    stands there first.  Repeats within one document don't count, rows with the same
    id are one document, and rows without an id or a text have no passages.
    """
    return passages_of(repeated_stretches(docs, id_col, text_col, min_words))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that a document shares with others, where it stands, and whether this is its first document."""
    found = repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "begin", "end", "words", F.col("first_id").alias("first_doc_id"), (F.col("id") == F.col("first_id")).alias("kept"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of all documents but the first that has them."""
    # Stretches that stand in a document first are left out, so that their text is kept there.
    spans = passages_of(repeated_stretches(docs, id_col, text_col, min_words).where("id <> first_id"))
    cuts = spans.groupBy(F.col("id").alias("__id")).agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("__cuts"))
    joined = docs.join(cuts, F.col(f"`{id_col}`") == F.col("__id"), "left")
    text = F.col(f"`{text_col}`")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    step = lambda acc, c: F.struct(c["end"].alias("at"), F.concat(acc["kept"], F.array(F.substring(text, acc["at"] + 1, c["begin"] - acc["at"]))).alias("kept"))
    rest = F.aggregate("__cuts", start, step, lambda acc: F.concat(F.array_join(acc["kept"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return joined.select(*[(F.when(F.col("__cuts").isNull(), text).otherwise(rest).alias(c) if c == text_col else F.col(f"`{c}`")) for c in docs.columns])
