"""Near-duplicate texts by SimHash fingerprints within a few bits of each other.

Candidates come from covering locality-sensitive hashing.  Each of the 64 bits
gets a non-zero vector of ``radius + 1`` binary digits, and each non-zero vector
``v`` makes one table, whose key is the fingerprint on the bits with an odd
product with ``v``.  At most ``radius`` differing bits leave some ``v`` with an
even product for all of them, so every pair within the radius shares a key in
some table: no pair is missed by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.components import connected_components
from pluvio.llm.tables import keep_documents, read_table, text_key, written

BITS = 64
SEED = 42


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 when it has no word.

    Words are runs of anything but space, tab, line ends, vertical tab and form
    feed, with A-Z in lower case.  Repeated shingles count each time; a text of
    fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    packed = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column (a whole text at a time, in Arrow batches)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """The bits that each table compares, as signed 64-bit masks."""
    vectors = range(1, 1 << (radius + 1))
    digits = [vectors[bit % len(vectors)] for bit in range(BITS)]
    masks = [sum(1 << bit for bit, d in enumerate(digits) if (d & v).bit_count() % 2) for v in vectors]
    return [_signed(m) for m in masks]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``fp``) within ``radius`` of 1 or 2 bits.

    A fingerprint that shares a key with another goes on, with the bits that the
    shared tables leave out.  Two fingerprints within two bits are both within
    one bit of a common middle, reached by turning one left-out bit at most, and
    all that reach the same middle are within two bits of each other.  They are
    linked in a star.  A middle has at most 65 fingerprints around it, so groups
    stay small however many near copies a text has, and no pair is spelled out.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(n).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"), F.lit(~m).alias("free")) for n, m in enumerate(masks)])
    keyed = prints.select("fp", F.inline(tables))
    shared = written(keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").select("table", "key"), "shared-keys")
    near = keyed.join(shared, ["table", "key"]).groupBy("fp").agg(F.bit_or("free").alias("free"))
    turned = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)) for b in range(BITS)])
    reach = F.filter(turned, lambda bit: bit.bitwiseAND(F.col("free")) == bit)
    if radius == 1:
        # Within one bit: the middle is the member of the pair with that bit unset.
        reach = F.filter(reach, lambda bit: F.col("fp").bitwiseAND(bit) == bit)
    middles = near.select("fp", F.explode(reach).alias("bit")).select("fp", F.col("fp").bitwiseXOR(F.col("bit")).alias("middle"))
    around = middles.groupBy("middle").agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    if radius == 1:
        around = around.where("array_contains(fps, middle)")
        return around.select(F.col("middle").alias("a"), F.explode("fps").alias("b")).where("a <> b")
    return around.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``text_key``, ``fp`` and ``component`` (smallest linked id).

    Texts whose fingerprints differ in ``radius`` bits or fewer are linked, and
    links chain.  Equal fingerprints are one node, so thousands of copies cost
    one.  NULL and blank texts have fingerprint 0 and link like any other.
    Rows with a NULL id belong to a component but never name one, unless no
    row in it has an id.  Repeated rows each get a row.  No rows give no rows.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), fingerprint(F.col(text_col), shingle).alias("fp")), "fingerprints")
    prints = written(rows.groupBy("fp").agg(F.min("id").alias("least")), "prints")
    roots = connected_components(linked_fingerprints(prints, radius))
    rooted = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    rooted = written(rooted, "rooted")
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    classes = written(rooted.join(named, "root").select("fp", "component"), "classes")
    return rows.join(classes, "fp").select("id", "text_key", "fp", "component")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id it is linked to, directly or through others."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows with a NULL id stay only where their whole group has none.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    return keep_documents(docs, found.where(F.col("id").eqNullSafe(F.col("component"))), id_col, text_col)
