"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed size.  Distinct blocks are sorted and
numbered, so that a number stands for one content and no other.  Adjacent
numbers are then paired, the distinct pairs sorted and numbered in turn, and so
on until each document has a single number: its identity.  Equal texts have
equal identities and different texts different ones, with no reliance on a hash
being free of collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import keep_documents, read_table, text_key, written

BLANKS = (" ", "\t", "\n", "\x0b", "\f", "\r")
BLOCK_BYTES = 16 * 1024


def without_blanks(text: Column) -> Column:
    """The text less its spaces, tabs, line ends, vertical tabs and form feeds; NULL gives ''."""
    left = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        left = F.replace(left, F.lit(blank), F.lit(""))
    return left


def _blocks(content: Column, size: int) -> Column:
    """The bytes of ``content`` in blocks of ``size``; an empty text is one empty block."""
    data = content.cast("binary")
    last = F.floor((F.greatest(F.octet_length(data), F.lit(1)) - 1) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _address(block: Column, attempt: int, bits: int) -> Column:
    """Where a block's number is looked up: a hash that must turn out to be one-to-one."""
    halves = [F.xxhash64(F.lit(attempt), F.lit(half), block) for half in (0, 1)]
    return F.struct(*[h.bitwiseAND((1 << bits) - 1 if bits < 64 else -1).alias(c) for h, c in zip(halves, "xy", strict=True)])


def _numbered(values: DataFrame, keys: list[str], level: int) -> DataFrame:
    """Distinct rows in sorted order with a ``name`` that no other row of any level has."""
    name = F.shiftleft(F.monotonically_increasing_id(), 6) + F.lit(level)
    return values.sortWithinPartitions(*keys).withColumn("name", name)


def name_blocks(docs: DataFrame, content: Column, size: int = BLOCK_BYTES, address_bits: int = 64) -> tuple[DataFrame, int]:
    """Numbers for the distinct blocks of all texts, and the attempt whose addresses find them.

    Every distinct block is brought together with its equals by content.  What
    is kept is its number and a short address.  If two blocks turn out to share
    an address, all are addressed anew by another hash, so a lookup by address
    is as exact as one by content.
    """
    distinct = docs.select(F.explode(_blocks(content, size)).alias("block")).groupBy("block").agg(F.count("*").alias("uses"))
    attempt = 0
    while True:
        addressed = distinct.select(_address(F.col("block"), attempt, address_bits).alias("at")).select("at.x", "at.y")
        names = written(_numbered(addressed.groupBy("x", "y").agg(F.count("*").alias("blocks")), ["x", "y"], 0), "block-names")
        if names.where("blocks > 1").isEmpty():
            return names.select("x", "y", "name"), attempt
        attempt += 1


def identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = BLOCK_BYTES, address_bits: int = 64) -> DataFrame:
    """``docs`` as rows of ``id, text_key, chars, sha256, identity``, one for each row.

    Rows have the same identity when their texts are equal without blanks.
    ``chars`` counts the code points of the original text and ``sha256`` digests
    the text without blanks.  A NULL text counts as an empty one.
    """
    content = without_blanks(F.col(text_col))
    names, attempt = name_blocks(docs, content, size, address_bits)
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"), F.coalesce(F.length(text_col), F.lit(0)).alias("chars"), content.alias("content"))
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"), "id", "text_key", "chars", F.sha2(F.col("content").cast("binary"), 256).alias("sha256"),
        F.transform(_blocks(F.col("content"), size), lambda b: _address(b, attempt, address_bits)).alias("blocks"),
    )
    rows = written(rows, "block-rows")
    placed = rows.select("row", F.posexplode("blocks").alias("place", "at")).select("row", "place", "at.x", "at.y")
    named = written(placed.join(names, ["x", "y"]).select("row", "place", "name"), "named")
    ends, level = [], 0
    longest = rows.agg(F.max(F.size("blocks"))).first()[0] or 0
    many = rows.where("size(blocks) > 1").select("row")
    ends.append(named.join(many, "row", "left_anti").select("row", "name"))
    named = named.join(many, "row", "left_semi")
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = named.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(side(0).alias("x"), F.coalesce(side(1), F.lit(-1)).alias("y"))
        pairs = written(pairs, "pairs")
        names = written(_numbered(pairs.select("x", "y").distinct(), ["x", "y"], level), "pair-names")
        named = written(pairs.join(names, ["x", "y"]).select("row", "place", "name"), "named")
    if level:
        ends.append(named.select("row", "name"))
    identity = ends[0] if len(ends) == 1 else ends[0].union(ends[1])
    return rows.join(identity, "row").select("id", "text_key", "chars", "sha256", F.col("name").alias("identity"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = BLOCK_BYTES, address_bits: int = 64) -> DataFrame:
    """``identities`` with the ``keep_id`` of the row that stays and the ``group_size``.

    Of equal texts the one with the most code points stays, then the smallest
    id; rows with a NULL id come last.  Repeated rows count each time.
    """
    rows = written(identities(docs, id_col, text_col, size, address_bits), "identities")
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("unnamed"), F.col("id").alias("id")))
    groups = written(rows.groupBy("identity").agg(best["id"].alias("keep_id"), F.count("*").alias("group_size")), "groups")
    return rows.join(groups, "identity").select("id", "text_key", "sha256", "keep_id", "group_size")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for it when texts that differ only in blanks are merged."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", kept, F.col("sha256").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts."""
    found = exact_duplicates(docs, id_col, text_col)
    return keep_documents(docs, found.where(F.col("id").eqNullSafe(F.col("keep_id"))), id_col, text_col)


# Expected output of exact_duplicates_job, over a table ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents
), k AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY body) AS group_size
  FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256 FROM k
"""
