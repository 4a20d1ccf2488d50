"""Shared helpers: stored tables, intermediate results, folds and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.session import intermediate_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared working folder.

    Later steps read the table instead of computing ``df`` again, so they all
    see the same rows, and a lost executor costs them only a re-read.
    """
    path = intermediate_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (a NULL id is in fold 0)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def share(id_col: str, salt: str) -> Column:
    """A repeatable number in [0, 1) drawn from a row's id."""
    bits = F.xxhash64(F.lit(salt), F.col(id_col)).bitwiseAND((1 << 53) - 1)
    return bits.cast("double") / float(1 << 53)


def keep_documents(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose document is in ``kept``, one row per document.

    ``kept`` has the columns ``id`` and ``text_key`` (see ``text_key``).  A
    document is an id with a text: rows that repeat both count as one, and one
    of them stays.  NULL ids match NULL ids.
    """
    left = docs.withColumns({"__id": F.col(id_col), "__text_key": text_key(text_col)})
    right = kept.select(F.col("id").alias("__kept_id"), F.col("text_key").alias("__kept_key")).distinct()
    same = F.col("__id").eqNullSafe(F.col("__kept_id")) & (F.col("__text_key") == F.col("__kept_key"))
    order = Window.partitionBy("__id", "__text_key").orderBy(F.lit(0))
    found = left.join(right, same, "left_semi").withColumn("__copy", F.row_number().over(order))
    return found.where("__copy = 1").select(*[F.col(f"`{c}`") for c in docs.columns])


def text_key(text_col: str) -> Column:
    """Tells the texts of rows with the same id apart; NULL and '' have different keys."""
    return F.xxhash64(F.col(text_col).isNull(), F.col(text_col))


def top_ranked(found: DataFrame, by: list[str], order: list[Column], k: int, groups: int = 256) -> DataFrame:
    """The first ``k`` rows of each ``by`` in the given order, with their ``rank`` from 1.

    Rows are ranked in ``groups`` first, by their ids, so that no task has to rank
    what all tasks before it found for one key.
    """
    dealt = found.withColumn("__group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    for keys in ([*by, "__group"], by):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return dealt.drop("__group")
