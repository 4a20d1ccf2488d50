"""From raw documents to token ids for training.

Toxic documents go, then exact copies, then near copies; what is left is mixed to
the target weights of its sources and encoded.  Each stage is a function of
``(spark, docs, tables_dir)``; its result is stored before the next stage reads it,
and the tables it made on the way are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm import bpe, identity, mixing, simhash, toxicity
from pluvio.llm.tables import read_table
from pluvio.session import intermediates_removed, new_work_dir


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model fitted to the table ``labels`` doesn't find toxic."""
    return toxicity.drop_toxic(docs, docs, read_table(spark, tables_dir, "labels"))


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose texts differ in blanks at most."""
    return identity.drop_exact_duplicates(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", clean),
    ("exact duplicates", distinct),
    ("near duplicates", dissimilar),
    ("mix of sources", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with intermediates_removed(spark):
            kept = stage(spark, docs, tables_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
