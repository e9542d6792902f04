"""A training corpus from landed documents: filter by language and toxicity, deduplicate lines and documents, pack.

Each stage takes (spark, docs, folder of landed tables); all but the last return
the columns of ``docs``. Stages are written and read back one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import language, lines, near_documents, packing, toxicity
from tickline.llm.storage import read_table, write_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return language.keep_identified(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that have no line of their own left, as copies, go."""
    return lines.drop_repeated_lines(docs).where(F.coalesce(F.col("text") != "", F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_documents.keep_one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed sequences of the documents that every stage kept."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), name)
    return docs
