"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote and returns what it keeps, in the columns of
the documents table; the last one returns the layout of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm import jaccard, language, packing, quality, suffixes
from roadflow.session import work_dir


def recognised_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return language.drop_unrecognised(docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that rules learned from the labels table reject."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_near_copies(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long strings that an earlier document holds as well."""
    return suffixes.drop_repeated_strings(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("recognised languages", recognised_languages),
    ("good quality", good_quality),
    ("without near copies", without_near_copies),
    ("without repeated strings", without_repeated_strings),
    ("packed sequences", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        target = f"{folder}/{k}"
        stage(spark, docs, tables_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
