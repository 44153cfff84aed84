"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, dataset folder) and works on all documents that the
stage before it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.exact_dedup import drop_exact_copies
from wardline.llm.language import with_known_languages, fit_languages
from wardline.llm.mixing import mixed_documents
from wardline.llm.near_copies import drop_near_copies
from wardline.llm.packing import pack_documents
from wardline.llm.tables import read_table
from wardline.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, each with its language; texts without letters go."""
    return with_known_languages(docs, fit_languages(docs))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal),
    ("near_copies", keep_one_of_similar),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
