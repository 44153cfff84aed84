"""Corpus jobs over a dataset folder: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.exact_dedup import exact_copies
from wardline.llm.language import fit_languages, predict_languages
from wardline.llm.licences import fit_licences, scan_documents
from wardline.llm.mixing import mix_sources
from wardline.llm.near_copies import near_copies
from wardline.llm.packing import pack_documents
from wardline.llm.page_text import extract_pages
from wardline.llm.quality import judge_documents
from wardline.llm.simhash import similar_documents
from wardline.llm.tables import read_table
from wardline.llm.token_counts import count_tokens


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_copies(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024."""
    return pack_documents(read_table(spark, root, "documents"))


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How many words the source mix takes of every document."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times")


def count_corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Exact token count of every document, and where it reaches 512 tokens."""
    return count_tokens(read_table(spark, root, "documents"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, root, "pages"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out third."""
    docs = read_table(spark, root, "documents")
    return predict_languages(docs, fit_languages(docs))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document declares."""
    docs = read_table(spark, root, "documents")
    return scan_documents(docs, fit_licences(docs))


def link_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document its class of near copies and how many documents it is linked to."""
    return near_copies(read_table(spark, root, "documents")).drop("text_hash")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def link_similar_prints(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document it hangs together with."""
    return similar_documents(read_table(spark, root, "documents"))
