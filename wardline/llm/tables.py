"""Reading corpus tables and unpacking Arrow columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of the ASCII white-space class [\x20\x09-\x0D].
ASCII_SPACE = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a dataset folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text in turn; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def texts(column: pa.Array) -> Iterator[str]:
    """Each text in turn; null counts as empty."""
    for value in column:
        yield value.as_py() or ""


def id_key(doc_id: str) -> list[Column]:
    """A document id as two columns without nulls, so that joins and aggregates on it share one shuffle."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("_id"), F.col(doc_id).isNull().alias("_no_id")]


def keep_matching(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose key is among ``chosen``, one per key.

    ``keyed`` has each row as struct ``_row`` beside the columns of ``chosen``, none of
    them null.  Whole texts are shuffled once: finding the keys and leaving one row
    of each need the same partitions.
    """
    return keyed.join(chosen, chosen.columns, "left_semi").dropDuplicates(chosen.columns).select("_row.*")


def join_groups(rows: DataFrame, groups: DataFrame, size: str, key: list[str]) -> DataFrame:
    """``rows`` left-joined with ``groups``, which has one row per key and its number of rows in column ``size``.

    Groups that hold over a thousandth of all grouped rows are fewer than a thousand; they
    are broadcast, so the rows of a very large group stay where they are.  Both tables are
    read twice: pass stored ones.
    """
    least = (groups.agg(F.sum(size)).first()[0] or 0) / 1000
    large = F.broadcast(groups.where(F.col(size) > least))
    rest = rows.join(F.broadcast(groups.where(F.col(size) > least).select(*key)), key, "left_anti")
    return rows.join(large, key).unionByName(rest.join(groups.where(F.col(size) <= least), key, "left"))
