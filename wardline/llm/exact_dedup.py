"""Exact duplicates by composable polynomial fingerprints.

Texts are equal when they agree after every ASCII white-space character is
deleted.  A normalised text b0 b1 ... b(n-1) has the fingerprint

    b0*X^(n-1) + b1*X^(n-2) + ... + b(n-1)   (mod p)

for two primes p.  Fixed-size chunks are hashed side by side as one matrix
product, and neighbouring hashes combine by shifting the left one by the right
one's length, so a huge text costs one pass and no long sequential chain.

Rows with equal fingerprint and length are only candidates.  Their normalised
texts are cut into chunks, and the smallest and largest chunk at every position
of a candidate group are compared: they are equal exactly when all members
agree there.  Both are partial aggregates, so a group holding a third of the
corpus sends at most one row per chunk and task.  Groups that disagree anywhere
(a fingerprint collision) are divided by the SHA-256 of the normalised text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import ASCII_SPACE, id_key, join_groups, keep_matching, text_bytes
from wardline.session import materialize

# Two primes just below 2^40: a chunk's sum of byte * power stays below 2^63.
PRIMES = (1099511627689, 1099511627609)
BASE = 1_000_003
CHUNK = 4096
COMPARE_BYTES = 1 << 16
KEY = ["fp1", "fp2", "fp_len"]

_POWERS = []
for _p in PRIMES:
    _row = [1]
    for _ in range(CHUNK - 1):
        _row.append(_row[-1] * BASE % _p)
    _POWERS.append(np.array(_row[::-1], dtype=np.uint64))

Fingerprint = tuple[int, int, int]


def combine(left: Fingerprint, right: Fingerprint) -> Fingerprint:
    """The fingerprint of two neighbouring pieces from their own (hash, hash, length)."""
    n = right[2]
    return ((left[0] * pow(BASE, n, PRIMES[0]) + right[0]) % PRIMES[0],
            (left[1] * pow(BASE, n, PRIMES[1]) + right[1]) % PRIMES[1],
            left[2] + n)


def fingerprint(data: bytes) -> Fingerprint:
    """(hash, hash, length) of a byte string; chunks are hashed in parallel, then combined."""
    values = np.frombuffer(data, dtype=np.uint8)
    head = len(values) % CHUNK
    result = [0, 0]
    for k, prime in enumerate(PRIMES):
        total = int(np.dot(values[:head].astype(np.uint64), _POWERS[k][CHUNK - head:])) % prime if head else 0
        if len(values) > head:
            step = pow(BASE, CHUNK, prime)
            for start in range(head, len(values), CHUNK * 256):
                block = values[start:start + CHUNK * 256].reshape(-1, CHUNK).astype(np.uint64)
                for part in block @ _POWERS[k]:
                    total = (total * step + int(part)) % prime
        result[k] = total
    return result[0], result[1], len(values)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        first, second, length, sha = [], [], [], []
        for data in text_bytes(batch.column(1)):
            data = data.translate(None, ASCII_SPACE)
            a, b, n = fingerprint(data)
            first.append(a)
            second.append(b)
            length.append(n)
            sha.append(hashlib.sha256(data).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(row, row + len(sha)), pa.int64()), batch.column(0), batch.column(2),
             pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(length, pa.int64()),
             pa.array(sha, pa.string())],
            names=["row_id", "doc_id", "n_chars", "fp1", "fp2", "fp_len", "text_sha256"])
        row += len(sha)


def fingerprint_rows(docs: DataFrame) -> DataFrame:
    """One narrow row per document: row_id, doc_id, code points, fingerprint and SHA-256."""
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    return slim.mapInArrow(_fingerprints, "row_id long, doc_id long, n_chars long, fp1 long, fp2 long, "
                                          "fp_len long, text_sha256 string")


def _groups(rows: DataFrame, key: list[str]) -> DataFrame:
    """Groups of two or more rows: their size and the row that stays."""
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id"), F.col("row_id")))
    return rows.groupBy(*key).agg(best.alias("best"), F.count("*").alias("size")).where("size > 1")


def differing_groups(docs: DataFrame, rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Fingerprints of ``groups`` whose texts are not all equal, by chunkwise comparison."""
    candidates = join_groups(rows.select("doc_id", *KEY), groups.where("fp_len > 0").select(*KEY, "size"), "size", KEY)
    candidates = candidates.where("size is not null").select("doc_id", *KEY).distinct()
    data = F.encode(F.translate("text", ASCII_SPACE.decode(), ""), "utf-8")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("data")), F.lit(COMPARE_BYTES))
    return (docs.select(F.col("doc_id").cast("long").alias("text_id"), "text")
            .join(candidates, F.col("text_id").eqNullSafe(F.col("doc_id")))
            .select(*KEY, data.alias("data"))
            .select(*KEY, "data", F.explode(starts).alias("at"))
            .select(*KEY, "at", F.expr(f"substring(data, at, {COMPARE_BYTES})").alias("chunk"))
            .groupBy(*KEY, "at").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
            .where("low <> high").select(*KEY).distinct())


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, n_chars.

    Of equal texts the one with the most code points, then the smallest doc_id
    stays; of identical repeated rows exactly one is kept.  Null and empty texts
    are equal to each other.  Needs columns doc_id and text; others are ignored.
    """
    rows = materialize(fingerprint_rows(docs))
    groups = materialize(_groups(rows, KEY))
    differing = materialize(differing_groups(docs, rows, groups))
    found = join_groups(rows, groups, "size", KEY)
    if not differing.isEmpty():
        # Fingerprints that different texts share: their groups go by the text's digest.
        rest = rows.join(differing, KEY, "left_semi")
        divided = rest.join(_groups(rest, [*KEY, "text_sha256"]), [*KEY, "text_sha256"], "left")
        found = found.join(differing, KEY, "left_anti").unionByName(divided)
    return found.select(
        "doc_id", F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("best").isNull() | (F.col("row_id") == F.col("best.row_id"))).alias("kept"), "text_sha256", "n_chars")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts; columns unchanged."""
    kept = exact_copies(docs).where("kept").select(
        *id_key("doc_id"), F.col("n_chars").alias("_length"), F.col("text_sha256").alias("_sha"))
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("_row"), *id_key("doc_id"), F.length(text).cast("long").alias("_length"),
                        F.sha2(F.translate(text, ASCII_SPACE.decode(), ""), 256).alias("_sha"))
    return keep_matching(keyed, kept)
