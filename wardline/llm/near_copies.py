"""Documents whose word n-grams are similar: a Jaccard join with Bayesian pruning.

Documents with the same set of five-word shingles are one text with copies.  Texts
that agree in a band of MinHash values hang together in candidate groups; no pair
is written out for that.  By chance such a group may chain many unrelated texts.  A
large group is therefore divided by longer bands, in which only texts near the
threshold agree, before any of its pairs are compared.  Inside a group, MinHash values of all pairs are
compared a few at a time.  After each step the pairs go whose posterior
probability of reaching the threshold has fallen below a tolerance; the rest are
verified on their whole shingle sets.

A group of any size is cut into blocks and every two blocks meet in one task, so
neither a task nor a group is bounded by memory, and each task returns one row
per text: how many documents it is linked to, and the smallest text it hangs on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.tables import id_key, join_groups, keep_matching, text_bytes
from wardline.llm.tokens import ChunkMemory
from wardline.session import materialize

NGRAM = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
HASHES = 192
BAND_HASHES = 8
BAND_ROUNDS = 3
STEP = 16
# Most texts of a block, and the shingles that a block holds on average at most.
BLOCK_TEXTS = 400
BLOCK_SHINGLES = 2_000_000
# Longer bands that divide groups of more than one block.
LONG_BAND_HASHES = 12
LONG_BANDS = 240

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
# Every round deals the MinHash values into bands anew.
_BANDS = np.concatenate([_random.permutation(HASHES).reshape(-1, BAND_HASHES) for _ in range(BAND_ROUNDS)])
_BAND_FACTORS = _random.integers(1, 1 << 62, (len(_BANDS), BAND_HASHES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LONG_BANDS = np.array([_random.permutation(HASHES)[:LONG_BAND_HASHES] for _ in range(LONG_BANDS)])
_LONG_FACTORS = _random.integers(1, 1 << 62, _LONG_BANDS.shape).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_word_hash = ChunkMemory(xxhash.xxh64_intdigest)


def shingles(data: bytes, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all n-word runs; a shorter text is one run, an empty one none."""
    words = np.array(list(map(_word_hash.__getitem__, data.split())), dtype=np.uint64)
    if not len(words):
        return words
    runs = max(1, len(words) - n + 1)
    mixed = np.full(runs, len(words) if len(words) < n else n, dtype=np.uint64)
    for k in range(min(n, len(words))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k:k + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def minhash(values: np.ndarray) -> np.ndarray:
    """The HASHES MinHash values of a shingle set."""
    small = values.astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(small), 512):
        least = np.minimum(least, (small[start:start + 512, None] * _FACTORS + _SHIFTS).min(axis=0))
    return least


def band_keys(signature: np.ndarray, bands: np.ndarray = _BANDS, factors: np.ndarray = _BAND_FACTORS) -> np.ndarray:
    """One 64-bit key per band; equal keys make two texts candidates."""
    mixed = (signature[bands].astype(np.uint64) * factors).sum(axis=1)
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(len(bands), dtype=np.uint64)


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After k compared values, the fewest matches with which a pair stays.

    With a uniform prior, m matches of k give the similarity a Beta(m+1, k-m+1)
    posterior, which reaches t with the chance that at most m of k+1 draws of
    probability t succeed.
    """
    fewest = {}
    for k in range(STEP, HASHES + 1, STEP):
        chance = 0.0
        for m in range(k + 1):
            chance += comb(k + 1, m) * threshold ** m * (1 - threshold) ** (k + 1 - m)
            if chance >= tolerance:
                break
        fewest[k] = m
    return fewest


def similar_pairs(sets: list[np.ndarray], split: int | None = None, threshold: float = THRESHOLD,
                  tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of shingle sets that reach the threshold.

    With ``split``, only pairs of one set before it and one from there on.
    """
    signatures = np.stack([minhash(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    left, right = np.triu_indices(len(sets), 1) if split is None else (
        x.ravel() for x in np.meshgrid(np.arange(split), np.arange(split, len(sets)), indexing="ij"))
    close = np.minimum(sizes[left], sizes[right]) >= threshold * np.maximum(sizes[left], sizes[right]) - 1e-9
    left, right = left[close], right[close]
    matches = np.zeros(len(left), dtype=np.int32)
    for k, fewest in fewest_matches(threshold, tolerance).items():
        part = signatures[:, k - STEP:k]
        matches += (part[left] == part[right]).sum(axis=1, dtype=np.int32)
        stays = matches >= fewest
        left, right, matches = left[stays], right[stays], matches[stays]
    common = np.empty(len(left), dtype=np.int64)
    for n, (i, j) in enumerate(zip(left, right)):
        one, other = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
        common[n] = (other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum()
    reaches = common >= threshold * (sizes[left] + sizes[right] - common) - 1e-9
    return left[reaches], right[reaches]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        keys, signatures, sizes = [], [], []
        for data in text_bytes(batch.column(1)):
            values = shingles(data)
            keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
            signatures.append(minhash(values).tobytes() if len(values) else None)
            sizes.append(len(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(row, row + len(keys)), pa.int64()), batch.column(0), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary()), batch.column(2), pa.array(sizes, pa.int64())],
            names=["row_id", "doc_id", "text_key", "signature", "text_hash", "shingle_count"])
        row += len(keys)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(data) for data in text_bytes(batch.column(1))]
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                         names=["text_key", "shingles"])


def _bands(long: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The short or long band keys of each signature."""
    choice = (_LONG_BANDS, _LONG_FACTORS) if long else (_BANDS, _BAND_FACTORS)
    for batch in batches:
        keys = [band_keys(np.frombuffer(data, dtype=np.uint32), *choice).view(np.int64) for data in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], names=["node", "bands"])


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    names = ["root", "one", "other", "block", "node", "copies", "shingles"]
    for batch in batches:
        yield from zip(*(batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the texts of each unit: rows of one or two blocks of a candidate group, next to each other."""
    for (_, one, other), rows in groupby(_unit_rows(batches), key=lambda r: r[:3]):
        rows = list(rows)
        nodes = np.array([r[4] for r in rows], dtype=np.int64)
        copies = np.array([r[5] for r in rows], dtype=np.int64)
        split = None if one == other else sum(r[3] == one for r in rows)
        if len(rows) < 2 or split in (0, len(rows)):
            continue
        left, right = similar_pairs([np.frombuffer(r[6], dtype=np.uint64) for r in rows], split)
        if not len(left):
            continue
        links = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
        least = nodes.copy()
        while True:
            new = least.copy()
            np.minimum.at(new, left, least[right])
            np.minimum.at(new, right, least[left])
            if (new == least).all():
                break
            least = new
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[linked]), pa.array(least[linked]), pa.array(links[linked].astype(np.int64)),
             pa.array((np.bincount(left, minlength=len(rows)) + np.bincount(right, minlength=len(rows)))[linked])],
            names=["a", "b", "links", "linked_texts"])


def _candidate_groups(texts: DataFrame, long: bool = False) -> DataFrame:
    """(node, root) of texts (node, signature) that hang together by equal bands."""
    keys = texts.select("node", "signature").mapInArrow(partial(_bands, long), "node long, bands array<long>")
    bands = keys.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    return connected_components(bands.join(shared.select("band", "least"), "band").select(
        F.col("node").alias("a"), F.col("least").alias("b")))


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_linked_texts, first_in_class, text_hash.

    Documents are linked when the Jaccard similarity of their five-word shingles is
    at least 0.8; a class is everything that hangs together by links, named by its
    smallest doc_id.  ``n_links`` counts the other documents a document is linked
    to, ``n_linked_texts`` the different texts among them.  ``first_in_class`` marks
    one row of each class.  Documents without words are linked to nothing; a text
    under five words is one shingle.  Repeated rows are copies of each other.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = materialize(slim.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _texts, "row_id long, doc_id long, text_key binary, signature binary, text_hash long, shingle_count long"))
    texts = materialize(rows.where("text_key is not null").groupBy("text_key").agg(
        F.min("row_id").alias("node"), F.count("*").alias("copies"), F.min("doc_id").alias("text_doc"),
        F.first("shingle_count").alias("shingle_count")))
    signatures = rows.select(F.col("row_id").alias("node"), "signature").join(texts.select("node"), "node", "left_semi")
    groups = materialize(_candidate_groups(signatures))
    size = groups.groupBy("root").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK_TEXTS)
    large = materialize(groups.join(size.select("root"), "root", "left_semi").select("node"))
    if not large.isEmpty():
        divided = _candidate_groups(signatures.join(large, "node", "left_semi"), long=True)
        groups = materialize(groups.join(large, "node", "left_anti").unionByName(divided))
    wanted = texts.join(groups, "node").select(F.col("node").alias("row_id")).join(rows.select("row_id", "doc_id"), "row_id")
    wanted = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    # Whole texts of the candidates only, as shingle sets.
    sets = (slim.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
            .mapInArrow(_shingle_sets, "text_key binary, shingles binary").dropDuplicates(["text_key"]))
    members = texts.join(groups, "node")
    sizes = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("shingle_count") / BLOCK_SHINGLES))
                                        .alias("blocks"))
    sized = members.join(sizes, "root")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    units = (sized.withColumn("block", block).join(sets, "text_key")
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"),
                     "block", "node", "copies", "shingles"))
    linked = materialize(units.repartition("root", "one", "other").sortWithinPartitions("root", "one", "other", "block", "node")
                         .mapInArrow(_compare, "a long, b long, links long, linked_texts long"))
    classes = connected_components(linked.select("a", "b"))
    counts = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"),
                                                          F.sum("linked_texts").alias("linked_texts"))
    texts = (texts.join(classes, "node", "left").join(counts, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    names = texts.groupBy("root").agg(F.min("text_doc").alias("class_id"), F.min("node").alias("first_row"))
    texts = materialize(texts.join(names, "root").select("text_key", "class_id", "first_row", "copies", "links", "linked_texts"))
    slim_rows = rows.select("row_id", "doc_id", "text_key", "text_hash")
    worded = join_groups(slim_rows.where("text_key is not null"), texts, "copies", ["text_key"])
    return worded.unionByName(slim_rows.where("text_key is null"), allowMissingColumns=True).select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("linked_texts", F.lit(0)).alias("n_linked_texts"),
        F.coalesce(F.col("row_id") == F.col("first_row"), F.lit(True)).alias("first_in_class"), "text_hash")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near copies; columns unchanged."""
    first = near_copies(docs).where("first_in_class").select(*id_key("doc_id"), F.col("text_hash").alias("_hash"))
    keyed = docs.select(F.struct("*").alias("_row"), *id_key("doc_id"),
                        F.xxhash64(F.col("text").cast("string")).alias("_hash"))
    return keep_matching(keyed, first)
