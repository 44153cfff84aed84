"""Near copies by SimHash: 64-bit fingerprints that differ in at most two bits, found by the pigeonring principle.

A fingerprint is cut into four segments on a ring.  If two fingerprints differ in
at most two bits, then some segment starts a chain in which every first k segments
together differ in at most k/2 bits, rounded down: the start is equal, and of the
next two segments at most one bit differs, so one of them is equal as well.  Only
fingerprints that share such two segments are compared, and of these only pairs
whose chain stays within its budget get the full Hamming check.

Fingerprints that many others share two segments with are not compared at once: the
bits not yet known to be equal form a ring of their own with segments half as
long.  After three such steps a group has at most 256 different fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.tables import join_groups, text_bytes
from wardline.session import materialize

NGRAM = 3
MOST_BITS = 2
GROUP = 2048
PIECE = 1 << 20
COMPARED = 1 << 13

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def _shingle_hashes(data: bytes) -> Iterator[np.ndarray]:
    """XXH64 of all runs of three words, piece by piece; of the whole text if it has fewer words."""
    start, kept, whole = 0, [], True
    while start < len(data):
        space = _SPACE.search(data, start + PIECE)
        end = space.start() if space else len(data)
        words = kept + data[start:end].lower().split()
        if len(words) >= NGRAM:
            runs = map(b" ".join, zip(*(words[k:] for k in range(NGRAM))))
            yield np.fromiter(map(_hash, runs), np.uint64, len(words) - NGRAM + 1)
            whole = False
        start, kept = end, words[1 - NGRAM:]
    if whole and kept:
        yield np.array([_hash(b" ".join(kept))], np.uint64)


def simhash(data: bytes) -> int:
    """The fingerprint of a text in UTF-8: the bits set in over half of its shingles' hashes."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(data):
        total += len(hashes)
        for at in range(0, len(hashes), 1 << 14):
            part = hashes[at:at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _chains(known: int) -> list[tuple[int, int]]:
    """(bits that are equal, next segment of the chain) for each way a chain can start among the bits not in ``known``."""
    free = [1 << bit for bit in range(64) if not known >> bit & 1]
    size = len(free) // 4
    ring = [sum(free[i * size:(i + 1) * size]) for i in range(4)]
    neighbours = [(ring[i] | ring[(i + 1) % 4], ring[(i + 2) % 4]) for i in range(4)]
    return [(known | equal, then) for equal, then in [*neighbours, (ring[0] | ring[2], ring[1]), (ring[1] | ring[3], ring[2])]]


# The chains of each step; those that refine chain c of the step before stand at 6c to 6c+5.
CHAINS = [_chains(0)]
while len(CHAINS) < 3:
    CHAINS.append([finer for equal, _ in CHAINS[-1] for finer in _chains(equal)])


def linked(prints: np.ndarray, ends: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of one group that differ in at most MOST_BITS.

    ``ends`` has the end of each fingerprint's group and ``then`` the next segment of its chain.
    """
    left, right, at, k = [], [], np.arange(len(prints)), 1
    while len(at := at[at + k < ends[at]]):
        differing = prints[at] ^ prints[at + k]
        near = np.flatnonzero(np.bitwise_count(differing & then[at]) <= MOST_BITS * 3 // 4)
        near = near[np.bitwise_count(differing[near]) <= MOST_BITS]
        left.append(at[near])
        right.append(at[near] + k)
        k += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (at, at)


def _link_groups(step: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) for every fingerprint a that hangs together with a smaller one, b the smallest in its group."""
    segments = np.array([then for _, then in CHAINS[step]], dtype=np.uint64)
    for batch in batches:
        chains = batch.column(0).to_numpy()
        start = 0
        sizes = batch.column(1).value_lengths().to_numpy()
        while start < len(sizes):
            count = max(1, int(np.searchsorted(np.cumsum(sizes[start:]), COMPARED, "right")))
            some = slice(start, start + count)
            values = batch.column(1).slice(start, count).flatten().to_numpy()
            ends = np.repeat(np.cumsum(sizes[some]), sizes[some])
            left, right = linked(values.view(np.uint64), ends, np.repeat(segments[chains[some]], sizes[some]))
            least, before = values.copy(), None
            while before is None or (least != before).any():
                before = least.copy()
                np.minimum.at(least, left, before[right])
                np.minimum.at(least, right, before[left])
            moved = least != values
            yield pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(least[moved])], names=["a", "b"])
            start += count


def similar_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the different fingerprints ``print`` that differ in at most two bits."""
    rest, links = prints.select("print", F.lit(0).alias("chain")), None
    for step, chains in enumerate(CHAINS):
        equal = F.array(*(F.lit(bits - (bits >> 63 << 64)) for bits, _ in chains))
        finer = F.sequence(F.col("chain") * 6, F.col("chain") * 6 + 5)
        keys = rest.select("print", F.explode(finer).alias("chain")).withColumn(
            "bits", F.col("print").bitwiseAND(F.element_at(equal, F.col("chain") + 1)))
        shared = materialize(keys.groupBy("chain", "bits").agg(F.count("*").alias("n")).where("n > 1"))
        # Groups of the last step are small by nature.
        small = F.col("n") <= (GROUP if chains is not CHAINS[-1] else 1 << 8)
        groups = (keys.join(shared.where(small), ["chain", "bits"])
                  .groupBy("chain", "bits").agg(F.collect_list("print").alias("prints")).select("chain", "prints"))
        found = groups.mapInArrow(partial(_link_groups, step), "a long, b long")
        links = found if links is None else links.unionByName(found)
        crowded = shared.where(~small)
        if crowded.isEmpty():
            break
        rest = keys.join(crowded, ["chain", "bits"]).select("print", "chain")
    return links


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([simhash(data) for data in text_bytes(batch.column(1))], dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["doc_id", "print"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    Texts are compared in lower case (A-Z only) by their runs of three words.
    ``component_id`` is the smallest doc_id of all that hang together by links,
    null only if none of them has an id.  Null, empty and blank texts have the fingerprint
    zero and are linked like any other.  Repeated rows stay repeated; columns other
    than doc_id and text are ignored.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = materialize(slim.mapInArrow(_fingerprints, "doc_id long, print long"))
    prints = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")))
    roots = connected_components(similar_prints(prints)).withColumnRenamed("node", "print")
    rooted = materialize(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(named, "root").select("print", "n", "component_id")
    return join_groups(rows, groups, "n", ["print"]).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
