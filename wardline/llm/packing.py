"""Packing documents into token sequences of balanced attention cost.

Attention over a piece of n tokens costs n + n*n/1024: a linear and a quadratic
part.  Each task streams its documents and packs one bounded window at a time.
A window of T tokens gets T // capacity full sequences, and shorter ones of
power-of-two size for the rest, so its sequences hold exactly its tokens and none
needs padding.  Documents go in descending length to the lowest-cost
sequence with room; one that fits nowhere is cut over the roomiest.
Nothing is shuffled and no state outlives a window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import texts
from wardline.llm.tokens import text_encoder, tokenizer_path

CAPACITY = 1024
WINDOW_TOKENS = 1 << 20
END_OF_TEXT = (0).to_bytes(4, "little")

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def sequence_sizes(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Sizes that hold exactly ``tokens``: full sequences, then descending powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these token counts.

    Every token lies in exactly one piece and every sequence is filled to the end.
    """
    sizes = np.array(sequence_sizes(sum(lengths), capacity), dtype=np.int64)
    room, cost = sizes.copy(), np.zeros(len(sizes))
    pieces, full = [], 0
    parts = []
    for doc, length in enumerate(lengths):
        whole = length // capacity * capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, full, 0))
            full += 1
        if length > whole:
            parts.append((length - whole, doc, whole))
    room[:full] = 0
    parts.sort(key=lambda part: (-part[0], part[1]))
    for length, doc, start in parts:
        while length:
            fits = room >= length
            if fits.any():
                at, take = int(np.argmin(np.where(fits, cost, np.inf))), length
            else:
                at = int(np.argmax(room))
                take = int(room[at])
            pieces.append((doc, start, take, at, int(sizes[at] - room[at])))
            room[at] -= take
            cost[at] += take + take * take / capacity
            start, length = start + take, length - take
    return pieces


def _packer(path: str, capacity: int, window_tokens: int):
    def packed(window: list[tuple[int, bytes]], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack([len(ids) // 4 for _, ids in window], capacity)
        doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
        crc = [zlib.crc32(window[d][1][4 * s:4 * (s + n)]) for d, s, n in zip(doc, start, length)]
        columns = [pa.array([window[d][0] for d in doc], pa.int64()), start, length, np.array(crc, dtype=np.int64),
                   np.array([len(window[d][1]) // 4 for d in doc], dtype=np.int64), sequence + first_sequence, offset]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return (pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names),
                first_sequence + int(sequence.max()) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        window, held, sequence = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                ids = encoder.encode(text) + END_OF_TEXT
                window.append((doc_id, ids))
                held += len(ids) // 4
                if held >= window_tokens:
                    out, sequence = packed(window, sequence)
                    yield out
                    window, held = [], 0
        if window:
            yield packed(window, sequence)[0]

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document: where its tokens lie in which sequence.

    A document's tokens are those of its whole text (null: empty) and a closing
    id 0.  ``tokenizer`` is the path of a byte-level BPE file, ``capacity`` (a
    power of two) the longest sequence.  Repeated rows are packed as documents
    of their own; columns other than doc_id and text are ignored.
    """
    path = tokenizer or tokenizer_path()
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(_packer(path, capacity, window_tokens), PIECES)
