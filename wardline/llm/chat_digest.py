"""Reading formatted conversations back: one digest row per conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm.chat_windows import read_turns, unescape

DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long, n_windows long")


class _Digest:
    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.windows = 0

    def add(self, formatted: str, n_new: int, spans: list[list[int]]) -> None:
        for role, text in read_turns(formatted)[-n_new:]:
            self.turns.update(f"{role}\n{text}\n".encode())
        for start, end in spans:
            text = unescape(formatted[start:end])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.n_turns += n_new
        self.chars += len(formatted)
        self.windows += 1

    def row(self) -> list:
        return [self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars, self.windows]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in DIGEST.split(", ")]
    types = [pa.string() if "sha256" in name else pa.int64() for name in names]
    current = None

    def out(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        rows = []
        for conv_id, window, n_new, formatted, spans in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if window == 0:
                if current:
                    rows.append(current.row())
                current = _Digest(conv_id)
            current.add(formatted, n_new, spans)
        if rows:
            yield out(rows)
    if current:
        yield out([current.row()])


def digest_windows(windows: DataFrame) -> DataFrame:
    """One row per conversation from its windows, which must follow each other in a partition.

    Counts and SHA-256 of its turns (role, line break, text, line break each) and of
    all text under the loss mask, unescaped, plus the length of what was formatted.
    """
    return windows.select("conv_id", "window", "n_new", "formatted", "loss_spans").mapInArrow(_digests, DIGEST)
