"""Exact token counts at every prefix of a text.

A prefix of a byte-pair encoding is itself the encoding of the bytes it covers.
So inside one word the count of a prefix is one more than the count before its
last token, and that token is the one vocabulary entry ending there that
stays apart from the token before it.  Across a text the count of a prefix is the
count at the start of its last chunk plus the count inside that chunk.

The dynamic program therefore runs on two levels for every text: a table for every
code point inside each chunk, remembered for chunks that repeat, and from those a table of
counts at every chunk end.  Totals, "does it fit" and "where must it be cut" are
lookups in them, without encoding the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import texts
from wardline.llm.tokens import WORD_PATTERN, ChunkedText, load_encoding, tokenizer_path

TOKEN_LIMIT = 512
REMEMBERED_PAIRS = 1_000_000
REMEMBERED_TABLES = 500_000

# A chunk that is one word for the tokenizer, whatever stands around it.
_PLAIN_WORD = regex.compile(" ?[A-Za-z]+")
_SPACE = regex.compile(r"\s")
_NO_TOKENS = bytes(4)


class PrefixCounter:
    """Tables of token counts at every prefix, for one byte-level BPE file."""

    def __init__(self, path: str):
        self._encoding = load_encoding(path)
        self._tokens = {self._encoding.decode_single_token_bytes(i) for i in range(self._encoding.n_vocab)
                        if i not in self._special_ids()}
        self._longest = max(map(len, [*self._tokens, *self._encoding.special_tokens_set]))
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        self._words = regex.compile(WORD_PATTERN)
        self._special = regex.compile("|".join(map(regex.escape, self._encoding.special_tokens_set)) or r"(?!)")
        self._tables = ChunkedText(self._chunk_table, REMEMBERED_TABLES)

    def _special_ids(self) -> set[int]:
        return {self._encoding.encode_single_token(t) for t in self._encoding.special_tokens_set}

    def _stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether two neighbouring tokens are the encoding of the bytes they cover."""
        if len(self._apart) >= REMEMBERED_PAIRS:
            self._apart.clear()
        ids = self._encoding._encode_single_piece(pair[0] + pair[1])
        self._apart[pair] = len(ids) == 2 and self._encoding.decode_single_token_bytes(ids[0]) == pair[0]
        return self._apart[pair]

    def _word_counts(self, word: bytes) -> list[int]:
        """Counts of word[:0], word[:1], ... for a word that the tokenizer merges as one piece.

        Exactly one token can end each prefix, so the likeliest is tried first:
        the one before it, longer by a byte.  Then come the others, from the shortest.
        """
        counts, lasts, likely = [0], [b""], 0
        tokens, apart = self._tokens, self._apart
        for end in range(1, len(word) + 1):
            start, shorter = likely, end
            while True:
                token = word[start:end]
                if token in tokens:
                    if not start:
                        break
                    pair = (lasts[start], token)
                    known = apart.get(pair)
                    if known or known is None and self._stay_apart(pair):
                        break
                start = shorter = shorter - 1
            counts.append(counts[start] + 1)
            lasts.append(token)
            likely = start
        return counts

    def _chunk_table(self, chunk: str) -> bytes:
        """32-bit counts of every non-empty prefix, by code point."""
        if _PLAIN_WORD.fullmatch(chunk):
            return array("i", self._word_counts(chunk.encode())[1:]).tobytes()
        if "<" not in chunk:
            return array("i", self._plain_table(chunk)).tobytes()
        table, at, before = array("i"), 0, 0
        for special in self._special.finditer(chunk):
            # Until its last character a special token is ordinary text.
            table.extend(before + n for n in self._plain_table(chunk[at:special.end() - 1]))
            before = 1 + (table[special.start() - 1] if special.start() > at else before)
            table.append(before)
            at = special.end()
        table.extend(before + n for n in self._plain_table(chunk[at:]))
        return table.tobytes()

    def _plain_table(self, chunk: str) -> list[int]:
        """Counts of every non-empty prefix of a string without special tokens."""
        table, at, before, run_start, run_before = [], 0, 0, 0, 0
        for word in self._words.findall(chunk):
            if word in ("'re", "'ve", "'ll"):
                counts = [1, 2, 1]
            elif word.isascii():
                counts = self._word_counts(word.encode())[1:]
            else:
                by_byte, size, counts = self._word_counts(word.encode()), 0, []
                for char in word:
                    size += len(char.encode())
                    counts.append(by_byte[size])
            after = before + counts[-1]
            if _SPACE.match(word):
                if at == 0 or not _SPACE.match(chunk, at - 1):
                    run_start, run_before = at, before
                elif at > run_start:
                    # A prefix that ends inside a run of white space takes the run so far as one word.
                    run = chunk[run_start:at + 1]
                    counts[0] = run_before + self._word_counts(run.encode())[-1] - before
            table += [before + n for n in counts]
            at += len(word)
            before = after
        return table

    def table(self, text: str) -> np.ndarray:
        """Token counts of text[:1], text[:2], ... up to the whole text."""
        parts = [part for part in self._tables.values(text) if part]
        if not parts:
            return np.zeros(0, dtype=np.int32)
        counts = np.frombuffer(b"".join(parts), dtype=np.int32)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        totals = counts[np.cumsum(sizes) - 1]
        return counts + np.repeat(np.cumsum(totals) - totals, sizes).astype(np.int32)

    def chunk_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and code points from the start of a text to each chunk end, from the chunks' tables."""
        parts = self._tables.values(text)
        counts = np.frombuffer(b"".join([part[-4:] or _NO_TOKENS for part in parts]), dtype=np.int32)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        return np.cumsum(counts, dtype=np.int64), np.cumsum(lengths)

    def longest_prefix(self, text: str, limit: int, ends: tuple[np.ndarray, np.ndarray]) -> int:
        """Code points of the longest prefix with at most ``limit`` tokens."""
        counts, lengths = ends
        if counts[-1] <= limit:
            return len(text)
        at = int(np.searchsorted(counts, limit, side="right"))
        before, start = (int(counts[at - 1]), int(lengths[at - 1])) if at else (0, 0)
        # No longer prefix can fit, as every token covers a bounded number of bytes.
        end = min(int(lengths[at]), start + (limit - before) * self._longest + 1)
        inside = np.frombuffer(self._chunk_table(text[start:end]), dtype=np.int32)
        within = np.flatnonzero(inside + before <= limit)
        return start + (int(within[-1]) + 1 if len(within) else 0)


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, one per Python process."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT,
                 with_table: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit, chars_within_limit.

    ``chars_within_limit`` is where the text must be cut to keep ``limit``
    tokens.  ``with_table`` adds prefix_tokens, the count at every prefix.  Null
    counts as empty; repeated rows give repeated rows; other columns are ignored.
    """
    path = tokenizer or tokenizer_path()
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long"
    schema += ", prefix_tokens array<int>" if with_table else ""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(path)
        for batch in batches:
            totals, cuts, tables = [], [], []
            for text in texts(batch.column(1)):
                ends = counter.chunk_ends(text)
                totals.append(int(ends[0][-1]))
                cuts.append(counter.longest_prefix(text, limit, ends))
                if with_table:
                    tables.append(counter.table(text))
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            columns = [batch.column(0), n_bytes, pa.array(totals, pa.int64()),
                       pa.array([n > limit for n in totals], pa.bool_()), pa.array(cuts, pa.int64())]
            if with_table:
                columns.append(pa.array(tables, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(run, schema)
