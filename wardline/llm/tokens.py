"""Token ids of whole texts, encoded once per distinct space-delimited chunk.

Byte-level BPE never merges across the start of a word, so a text may be cut
before a space and its chunks encoded apart.  Chunks repeat, so their ids are
remembered; the ids of a text are then a join of remembered byte strings.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import tiktoken

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_CHUNKS = 150_000
REMEMBERED_LENGTH = 64

# How byte-level BPE vocabularies of this family split a text into words before merging.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Matching a run of about a million white-space characters overflows the stack of the pattern matcher.
LONG_RUN = 100_000
_SPACE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

_WIDE_SPACE = re.compile(r"\s\s")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkMemory(dict):
    """A value for each chunk of text, computed when first asked for; long chunks are not kept."""

    def __init__(self, compute, size: int = REMEMBERED_CHUNKS):
        super().__init__()
        self.compute = compute
        self.size = size

    def __missing__(self, chunk: str):
        value = self.compute(chunk)
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= self.size:
                self.clear()
            self[chunk] = value
        return value


class ChunkedText:
    """Looks up the chunks of texts in memories of ``compute(string)``.

    Every chunk but the first starts with the space or line break that stands
    before it.  Texts with runs of white space are cut only outside the runs.
    """

    def __init__(self, compute, remembered: int = REMEMBERED_CHUNKS):
        self._compute = compute
        self._simple = ChunkMemory(lambda chunk: compute(chunk if chunk[:1] == "\n" else " " + chunk), remembered)
        self._spaced = ChunkMemory(lambda chunk: compute(" " + chunk), remembered)

    def values(self, text: str) -> list:
        """The values of a text's chunks, in order."""
        if _WIDE_SPACE.search(text):
            memory, (first, *rest) = self._spaced, _SAFE_CUT.split(text)
        else:
            memory, (first, *rest) = self._simple, text.replace("\n", " \n").split(" ")
        return [self._compute(first), *map(memory.__getitem__, rest)]


def _byte_symbols() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, its ids in merge order, for the faster library."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode_string(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of one string, special tokens as their own ids.

    A very long run of white space is encoded as the word that the pattern makes of it: the
    whole run before a special token and at the end, else all but its last character.
    """
    def encode(part: str) -> list[int]:
        return encoding.encode(part, allowed_special="all") if "<" in part else encoding.encode_ordinary(part)

    if len(text) < LONG_RUN:
        return encode(text)
    ids, at = [], 0
    for run in _SPACE_RUN.finditer(text):
        if run.end() - run.start() >= LONG_RUN:
            last = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
            end = run.end() if last else run.end() - 1
            ids += encode(text[at:run.start()])
            ids += encoding._encode_single_piece(text[run.start():end])
            at = end
    return ids + encode(text[at:])


class TextEncoder:
    """Ids as the ``tokenizers`` library gives them without added special tokens."""

    def __init__(self, path: str):
        self._encoding = load_encoding(path)
        self._chunks = ChunkedText(self.encode_plain)

    def encode_plain(self, text: str) -> bytes:
        """Ids of one string, unsigned 32-bit, without the memory."""
        return array("I", encode_string(self._encoding, text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, unsigned 32-bit in the machine's (little-endian) order."""
        return b"".join(self._chunks.values(text))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per Python process."""
    return TextEncoder(path)
