"""Licence notices in documents, by a trained paragraph classifier.

Logistic regression over sparse word groups tells licence families from each other,
from licences outside every family ("unknown") and from ordinary text.  It learns from
phrases that grant rights under the names of licences, amid passages of ordinary text,
and from denials ("not licensed under").  Whole phrases are held out to set how certain
it must be.  A family counts only where the passage also matches one of its templates:
a name, or half of the word triples of its text.  A notice whose family is not
confirmed is unknown if its passage speaks of a licence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.licence_notices import AMBIGUOUS, DENIALS, GRANTS, NAMES, OPENINGS, ORDINARY, OTHER_NAMES
from wardline.llm.tables import texts

PLACES = 8192
SAMPLE_PASSAGES = 1000
PASSAGE_LENGTH = 250
LEAST_SHARED = 0.5
# Share of held-out ordinary passages that may be taken for notices.
FALSE_NOTICES = 0.005
LEAST_CERTAINTY = 0.4
UNKNOWN, OTHER = "unknown", "other"
FAMILIES = [*NAMES, UNKNOWN, OTHER]

# Words of a passage before and after the place that may belong to a notice, and characters that hold them.
BEFORE, AFTER = 10, 14
REACH = 400

# A negation denies this many words after it.
DENIED_WORDS = 6
_NEGATIONS = {"not", "never", "cannot", "longer", "isn", "wasn", "aren", "neither", "nor"}

_WORD = re.compile(r"[^\W_]+")
# A line break ends a passage only next to a blank line or one too long to have been wrapped.
_PASSAGE_END = re.compile(r"[.!?;]\s+(?=[^\W\d_])|\n\s*\n|(?<=[^\n]{101})\n|\n(?=[^\n]{101})")


def words_of(passage: str) -> list[str]:
    """The words of a passage in lower case."""
    return _WORD.findall(passage.lower())


_NAME_WORDS = {family: {tuple(words_of(name)) for name in names} for family, names in NAMES.items()}
_OPENING_WORDS = {family: [words_of(text) for text in openings] for family, openings in OPENINGS.items()}
# Where a notice may be: a word about licences, a name, or the start of a licence text.  "mit" is a German word and
# other short names are words too, so names in capitals count only as such.
_CAPITALS = sorted({short.group() for names in NAMES.values() for name in names
                    if (short := re.match(r"[A-Z]{2,}(?:v?\d)?", name))})
_STARTS = [r"[\W_]+".join(words[:3]) for openings in _OPENING_WORDS.values() for words in openings]
_ANCHOR = re.compile(r"\b(?:(?i:(?:un)?licen[sc]e|creative\s+commons|apache|" + "|".join(_STARTS) + ")|"
                     + "|".join(_CAPITALS) + ")")


# Words that lead to a name in phrases that grant rights.
_LEADS = {"and", "or", *(words[-1] for phrase in GRANTS if (words := words_of(phrase.split("{}")[0])))}
_LICENCE_WORDS = {"license", "licence", "licensed", "licenced"}


def _triples(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:], words[2:]))


def without_template(words: list[str], family: str) -> list[str] | None:
    """The passage without the family's longest name in it; None if nothing confirms the family.

    Half of the word triples of one of its texts confirm it too, and leave no rest.
    """
    names = _NAME_WORDS[family]
    for size in sorted({len(name) for name in names}, reverse=True):
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in names and (
                    size > 1 or words[i] not in AMBIGUOUS or i > 0 and words[i - 1] in _LEADS):
                return words[:i] + words[i + size:]
    own = _triples(words)
    texts_held = (len(own & _triples(text)) >= LEAST_SHARED * len(_triples(text)) for text in _OPENING_WORDS.get(family, []))
    return [] if any(texts_held) else None


def _with_denials(words: list[str]) -> list[str]:
    """The words of a passage, those soon after a negation marked as denied."""
    marked, until = [], 0
    for i, word in enumerate(words):
        marked.append(word + "-" if i < until else word)
        if word in _NEGATIONS:
            until = i + 1 + DENIED_WORDS
    return marked


def _places(words: list[str]) -> np.ndarray:
    """Places of the single words, pairs and triples of a passage."""
    words = _with_denials(words)
    padded = ["", *words, ""]
    groups = [*words, *map(" ".join, zip(padded, padded[1:])), *map(" ".join, zip(padded, padded[1:], padded[2:]))]
    return np.unique([zlib.crc32(group.encode()) % PLACES for group in groups])


def _made_up_names(draw: np.random.Generator, count: int) -> list[str]:
    """Names of licences that do not exist."""
    def word() -> str:
        return "".join(draw.choice(list("bdfgklmnprstvz")) + draw.choice(list("aeiou")) for _ in range(draw.integers(1, 4)))
    return [shape.format(word(), word()) for shape, _ in zip(cycle(OTHER_NAMES), range(count))]


def _examples(ordinary: list[str], draw: np.random.Generator) -> Iterator[tuple[list[str], str, bool]]:
    """(words, family, held out) of training passages; all passages of one phrase are on the same side."""
    around = [words_of(p) for p in ordinary if p.strip()] or [words_of(p) for p in ORDINARY]

    def amid(words: list[str]) -> list[str]:
        before, after = (around[draw.integers(len(around))] for _ in range(2))
        return before[:draw.integers(BEFORE)] + words + after[:draw.integers(AFTER)]

    names = NAMES | {UNKNOWN: _made_up_names(draw, 30)}
    for k, phrase in enumerate(GRANTS + DENIALS):
        for family, of_family in names.items():
            for name in draw.permutation(of_family)[:6]:
                words = words_of(phrase.format(name))
                label = family if k < len(GRANTS) else OTHER
                yield words, label, k % 5 == 4
                if phrase != "{}":
                    yield amid(words), label, k % 5 == 4
    for family, openings in _OPENING_WORDS.items():
        for words in openings * 10:
            yield amid(words[:draw.integers(len(words) * 2 // 3, len(words) + 1)]), family, False
    for name in AMBIGUOUS * 15:
        yield [*amid([])[:3], *amid([name]), *amid([])[:3]], OTHER, False
    for k, words in enumerate([*map(words_of, ORDINARY), *around]):
        for _ in range(10 if k < len(ORDINARY) else 1):
            yield amid(words) if k < len(ORDINARY) else words[:BEFORE + AFTER], OTHER, k % 5 == 4


class LicenceModel:
    """Multinomial logistic regression over sparse word groups, with a calibrated lowest certainty."""

    def __init__(self, ordinary: list[str], steps: int = 150, rate: float = 4.0):
        examples = list(_examples(ordinary, np.random.default_rng(7)))
        test = np.array([held_out for _, _, held_out in examples])
        rows = np.zeros((len(examples), PLACES), dtype=np.float32)
        for i, (words, _, _) in enumerate(examples):
            at = _places(words)
            rows[i, at] = 1 / np.sqrt(len(at))
        labels = np.array([FAMILIES.index(family) for _, family, _ in examples])
        wanted = np.eye(len(FAMILIES), dtype=np.float32)[labels]
        known, right = rows[~test], wanted[~test]
        share = (1 / np.maximum(right.sum(axis=0), 1))[labels[~test], None] / len(FAMILIES)
        self.weights = np.zeros((PLACES, len(FAMILIES)), dtype=np.float32)
        for _ in range(steps):
            self.weights -= rate * (known.T @ (share * (self._chances(known @ self.weights) - right)) + 1e-5 * self.weights)
        chance = self._chances(rows[test] @ self.weights)
        false = chance[labels[test] == len(FAMILIES) - 1, :-1].max(axis=1)
        self.least = float(max(LEAST_CERTAINTY, np.quantile(false, 1 - FALSE_NOTICES)))
        self.held_out = [(words, family) for words, family, held_out in examples if held_out]

    @staticmethod
    def _chances(scores: np.ndarray) -> np.ndarray:
        score = np.exp(4 * (scores - scores.max(axis=-1, keepdims=True)))
        return score / score.sum(axis=-1, keepdims=True)

    def _surest(self, words: list[str]) -> tuple[str, float] | None:
        at = _places(words)
        chance = self._chances(self.weights[at].sum(axis=0) / np.sqrt(max(len(at), 1)))
        k = int(chance.argmax())
        return (FAMILIES[k], float(chance[k])) if FAMILIES[k] != OTHER and chance[k] >= self.least else None

    def classify(self, words: list[str]) -> list[tuple[str, float]]:
        """(family or unknown, certainty) of the notices in a passage; nothing for ordinary text.

        A passage may name several families: each name found is taken out and the rest judged again.
        """
        found: list[tuple[str, float]] = []
        while words and (surest := self._surest(words)):
            family, certainty = surest
            rest = None if family == UNKNOWN else without_template(words, family)
            if rest is None:
                return found or [(UNKNOWN, certainty)] * (not _LICENCE_WORDS.isdisjoint(words))
            if family not in dict(found):
                found.append((family, certainty))
            words = rest
        return found


def passage_at(text: str, place: int) -> tuple[int, int]:
    """Start and end of the words around a place that belong to its sentence."""
    first, last = max(0, place - REACH), place + REACH
    for end in _PASSAGE_END.finditer(text, first, last):
        if end.start() >= place:
            last = end.start()
            break
        first = min(end.end(), place)
    before = [word.start() for word in _WORD.finditer(text, first, place)]
    after = [word.end() for word in _WORD.finditer(text, place, last)]
    return ([*before, place][-BEFORE - 1:][0], after[:AFTER][-1] if after else place)


def find_notices(text: str, model: LicenceModel) -> list[tuple[str, float]]:
    """(family, certainty) of every notice in a text, in order; one passage names a family once."""
    found, ends = [], {}
    for anchor in _ANCHOR.finditer(text):
        start, end = passage_at(text, anchor.start())
        for family, certainty in model.classify(words_of(text[start:end])):
            if anchor.start() >= ends.get(family, 0):
                found.append((start, end, family, certainty))
            ends[family] = max(end, ends.get(family, 0))
    named = [(start, end) for start, end, family, _ in found if family != UNKNOWN]
    return [(family, certainty) for start, end, family, certainty in found
            if family != UNKNOWN or not any(a < end and start < b for a, b in named)]


def fit_licences(docs: DataFrame, most_passages: int = SAMPLE_PASSAGES) -> LicenceModel:
    """A model whose ordinary text is one passage each of at most ``most_passages`` documents.

    Both the documents and the place of the passage in the whole text are drawn by hash.
    """
    order = F.xxhash64("doc_id", F.length("text"))
    usable = docs.where(F.length("text") > 0)
    # A hash threshold leaves little more than the sample, so the limit moves few rows.
    share = min(1.0, 2 * most_passages / max(usable.count(), 1))
    start = F.pmod(order, F.length("text")).cast("int") + 1
    sample = (usable.where(F.pmod(F.xxhash64(order), F.lit(1 << 30)) < int(share * (1 << 30)))
              .select(order.alias("order"), F.substring("text", start, PASSAGE_LENGTH).alias("p"))
              .where(~F.col("p").rlike("(?i)licen|copyright")).orderBy("order", "p").limit(most_passages))
    return LicenceModel([row.p for row in sample.collect()])


def scan_documents(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per document: doc_id, licences, n_notices, certainty.

    ``licences`` are the families of its notices in alphabetical order, "unknown" for
    licences outside them, ``certainty`` that of the surest one.  Documents without a notice, null and empty
    texts have an empty list and no certainty; repeated rows stay repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_notices(text, model) for text in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted({f for f, _ in x}) for x in found], pa.list_(pa.string())),
                 pa.array(map(len, found), pa.int64()),
                 pa.array([max((c for _, c in x), default=None) for x in found], pa.float64())],
                names=["doc_id", "licences", "n_notices", "certainty"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(run, "doc_id long, licences array<string>, n_notices long, certainty double")
