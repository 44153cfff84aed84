"""Language identification in two steps: the family first, then close relatives.

A text becomes the relative frequencies of its letter pairs and triples,
hashed to a fixed number of places.  Linear support vector machines, one per
family against the rest, choose the family; inside it one machine per pair of
languages votes.  All are trained from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import texts

PLACES = 2048
ROWS_PER_LANGUAGE = 500
SAMPLE_ROWS = 5000
PART_ROWS = 512
UNKNOWN = "und"

# Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def family_of(language: str) -> str:
    """The family of a language code."""
    return _FAMILY_OF.get(language.lower(), language)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 32 for every other character."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x33480):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def letter_profile(text: str) -> np.ndarray | None:
    """Unit vector of hashed letter pairs and triples of a whole text; None without letters."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    if not (codes != 32).any():
        return None
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(40503)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
    shift = np.uint32(32 - PLACES.bit_length() + 1)
    spaces = (codes[:-1] == 32) & (codes[1:] == 32)
    counts = np.bincount((pairs * np.uint32(2246822519)) >> shift, ~spaces, PLACES)
    counts += np.bincount(triples >> shift, ~(spaces[:-1] | spaces[1:]), PLACES)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def fit_svm(rows: np.ndarray, side: np.ndarray, steps: int = 300, strength: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss; ``side`` is +1 or -1.

    Both sides count alike.  Accelerated full gradient steps need no random draws.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), dtype=rows.dtype)])
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(rows.dtype)
    weights = ahead = np.zeros(rows.shape[1], dtype=rows.dtype)
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        gradient = strength * ahead - rows.T @ (2 * share * side * short)
        new = ahead - 0.25 * gradient
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


class LanguageModel:
    """Family machines and one machine per pair of languages inside a family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        self.families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.families.setdefault(family_of(language), []).append(language)
        family = np.array([family_of(x) for x in languages])
        side = lambda yes: np.where(yes, 1, -1).astype(np.float32)
        names = list(self.families)
        self.family_weights = (np.stack([fit_svm(rows, side(family == f)) for f in names])
                               if len(names) > 1 else np.zeros((1, rows.shape[1] + 1), dtype=np.float32))
        self.pairs = {}
        for members in self.families.values():
            for one, other in combinations(members, 2):
                part = np.isin(languages, [one, other])
                self.pairs[one, other] = fit_svm(rows[part], side(languages[part] == one))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of every profile."""
        rows = np.hstack([rows, np.ones((len(rows), 1), dtype=rows.dtype)])
        margins = rows @ self.family_weights.T
        chosen = margins.argmax(axis=1)
        certain = 1 / (1 + np.exp(-4 * margins.max(axis=1))) if len(self.families) > 1 else np.ones(len(rows))
        result, score = np.empty(len(rows), dtype=object), np.zeros(len(rows))
        for f, members in enumerate(self.families.values()):
            here = np.flatnonzero(chosen == f)
            votes = np.zeros((len(here), len(members)))
            for i, j in combinations(range(len(members)), 2):
                for_i = 1 / (1 + np.exp(-4 * (rows[here] @ self.pairs[members[i], members[j]])))
                votes[:, i] += for_i
                votes[:, j] += 1 - for_i
            result[here] = np.array(members, dtype=object)[votes.argmax(axis=1)]
            score[here] = certain[here] * (votes.max(axis=1) / (len(members) - 1) if len(members) > 1 else 1)
        return result, score


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("long").cast("string")) % 3 == 1, F.lit(False))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profiles = [letter_profile(text) for text in texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([None if p is None else p.tobytes() for p in profiles], pa.binary())],
            names=["lang", "profile"])


def fit_languages(docs: DataFrame, per_language: int = ROWS_PER_LANGUAGE,
                  most_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model of at most ``per_language`` labelled documents a language and ``most_rows`` in all.

    Only rows with a language and outside the held-out third are used.  The sample
    goes by a hash of the id, so it is the same in every run.  Languages are thinned to
    little more than their share before they are sorted, so a frequent one moves few rows.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    usable = (docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
              .where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()))
    # Beyond the first most_rows languages no row can enter the sample.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size")).orderBy("lang").limit(most_rows)
    near = (usable.select("lang", "doc_id", place.alias("place")).join(F.broadcast(sizes), "lang")
            .where(F.col("place") < F.lit(float(1 << 30)) * (1.2 * per_language + 50) / F.col("size")))
    chosen = (near.withColumn("rank", rank).where(F.col("rank") <= per_language)
              .orderBy("rank", "lang").limit(most_rows).select(F.col("doc_id").alias("_id")).distinct())
    sample = usable.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"), "left_semi").select("lang", "text")
    found = sample.mapInArrow(_profiles, "lang string, profile binary").where("profile is not null").toArrow()
    if not found.num_rows:
        return None
    rows = np.stack([np.frombuffer(p, dtype=np.float32) for p in found["profile"].to_pylist()])
    return LanguageModel(rows, np.array(found["lang"].to_pylist(), dtype=object))


def _languages(model: LanguageModel | None, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    profiles = [letter_profile(text) for text in texts(column)]
    languages, scores = np.full(len(profiles), UNKNOWN, dtype=object), np.zeros(len(profiles))
    known = [i for i, p in enumerate(profiles) if p is not None]
    if model and known:
        languages[known], scores[known] = model.predict(np.stack([profiles[i] for i in known]))
    return languages, scores


def _predictor(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PART_ROWS):
                batch = whole.slice(start, PART_ROWS)
                languages, scores = _languages(model, batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(languages, pa.string()), pa.array(scores)],
                    names=["doc_id", "held_out", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    The whole text decides, nothing else.  Null texts and texts without letters
    are ``und`` with score 0, as is everything when there is no model.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       held_out().alias("held_out"))
    return slim.mapInArrow(_predictor(model), "doc_id long, held_out boolean, lang_pred string, score double")


def with_known_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents whose language can be told; where ``lang`` is null it is filled in.

    Columns stay as they are, and so do all documents when there is no model.
    """
    if model is None:
        return docs
    at, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [language for part in range(0, batch.num_rows, PART_ROWS)
                     for language in _languages(model, batch.column(at).slice(part, PART_ROWS))[0]]
            filled = pc.coalesce(batch.column(lang), pa.array(found, pa.string()).cast(batch.column(lang).type))
            batch = pa.RecordBatch.from_arrays(
                [filled if i == lang else column for i, column in enumerate(batch.columns)], schema=batch.schema)
            yield batch.filter(pa.array([language != UNKNOWN for language in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
