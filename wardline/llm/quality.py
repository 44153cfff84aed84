"""Quality rules: document statistics judged by boosted trees.

Statistics of every whole text are computed once and stored.  Boosted trees learn
from a bounded sample of labelled rows which statistics belong to good
documents; more repetition may only lower a score.  The trees are flat numpy
arrays, so a batch of documents is scored with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.boosting import Trees, fit_trees
from wardline.llm.tables import texts
from wardline.session import materialize

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
LABELLED_ROWS = 20_000
KEPT_GOOD_SHARE = 0.995

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_lines", "n_distinct_words", "n_digits", "n_capitals", "n_points", "longest_word"]
# Direction in which each feature may move the score: repetition only lowers it.
FEATURES = {"n_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
            "words_per_line": 0, "distinct_share": 0, "digits_per_word": 0, "capitals_per_word": 0,
            "points_per_word": 0, "longest_word": 0}


def repeated_words(words: list) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    n = len(words) - 2
    if n < 2:
        return 0
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    starts = times[which] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + n] |= starts
    return int(covered.sum())


def text_counts(text: str) -> list[int]:
    """COUNTS and EXTRA of one text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    letters = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    return [len(words), len(text) - sum(int(letters[ord(c)]) for c in SPACE),
            sum(int(letters[ord(c)]) for c in SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(set(words)), int(letters[48:58].sum()), int(letters[65:91].sum()),
            int(letters[46]), max(map(len, words), default=0)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = np.array([text_counts(t) for t in texts(batch.column(1))], dtype=np.int64).reshape(-1, 11)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T.copy())],
                                         names=["doc_id", *COUNTS, *EXTRA])


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of every whole text; null counts as empty."""
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(_counts, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS + EXTRA))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The FEATURES of documents, a row each, from their counts."""
    c = {name: np.asarray(counts[name], dtype=float) for name in COUNTS + EXTRA}
    words, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    return np.stack([c["n_words"], c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / words, c["n_words"] / lines, c["n_distinct_words"] / words,
                     c["n_digits"] / words, c["n_capitals"] / words, c["n_points"] / words, c["longest_word"]], axis=1)


def fit_quality(counts: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> tuple[Trees, float] | None:
    """Trees and the lowest score that is kept, from at most ``most_rows`` labelled documents.

    The threshold keeps KEPT_GOOD_SHARE of the good documents in the sample.
    Without both good and bad labels there is no model.
    """
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    # A hash threshold leaves little more than the sample, so the limit moves few rows.
    share = min(1.0, 1.2 * most_rows / max(known.count(), 1))
    near = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = counts.join(near, "doc_id").orderBy(F.xxhash64("doc_id"), *COUNTS, "quality").limit(most_rows).toPandas()
    wanted = (sample["quality"].to_numpy() > 0).astype(float)
    if len(set(wanted)) < 2:
        return None
    rows = features(sample)
    trees = fit_trees(rows, wanted, list(FEATURES.values()))
    return trees, float(np.quantile(trees.score(rows)[wanted > 0], 1 - KEPT_GOOD_SHARE))


def judge_documents(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> DataFrame:
    """One row per document: doc_id, COUNTS, base_failed, kept, score.

    Documents under FEWEST_WORDS words, or with over MOST_REPEATED per cent of
    their words in repeated three-word windows, fail; others are kept when the
    trees' score reaches the threshold.  Without usable labels the base rules
    decide alone and score is null.  Repeated rows are judged alike.
    """
    counts = materialize(document_counts(docs))
    model = fit_quality(counts, labels, most_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = {name: batch.column(i + 1).to_numpy() for i, name in enumerate(COUNTS + EXTRA)}
            failed = (c["n_words"] < FEWEST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED * c["n_words"])
            score = model[0].score(features(c)) if model else np.zeros(len(failed))
            kept = ~failed & (score >= model[1]) if model else ~failed
            shown = pa.array(score, mask=None if model else np.ones(len(failed), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(1 + len(COUNTS))), pa.array(failed), pa.array(kept), shown],
                names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    return counts.mapInArrow(judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                             + ", base_failed boolean, kept boolean, score double")
