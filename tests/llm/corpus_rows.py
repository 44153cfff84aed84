"""Small corpora for the tests.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators might use inside; as extra columns they must pass unharmed.
CLASHING = ["_id", "_row", "row_id", "size", "kept", "node", "root", "block", "chunk", "rank", "target"]

WORDS = ("river stone market evening letter garden winter teacher window bridge music paper morning island "
         "doctor candle silver forest mountain harbour story planet engine valley summer kitchen").split()


def sentence(n: int, seed: int) -> str:
    """``n`` words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, ties, repeated rows, copies and one very long text."""
    plain, long_text = sentence(80, 1), sentence(30_000, 2)
    near = plain.rsplit(" ", 1)[0] + " changed"
    return [(1, plain, "en", "a", 1), (2, plain.replace(" ", "\n"), "en", "a", 1), (3, plain + "  ", None, None, None),
            (4, near, "en", "b", 1), (4, near, "en", "b", 1), (5, None, "en", "b", 0), (6, "", None, "b", 0),
            (7, " \t\n", "de", None, 3), (None, plain, "en", "a", 1), (None, None, None, None, None),
            (8, long_text, "en", "c", 1), (9, long_text + " end", "en", "c", 1), (10, "é ñ 漢字   🙂", "fr", "c", 9),
            (11, "1234 !!", "en", "c", 7), (12, "one two", "en", "c", 7), (13, "one  two", "en", "c", 8)]


def odd_docs(spark: SparkSession) -> DataFrame:
    """The odd rows with extra columns of clashing names."""
    extra = [(*row, *(f"{name}{i}" for name in CLASHING)) for i, row in enumerate(odd_rows())]
    return spark.createDataFrame(extra, SCHEMA + "".join(f", {name} string" for name in CLASHING)).repartition(3)


def empty_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
