"""Mixing sources to target weights by balanced sampling with the cube method.

A source whose target is r times its size is taken floor(r) times whole, and
each of its documents once more with probability r - floor(r).  Drawing those
independently would miss the targets by chance; the cube method draws them so
that the words and the documents taken stay balanced.  Inclusion probabilities
move along directions that change neither sum until one reaches 0 or 1, over
and over, until no more documents than constraints are undecided.

Sources are drawn in blocks of bounded size, so a source with a third of all
documents spreads over many tasks.  The few undecided documents of a source's
blocks meet in a second draw, and only its own last undecided ones are landed by
rounding the words still owed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_ROWS = 5000
SETTLED = 1e-9


def fly(chance: list[float], size: list[int], seed: int) -> list[float]:
    """Move chances to 0 or 1 while their sum and their size-weighted sum stay.

    Three undecided documents with sizes a, b, c can always move along
    (b - c, c - a, a - b), which changes neither sum.  Every move keeps each
    document's expected chance; at most two stay undecided.
    """
    chance = list(chance)
    random = np.random.default_rng(seed).random(len(chance) + 1).tolist()
    free: list[int] = []
    for i, start in enumerate(chance):
        if not SETTLED < start < 1 - SETTLED:
            continue
        free.append(i)
        if len(free) < 3:
            continue
        a, b, c = (size[j] for j in free)
        way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - chance[j]) / w if w > 0 else -chance[j] / w for j, w in zip(free, way) if w)
        down = min(chance[j] / w if w > 0 else (chance[j] - 1) / w for j, w in zip(free, way) if w)
        step = up if random[i] * (up + down) < down else -down
        for j, w in zip(free, way):
            chance[j] = min(1.0, max(0.0, chance[j] + step * w))
        free = [j for j in free if SETTLED < chance[j] < 1 - SETTLED]
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last undecided chances, largest first, each by the words still owed."""
    chance = chance.copy()
    open_ = [int(i) for i in np.flatnonzero((chance > SETTLED) & (chance < 1 - SETTLED))]
    owed = float(np.dot(chance[open_], size[open_]))
    for i in sorted(open_, key=lambda i: (-size[i], i)):
        chance[i] = float(owed >= size[i] / 2 and size[i] > 0)
        owed -= chance[i] * size[i]
    return np.round(chance)


def _draw(final: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Long documents are decided first, so the ones left to land are short.
        rows = rows.sort_values(["size", "doc_id", "row_id"], ascending=[False, True, True], ignore_index=True)
        seed = int(rows["doc_id"].fillna(-1).abs().sum() + 31 * rows["size"].sum()) + final
        chance = np.array(fly(rows["chance"].tolist(), rows["size"].tolist(), seed))
        rows["chance"] = land(chance, rows["size"].to_numpy()) if final else chance
        return rows
    return run


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from one row per source with its size.

    Sources in code-point order, null last, get ``weights`` in turn, as shares of
    all sizes.  No target exceeds ``most`` times its source's size; what is cut off
    goes to the others by weight.  So a target is min(most * size, level * weight),
    with one level that makes the targets add up; it follows from running totals
    over the sources in the order in which a rising level would cap them.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    rising = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = weighted.withColumns({"cap": cap, "level": level, "turn": F.row_number().over(rising)})
    first_free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("turn", "level")))
    return levels.withColumn("free", first_free.over(everything)["level"]).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("free") * F.col("weight"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken, times.

    ``size`` is the number of words (null text: 0), ``times`` how often the mix
    takes the document, ``taken`` its words times that.  Null is a source of its
    own; repeated rows are drawn apart.  Equal tables give equal mixes.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = materialize(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("size"))
                       .withColumn("row_id", F.monotonically_increasing_id()))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    sources = (sources.select(F.col("source").alias("name"), "n_rows")
               .join(targets, F.col("name").eqNullSafe(F.col("source"))).drop("source"))
    sources = materialize(sources.withColumn("ratio", F.when(
        F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)))
    whole = F.floor(F.col("ratio") + SETTLED)
    blocks = F.ceil(F.col("n_rows") / block_rows)
    drawn = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "row_id", "doc_id", "source", "size", "source_size", "target", whole.alias("whole"),
        F.greatest(F.lit(0.0), F.col("ratio") - whole).alias("chance"),
        F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"), blocks.alias("blocks"))
    first = materialize(drawn.groupBy("source", "block").applyInPandas(_draw(False), drawn.schema))
    undecided = (F.col("chance") > SETTLED) & (F.col("chance") < 1 - SETTLED)
    second = F.floor(F.col("block") / block_rows)
    last = (first.where(undecided).withColumn("block", second)
            .groupBy("source", "block").applyInPandas(_draw(True), drawn.schema))
    times = (F.col("whole") + F.round("chance")).cast("long")
    return first.where(~undecided).unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * times).alias("taken"),
        times.alias("times"), "row_id")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, columns unchanged.

    Rows that agree in doc_id, source and number of words are taken alike.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    taken = (mix_sources(docs, **options).where("times > 0")
             .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"))
             .agg(F.max("times").alias("_times")))
    keyed = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_doc"),
                        F.col("source").cast("string").alias("_from"), words.alias("_words"))
    same = (F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size"))
            & F.col("_from").eqNullSafe(F.col("_source")))
    copies = F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))
    return keyed.join(taken, same).select("_row", copies.alias("_copy")).select("_row.*")
