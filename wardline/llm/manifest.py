"""A Merkle manifest of a set of documents: one root digest, and for every document its path to it.

Documents are the leaves of one hash tree per language, in order of doc_id; the
trees' roots, in order of language, are the leaves of the tree above.  A digest is
the SHA-256 of its children's digests in hexadecimal; a single node left over at
the end of a level is hashed alone.

A node is kept on the row of its first leaf.  With the rows in order, the other
children of its parent then stand a fixed number of rows away, so every level is
one lag and lead step.  Windows hold 256 neighbouring leaves, eight levels; their
top nodes are the rows of the next round.  A language of any size is thus spread
over all tasks, and eight levels cost one shuffle of digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.numbering import number_within
from wardline.session import materialize

FANOUT = 2
LEVELS = 8
WIDTH = FANOUT ** LEVELS


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and the value, or as - if null."""
    shown = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in shown)), 256)


def document_digest(n_chars: Column | None = None) -> Column:
    """The leaf of a document row, with another ``n_chars`` if given."""
    return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") if n_chars is None else n_chars,
                       F.col("text"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(steps, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings on a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _climb(nodes: DataFrame) -> DataFrame:
    """Adds ``top``, the digest LEVELS above on the first row of each block, and every row's ``steps`` up to there."""
    block = Window.partitionBy("tree", "block").orderBy("position")
    rows = nodes.withColumn("block", F.floor(F.col("position") / WIDTH)).withColumn("top", F.col("digest"))
    for level in range(LEVELS):
        stride = FANOUT ** level
        slot, grows = F.floor(F.col("position") / stride) % FANOUT, F.col("size") > stride
        left = [F.when(slot >= k, F.lag("top", k * stride).over(block)) for k in range(FANOUT - 1, 0, -1)]
        right = [F.when(slot + k < FANOUT, F.lead("top", k * stride).over(block)) for k in range(1, FANOUT)]
        step = F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
        rows = rows.withColumn(f"step{level}", F.when((F.col("position") % stride == 0) & grows, step))
        parent = F.when(grows, F.sha2(F.concat("top", f"step{level}.right"), 256)).otherwise(F.col("top"))
        rows = rows.withColumn("top", F.when(F.col("position") % (stride * FANOUT) == 0, parent))
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [f"step{level}" for level in range(LEVELS)]
    steps = F.array(*(F.last(name, ignorenulls=True).over(so_far) for name in names))
    return rows.withColumn("steps", F.filter(steps, lambda step: step.isNotNull())).drop(*names)


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The rounds of climbing from ``nodes`` (tree, position, size, digest and any others), and (tree, digest) of every top."""
    most, rounds = nodes.agg(F.max("size")).first()[0] or 0, []
    while not rounds or most > 1:
        rounds.append(_climb(nodes))
        nodes = materialize(rounds[-1].where(F.col("position") % WIDTH == 0).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / WIDTH).alias("size"), F.col("top").alias("digest")))
        most = -(-most // WIDTH)
    return rounds, nodes.select("tree", "digest")


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the first round with their tree's columns in ``tops``; ``steps`` leads on to the steps given there."""
    above = tops.withColumn("position", F.lit(0).cast("long"))
    for climbed in reversed(rounds):
        known = above.select("tree", F.col("position").alias("block"), F.col("steps").alias("steps_above"),
                             *(name for name in tops.columns if name not in ("tree", "steps")))
        above = (climbed.drop("top", "size").join(known, ["tree", "block"])
                 .withColumn("steps", F.concat("steps", "steps_above")).drop("block", "steps_above"))
    return above


def dataset_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, steps, received.

    ``steps`` holds the siblings on the way from the leaf to the root, as text left
    and right of the path; ``folded(leaf, steps)`` is the root again.  ``received`` is
    an optional expression over ``docs`` that is carried along.

    Needs doc_id, source, lang, n_chars and text, each of which may be null; others
    are ignored.  A null language is a language of its own, the first one; null ids
    come first.  Rows with the same doc_id are leaves of their own, in order of their
    digests.  No documents give no rows.
    """
    leaves = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        document_digest().alias("digest"), (F.lit(None).cast("string") if received is None else received).alias("received")))
    rounds, subroots = _grow(number_within(leaves, "tree", F.col("doc_id"), ["doc_id", "digest", "received"]))

    languages = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    # The first bytes of a language as a number, which orders languages as their text does.
    start = F.conv(F.hex(F.substring(F.rpad(F.encode("language", "utf-8"), 6, F.lit(b"\0")), 1, 6)), 16, 10)
    top_rounds, root = _grow(number_within(languages, "tree", start, ["language"]))
    no_steps = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    known = _descend(top_rounds, root.select("tree", F.col("digest").alias("root"), no_steps.alias("steps"))).select(
        F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")
    return _descend(rounds, known).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "steps", "received")
