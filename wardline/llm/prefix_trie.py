"""The trie of conversation prefixes: which conversations start alike, and what sharing their starts would save.

Turn sequences are cut at half depth.  The cut prefixes get names, so the lower
halves are sequences in tries of their own, one below each cut prefix; upper and
lower halves are then cut again, all at the same time, until every piece is a single
turn below a named prefix.  A name is a 128-bit digest.

Totals over subtrees take the same way back.  Once all tries of height s have
theirs, the totals at the top of every lower trie are added to the s nodes above it, which makes
tries of height 2s.  A trie of depth d thus needs log2(d) rounds, and a node
passes its total on only once.

Pieces of at most 256 turns are cut inside a row.  Longer sequences are first made
into sequences of such pieces, so a conversation of any length is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.numbering import number_within
from wardline.llm.tables import join_groups
from wardline.session import materialize

WIDTH = 256
STRIDE = 1024
NAME = ["name1", "name2"]
ABOVE = ["above1", "above2"]
JOINED = 1 << 16


def _joined(above: Column, turns: Column) -> Column:
    """The name of the prefix that leads from the prefix ``above`` over ``turns``."""
    return F.aggregate(turns, above, lambda name, turn: F.struct(
        name["name1"].bitwiseXOR(turn["name1"]).alias("name1"), name["name2"].bitwiseXOR(turn["name2"]).alias("name2")))


def _cut(turns: DataFrame, longest: int) -> DataFrame:
    """Adds ``above1`` and ``above2``, the name of the prefix before each turn.

    ``turns`` has conv_id, at (from 0), name1 and name2, the digests of a turn at its place.
    """
    item = F.struct("at", *NAME)
    pieces = turns.groupBy("conv_id", F.floor(F.col("at") / WIDTH).alias("piece")).agg(
        F.sort_array(F.collect_list(item)).alias("turns"), *(F.bit_xor(name).alias(name) for name in NAME))
    if longest > WIDTH:
        whole = materialize(pieces.select("conv_id", F.col("piece").alias("at"), *NAME))
        starts = _cut(whole, -(-longest // WIDTH)).select("conv_id", F.col("at").alias("piece"), *ABOVE)
        pieces = pieces.join(starts, ["conv_id", "piece"])
    else:
        pieces = pieces.withColumns({name: F.lit(0).cast("long") for name in ABOVE})
    pieces = pieces.select("conv_id", F.struct(*(F.col(a).alias(n) for a, n in zip(ABOVE, NAME))).alias("above"), "turns")
    half = 1 << (min(longest, WIDTH) - 1).bit_length() >> 1
    while half:
        upper, lower = F.slice("turns", 1, half), F.slice("turns", half + 1, half)
        halves = F.array(F.struct("above", upper.alias("turns")),
                         F.struct(_joined(F.col("above"), upper).alias("above"), lower.alias("turns")))
        pieces = pieces.select("conv_id", F.inline(F.filter(halves, lambda piece: F.size(piece["turns"]) > 0)))
        half >>= 1
    turn = F.col("turns")[0]
    return pieces.select("conv_id", turn["at"].alias("at"), *(turn[n].alias(n) for n in NAME),
                         *(F.col("above")[n].alias(a) for a, n in zip(ABOVE, NAME)))


def _paths(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, int]:
    """One row for every prefix of every conversation, the empty one included, and the longest depth."""
    said = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")]
    slim = materialize(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.xxhash64(F.lit(k), *said).alias(f"said{k}") for k in (1, 2)), F.length(said[1]).cast("long").alias("length")))
    placed = materialize(number_within(slim, "conv_id", F.col("turn"), ["turn", "said1", "said2", "length"]).select(
        "conv_id", F.col("position").alias("at"), *(F.xxhash64(F.lit(k), "position", f"said{k}").alias(f"name{k}") for k in (1, 2)),
        "length", F.col("size").alias("n_turns")))
    longest = placed.agg(F.max("n_turns")).first()[0] or 0
    named = _cut(placed.select("conv_id", "at", *NAME), max(longest, 1)).join(
        placed.select("conv_id", "at", "length", "n_turns"), ["conv_id", "at"])
    named = named.select("conv_id", (F.col("at") + 1).alias("depth"), "n_turns", "length", *ABOVE,
                         *(F.col(a).bitwiseXOR(F.col(n)).alias(n) for a, n in zip(ABOVE, NAME)))
    lengths = placed.where("at = 0").select("conv_id", "n_turns")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
             .join(lengths, "conv_id", "full")
             .select("conv_id", zero.alias("depth"), F.coalesce("n_turns", zero).alias("n_turns"), zero.alias("length"),
                     *(none.alias(a) for a in ABOVE), *(zero.alias(n) for n in NAME)))
    return materialize(named.unionByName(roots)), longest


def _graft(totals: DataFrame, paths: DataFrame, longest: int) -> DataFrame:
    """``totals`` (name, conv_id, depth, n_leaves, saved) summed over the subtree of every node."""
    height = 1
    while height <= longest:
        tops = totals.where((F.col("depth") % (2 * height) == height) & ((F.col("n_leaves") > 0) | (F.col("saved") > 0)))
        first, last = F.col("depth") - height, F.col("depth") - 1
        above = (tops.withColumn("from", F.explode(F.sequence(first, last, F.lit(STRIDE))))
                 .select("conv_id", "n_leaves", "saved",
                         F.explode(F.sequence("from", F.least(F.col("from") + STRIDE - 1, last))).alias("depth")))
        # Upper halves of conversations that go on below them.
        cut = F.floor(F.col("depth") / height)
        upper = paths.where((cut % 2 == 0) & (F.col("n_turns") >= (cut + 1) * height)).select("conv_id", "depth", *NAME)
        grafts = above.join(upper, ["conv_id", "depth"]).select(*NAME, F.lit(None).cast("long").alias("conv_id"), "depth",
                                                                "n_leaves", "saved")
        totals = materialize(totals.unionByName(grafts).groupBy("depth", *NAME).agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
        height *= 2
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for every conversation the node where it ends.

    Nodes: name1, name2, conv_id (the smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves (of the subtree), saved (characters that need no
    second reading if every prefix is kept, over the subtree).
    Ends: conv_id, name1, name2.

    ``turns`` has conv_id, turn, role and text; others are ignored.  Turns are
    ordered by ``turn``, null first, equal ones in a fixed order; a null role or text
    is empty; repeated rows are turns of their own; rows without conv_id belong to no
    conversation.  ``conversations`` may name further ones (conv_id), which have no turns.
    """
    paths, longest = _paths(turns, turns.select("conv_id") if conversations is None else conversations)
    nodes = materialize(paths.groupBy("depth", *NAME).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("length").alias("length"),
        *(F.first(a).alias(a) for a in ABOVE)))
    children = nodes.where("depth > 0").groupBy(*ABOVE).agg(F.count("*").alias("n_children")).select(
        *(F.col(a).alias(n) for a, n in zip(ABOVE, NAME)), "n_children")
    nodes = materialize(nodes.join(children, NAME, "left").fillna(0, "n_children"))
    own = nodes.select(*NAME, "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("length")).alias("saved"))
    totals = _graft(own, paths, longest).select(*NAME, "n_leaves", "saved")
    parents = nodes.where("n_children > 0").select(*(F.col(n).alias(a) for a, n in zip(ABOVE, NAME)),
                                                   F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_size"))
    whole = join_groups(nodes, parents, "_size", ABOVE).join(totals, NAME)
    return (whole.select(*NAME, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"),
            paths.where("depth = n_turns").select("conv_id", *NAME))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node as pieces of text: name1, name2, first id, text."""
    pieces, key, first, ids, size = [], None, None, [], 0

    def close() -> None:
        if ids:
            pieces.append((*key, first, ",".join(ids)))

    for batch in batches:
        for conv_id, *name in zip(*(column.to_pylist() for column in batch.columns)):
            if name != key or size > JOINED:
                close()
                key, first, ids, size = name, conv_id, [], 0
            ids.append(str(conv_id))
            size += len(ids[-1]) + 1
        yield _table(pieces, ["name1", "name2", "first", "ids"])
        pieces.clear()
    close()
    yield _table(pieces, ["name1", "name2", "first", "ids"])


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string() if name in ("ids", "ends_sha256") else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)], names=names)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node, which follow each other."""
    key, state, done = None, None, []
    for batch in batches:
        for one, other, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (one, other) == key:
                state.update(b",")
            else:
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (one, other), hashlib.sha256()
            state.update(ids.encode())
        yield _table(done, [*NAME, "ends_sha256"])
        done.clear()
    yield _table([(*key, state.hexdigest())] if key else [], [*NAME, "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids: decimal, ascending, between commas.

    Ids are joined into pieces of text in parallel, also those of one node; one task then reads the pieces of a node in turn.
    """
    order = ["name1", "name2", "conv_id"]
    pieces = (ends.select("conv_id", *NAME).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_join_ids, "name1 long, name2 long, first long, ids string"))
    return (pieces.repartition(*NAME).sortWithinPartitions(*NAME, "first")
            .mapInArrow(_digest_ids, "name1 long, name2 long, ends_sha256 string"))
