"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import materialize

# Most edges of a graph that is kept in one partition.
SMALL_GRAPH = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's smallest node.

    Nodes hang ever more of their neighbours on the smallest one they know, until
    every component is a star.  The rounds grow with the logarithm of the longest
    path; each is two aggregates and joins, and its result is checkpointed.  A small
    graph stays in one partition, so that its rounds write no shuffle files.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    larger_first = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(larger_first.distinct())
    before = state(current)
    small = before[0] <= SMALL_GRAPH

    def kept(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if small else df

    while before[0]:
        # Every node hangs its larger neighbours on the smallest node it knows.
        both = kept(current).select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = kept(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        # Then it hangs itself and its smaller neighbours on the smallest of these.
        smallest = wide.groupBy("a").agg(F.min("b").alias("m"))
        moved = F.explode(F.array("a", "b")).alias("a")
        current = materialize(kept(wide.join(smallest, "a").select(moved, F.col("m").alias("b")).where("a <> b")).distinct())
        now = state(current)
        if now == before:
            break
        before = now
    stars = kept(current).groupBy("a").agg(F.min("b").alias("b"))
    return kept(stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
                .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
