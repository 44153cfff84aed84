"""Global row numbers without a single-task window.

A window with no ``partitionBy`` moves every row into one task.  Instead the
rows are cut into ordered ranges of a numeric sort key (bounds from
``approxQuantile``, placed with a binary search by ``Bucketizer``), numbered
inside each range in parallel, and shifted by the running count of the
ranges before it.  The per-range counts are one row per range, so the
offsets table has a fixed size and is broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return max(1, int(ranges))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(df: DataFrame, sort_key: str | Column, order: list,
                      out_col: str = "row_number", ranges: int | None = None,
                      weight: str | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position of each row in ``order``.

    With ``weight``, a column of whole numbers, the running total of that column instead.
    ``sort_key`` must be a numeric expression that never decreases along
    ``order`` (ties allowed); ``order`` must make rows distinct for the
    numbering to be deterministic.
    """
    n = _range_count(df, ranges)
    weighed = F.col(weight) if weight else F.lit(1)
    keyed = df.withColumn("_sort_key", (F.col(sort_key) if isinstance(sort_key, str) else sort_key).cast("double"))
    if n > 1:
        probs = [i / n for i in range(1, n)]
        bounds = keyed.approxQuantile("_sort_key", probs, 1.0 / (10 * n))
    else:
        bounds = []
    splits = [float("-inf")] + sorted(set(b for b in bounds if b is not None)) + [float("inf")]
    if len(splits) == 2:
        bucketed = keyed.withColumn("_range", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol="_sort_key", outputCol="_range",
                              handleInvalid="keep").transform(keyed)
    counts = bucketed.groupBy("_range").agg(F.sum(weighed).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.withColumn("_local", F.sum(weighed).over(so_far))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_offset", "_local", "_sort_key"))


def assign_ids(existing: DataFrame, id_col: str, new_rows: DataFrame, order_col: str,
               out_col: str | None = None) -> DataFrame:
    """Number ``new_rows`` densely after the largest stored ``id_col``.

    The row at rank r by ``order_col`` (unique) gets max(existing) + r, or r
    when ``existing`` is empty.  The maximum is one aggregate value, read as a
    scalar subquery.
    """
    out_col = out_col or id_col
    base = existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    ranked = global_row_number(new_rows, order_col, [F.col(order_col)], "_rank")
    return ranked.withColumn(out_col, base + F.col("_rank")).drop("_rank")


def assign_ids_together(new_rows: DataFrame, order_col: str, targets: list) -> DataFrame:
    """Number ``new_rows`` once and give them ids in several tables at the same rank.

    ``targets`` is a list of ``(existing, id_col, out_col)``: each out_col is
    max(existing.id_col) + rank, so one numbering serves every table a
    request adds a row to.
    """
    ranked = global_row_number(new_rows, order_col, [F.col(order_col)], "_rank")
    for existing, id_col, out_col in targets:
        base = existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
        ranked = ranked.withColumn(out_col, base + F.col("_rank"))
    return ranked.drop("_rank")
