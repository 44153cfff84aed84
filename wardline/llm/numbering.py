"""Positions of rows within their groups, found in parallel also for a group of any size."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, sort_key: Column, order: list) -> DataFrame:
    """Adds ``position`` (from 0, in ``order``) and ``size``, the rows of the group.

    ``sort_key`` is a number that never decreases along ``order``; null comes first.
    Rows are cut into ranges of it and numbered range by range, so a group that
    holds most rows is spread over all tasks.  ``rows`` is read several times: pass
    a stored table.  ``group`` has no nulls.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("_key", F.coalesce(sort_key.cast("double"), F.lit(float("-inf"))))
    bounds = keyed.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [float("-inf"), *sorted({b for b in bounds if abs(b) != float("inf")}), float("inf")]
    if len(splits) > 2:
        ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(keyed)
    else:
        ranged = keyed.withColumn("_range", F.lit(0.0))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("size"))
    local = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (ranged.withColumn("_local", local).join(counts, [group, "_range"])
            .withColumn("position", F.col("_before") + F.col("_local") - 1).drop("_key", "_range", "_local", "_before"))
