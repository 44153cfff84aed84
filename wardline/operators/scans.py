"""Per-key "last earlier row" lookups that stay parallel on a hot key.

Sequential request semantics (each request sees the effect of earlier ones
with the same key) reduce to questions like "which was the last earlier
request with this key that set a value?".  A window partitioned by the key
alone would put a key holding a third of all rows in one task.  Instead the
order column is cut into global ranges (quantile bounds); rows are scanned
within (key, range), and each range's last match is carried into the later
ranges of its key through a window over one summary row per (key, range).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame, order_col: str, ranges: int | None) -> DataFrame:
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_scan_key", F.col(order_col).cast("double"))
    bounds = keyed.approxQuantile("_scan_key", [i / n for i in range(1, n)], 1.0 / (10 * n)) if n > 1 else []
    splits = [float("-inf")] + sorted(set(bounds)) + [float("inf")]
    if len(splits) == 2:
        return keyed.withColumn("_scan_range", F.lit(0.0)).drop("_scan_key")
    return (Bucketizer(splits=splits, inputCol="_scan_key", outputCol="_scan_range",
                       handleInvalid="keep").transform(keyed).drop("_scan_key"))


def last_earlier(df: DataFrame, key_cols: list, order_col: str, matches: dict,
                 ranges: int | None = None) -> DataFrame:
    """Add, per entry of ``matches``, the last earlier row of the same key that matched.

    ``matches`` maps an output column name to ``(condition, value)``; the
    output column holds ``struct(order, value)`` of the last row with a
    smaller ``order_col`` in the same key where ``condition`` holds, or NULL.
    ``order_col`` must be unique within a key.
    """
    ranged = _ranges(df, order_col, ranges)
    tagged = ranged
    for name, (cond, value) in matches.items():
        tagged = tagged.withColumn(
            "_m_" + name, F.when(cond, F.struct(F.col(order_col).alias("seq"), value.alias("value"))))
    inner = (Window.partitionBy(*key_cols, "_scan_range").orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, -1))
    for name in matches:
        tagged = tagged.withColumn("_in_" + name, F.last("_m_" + name, ignorenulls=True).over(inner))
    summary = tagged.groupBy(*key_cols, "_scan_range").agg(
        *[F.max("_m_" + name).alias("_last_" + name) for name in matches])
    outer = (Window.partitionBy(*key_cols).orderBy("_scan_range")
             .rowsBetween(Window.unboundedPreceding, -1))
    for name in matches:
        summary = summary.withColumn("_prev_" + name, F.last("_last_" + name, ignorenulls=True).over(outer))
    summary = summary.select(*key_cols, "_scan_range", *["_prev_" + n for n in matches])
    joined = tagged.join(summary, [*key_cols, "_scan_range"], "left")
    for name in matches:
        joined = joined.withColumn(name, F.coalesce(F.col("_in_" + name), F.col("_prev_" + name)))
    drop = ["_scan_range"] + [p + n for n in matches for p in ("_m_", "_in_", "_prev_")]
    return joined.drop(*drop)

