"""Request-latency summaries over the request log.

Each ``request_id`` counts once (a repeated delivery is an identical copy).
Exact percentiles are computed without gathering a group's values in one
task: rows are numbered globally by (group, duration) with range-partitioned
ranks, and only the rows at the two ranks around each percentile position
are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.ranking import global_row_number
from wardline.session import materialize

# Cumulative histogram upper bounds in seconds, as column names and values.
BUCKET_BOUNDS = (("le_0_05", 0.05), ("le_0_1", 0.1), ("le_0_5", 0.5), ("le_1", 1.0),
                 ("le_2", 2.0), ("le_5", 5.0))

# Pass thresholds of the service-level report.
P95_LIMIT_MS = 300.0
P99_LIMIT_MS = 600.0
FAILURE_LIMIT = 0.01


def unique_requests(log: DataFrame) -> DataFrame:
    """One row per request_id."""
    return log.dropDuplicates(["request_id"])


def histogram_columns(seconds) -> list:
    return ([F.count_if(seconds <= bound).alias(name) for name, bound in BUCKET_BOUNDS]
            + [F.count(F.lit(1)).alias("le_inf"), F.sum(seconds).alias("sum_seconds"),
               F.count(F.lit(1)).alias("count")])


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative counts per (backend, operation, status) at the fixed bounds, sum and count."""
    seconds = F.col("duration_ms") / 1000.0
    return unique_requests(log).groupBy("backend", "operation", "status").agg(*histogram_columns(seconds))


def _failure(status) -> F.Column:
    return F.coalesce(status >= 400, F.lit(False))


def exact_percentiles(counted: DataFrame, group_cols: list, value_col: str, count_col: str,
                      probabilities=(0.95, 0.99)) -> DataFrame:
    """Exact percentiles with linear interpolation, per group, as ``_p0``, ``_p1``, ...

    ``counted`` has one row per group and distinct value, with how often it
    occurs.  For n sorted values the percentile p is the value at 1-based
    position 1 + p(n - 1), interpolated between its neighbours; a value covers the
    positions up to its running count.  NULL values do not count.
    """
    counted = counted.filter(F.col(value_col).isNotNull())
    total = F.sum(count_col).alias("_n")
    if group_cols:
        gw = Window.orderBy(*group_cols)
        # One row per group: its number and running start are found in one task.
        groups = counted.groupBy(*group_cols).agg(total).withColumns({
            "_gidx": F.row_number().over(gw) - 1,
            "_start": F.coalesce(F.sum("_n").over(gw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
        keyed = counted.join(groups, group_cols)
    else:
        keyed = counted.withColumns({"_n": counted.select(total).scalar(), "_gidx": F.lit(0), "_start": F.lit(0)})
    span = 1.0e12  # group index stride in the numeric sort key; values are far below it
    ranked = global_row_number(keyed, F.col("_gidx") * span + F.col(value_col),
                               [F.col("_gidx"), F.col(value_col)], "_end", weight=count_col)
    end = F.col("_end") - F.col("_start")

    def at(position):
        return F.max(F.when((position <= end) & (position > end - F.col(count_col)), F.col(value_col)))

    def percentile(p: float):
        position = F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)
        low, high = at(F.floor(position)), at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    return ranked.groupBy(*group_cols).agg(*[percentile(p).alias(f"_p{i}") for i, p in enumerate(probabilities)])


def _slo(log: DataFrame, group_cols: list) -> DataFrame:
    # One pass over the log counts requests and failures per duration; all else follows from these counts.
    counted = materialize(unique_requests(log).groupBy(*group_cols, "duration_ms").agg(
        F.count(F.lit(1)).alias("_requests"), F.count_if(_failure(F.col("status"))).alias("_failures")))
    counts = counted.groupBy(*group_cols).agg(
        F.coalesce(F.sum("_requests"), F.lit(0)).alias("requests"),
        F.try_divide(F.sum("_failures"), F.sum("_requests")).alias("failure_rate"))
    pcts = exact_percentiles(counted, group_cols, "duration_ms", "_requests")
    if group_cols:
        joined = counts.join(pcts, group_cols, "left")
    else:
        joined = counts.select("*", pcts.select("_p0").scalar().alias("_p0"),
                               pcts.select("_p1").scalar().alias("_p1"))
    return _flags(joined.withColumnRenamed("_p0", "p95_ms").withColumnRenamed("_p1", "p99_ms"),
                  group_cols, with_passed=True)


def _flags(df: DataFrame, group_cols: list, with_passed: bool) -> DataFrame:
    cols = [*group_cols, F.col("requests"), F.col("p95_ms").cast("double").alias("p95_ms"),
            F.col("p99_ms").cast("double").alias("p99_ms"),
            F.col("failure_rate").cast("double").alias("failure_rate"),
            (F.col("p95_ms") < P95_LIMIT_MS).alias("p95_pass"),
            (F.col("p99_ms") < P99_LIMIT_MS).alias("p99_pass"),
            (F.col("failure_rate") < FAILURE_LIMIT).alias("failure_pass")]
    out = df.select(*cols)
    if with_passed:
        out = out.withColumn("passed", F.col("p95_pass") & F.col("p99_pass") & F.col("failure_pass"))
    return out


def latency_slo_report(log: DataFrame) -> DataFrame:
    """One row: requests, exact p95/p99 latency, failure rate and pass flags."""
    return _slo(log, [])


def latency_slo_by_operation(log: DataFrame) -> DataFrame:
    """The service-level report per (backend, operation)."""
    return _slo(log, ["backend", "operation"])


def latency_slo_report_approx(log: DataFrame, accuracy: int = 100000) -> DataFrame:
    """One row with approximate p95/p99 (Greenwald-Khanna summaries) and the exact failure rate."""
    reqs = unique_requests(log)
    agg = reqs.agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_if(_failure(F.col("status"))) / F.count(F.lit(1))).alias("failure_rate"),
        F.percentile_approx("duration_ms", [0.95, 0.99], accuracy).alias("_p"))
    return _flags(agg.withColumn("p95_ms", F.col("_p")[0]).withColumn("p99_ms", F.col("_p")[1]),
                  [], with_passed=False)


def status_check_rates(log: DataFrame) -> DataFrame:
    """Per (backend, operation): share of requests answered with the expected code."""
    expected = F.when(F.col("operation").startswith("add_"), F.lit(201)).otherwise(F.lit(200))
    return (unique_requests(log).groupBy("backend", "operation").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == expected).alias("passed"))
        .withColumn("pass_rate", (F.col("passed") / F.col("checks")).cast("double")))
