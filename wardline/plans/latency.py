"""Request-latency jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import latency as La
from wardline.sources.tables import load_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "request_log")


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative latency histogram per backend, operation and status."""
    return La.latency_histogram(_log(spark, root))


def latency_slo_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact p95/p99 latency and failure rate over all requests, with pass flags."""
    return La.latency_slo_report(_log(spark, root))


def latency_slo_by_operation(spark: SparkSession, root: str) -> DataFrame:
    """The service-level report per backend and operation."""
    return La.latency_slo_by_operation(_log(spark, root))


def latency_slo_report_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p95/p99 latency and the exact failure rate over all requests."""
    return La.latency_slo_report_approx(_log(spark, root))


def status_check_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests answered with the expected status code per backend and operation."""
    return La.status_check_rates(_log(spark, root))
