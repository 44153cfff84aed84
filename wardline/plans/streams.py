"""Streaming jobs run to completion over a dataset folder's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.session import run_dir
from wardline.sources.tables import stream_path
from wardline.streaming.booking import read_decisions, run_booking_decisions
from wardline.streaming.latency import read_totals, run_latency_histogram


def stream_booking_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decide the dataset's booking requests as a stream; return the appended decisions."""
    folder = run_dir(spark, "stream_booking_decisions")
    query = run_booking_decisions(spark, stream_path(root, "api_requests"), root, f"{folder}/decisions",
                                  f"{folder}/checkpoint")
    query.awaitTermination()
    return read_decisions(spark, f"{folder}/decisions")


def stream_latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latency histogram of the dataset's request log as a stream; return the totals."""
    folder = run_dir(spark, "stream_latency_histogram")
    query = run_latency_histogram(spark, stream_path(root, "request_log"), f"{folder}/totals",
                                  f"{folder}/checkpoint", refresh=None)
    query.awaitTermination()
    return read_totals(spark, f"{folder}/totals")
