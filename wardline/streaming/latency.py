"""Running latency histogram over the request log read as a stream.

A request delivered twice counts once, however far apart its copies arrive, and no
request is too late to count.  So there is no watermark: the ids seen are
kept in a state store on disk, partitioned like the stream.  The aggregation
state is one row per (backend, operation, status).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators.latency import latency_histogram
from wardline.sources.store import remove_own


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def histogram_stream(log_stream: DataFrame) -> DataFrame:
    """The streaming aggregation: cumulative buckets per (backend, operation, status)."""
    return latency_histogram(log_stream)


def run_latency_histogram(spark: SparkSession, source: str, table: str, checkpoint: str,
                          refresh: str | None = "5 seconds", max_files_per_trigger: int | None = None):
    """Start the stream; after every micro-batch the complete totals are published to ``table``.

    Each refresh writes a new folder ``epoch=<batch>/attempt=<id>`` and never
    touches earlier folders except the ones this run wrote itself, which
    it drops once a newer refresh is committed.  ``read_totals`` reads the
    newest committed refresh.  ``refresh`` is the processing-time trigger;
    ``None`` processes what is available and stops.  Restarting with the
    same ``checkpoint`` resumes without counting a row twice.
    """
    # A session of its own holds the state store setting, which leaves the caller's alone.
    spark = spark.newSession()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(schemas.REQUEST_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = histogram_stream(reader.parquet(source))
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{table.rstrip('/')}/epoch={batch_id:012d}/attempt=a{uuid.uuid4().hex}"
        batch.write.parquet(folder)
        for old in written:
            remove_own(spark, old)
        written[:] = [folder]

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=refresh) if refresh else writer.trigger(availableNow=True)
    return writer.start()


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest published totals (one attempt of the highest epoch)."""
    published = spark.read.parquet(table)
    newest = published.select(F.max(F.struct("epoch", "attempt")).alias("_m")).scalar()
    return (published.filter(F.struct("epoch", "attempt") == newest)
            .drop("epoch", "attempt"))
