"""Booking decisions on a stream of API requests.

Each micro-batch is decided with the batch booking rules, every request judged
against its own ``requested_at`` (a UTC instant read as wall clock).  Visits
accepted by earlier micro-batches count as stored ones.  They are kept by day: a
micro-batch reads the days that its requests name and writes a new version of those
where it accepted a visit.  No day is forgotten, so a request that comes late, by however
much, never gets a taken slot; a day that nobody asks for any more is not read again.

A micro-batch's decisions appear at once, as the folder ``batch=<id>`` of the output
table.  A micro-batch that is repeated after a stop finds its folder and
writes nothing, so no decision is lost or repeated, however late its request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators.visits import book_appointments
from wardline.sources.requests import parse_requests
from wardline.sources.store import is_published, list_folders, publish, remove_own
from wardline.sources.tables import load_table

DAY = "appointment_date"
SLOT = ["doctor_id", DAY, "appointment_time"]
DECISION = ["request_seq", "requested_at", "status", "reject_reason"]
def decide(requests: DataFrame, visits: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """One decision per add_appointment request, with the slot it asked for."""
    decided = book_appointments(visits, patients, doctors, parse_requests(requests, "add_appointment"),
                                now_col="requested_at")
    return decided.select("request_seq", "requested_at",
                          F.when(F.col("_reason").isNull(), F.col("_status")).alias("status"),
                          F.col("_reason").alias("reject_reason"), *SLOT)


def latest_versions(spark: SparkSession, folder: str, batch_id: int) -> dict[dt.date, str]:
    """The newest folder of accepted visits per day among those that micro-batches before ``batch_id`` wrote."""
    latest = {}
    for path in sorted(list_folders(spark, f"{folder}/batch=*/{DAY}=*")):
        batch, day = (part.split("=", 1)[1] for part in path.rsplit("/", 2)[1:])
        if int(batch) < batch_id:
            latest[dt.date.fromisoformat(day)] = path
    return latest


def run_booking_decisions(spark: SparkSession, source: str, dataset_root: str, table: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          trigger_available_now: bool = True):
    """Start the decision stream over request files in ``source``; decisions append to ``table``.

    ``read_decisions`` reads them.  Restart with the same ``table`` and ``checkpoint``.
    """
    reader = spark.readStream.schema(schemas.API_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    appointments = load_table(spark, dataset_root, "appointments").select(*SLOT)
    accepted = f"{checkpoint.rstrip('/')}-accepted"
    patients, doctors = (load_table(spark, dataset_root, name) for name in ("patients", "doctors"))
    # Folders that this run wrote, and their day.
    written: dict[str, dt.date] = {}

    def visits_on(session: SparkSession, versions: dict[dt.date, str], rows: DataFrame) -> DataFrame:
        """Accepted visits on the days that ``rows`` name."""
        named = rows.select(DAY).where(F.col(DAY).isNotNull()).distinct().collect()
        paths = [versions[day] for day, in named if day in versions]
        if not paths:
            return session.createDataFrame([], appointments.schema)
        return session.read.option("basePath", accepted).parquet(*paths).select(
            "doctor_id", F.col(DAY).cast("date").alias(DAY), "appointment_time")

    def decide_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        versions = latest_versions(session, accepted, batch_id)
        decisions = f"{table.rstrip('/')}/batch={batch_id:012d}"
        if not is_published(session, decisions):
            asked = parse_requests(batch, "add_appointment")
            publish(decide(batch, appointments.unionByName(visits_on(session, versions, asked)), patients, doctors), decisions)
        version = f"{accepted}/batch={batch_id:012d}"
        if not is_published(session, version):
            new = session.read.parquet(decisions).where("reject_reason is null").select(*SLOT).dropna()
            publish(visits_on(session, versions, new).unionByName(new).hint("rebalance", DAY), version, partition_by=DAY)
        # The micro-batch before this one is complete, so versions that it replaced are not needed.
        for path, day in list(written.items()):
            if versions[day] != path:
                remove_own(session, path)
                del written[path]
        written.update((path, day) for day, path in latest_versions(session, accepted, batch_id + 1).items()
                       if f"/batch={batch_id:012d}/" in path)

    writer = (reader.parquet(source).writeStream.foreachBatch(decide_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_decisions(spark: SparkSession, table: str) -> DataFrame:
    """All decisions so far: request_seq, requested_at, status, reject_reason."""
    return spark.read.parquet(table).select(*DECISION)
