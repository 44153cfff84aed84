"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write results or cut lineage put their files under the folder
the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a fresh folder of its own under /tmp.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "wardline",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or get) a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the running context; when it is unset and the session runs in
    local mode, a new folder under /tmp is created and registered.  On a
    cluster an unset checkpoint folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="wardline-", dir="/tmp")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    base = shared_dir(spark)
    return _join(base, f"wardline-{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one decision set feeds several outputs (the outcome table and
    every changed table), so the decisions are computed once and all
    outputs derive from the same rows.  Checkpoint files live in the shared
    checkpoint folder and survive the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
