"""Writing job results: new tables and outcome tables under one run folder.

A job that changes the registry never overwrites its input.  It writes the
changed tables and its outcome table as Parquet into a new folder inside
the shared checkpoint folder, and hands back the outcome read from storage,
which also cuts the lineage of the computation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardline import schemas
from wardline.session import run_dir


def table_dir(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def write_table(df: DataFrame, folder: str, name: str, sort_key: str | None = None) -> str:
    """Write one table as Parquet, rows sorted within files by its key."""
    key = sort_key or schemas.KEY.get(name)
    out = df.sortWithinPartitions(key) if key and key in df.columns else df
    path = table_dir(folder, name)
    out.write.mode("errorifexists").parquet(path)
    return path


def write_run(spark: SparkSession, job: str, outcome: DataFrame,
              tables: dict[str, DataFrame] | None = None, outcome_key: str | None = None) -> DataFrame:
    """Write the complete changed tables and the outcome of one job run; return the stored outcome."""
    folder = run_dir(spark, job)
    for name, df in (tables or {}).items():
        write_table(df, folder, name)
    path = write_table(outcome, folder, "outcome", outcome_key or outcome.columns[0])
    return spark.read.parquet(path)


def read_run_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_dir(folder, name))


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether ``publish`` has completed this folder."""
    target, files = _file_system(spark, path)
    return files.exists(target)


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, none if there are none."""
    target, files = _file_system(spark, pattern)
    return [found.getPath().toString() for found in files.globStatus(target) or []]


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a folder that readers of its parent see only when it is complete."""
    hidden = _hidden(path)
    df.write.parquet(hidden, partitionBy=partition_by)
    _show(df.sparkSession, hidden, path)


def publish_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Write tables as a dataset folder, which appears when all of them are complete."""
    hidden = _hidden(path)
    for name, df in tables.items():
        write_table(df, hidden, f"{name}.parquet", schemas.KEY.get(name))
    _show(df.sparkSession, hidden, path)


def _hidden(path: str) -> str:
    parent, name = path.rsplit("/", 1)
    return f"{parent}/_writing-{name.replace('=', '-')}-{uuid.uuid4().hex}"


def _show(spark: SparkSession, hidden: str, path: str) -> None:
    source, files = _file_system(spark, hidden)
    if not files.rename(source, _file_system(spark, path)[0]):
        raise RuntimeError(f"{path} could not be published")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run wrote itself."""
    target, files = _file_system(spark, path)
    files.delete(target, True)
