"""Loading a dataset folder: one Parquet table per name.

A dataset folder holds ``<name>.parquet`` for each table (a file or a
folder of part files).  Reads are lazy, so column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardline import schemas


def table_path(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name + ".parquet" if "://" in root else os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset folder, with its columns in table order."""
    df = spark.read.parquet(table_path(root, name))
    schema = schemas.ALL_TABLES.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def load_dataset(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """The seven registry tables (or ``names``) of a dataset folder."""
    names = names or list(schemas.REGISTRY)
    return {n: load_table(spark, root, n) for n in names}


def stream_path(root: str, name: str) -> str:
    """A path a file stream source can watch for table ``name``.

    A table stored as a folder of part files is watched as that folder; a
    table stored as a single file is matched by a glob pattern, since a
    stream source needs a folder or a pattern.
    """
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
