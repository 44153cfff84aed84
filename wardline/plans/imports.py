"""CSV import jobs over raw patient CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.session import run_dir
from wardline.sources import csv_lines
from wardline.sources.store import write_table
from wardline.sources.tables import load_table


def check_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient CSV values that do not fit the column types."""
    return csv_lines.check_column_types(load_table(spark, root, "import_lines"))


def csv_import_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the patient CSV files into patients (last line wins), quarantine bad lines.

    Writes the quarantine, the per-file line counts and the new patients
    table, then checks that the written table has as many rows as the
    result it returns.
    """
    new_patients, quarantine, counts = csv_lines.csv_import_upsert(
        load_table(spark, root, "patients"), load_table(spark, root, "import_lines"))
    folder = run_dir(spark, "csv_import_upsert")
    write_table(quarantine, folder, "quarantine", "line_no")
    write_table(counts, folder, "file_counts", "file_name")
    seen = Observation()
    path = write_table(new_patients.observe(seen, F.count(F.lit(1)).alias("rows")), folder, "patients")
    stored = spark.read.parquet(path)
    written, expected = stored.count(), seen.get["rows"]
    if written != expected:
        raise RuntimeError(f"patients written {written} rows, expected {expected}")
    return stored.orderBy(F.col("patient_id"))
