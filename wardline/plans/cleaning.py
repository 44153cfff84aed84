"""Dataset-wide cleaning and audit jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators import dedup, validation as V
from wardline.operators.listings import list_doctors
from wardline.plans import params
from wardline.session import run_dir
from wardline.sources.store import write_table
from wardline.sources.tables import load_dataset


def deduplicate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Remove duplicate doctors with their cascade, then duplicate bills,
    prescriptions and specialization pairs; write the cleaned dataset.

    The cleaned tables are written first and their keys are audited from
    storage; what still fails is written as ``key_report``.  Returns the
    removed rows (table_name, row_id, reason).
    """
    removed, cleaned = dedup.deduplicate(load_dataset(spark, root))
    folder = run_dir(spark, "deduplicate_dataset")
    for name in schemas.REGISTRY:
        write_table(cleaned[name], folder, name)
    stored = {name: spark.read.parquet(f"{folder}/{name}") for name in schemas.REGISTRY}
    write_table(V.check_unique_keys(stored), folder, "key_report", "row_id")
    path = write_table(removed, folder, "removed", "row_id")
    return spark.read.parquet(path)


def check_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the five entity response contracts."""
    ds = load_dataset(spark, root)
    doctor_rows = list_doctors(ds["doctors"], ds["doctor_specializations"], ds["departments"])
    return V.check_contracts(ds, doctor_rows)


def quality_audit(spark: SparkSession, root: str, contracts: str = "check_contracts") -> DataFrame:
    """Every data-quality rule over the registry in one violations table.

    Writes all violations (audit, table_name, row_id, rule) and returns the
    counts per audit, table and rule.  ``contracts`` names the audit of response contracts.
    """
    ds = load_dataset(spark, root)
    doctor_rows = list_doctors(ds["doctors"], ds["doctor_specializations"], ds["departments"])
    visits = V.check_appointment_rules(ds["appointments"], params.NOW).select(
        F.lit("appointments").alias("table_name"), F.col("appointment_id").alias("row_id"), "rule")
    births = V.check_birth_dates(ds["patients"], params.TODAY).select(
        F.lit("patients").alias("table_name"), F.col("patient_id").alias("row_id"),
        F.lit("future_birth_date").alias("rule"))
    dups = V.find_duplicate_patients(ds["patients"]).select(
        F.lit("patients").alias("table_name"), F.col("patient_id").alias("row_id"),
        F.lit("duplicate_patient").alias("rule"))
    audits = {
        "check_constraints": V.check_constraints(ds),
        "check_unique_keys": V.check_unique_keys(ds),
        "check_foreign_keys": V.check_foreign_keys(ds),
        "check_appointment_rules": visits,
        "check_birth_dates": births,
        "find_duplicate_patients": dups,
        contracts: V.check_contracts(ds, doctor_rows),
    }
    violations = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("audit"), "table_name", "row_id", "rule") for name, df in audits.items()])
    folder = run_dir(spark, "quality_audit")
    path = write_table(violations, folder, "violations", "row_id")
    return (spark.read.parquet(path).groupBy("audit", "table_name", "rule")
            .agg(F.count(F.lit(1)).alias("violations")))


def quality_audit_fixed(spark: SparkSession, root: str) -> DataFrame:
    """The quality audit with the response contracts under the name of their fixed rules."""
    return quality_audit(spark, root, "check_contracts_fixed")
