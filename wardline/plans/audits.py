"""Data-quality audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import request_values
from wardline.operators import validation as V
from wardline.plans import params
from wardline.sources.tables import load_dataset, load_table


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """One row per row and violated column check rule."""
    ds = load_dataset(spark, root, ["patients", "doctors", "appointments", "prescriptions", "billing"])
    return V.check_constraints(ds)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a NULL or shared primary key, and rows sharing a unique key."""
    return V.check_unique_keys(load_dataset(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference names no parent."""
    return V.check_foreign_keys(load_dataset(spark, root))


def check_appointment_rules(spark: SparkSession, root: str) -> DataFrame:
    """Stored visits breaking the future-slot, opening-hours or 30-minute rules."""
    return V.check_appointment_rules(load_table(spark, root, "appointments"), params.NOW)


def check_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Patients born after today."""
    return V.check_birth_dates(load_table(spark, root, "patients"), params.TODAY)


def find_duplicate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients registered again under the same normalised identity."""
    return V.find_duplicate_patients(load_table(spark, root, "patients"))


def conflict_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many visits clash with a lower-id visit of the same doctor and day."""
    return V.conflict_audit(load_table(spark, root, "appointments"))


def check_request_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw request values, of every kind of request, that do not fit their column."""
    return request_values.check_request_values(load_table(spark, root, "api_requests"))
