"""Batch change jobs: API requests of one kind applied to the registry.

Each job reads the requests of its kind from ``api_requests``, decides them
in ``request_seq`` order against the stored tables, writes the changed
tables and the outcome table to a new run folder, and returns the stored
outcome (one row per request).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import checkout as Co
from wardline.operators import registration as Rg
from wardline.operators import removal as Rm
from wardline.operators import visits as Vi
from wardline.plans import params
from wardline.sources.requests import parse_requests
from wardline.sources.store import write_run, write_table
from wardline.sources.tables import load_dataset, load_table
from wardline.session import run_dir


def _requests(spark: SparkSession, root: str, kind: str, with_body: bool = False) -> DataFrame:
    raw = load_table(spark, root, "api_requests").filter(F.col("kind") == kind)
    parsed = parse_requests(raw)
    if with_body:
        parsed = parsed.join(raw.select("request_seq", "body"), "request_seq")
    return parsed


def parse_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows for every API request; malformed bodies quarantined.

    Writes the quarantine (request_seq of bodies that are not JSON objects)
    and one typed table per kind, partitioned by kind.
    """
    parsed = parse_requests(load_table(spark, root, "api_requests"))
    folder = run_dir(spark, "parse_api_requests")
    stored = folder + "/requests"
    # Rebalancing splits a frequent kind over several tasks and joins small ones.
    (parsed.hint("rebalance", "kind").sortWithinPartitions("kind", "request_seq")
     .write.partitionBy("kind").parquet(stored))
    write_table(spark.read.parquet(stored).filter(F.col("reject_reason") == "malformed")
                .select("request_seq", "kind", "reject_reason"), folder, "quarantine", "request_seq")
    return spark.read.parquet(stored).select(*parsed.columns)


def register_patients(spark: SparkSession, root: str) -> DataFrame:
    """Register new patients from add_patient requests."""
    outcome, tables = Rg.register_patients(load_table(spark, root, "patients"),
                                             _requests(spark, root, "add_patient"), params.NOW)
    return write_run(spark, "register_patients", outcome, tables)


def register_patients_doc(spark: SparkSession, root: str) -> DataFrame:
    """Append every well-formed add_patient request as a document-store patient."""
    raw = load_table(spark, root, "api_requests").filter(F.col("kind") == "add_patient")
    outcome, tables = Rg.register_patients_doc(load_table(spark, root, "patients"),
                                                 raw.select("request_seq", "body"), params.NOW)
    return write_run(spark, "register_patients_doc", outcome, tables)


def register_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Register new doctors and their specialization from add_doctor requests."""
    ds = load_dataset(spark, root, ["doctors", "doctor_specializations", "departments"])
    outcome, tables = Rg.register_doctors(ds["doctors"], ds["doctor_specializations"], ds["departments"],
                                            _requests(spark, root, "add_doctor"))
    return write_run(spark, "register_doctors", outcome, tables)


def register_doctors_doc(spark: SparkSession, root: str) -> DataFrame:
    """Document-store doctor registration: add_doctor requests without the department check."""
    ds = load_dataset(spark, root, ["doctors", "doctor_specializations", "departments"])
    outcome, tables = Rg.register_doctors(ds["doctors"], ds["doctor_specializations"], ds["departments"],
                                            _requests(spark, root, "add_doctor"), check_department=False)
    return write_run(spark, "register_doctors_doc", outcome, tables)


def book_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Decide add_appointment requests and append the accepted bookings."""
    ds = load_dataset(spark, root, ["appointments", "patients", "doctors"])
    outcome, tables = Vi.book_appointments_batch(
        ds["appointments"], ds["patients"], ds["doctors"], _requests(spark, root, "add_appointment"),
        params.NOW)
    return write_run(spark, "book_appointments", outcome, tables)


def book_appointments_doc(spark: SparkSession, root: str) -> DataFrame:
    """Append every well-formed add_appointment request (document-store form)."""
    outcome, tables = Vi.book_appointments_doc(load_table(spark, root, "appointments"),
                                                 _requests(spark, root, "add_appointment", True), params.NOW)
    return write_run(spark, "book_appointments_doc", outcome, tables)


def update_appointment_status(spark: SparkSession, root: str) -> DataFrame:
    """Apply update_appointment requests with revalidation of each visit."""
    outcome, tables = Vi.update_appointment_status(load_table(spark, root, "appointments"),
                                                   _requests(spark, root, "update_appointment"), params.NOW)
    return write_run(spark, "update_appointment_status", outcome, tables)


def update_appointment_status_doc(spark: SparkSession, root: str) -> DataFrame:
    """Store update_appointment statuses verbatim, the last request winning."""
    outcome, tables = Vi.update_appointment_status_doc(load_table(spark, root, "appointments"),
                                                       _requests(spark, root, "update_appointment", True))
    return write_run(spark, "update_appointment_status_doc", outcome, tables)


def cancel_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Apply cancel_appointment requests."""
    outcome, tables = Vi.cancel_appointments(load_table(spark, root, "appointments"),
                                             _requests(spark, root, "cancel_appointment"), params.NOW)
    return write_run(spark, "cancel_appointments", outcome, tables)


def checkout(spark: SparkSession, root: str) -> DataFrame:
    """Complete visits from complete_checkout requests: status, prescription and taxed bill."""
    ds = load_dataset(spark, root, ["appointments", "prescriptions", "billing"])
    outcome, tables = Co.checkout(ds["appointments"], ds["prescriptions"], ds["billing"],
                                  _requests(spark, root, "complete_checkout"), params.NOW,
                                  params.TAX_RATE, params.DISCOUNT_RATE)
    return write_run(spark, "checkout", outcome, tables)


def checkout_doc(spark: SparkSession, root: str) -> DataFrame:
    """Document-store checkout of complete_checkout requests: untaxed bill, repeats bill again."""
    ds = load_dataset(spark, root, ["appointments", "prescriptions", "billing"])
    outcome, tables = Co.checkout_doc(ds["appointments"], ds["prescriptions"], ds["billing"],
                                      _requests(spark, root, "complete_checkout"), params.NOW)
    return write_run(spark, "checkout_doc", outcome, tables)


def delete_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Delete appointments with their bills and prescriptions."""
    ds = load_dataset(spark, root, ["appointments", "prescriptions", "billing"])
    outcome, tables = Rm.delete_appointments(ds["appointments"], ds["prescriptions"], ds["billing"],
                                             _requests(spark, root, "delete_appointment"))
    return write_run(spark, "delete_appointments", outcome, tables)


def delete_patients(spark: SparkSession, root: str) -> DataFrame:
    """Delete patients with their visits and those visits' bills and prescriptions."""
    ds = load_dataset(spark, root, ["patients", "appointments", "prescriptions", "billing"])
    outcome, tables = Rm.delete_patients(ds["patients"], ds["appointments"], ds["prescriptions"],
                                         ds["billing"], _requests(spark, root, "delete_patient"))
    return write_run(spark, "delete_patients", outcome, tables)


def delete_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Delete doctors with their specializations, visits, bills and prescriptions."""
    ds = load_dataset(spark, root, ["doctors", "doctor_specializations", "appointments",
                                    "prescriptions", "billing"])
    outcome, tables = Rm.delete_doctors(ds["doctors"], ds["doctor_specializations"], ds["appointments"],
                                        ds["prescriptions"], ds["billing"],
                                        _requests(spark, root, "delete_doctor"))
    return write_run(spark, "delete_doctors", outcome, tables)


def delete_patients_doc(spark: SparkSession, root: str) -> DataFrame:
    """Document-store patient delete by each table's own patient_id."""
    ds = load_dataset(spark, root, ["patients", "appointments", "prescriptions", "billing"])
    outcome, tables = Rm.delete_patients_doc(ds["patients"], ds["appointments"], ds["prescriptions"],
                                             ds["billing"], _requests(spark, root, "delete_patient"))
    return write_run(spark, "delete_patients_doc", outcome, tables)
