"""Listing, search and history jobs with the standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import listings as Li
from wardline.plans import params
from wardline.sources.requests import parse_requests
from wardline.sources.tables import load_dataset, load_table


def list_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose full name contains "el" and email contains ".org", by id."""
    return Li.list_patients(load_table(spark, root, "patients"), name="el", email=".org")


def list_departments(spark: SparkSession, root: str) -> DataFrame:
    """Departments by name."""
    return Li.list_departments(load_table(spark, root, "departments"))


def patients_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose gender matches the case-sensitive pattern "Male"."""
    return Li.patients_by_gender(load_table(spark, root, "patients"), "Male")


def list_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Doctors with each specialization row and department name."""
    ds = load_dataset(spark, root, ["doctors", "doctor_specializations", "departments"])
    return Li.list_doctors(ds["doctors"], ds["doctor_specializations"], ds["departments"])


def list_appointments(spark: SparkSession, root: str) -> DataFrame:
    """January 2024 appointments with patient and doctor names."""
    ds = load_dataset(spark, root, ["appointments", "patients", "doctors"])
    return Li.list_appointments(ds["appointments"], ds["patients"], ds["doctors"],
                                start_date=params.LISTING_START, end_date=params.LISTING_END)


def list_billing(spark: SparkSession, root: str) -> DataFrame:
    """January 2024 bills with the names of their visit's patient and doctor."""
    ds = load_dataset(spark, root, ["billing", "appointments", "patients", "doctors"])
    return Li.list_billing(ds["billing"], ds["appointments"], ds["patients"], ds["doctors"],
                           start_date=params.LISTING_START, end_date=params.LISTING_END)


def list_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Prescriptions matching the free-text term "pril"."""
    ds = load_dataset(spark, root, ["prescriptions", "appointments", "patients", "doctors"])
    return Li.list_prescriptions(ds["prescriptions"], ds["appointments"], ds["patients"],
                                 ds["doctors"], q="pril")


def search_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose name contains "ka", with their next upcoming visit."""
    ds = load_dataset(spark, root, ["patients", "appointments"])
    return Li.search_patients(ds["patients"], ds["appointments"], params.NOW, name="ka", limit=None)


def search_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Every doctor's availability on 2024-01-20 at 10:00."""
    ds = load_dataset(spark, root, ["doctors", "doctor_specializations", "departments", "appointments"])
    return Li.search_doctors(ds["doctors"], ds["doctor_specializations"], ds["departments"],
                             ds["appointments"], date=params.SEARCH_DATE,
                             time=params.SEARCH_TIME, limit=None)


def linked_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Ids of appointments whose patient and doctor both exist."""
    ds = load_dataset(spark, root, ["appointments", "patients", "doctors"])
    return Li.linked_appointments(ds["appointments"], ds["patients"], ds["doctors"])


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Every patient with its ordered visits and doctor names."""
    ds = load_dataset(spark, root, ["patients", "appointments", "doctors"])
    return Li.patient_history(ds["patients"], ds["appointments"], ds["doctors"])


def patient_history_doc(spark: SparkSession, root: str) -> DataFrame:
    """Every patient with the whole rows of its visits."""
    ds = load_dataset(spark, root, ["patients", "appointments"])
    return Li.patient_history_doc(ds["patients"], ds["appointments"])


def match_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Up to twelve matching patients for every search-box request."""
    terms = parse_requests(load_table(spark, root, "api_requests"), "search").select("request_seq", "term")
    return Li.match_search_terms(terms, load_table(spark, root, "patients"))


def paginate(spark: SparkSession, root: str) -> DataFrame:
    """Page and position of every patient in the id-ordered listing, limit 999 (clamped to 50)."""
    patients = load_table(spark, root, "patients").select("patient_id")
    return Li.paginate(patients, "patient_id", [F.col("patient_id")], limit=999)
