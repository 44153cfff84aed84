"""Report jobs: revenue, workload, medication trends, availability, pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import reports as R
from wardline.operators.listings import clamp_limit, page_of, paginate
from wardline.plans import params
from wardline.sources.requests import parse_requests
from wardline.sources.tables import load_dataset, load_table


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: bills and the sum of their totals, idle doctors included, highest first."""
    ds = load_dataset(spark, root, ["billing", "appointments", "doctors", "departments"])
    return R.revenue_report(ds["billing"], ds["appointments"], ds["doctors"], ds["departments"])


def revenue_report_page(spark: SparkSession, root: str, page=1, limit=10) -> tuple[DataFrame, DataFrame]:
    """One page of the revenue report and a one-row count of all its rows."""
    full = revenue_report(spark, root)
    rows = page_of(full, [F.col("total_revenue").desc(), "doctor_id"], page, limit, default_limit=10)
    total = full.agg(F.count(F.lit(1)).alias("total"))
    return rows, total


def revenue_report_pages(spark: SparkSession, root: str, limit=None) -> DataFrame:
    """The whole revenue report with every row's page, its position there and the number of all rows."""
    pages = paginate(revenue_report(spark, root), -F.col("total_revenue"), [F.col("total_revenue").desc(), "doctor_id"],
                     limit, default_limit=10)
    return pages.select("page", "position", "doctor_id", "doctor_name", "department_name", "total_appointments",
                        "total_revenue", F.lit(clamp_limit(limit, 10)).alias("limit"), "total")


def revenue_report_doc(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: bills and the sum of their consultation fees (document-store form)."""
    ds = load_dataset(spark, root, ["billing", "appointments", "doctors", "departments"])
    return R.revenue_report_doc(ds["billing"], ds["appointments"], ds["doctors"], ds["departments"])


def doctor_completed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: consultation fees billed for completed visits."""
    ds = load_dataset(spark, root, ["doctors", "appointments", "billing"])
    return R.doctor_completed_revenue(ds["doctors"], ds["appointments"], ds["billing"])


def per_doctor_for(spark: SparkSession, root: str, requested: DataFrame,
                   report: str = "doctor_appointment_count") -> tuple[DataFrame, DataFrame]:
    """A per-doctor report for requested doctor ids, and the requested ids that are not stored.

    ``requested`` has a ``doctor_id`` column; ``report`` is
    ``doctor_appointment_count`` or ``doctor_completed_revenue``.  Returns
    (rows of the stored requested doctors, rejected ids with reject_reason).
    """
    ds = load_dataset(spark, root, ["doctors", "appointments", "billing"])
    wanted = requested.select("doctor_id").distinct()
    doctors = ds["doctors"].join(wanted, "doctor_id", "left_semi")
    if report == "doctor_completed_revenue":
        rows = R.doctor_completed_revenue(doctors, ds["appointments"], ds["billing"])
    else:
        rows = R.doctor_appointment_count(doctors, ds["appointments"])
    return rows, R.unknown_doctors(wanted, ds["doctors"])


def doctor_appointment_count(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: appointments of any status."""
    ds = load_dataset(spark, root, ["doctors", "appointments"])
    return R.doctor_appointment_count(ds["doctors"], ds["appointments"])


def doctor_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor and specialization: patients, visits, completed and scheduled visits."""
    ds = load_dataset(spark, root, ["doctors", "doctor_specializations", "departments", "appointments"])
    return R.doctor_workload(ds["doctors"], ds["doctor_specializations"], ds["departments"],
                             ds["appointments"])


def doctor_workload_filtered(spark: SparkSession, root: str, department: str | None = "er", doctor_name: str | None = "o",
                             start_date="2024-01-01", end_date="2024-01-31", limit=None) -> DataFrame:
    """Workload of the doctors and visits that pass the filters, with every row's page and the number of all rows."""
    ds = load_dataset(spark, root, ["doctors", "doctor_specializations", "departments", "appointments"])
    rows = R.doctor_workload(ds["doctors"], ds["doctor_specializations"], ds["departments"], ds["appointments"],
                             department, doctor_name, start_date, end_date)
    pages = paginate(rows, -F.col("total_appointments"), R.workload_order(), limit, default_limit=10)
    return pages.select(*rows.columns, "page", "total")


def doctor_workload_doc(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: first specialization and exactly-cased visit counts (document-store form)."""
    ds = load_dataset(spark, root, ["doctors", "doctor_specializations", "appointments"])
    return R.doctor_workload_doc(ds["doctors"], ds["doctor_specializations"], ds["appointments"])


def doctor_workload_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: exact visit count and approximate distinct patients."""
    ds = load_dataset(spark, root, ["doctors", "appointments"])
    return R.doctor_workload_approx(ds["doctors"], ds["appointments"])


def medication_trends(spark: SparkSession, root: str) -> DataFrame:
    """Prescriptions per medication name, most frequent first."""
    return R.medication_trends(load_table(spark, root, "prescriptions"))


def medication_trends_doc(spark: SparkSession, root: str) -> DataFrame:
    """Prescriptions, distinct copied patients and doctors per medication name."""
    return R.medication_trends_doc(load_table(spark, root, "prescriptions"))


def doctor_availability(spark: SparkSession, root: str) -> DataFrame:
    """Booked times and availability for every availability probe request."""
    probes = parse_requests(load_table(spark, root, "api_requests"), "check_availability")
    probes = probes.filter(F.col("reject_reason").isNull()).select(
        "request_seq", "doctor_id", "appointment_date", "appointment_time")
    return R.doctor_availability(probes, load_table(spark, root, "appointments"))


def checkout_totals(spark: SparkSession, root: str) -> DataFrame:
    """Prices of every checkout request: subtotal, tax and total."""
    charges = parse_requests(load_table(spark, root, "api_requests"), "complete_checkout")
    priced = R.checkout_totals(charges, params.TAX_RATE, params.DISCOUNT_RATE)
    ok = F.col("reject_reason").isNull() | (F.col("reject_reason") != "malformed")
    return priced.select("request_seq", *[F.when(ok, F.col(c)).alias(c)
                                          for c in ("subtotal", "tax", "total")])
