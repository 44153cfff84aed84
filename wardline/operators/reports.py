"""Revenue, workload, medication and availability reports.

Facts are aggregated before they meet a dimension: bills are summed per
appointment, then per doctor, so the join to doctors sees one row per
doctor whatever the skew of the bill table.  Partial (map-side) aggregation
absorbs a hot doctor or appointment key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import expressions as X

MONEY_SUM = "decimal(20,2)"


def _department_names(departments: DataFrame) -> DataFrame:
    return departments.select("department_id", "department_name")


def _doctor_frame(doctors: DataFrame, departments: DataFrame) -> DataFrame:
    return (doctors.select("doctor_id", X.full_name("first_name", "last_name").alias("doctor_name"),
                           "department_id")
            .join(_department_names(departments), "department_id", "left"))


def _bills_per_doctor(billing: DataFrame, appointments: DataFrame, amount: str,
                      start_date=None, end_date=None) -> DataFrame:
    bills = billing
    if start_date is not None:
        bills = bills.filter(F.to_date("bill_date") >= F.lit(start_date))
    if end_date is not None:
        bills = bills.filter(F.to_date("bill_date") <= F.lit(end_date))
    per_visit = (bills.filter(F.col("appointment_id").isNotNull())
                 .groupBy("appointment_id")
                 .agg(F.count(F.lit(1)).alias("_bills"), F.sum(amount).alias("_amount")))
    visits = appointments.select("appointment_id", "doctor_id").filter(F.col("doctor_id").isNotNull())
    return (per_visit.join(visits, "appointment_id")
            .groupBy("doctor_id")
            .agg(F.sum("_bills").alias("_bills"), F.sum("_amount").alias("_amount")))


def revenue_report(billing: DataFrame, appointments: DataFrame, doctors: DataFrame,
                   departments: DataFrame, doctor_id=None, department=None,
                   start_date=None, end_date=None, amount: str = "total_amount") -> DataFrame:
    """Per doctor: number of bills and the sum of ``amount``, highest first.

    A bill belongs to the doctor of its appointment.  Idle doctors appear
    with zeros unless a date filter is given, in which case only doctors
    with bills in the range remain.  ``department`` is a contains test on
    the department name.
    """
    per_doctor = _bills_per_doctor(billing, appointments, amount, start_date, end_date)
    docs = _doctor_frame(doctors, departments)
    if doctor_id is not None:
        docs = docs.filter(F.col("doctor_id") == F.lit(doctor_id))
    if department:
        docs = docs.filter(X.contains("department_name", department))
    how = "inner" if (start_date is not None or end_date is not None) else "left"
    return (docs.join(per_doctor, "doctor_id", how)
            .select("doctor_id", "doctor_name", "department_name",
                    F.coalesce("_bills", F.lit(0)).cast("long").alias("total_appointments"),
                    F.coalesce("_amount", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), "doctor_id"))


def revenue_report_doc(billing: DataFrame, appointments: DataFrame, doctors: DataFrame,
                       departments: DataFrame, doctor_id=None, department=None) -> DataFrame:
    """Document-store revenue: bills per doctor and the sum of consultation fees.

    ``department`` must equal the department name exactly.
    """
    out = revenue_report(billing, appointments, doctors, departments, doctor_id=doctor_id,
                         amount="consultation_fee")
    if department:
        out = out.filter(F.col("department_name") == F.lit(department))
    return out


def doctor_completed_revenue(doctors: DataFrame, appointments: DataFrame,
                             billing: DataFrame) -> DataFrame:
    """Per doctor, consultation fees of bills for visits whose status is completed (any case)."""
    completed = (appointments.filter(F.lower("status") == "completed")
                 .select("appointment_id", "doctor_id"))
    fees = (billing.filter(F.col("appointment_id").isNotNull())
            .groupBy("appointment_id").agg(F.sum("consultation_fee").alias("_fee")))
    per_doctor = (fees.join(completed, "appointment_id")
                  .groupBy("doctor_id").agg(F.sum("_fee").alias("_fee")))
    return (doctors.select("doctor_id").join(per_doctor, "doctor_id", "left")
            .select("doctor_id", F.coalesce("_fee", F.lit(0)).cast(MONEY_SUM).alias("revenue")))


def doctor_appointment_count(doctors: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per doctor, appointments of any status; 0 when none."""
    counts = appointments.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_n"))
    return (doctors.select("doctor_id").join(counts, "doctor_id", "left")
            .select("doctor_id", F.coalesce("_n", F.lit(0)).cast("long").alias("appointment_count")))


def unknown_doctors(requested: DataFrame, doctors: DataFrame) -> DataFrame:
    """Requested doctor ids that are not stored, with reject_reason ``not_found``."""
    return (requested.select("doctor_id").distinct()
            .join(doctors.select("doctor_id"), "doctor_id", "left_anti")
            .withColumn("reject_reason", F.lit("not_found")))


def _visit_counts(appointments: DataFrame, completed, scheduled) -> DataFrame:
    return appointments.filter(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if(completed).alias("completed_appointments"),
        F.count_if(scheduled).alias("scheduled_appointments"),
    )


def workload_order() -> list:
    """Busiest doctors first, then by name, id and specialization."""
    return [F.col("total_appointments").desc(), F.col("doctor_name").asc_nulls_last(), F.col("doctor_id"),
            F.col("specialization").asc_nulls_last()]


def doctor_workload(doctors: DataFrame, specializations: DataFrame, departments: DataFrame,
                    appointments: DataFrame, department: str | None = None, doctor_name: str | None = None,
                    start_date=None, end_date=None) -> DataFrame:
    """Per doctor and distinct specialization value: patients and visit counts.

    A specialization value held by k rows multiplies the three visit counts
    by k (unique_patients is not multiplied), so rows of one doctor do not
    add up to a total.  ``department`` and ``doctor_name`` are contains tests.
    With a date, only visits from ``start_date`` to ``end_date`` count and idle
    doctors have no row.
    """
    if start_date is not None:
        appointments = appointments.filter(F.col("appointment_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        appointments = appointments.filter(F.col("appointment_date") <= F.lit(end_date).cast("date"))
    how = "left" if start_date is None and end_date is None else "inner"
    counts = _visit_counts(appointments, F.lower("status") == "completed",
                           F.lower("status") == "scheduled")
    specs = specializations.groupBy("doctor_id", "specialization").agg(F.count(F.lit(1)).alias("_k"))
    docs = _doctor_frame(doctors, departments).join(specs, "doctor_id", "left")
    if department:
        docs = docs.filter(X.contains("department_name", department))
    if doctor_name:
        docs = docs.filter(X.contains("doctor_name", doctor_name))
    k = F.coalesce("_k", F.lit(1))
    return (docs.join(counts, "doctor_id", how)
            .select("doctor_id", "doctor_name", "department_name", "specialization",
                    F.coalesce("unique_patients", F.lit(0)).cast("long").alias("unique_patients"),
                    (F.coalesce("total_appointments", F.lit(0)) * k).cast("long").alias("total_appointments"),
                    (F.coalesce("completed_appointments", F.lit(0)) * k).cast("long").alias("completed_appointments"),
                    (F.coalesce("scheduled_appointments", F.lit(0)) * k).cast("long").alias("scheduled_appointments"))
            .orderBy(*workload_order()))


def doctor_workload_doc(doctors: DataFrame, specializations: DataFrame,
                        appointments: DataFrame) -> DataFrame:
    """Per doctor: first specialization (lowest id) and exactly-cased visit counts."""
    counts = _visit_counts(appointments, F.col("status") == "Completed",
                           F.col("status") == "Scheduled")
    first_spec = specializations.groupBy("doctor_id").agg(
        F.min_by("specialization", "id").alias("specialization"))
    docs = (doctors.select("doctor_id", X.full_name("first_name", "last_name").alias("doctor_name"))
            .join(first_spec, "doctor_id", "left"))
    return (docs.join(counts, "doctor_id", "left")
            .select("doctor_id", "doctor_name", "specialization",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("unique_patients", "total_appointments",
                                "completed_appointments", "scheduled_appointments")])
            .orderBy(F.col("total_appointments").desc(), "doctor_id"))


def doctor_workload_approx(doctors: DataFrame, appointments: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per doctor: exact visit count and an estimate of distinct patients.

    The sketch is a short list of values until a doctor has many patients.
    """
    counts = appointments.filter(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", log2_registers)).alias("_p"))
    return (doctors.select("doctor_id").join(counts, "doctor_id", "left")
            .select("doctor_id", F.coalesce("_n", F.lit(0)).cast("long").alias("total_appointments"),
                    F.coalesce("_p", F.lit(0)).cast("double").alias("approx_unique_patients")))


def medication_trends(prescriptions: DataFrame) -> DataFrame:
    """Prescriptions per medication name as stored, most frequent first."""
    return (prescriptions.groupBy("medication_name").agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.col("frequency").desc(), F.col("medication_name").asc_nulls_last()))


def medication_trends_doc(prescriptions: DataFrame) -> DataFrame:
    """Per medication: prescriptions and distinct copied patient and doctor ids."""
    return (prescriptions.groupBy("medication_name").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_distinct("doctor_id").alias("unique_doctors"))
        .orderBy(F.col("frequency").desc(), F.col("medication_name").asc_nulls_last()))


def doctor_availability(probes: DataFrame, appointments: DataFrame) -> DataFrame:
    """Booked times of the probed doctor-day and whether the probed time is free.

    ``probes`` has ``request_seq, doctor_id, appointment_date,
    appointment_time``.  Non-cancelled visits are grouped once per
    doctor-day (only days that some probe asks for), then joined to the
    probes on (doctor, day).
    """
    p = probes.filter(F.col("doctor_id").isNotNull() & F.col("appointment_date").isNotNull()
                      & F.col("appointment_time").isNotNull())
    days = p.select("doctor_id", "appointment_date").distinct()
    booked = (appointments
              .filter(F.lower("status") != "cancelled")
              .select("doctor_id", "appointment_date", "appointment_time")
              .join(days, ["doctor_id", "appointment_date"], "left_semi")
              .groupBy("doctor_id", "appointment_date")
              .agg(F.collect_list(F.struct(
                  X.time_seconds("appointment_time").alias("s"),
                  X.hh_mm("appointment_time").alias("t"))).alias("_booked")))
    probe_secs = X.time_seconds("appointment_time")
    slots = F.coalesce(F.col("_booked"), F.array().cast("array<struct<s:int,t:string>>"))
    return (p.join(booked, ["doctor_id", "appointment_date"], "left")
            .select("request_seq", "doctor_id", "appointment_date", "appointment_time",
                    F.array_sort(F.transform(slots, lambda e: e["t"])).alias("booked_slots"),
                    (~F.exists(slots, lambda e: F.coalesce(F.abs(e["s"] - probe_secs) < X.SLOT_GAP_SECONDS,
                                                           F.lit(False)))).alias("is_available")))


def checkout_totals(charges: DataFrame, tax_rate: float = 0.05, discount_rate: float = 0.0) -> DataFrame:
    """Subtotal of positive fees (each rounded to cents), tax, and total.

    ``charges`` has ``consultation_fee, medicine_charges, lab_charges``;
    other columns pass through.  Rounding is half away from zero.
    """
    def positive(c):
        v = F.round(F.col(c), 2)
        return F.when(v > 0, v).otherwise(F.lit(0))

    subtotal = (positive("consultation_fee") + positive("medicine_charges")
                + positive("lab_charges")).cast("decimal(10,2)")
    tax_r = F.lit(str(tax_rate)).cast("decimal(6,4)")
    disc_r = F.lit(str(discount_rate)).cast("decimal(6,4)")
    return (charges.withColumn("subtotal", subtotal)
            .withColumn("tax", F.round(F.col("subtotal") * tax_r, 2).cast("decimal(10,2)"))
            .withColumn("_discount", F.round(F.col("subtotal") * disc_r, 2))
            .withColumn("total", (F.col("subtotal") + F.col("tax") - F.col("_discount")).cast("decimal(10,2)"))
            .drop("_discount"))
