"""Deterministic synthetic registry data at any size.

Every value is a pure function of (seed, row id, column tag) through
``xxhash64``, so the tables are generated in parallel from ``spark.range``
with no driver-side data and the same seed always gives the same rows.
Ratios follow the registry: per N patients, N/20 doctors, one or two
specializations per doctor, 3N appointments, 2N prescriptions and 2N bills.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas

# Value domains of the generated registry.
DEPARTMENTS = ["General", "Surgery", "Emergency", "Outpatient"]
SPECIALIZATIONS = ["Cardiology", "Neurology", "Orthopedics", "Dermatology", "Pediatrics"]
BLOOD_GROUPS = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
MEDICATIONS = ["Paracetamol", "Ibuprofen", "Amoxicillin", "Metformin"]
DOSAGES = ["250mg", "500mg", "1g"]
FREQUENCIES = ["Once daily", "Twice daily", "Three times daily"]
REASONS = ["Routine check-up", "Persistent cough", "Back pain", "Headache", "Follow-up visit",
           "Skin rash", "Fever", "Chest pain"]
OPERATIONS = ["get_patient", "add_appointment", "complete_checkout", "add_doctor", "revenue_report",
              "doctor_workload", "search_patients", "get_appointments", "check_availability",
              "medication_trends"]
SYLLABLES = ["an", "bel", "cor", "da", "el", "fa", "gor", "ha", "il", "jo", "ka", "lem", "mar", "ni",
             "or", "pel", "qua", "ra", "sen", "ta", "ul", "ver", "wen", "ya", "zo"]

NOW = dt.datetime(2024, 1, 15, 12, 0, 0)


class _Hasher:
    def __init__(self, seed: int):
        self.seed = seed

    def h(self, tag: str, id_col: str = "id") -> Column:
        return F.abs(F.xxhash64(F.lit(self.seed), F.col(id_col), F.lit(tag)))

    def pick(self, tag: str, values: list, id_col: str = "id") -> Column:
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, (F.pmod(self.h(tag, id_col), F.lit(len(values))) + 1).cast("int"))

    def num(self, tag: str, n: int, id_col: str = "id") -> Column:
        return F.pmod(self.h(tag, id_col), F.lit(n))

    def unit(self, tag: str, id_col: str = "id") -> Column:
        return (F.pmod(self.h(tag, id_col), F.lit(1_000_000)) + 0.5) / 1_000_000.0

    def name(self, tag: str, id_col: str = "id") -> Column:
        parts = [self.pick(f"{tag}{i}", SYLLABLES, id_col) for i in range(3)]
        word = F.concat(parts[0], parts[1], F.when(self.num(tag + "n", 2, id_col) == 0, parts[2])
                        .otherwise(F.lit("")))
        return F.initcap(word)


def _phone(g: _Hasher, tag: str) -> Column:
    return F.concat(F.lit("+1555"), F.lpad(g.num(tag, 10_000_000).cast("string"), 7, "0"))


def _ts(base: dt.datetime, offset_seconds: Column) -> Column:
    """A UTC instant ``offset_seconds`` after ``base`` (read as UTC)."""
    return F.timestamp_seconds(F.lit(int(base.replace(tzinfo=dt.timezone.utc).timestamp())) + offset_seconds)


def _wall(base: dt.datetime, offset_seconds: Column) -> Column:
    """A local wall-clock time ``offset_seconds`` after ``base`` (timestamp_ntz)."""
    return F.lit(base.isoformat(sep=" ")).cast("timestamp_ntz") + F.make_interval(secs=offset_seconds.cast("int"))


def generate_dataset(spark: SparkSession, n: int = 1000, seed: int = 42) -> dict[str, DataFrame]:
    """All registry tables plus a request log, API requests and CSV import lines."""
    g = _Hasher(seed)
    n_doc = max(1, n // 20)
    n_visits, n_rx = 3 * n, 2 * n
    departments = spark.range(1, len(DEPARTMENTS) + 1).select(
        F.col("id").alias("department_id"),
        F.element_at(F.array(*[F.lit(d) for d in DEPARTMENTS]), F.col("id").cast("int")).alias("department_name"))
    first, last = g.name("fn"), g.name("ln")
    # Ages from 18 to 80 at the reference time.
    youngest, oldest = NOW.date().replace(year=NOW.year - 18), NOW.date().replace(year=NOW.year - 81)
    born = F.date_sub(F.lit(youngest), g.num("dob", (youngest - oldest).days).cast("int"))
    patients = spark.range(1, n + 1).select(
        F.col("id").alias("patient_id"), first.alias("first_name"), last.alias("last_name"),
        born.alias("date_of_birth"),
        g.pick("gender", ["Male", "Female"]).alias("gender"), _phone(g, "phone").alias("phone"),
        F.concat(F.lower(first), F.lit("."), F.col("id").cast("string"), F.lit("@example.org")).alias("email"),
        F.concat((g.num("addr", 999) + 1).cast("string"), F.lit(" "), g.name("street"), F.lit(" St")).alias("address"),
        g.pick("blood", BLOOD_GROUPS).alias("blood_group"), _phone(g, "ec").alias("emergency_contact"),
        _wall(dt.datetime(2023, 1, 1), g.num("pc", 86400 * 365)).alias("created_at"))
    dfirst, dlast = g.name("dfn"), g.name("dln")
    doctors = spark.range(1, n_doc + 1).select(
        F.col("id").alias("doctor_id"), dfirst.alias("first_name"), dlast.alias("last_name"),
        _phone(g, "dphone").alias("phone"),
        F.concat(F.lit("dr."), F.lower(dlast), F.col("id").cast("string"), F.lit("@example.org")).alias("email"),
        (g.num("exp", 40) + 1).cast("int").alias("years_of_experience"),
        F.concat(F.lit("LIC"), F.lpad(F.col("id").cast("string"), 7, "0")).alias("license_number"),
        (g.num("dept", 4) + 1).alias("department_id"),
        _wall(dt.datetime(2022, 1, 1), g.num("dc", 86400 * 365)).alias("created_at"))
    # A second specialization lies at least one place after the first, so the two differ.
    further = F.when(F.col("k") == 2, g.num("spec2", len(SPECIALIZATIONS) - 1, "doctor_id") + 1).otherwise(0)
    chosen = g.num("spec", len(SPECIALIZATIONS), "doctor_id") + further
    specs = (spark.range(1, n_doc + 1)
             .select(F.col("id").alias("doctor_id"),
                     F.explode(F.sequence(F.lit(1), (g.num("nspec", 2) + 1).cast("int"))).alias("k"))
             .select(((F.col("doctor_id") - 1) * 2 + F.col("k")).alias("id"), "doctor_id",
                     F.element_at(F.array(*[F.lit(s) for s in SPECIALIZATIONS]),
                                  (F.pmod(chosen, F.lit(len(SPECIALIZATIONS))) + 1).cast("int")).alias("specialization")))
    # Visits lie in the day after the reference time, bills and prescriptions in the day before it.
    day = F.to_date(_wall(NOW, g.num("day", 86400)))
    time_text = F.date_format(_wall(NOW, g.num("time", 86400)), "HH:mm:ss")
    appointments = spark.range(1, n_visits + 1).select(
        F.col("id").alias("appointment_id"), (g.num("vp", n) + 1).alias("patient_id"),
        (g.num("vd", n_doc) + 1).alias("doctor_id"), day.alias("appointment_date"),
        time_text.alias("appointment_time"), g.pick("status", ["Scheduled", "Completed", "Cancelled"]).alias("status"),
        g.pick("reason", REASONS).alias("reason_for_visit"),
        _wall(NOW, F.lit(0)).alias("created_at"))
    prescriptions = spark.range(1, n_rx + 1).select(
        F.col("id").alias("prescription_id"), (g.num("ra", n_visits) + 1).alias("appointment_id"),
        g.pick("med", MEDICATIONS).alias("medication_name"), g.pick("dose", DOSAGES).alias("dosage"),
        g.pick("freq", FREQUENCIES).alias("frequency"), (g.num("dur", 12) + 3).cast("int").alias("duration_days"),
        F.lit(None).cast("string").alias("notes"),
        F.to_date(_wall(NOW, -g.num("issued", 86400))).alias("issued_date"),
        F.lit(None).cast("long").alias("patient_id"), F.lit(None).cast("long").alias("doctor_id"))
    fee = (g.num("fee", 801) + 200).cast("decimal(10,2)")
    med = (g.num("medc", 401) + 100).cast("decimal(10,2)")
    lab = g.num("lab", 801).cast("decimal(10,2)")
    billing = spark.range(1, n_rx + 1).select(
        F.col("id").alias("bill_id"), (g.num("ba", n_visits) + 1).alias("appointment_id"),
        fee.alias("consultation_fee"), med.alias("medicine_charges"), lab.alias("lab_charges"),
        (fee + med + lab).cast("decimal(10,2)").alias("total_amount"),
        g.pick("paid", ["Paid", "Pending"]).alias("payment_status"),
        g.pick("method", ["Cash", "Card", "UPI"]).alias("payment_method"),
        _wall(NOW, -g.num("bd", 86400)).alias("bill_date"),
        F.lit(None).cast("long").alias("patient_id"))
    log_ts = _ts(dt.datetime(2024, 1, 8), g.num("lts", 7 * 86400))
    request_log = spark.range(1, 3 * n // 2 + 1).select(
        F.col("id").alias("request_id"), log_ts.alias("ts"),
        g.pick("backend", ["relational", "document"]).alias("backend"),
        g.pick("op", OPERATIONS).alias("operation"),
        F.when(g.num("err", 100) < 2, F.lit(500)).otherwise(
            F.when(g.pick("op", OPERATIONS).startswith("add_"), F.lit(201)).otherwise(F.lit(200)))
        .cast("int").alias("status"),
        (-F.log(g.unit("dur")) * 80.0).alias("duration_ms"),
        (log_ts + F.make_interval(secs=g.num("late", 5).cast("int"))).alias("received_at"))
    kinds = ["add_patient", "add_appointment", "cancel_appointment", "check_availability", "search"]
    kind = g.pick("kind", kinds)
    body = (F.when(kind == "add_patient", F.to_json(F.struct(first.alias("first_name"), last.alias("last_name"),
                                                             g.pick("g2", ["Male", "Female"]).alias("gender"))))
            .when(kind == "add_appointment", F.to_json(F.struct(
                (g.num("bp", n) + 1).alias("patient_id"), (g.num("bd2", n_doc) + 1).alias("doctor_id"),
                F.date_format(F.date_add(F.lit(NOW.date()), g.num("bday", 30).cast("int")), "yyyy-MM-dd")
                .alias("appointment_date"), time_text.alias("appointment_time"))))
            .when(kind == "cancel_appointment", F.to_json(F.struct((g.num("ca", n_visits) + 1).alias("appointment_id"))))
            .when(kind == "check_availability", F.to_json(F.struct(
                (g.num("ad", n_doc) + 1).alias("doctor_id"),
                F.date_format(day, "yyyy-MM-dd").alias("appointment_date"), time_text.alias("appointment_time"))))
            .otherwise(F.to_json(F.struct(g.name("term").alias("term")))))
    api_requests = spark.range(1, max(1, 3 * n // 10) + 1).select(
        F.col("id").alias("request_seq"), kind.alias("kind"), body.alias("body"),
        _ts(NOW, F.col("id") * 60).alias("requested_at"))
    header = ",".join(f.name for f in schemas.PATIENTS.fields)
    n_lines = max(1, n // 10)
    csv_line = F.concat_ws(",", (g.num("ip", 2 * n) + 1).cast("string"), first, last,
                           F.date_format(F.date_add(F.lit(dt.date(1940, 1, 1)), g.num("dob", 30000).cast("int")),
                                         "yyyy-MM-dd"),
                           g.pick("gender", ["Male", "Female"]), _phone(g, "phone"), F.lit(""),
                           F.lit(""), g.pick("blood", BLOOD_GROUPS), F.lit(""),
                           F.lit("2023-10-02T12:21:09.000Z"))
    import_lines = spark.range(0, n_lines + 1).select(
        F.lit("patients_00000.csv").alias("file_name"), (F.col("id") + 1).alias("line_no"),
        F.when(F.col("id") == 0, F.lit(header)).otherwise(csv_line).alias("line"))
    return {"departments": departments, "patients": patients, "doctors": doctors,
            "doctor_specializations": specs, "appointments": appointments, "prescriptions": prescriptions,
            "billing": billing, "request_log": request_log, "api_requests": api_requests,
            "import_lines": import_lines}
