"""Integrity audits over whole tables.

Row triggers and constraints of an operational database, recast as audits:
each returns one row per violation.  Slot rules compare visits of one
doctor and day without emitting pairs: a stored visit looks at its neighbours
in order of time, and a requested one at the stored visits' summary (count,
earliest and latest second) of its own 30 minutes of the day and those beside them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline import schemas
from wardline.functions import expressions as X

def _explode_rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    key = schemas.KEY[table]
    fired = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return (df.select(F.col(key).alias("row_id"), F.explode(fired).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_id", "rule"))


def _not_in_ci(c, allowed):
    return ~F.lower(F.col(c)).isin(list(allowed))


# Accepted values of the relational check rules.
BLOOD_GROUPS = ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-")
GENDERS = ("male", "female")
PAYMENT_STATUSES = ("paid", "pending")
PAYMENT_METHODS = ("cash", "card", "upi")


def check_constraints(ds: dict) -> DataFrame:
    """Twelve column check rules; a NULL value always passes; values are not trimmed."""
    parts = [
        _explode_rules(ds["appointments"], "appointments", {
            "status": _not_in_ci("status", X.VISIT_STATUSES),
            "appointment_time": X.outside_hours(X.time_seconds("appointment_time")),
        }),
        _explode_rules(ds["patients"], "patients", {
            "gender": _not_in_ci("gender", GENDERS),
            "blood_group": ~F.col("blood_group").isin(list(BLOOD_GROUPS)),
        }),
        _explode_rules(ds["billing"], "billing", {
            "payment_status": _not_in_ci("payment_status", PAYMENT_STATUSES),
            "payment_method": _not_in_ci("payment_method", PAYMENT_METHODS),
            "consultation_fee": F.col("consultation_fee") < 0,
            "medicine_charges": F.col("medicine_charges") < 0,
            "lab_charges": F.col("lab_charges") < 0,
            "total_amount": F.col("total_amount") < 0,
        }),
        _explode_rules(ds["doctors"], "doctors", {
            "years_of_experience": (F.col("years_of_experience") < 0) | (F.col("years_of_experience") > 60),
        }),
        _explode_rules(ds["prescriptions"], "prescriptions", {
            "duration_days": F.col("duration_days") <= 0,
        }),
    ]
    return reduce(DataFrame.unionByName, parts)


# Unique keys besides the primary keys, as (table, key columns).
UNIQUE_KEYS = (
    ("doctors", ("license_number",)),
    ("billing", ("appointment_id",)),
    ("prescriptions", ("appointment_id",)),
    ("doctor_specializations", ("doctor_id", "specialization")),
    ("appointments", ("doctor_id", "appointment_date", "appointment_time")),
)


# Rows of one table that one task sorts by key.
ROWS_PER_TASK = 1_000_000


def _shared(df: DataFrame, table: str, cols, rule: str, nulls_violate: bool, tasks: int) -> DataFrame:
    row_id = F.col(schemas.KEY[table]).alias("row_id")
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(cols)]
    names = [f"_key{i}" for i in range(len(keys))]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    members = F.count(F.lit(1)).over(Window.partitionBy(*names))
    shared = (df.filter(complete).select(row_id, *keys).repartition(tasks, *names)
              .withColumn("_n", members).filter(F.col("_n") > 1).select("row_id"))
    if nulls_violate:
        shared = shared.unionByName(df.filter(~complete).select(row_id))
    return shared.select(F.lit(table).alias("table_name"), "row_id", F.lit(rule).alias("rule"))


def check_unique_keys(ds: dict) -> DataFrame:
    """Rows whose primary key is NULL or shared, and rows sharing a unique key.

    A unique key with a NULL part never collides.  Every member of a shared
    value is listed.  Rows are dealt by key over as many tasks as the table needs,
    so the memory of a task does not grow with the table.
    """
    tasks = {t: ds[t].count() // ROWS_PER_TASK + 1 for t in schemas.REGISTRY}
    parts = [_shared(ds[t], t, [schemas.KEY[t]], "primary_key", True, tasks[t]) for t in schemas.REGISTRY]
    parts += [_shared(ds[t], t, cols, "unique_" + "_".join(cols), False, tasks[t]) for t, cols in UNIQUE_KEYS]
    return reduce(DataFrame.unionByName, parts)


# References between registry tables: (child, column, parent, parent key).
FOREIGN_KEYS = (
    ("doctors", "department_id", "departments", "department_id"),
    ("doctor_specializations", "doctor_id", "doctors", "doctor_id"),
    ("appointments", "patient_id", "patients", "patient_id"),
    ("appointments", "doctor_id", "doctors", "doctor_id"),
    ("prescriptions", "appointment_id", "appointments", "appointment_id"),
    ("billing", "appointment_id", "appointments", "appointment_id"),
)


def without_parent(children: DataFrame, parents: DataFrame, key: str, rows: int, parent_rows: int) -> DataFrame:
    """``children`` whose ``key`` is not among ``parents``, which have that one column.

    Up to a million parents are sent to where the children are.  More are dealt by key, about a million
    rows a task.  A task holds its parents only and reads the children one by one, so neither the size of
    the tables nor a reference that many rows share adds to its memory.
    """
    if parent_rows <= ROWS_PER_TASK:
        return children.join(F.broadcast(parents), key, "left_anti")
    tasks = max(rows, parent_rows) // ROWS_PER_TASK + 1
    return children.repartition(tasks, key).join(parents.repartition(tasks, key).hint("shuffle_hash"), key, "left_anti")


def check_foreign_keys(ds: dict) -> DataFrame:
    """Rows whose non-NULL reference names no parent row."""
    rows = {t: ds[t].count() for t in {t for child, _, parent, _ in FOREIGN_KEYS for t in (child, parent)}}
    parts = []
    for child, c, parent, pk in FOREIGN_KEYS:
        key = schemas.KEY[child]
        parents = ds[parent].select(F.col(pk).alias(c))
        orphans = without_parent(ds[child].filter(F.col(c).isNotNull()).select(key, c), parents, c,
                                 rows[child], rows[parent])
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.col(key).alias("row_id"),
                                    F.lit("fk_" + c).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def slot_buckets(visits: DataFrame) -> DataFrame:
    """Per (doctor, day, 30-minute bucket): visit count and earliest/latest second.

    ``visits`` has ``doctor_id, appointment_date, _secs``; rows with a NULL
    part are ignored.  The result has at most 48 rows per doctor-day.
    """
    return (visits.filter(F.col("doctor_id").isNotNull() & F.col("appointment_date").isNotNull()
                          & F.col("_secs").isNotNull())
            .groupBy("doctor_id", "appointment_date",
                     F.floor(F.col("_secs") / X.SLOT_GAP_SECONDS).alias("_bucket"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_secs").alias("_lo"),
                 F.max("_secs").alias("_hi")))


def neighbourhood(buckets: DataFrame) -> DataFrame:
    """For every bucket: its own count, the latest second of the bucket before
    and the earliest second of the bucket after."""
    own = buckets.select("doctor_id", "appointment_date", "_bucket", "_n",
                         F.lit(None).cast("int").alias("_prev_hi"), F.lit(None).cast("int").alias("_next_lo"))
    prev = buckets.select("doctor_id", "appointment_date", (F.col("_bucket") + 1).alias("_bucket"),
                          F.lit(0).cast("long").alias("_n"), F.col("_hi").alias("_prev_hi"),
                          F.lit(None).cast("int").alias("_next_lo"))
    nxt = buckets.select("doctor_id", "appointment_date", (F.col("_bucket") - 1).alias("_bucket"),
                         F.lit(0).cast("long").alias("_n"), F.lit(None).cast("int").alias("_prev_hi"),
                         F.col("_lo").alias("_next_lo"))
    return (own.unionByName(prev).unionByName(nxt)
            .groupBy("doctor_id", "appointment_date", "_bucket")
            .agg(F.sum("_n").alias("_same"), F.max("_prev_hi").alias("_prev_hi"),
                 F.min("_next_lo").alias("_next_lo")))


def with_slot_conflict(visits: DataFrame, others: DataFrame, out_col: str = "slot_conflict",
                       self_included: bool = True) -> DataFrame:
    """Flag rows of ``visits`` that lie under 1800 s from a row of ``others``
    with the same doctor and day.

    Both have ``doctor_id, appointment_date, _secs``.  When
    ``self_included`` each visit is itself one of ``others`` and does not
    count against itself.  A NULL part never conflicts.
    """
    near = neighbourhood(slot_buckets(others))
    bucket = F.floor(F.col("_secs") / X.SLOT_GAP_SECONDS)
    joined = visits.withColumn("_bucket", bucket).join(near, ["doctor_id", "appointment_date", "_bucket"], "left")
    same_needed = 1 if self_included else 0
    conflict = ((F.coalesce(F.col("_same"), F.lit(0)) > same_needed)
                | (F.col("_prev_hi") > F.col("_secs") - X.SLOT_GAP_SECONDS)
                | (F.col("_next_lo") < F.col("_secs") + X.SLOT_GAP_SECONDS))
    return (joined.withColumn(out_col, F.coalesce(conflict, F.lit(False)))
            .drop("_bucket", "_same", "_prev_hi", "_next_lo"))


def appointment_rule_flags(appointments: DataFrame, now: dt.datetime,
                           only: DataFrame | None = None) -> DataFrame:
    """``appointment_id`` with the three stored-visit rule flags.

    With ``only`` (a frame of appointment_id), flags are given for those appointments alone.

    The visit closest to another one of its doctor and day stands next to it in order of
    time, so one sort finds every slot conflict.  Visits are dealt over as many tasks
    as the table needs, so the memory of a task does not grow with the table.
    """
    days = ["doctor_id", "appointment_date"]
    visits = (appointments.select("appointment_id", *days, X.time_seconds("appointment_time").alias("_secs"))
              .repartition(appointments.count() // ROWS_PER_TASK + 1, *days))
    day = Window.partitionBy(*days).orderBy("_secs")
    secs = F.col("_secs")
    near = ((secs - F.lag(secs).over(day) < X.SLOT_GAP_SECONDS)
            | (F.lead(secs).over(day) - secs < X.SLOT_GAP_SECONDS))
    complete = F.col("doctor_id").isNotNull() & F.col("appointment_date").isNotNull()
    flags = visits.select(
        "appointment_id",
        F.coalesce(X.slot_at_or_before("appointment_date", "_secs", now), F.lit(False)).alias("not_future"),
        F.coalesce(X.outside_hours("_secs"), F.lit(False)).alias("outside_hours"),
        F.coalesce(complete & near, F.lit(False)).alias("slot_conflict"))
    return flags if only is None else flags.join(only.distinct(), "appointment_id", "left_semi")


def check_appointment_rules(appointments: DataFrame, now: dt.datetime) -> DataFrame:
    """Stored visits against the booking rules: not_future, outside_hours, slot_conflict."""
    flags = appointment_rule_flags(appointments, now)
    fired = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r))
                                      for r in ("not_future", "outside_hours", "slot_conflict")]))
    return flags.select("appointment_id", F.explode(fired).alias("rule"))


def conflict_audit(appointments: DataFrame) -> DataFrame:
    """Number of visits that clash with a lower-id visit of the same doctor and
    day under 1800 s away, any status.

    Visits at one exact time collapse to (lowest id, count) first, so the
    window below holds at most one row per second of a doctor-day; every
    row but the lowest id of an exact time clashes.  The lowest id clashes
    when some other time within the gap has a lower id, a range-frame
    minimum over the day's distinct times.
    """
    times = (appointments
             .select("appointment_id", "doctor_id", "appointment_date",
                     X.time_seconds("appointment_time").alias("_secs"))
             .filter(F.col("doctor_id").isNotNull() & F.col("appointment_date").isNotNull()
                     & F.col("_secs").isNotNull())
             .groupBy("doctor_id", "appointment_date", "_secs")
             .agg(F.min("appointment_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    w = (Window.partitionBy("doctor_id", "appointment_date").orderBy("_secs")
         .rangeBetween(-(X.SLOT_GAP_SECONDS - 1), X.SLOT_GAP_SECONDS - 1))
    flagged = times.withColumn("_lowest_near", F.min("_first").over(w))
    clashing = (F.col("_n") - 1) + F.when(F.col("_lowest_near") < F.col("_first"), 1).otherwise(0)
    return flagged.agg(F.coalesce(F.sum(clashing), F.lit(0)).cast("long").alias("appointments_to_delete"))


def check_birth_dates(patients: DataFrame, today: dt.date) -> DataFrame:
    """Patients born after ``today``."""
    return patients.filter(F.col("date_of_birth") > F.lit(today)).select("patient_id", "date_of_birth")


def find_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Patients sharing the normalised identity of a lower patient_id.

    Patients are dealt by identity once, about a million a task.  A task holds the lowest id of each
    identity and reads the patients one by one, so an identity that many share adds nothing to its memory.
    """
    keyed = (patients.select("patient_id", X.identity_key("first_name", "last_name", "phone",
                                                          "date_of_birth").alias("_identity"))
             .filter(F.col("_identity").isNotNull())
             .repartition(patients.count() // ROWS_PER_TASK + 1, "_identity"))
    first = keyed.groupBy("_identity").agg(F.min("patient_id").alias("first_patient_id"))
    return (keyed.join(first.hint("shuffle_hash"), "_identity").filter(F.col("patient_id") > F.col("first_patient_id"))
            .select("patient_id", "first_patient_id"))


# Response contracts of the five entities: required fields, text limits,
# e-mail fields, case-sensitive enumerations and numeric bounds.
EMAIL_PATTERN = (r"\A(?!\.)(?!.*\.\.)[A-Za-z0-9_'+.-]*[A-Za-z0-9_+-]@([A-Za-z0-9][A-Za-z0-9-]*\.)+[A-Za-z]{2,}\z")
CONTRACTS = {
    "patients": {
        "required": ["first_name", "last_name", "date_of_birth", "gender", "phone", "created_at"],
        "max": {"first_name": 50, "last_name": 50, "phone": 15, "email": 100, "blood_group": 5,
                "emergency_contact": 15},
        "email": ["email"],
        "enum": {"gender": ["Male", "Female", "Other"]},
    },
    "doctors": {
        "required": ["first_name", "last_name", "specialization", "years_of_experience",
                     "license_number", "created_at"],
        "max": {"first_name": 50, "last_name": 50, "specialization": 100, "phone": 15, "email": 100,
                "license_number": 50},
        "email": ["email"],
        "min": {"years_of_experience": 0},
    },
    "appointments": {
        "required": ["patient_id", "doctor_id", "appointment_date", "appointment_time",
                     "status", "created_at"],
        "enum": {"status": ["Scheduled", "Completed", "Cancelled", "No-show"]},
    },
    "prescriptions": {
        "required": ["appointment_id", "medication_name", "issued_date"],
        "max": {"medication_name": 100, "dosage": 50, "frequency": 50},
        "positive": ["duration_days"],
    },
    "billing": {
        "required": ["appointment_id", "consultation_fee", "total_amount", "payment_status",
                     "bill_date"],
        "max": {"payment_method": 20},
        "enum": {"payment_status": ["Paid", "Pending", "Cancelled"]},
    },
}


def contract_rules(spec: dict) -> dict:
    """Rule name -> violation condition for one entity contract; NULL counts as absent."""
    rules = {}
    for c in spec.get("required", []):
        rules["required_" + c] = F.col(c).isNull()
    for c, n in spec.get("max", {}).items():
        rules["max_length_" + c] = F.length(F.col(c)) > n
    for c in spec.get("email", []):
        rules["email_" + c] = ~F.col(c).rlike(EMAIL_PATTERN)
    for c, values in spec.get("enum", {}).items():
        rules["enum_" + c] = ~F.col(c).isin(values)
    for c, low in spec.get("min", {}).items():
        rules["min_" + c] = F.col(c) < low
    for c in spec.get("positive", []):
        rules["positive_" + c] = F.col(c) <= 0
    return rules


def check_contracts(ds: dict, doctor_rows: DataFrame) -> DataFrame:
    """Entity rows that break their response contract: (table_name, row_id, rule).

    ``doctor_rows`` is the doctor listing shape (doctor columns with
    specialization); a doctor breaking a rule on
    several specialization rows is listed once.  Violations are dealt by row over as many
    tasks as the tables need, so the memory of a task does not grow with the tables.
    """
    tasks = sum(ds[table].count() for table in CONTRACTS) // ROWS_PER_TASK + 1
    parts = []
    for table, spec in CONTRACTS.items():
        df = doctor_rows if table == "doctors" else ds[table]
        parts.append(_explode_rules(df, table, contract_rules(spec)))
    return reduce(DataFrame.unionByName, parts).repartition(tasks, "table_name", "row_id").distinct()
