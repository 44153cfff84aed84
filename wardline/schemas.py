"""Fixed schemas of the registry tables, the request log and the API requests.

Column order is the table order used by CSV exports and positional loads.
Ids are 64-bit; times of day are ``HH:mm:ss`` text; money is decimal(10,2);
registry timestamps are local wall-clock times (timestamp_ntz).
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TS_NTZ, TS = T.TimestampNTZType(), T.TimestampType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEPARTMENTS = _schema(("department_id", L), ("department_name", S))

PATIENTS = _schema(
    ("patient_id", L), ("first_name", S), ("last_name", S), ("date_of_birth", D),
    ("gender", S), ("phone", S), ("email", S), ("address", S), ("blood_group", S),
    ("emergency_contact", S), ("created_at", TS_NTZ),
)

DOCTORS = _schema(
    ("doctor_id", L), ("first_name", S), ("last_name", S), ("phone", S), ("email", S),
    ("years_of_experience", I), ("license_number", S), ("department_id", L),
    ("created_at", TS_NTZ),
)

DOCTOR_SPECIALIZATIONS = _schema(("id", L), ("doctor_id", L), ("specialization", S))

APPOINTMENTS = _schema(
    ("appointment_id", L), ("patient_id", L), ("doctor_id", L), ("appointment_date", D),
    ("appointment_time", S), ("status", S), ("reason_for_visit", S), ("created_at", TS_NTZ),
)

PRESCRIPTIONS = _schema(
    ("prescription_id", L), ("appointment_id", L), ("medication_name", S), ("dosage", S),
    ("frequency", S), ("duration_days", I), ("notes", S), ("issued_date", D),
    ("patient_id", L), ("doctor_id", L),
)

BILLING = _schema(
    ("bill_id", L), ("appointment_id", L), ("consultation_fee", MONEY),
    ("medicine_charges", MONEY), ("lab_charges", MONEY), ("total_amount", MONEY),
    ("payment_status", S), ("payment_method", S), ("bill_date", TS_NTZ), ("patient_id", L),
)

REQUEST_LOG = _schema(
    ("request_id", L), ("ts", TS), ("backend", S), ("operation", S), ("status", I),
    ("duration_ms", T.DoubleType()), ("received_at", TS),
)

API_REQUESTS = _schema(("request_seq", L), ("kind", S), ("body", S), ("requested_at", TS))

IMPORT_LINES = _schema(("file_name", S), ("line_no", L), ("line", S))

REGISTRY = {
    "departments": DEPARTMENTS,
    "patients": PATIENTS,
    "doctors": DOCTORS,
    "doctor_specializations": DOCTOR_SPECIALIZATIONS,
    "appointments": APPOINTMENTS,
    "prescriptions": PRESCRIPTIONS,
    "billing": BILLING,
}

# The six tables that grow with the dataset; departments is shared.
SIZED_TABLES = ("patients", "doctors", "doctor_specializations", "appointments",
                "prescriptions", "billing")

ALL_TABLES = {**REGISTRY, "request_log": REQUEST_LOG, "api_requests": API_REQUESTS,
              "import_lines": IMPORT_LINES}

# Each table's key column (its first column).
KEY = {name: schema.fields[0].name for name, schema in REGISTRY.items()}

# Text column lengths of the relational schema (VARCHAR limits).
TEXT_LIMITS = {
    "departments": {"department_name": 100},
    "patients": {"first_name": 50, "last_name": 50, "gender": 10, "phone": 15,
                 "email": 100, "blood_group": 5, "emergency_contact": 15},
    "doctors": {"first_name": 50, "last_name": 50, "phone": 15, "email": 100,
                "license_number": 50},
    "doctor_specializations": {"specialization": 100},
    "appointments": {"status": 20},
    "prescriptions": {"medication_name": 100, "dosage": 50, "frequency": 50},
    "billing": {"payment_status": 20, "payment_method": 20},
}

# Columns that place a dated table's rows by month when written.
DATE_COLUMN = {"appointments": "appointment_date", "prescriptions": "issued_date",
               "billing": "bill_date"}
