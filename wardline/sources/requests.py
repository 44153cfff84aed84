"""Typed request rows from raw API request bodies.

Every API call arrives as one JSON object body.  ``parse_requests`` turns a
table of bodies into one typed row per request with a ``reject_reason``:
``malformed`` when the body is not a JSON object, ``bad_value`` when a field
cannot take its column type.  Parsing is JSON-side in the JVM
(``from_json`` with every field read as text, ``json_object_keys`` for the
presence of a field), so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_FIELDS = ("patient_id", "doctor_id", "appointment_id", "department_id")
DATE_FIELDS = ("date_of_birth", "appointment_date")
FEE_FIELDS = ("consultation_fee", "medicine_charges", "lab_charges")
TEXT_FIELDS = ("first_name", "last_name", "gender", "phone", "email", "address",
               "specialization", "status", "reason_for_visit", "medication_name",
               "dosage", "payment_method", "term")
RAW_FIELDS = ID_FIELDS + DATE_FIELDS + FEE_FIELDS + TEXT_FIELDS + ("appointment_time", "phone_number")

# Defaults a checkout request takes for fields it does not send.
CHECKOUT_DEFAULTS = {"consultation_fee": "50.00", "medicine_charges": "20.00",
                     "lab_charges": "0.00", "payment_method": "Cash"}

OUTPUT_COLUMNS = (
    "request_seq", "kind", "requested_at", "patient_id", "doctor_id", "appointment_id",
    "department_id", "first_name", "last_name", "date_of_birth", "gender", "phone", "email",
    "address", "specialization", "appointment_date", "appointment_time", "status",
    "reason_for_visit", "medication_name", "dosage", "consultation_fee", "medicine_charges",
    "lab_charges", "payment_method", "term", "reject_reason",
)

_RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

_INT_RE = r"^\s*-?[0-9]+\s*$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_RE = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"


def parse_id(raw: Column) -> Column:
    return F.when(raw.rlike(_INT_RE), F.trim(raw).try_cast("long"))


def parse_date(raw: Column) -> Column:
    return F.when(raw.rlike(_DATE_RE), raw.try_cast("date"))


def parse_time(raw: Column) -> Column:
    """``HH:mm`` or ``HH:mm:ss`` written as ``HH:mm:ss``."""
    return F.when(raw.rlike(_TIME_RE),
                  F.when(F.length(raw) == 5, F.concat(raw, F.lit(":00"))).otherwise(raw))


def parse_fee(raw: Column) -> Column:
    return F.when(raw.rlike(r"^\s*-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"),
                  F.trim(raw).try_cast("decimal(10,2)"))


def parse_requests(requests: DataFrame, kinds=None) -> DataFrame:
    """One typed row per request (``request_seq, kind, body, requested_at``).

    ``kinds`` limits the output to those request kinds.  Absent fields are
    NULL; for ``complete_checkout`` absent fees and method take the checkout
    defaults while an explicit null stays NULL.  ``phone`` falls back to
    ``phone_number``; an empty ``reason_for_visit`` or ``status`` becomes
    NULL; other text is kept verbatim.
    """
    if kinds is not None:
        kinds = [kinds] if isinstance(kinds, str) else list(kinds)
        requests = requests.filter(F.col("kind").isin(kinds))
    keys = F.json_object_keys("body")
    parsed = requests.select(
        "request_seq", "kind", "requested_at",
        keys.alias("_keys"),
        F.from_json("body", _RAW_SCHEMA).alias("_raw"),
    )
    malformed = F.col("_keys").isNull()

    def present(field: str) -> Column:
        return F.coalesce(F.array_contains("_keys", field), F.lit(False))

    is_checkout = F.col("kind") == "complete_checkout"
    raw_cols = []
    for f in RAW_FIELDS:
        value = F.when(~malformed, F.col("_raw." + f))
        if f in CHECKOUT_DEFAULTS:
            value = F.when(is_checkout & ~present(f) & ~malformed, F.lit(CHECKOUT_DEFAULTS[f])).otherwise(value)
        raw_cols.append(value.alias("_r_" + f))
    df = parsed.select("request_seq", "kind", "requested_at", malformed.alias("_malformed"), *raw_cols)
    raw = {f: F.col("_r_" + f) for f in RAW_FIELDS}

    typed: dict[str, Column] = {}
    bad: list[Column] = []
    for f in ID_FIELDS:
        typed[f] = parse_id(raw[f])
        bad.append(raw[f].isNotNull() & typed[f].isNull())
    for f in DATE_FIELDS:
        typed[f] = parse_date(raw[f])
        bad.append(raw[f].isNotNull() & typed[f].isNull())
    typed["appointment_time"] = parse_time(raw["appointment_time"])
    bad.append(raw["appointment_time"].isNotNull() & typed["appointment_time"].isNull())
    for f in FEE_FIELDS:
        typed[f] = parse_fee(raw[f])
        bad.append(raw[f].isNotNull() & typed[f].isNull())
    for f in TEXT_FIELDS:
        typed[f] = raw[f]
    typed["phone"] = F.coalesce(raw["phone"], raw["phone_number"])
    for f in ("reason_for_visit", "status"):
        typed[f] = F.when(raw[f] != "", raw[f])

    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    reason = F.when(F.col("_malformed"), F.lit("malformed")).when(any_bad, F.lit("bad_value"))
    out = [F.col("request_seq"), F.col("kind"), F.col("requested_at")]
    for name in OUTPUT_COLUMNS[3:-1]:
        out.append(typed[name].alias(name))
    out.append(reason.alias("reject_reason"))
    return df.select(*out)

