"""Raw request values that do not fit the column they are meant for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most characters of each text field.
TEXT_LENGTHS = {
    "first_name": 50, "last_name": 50, "dosage": 50, "gender": 10, "phone": 15, "phone_number": 15,
    "email": 100, "specialization": 100, "medication_name": 100, "status": 20, "payment_method": 20,
}
ID_FIELDS = ("patient_id", "doctor_id", "appointment_id", "department_id")
DATE_FIELDS = ("date_of_birth", "appointment_date")
TIME_FIELDS = ("appointment_time",)
AMOUNT_FIELDS = ("consultation_fee", "medicine_charges", "lab_charges")

# The least amount in cents precision that a decimal(10,2) column cannot hold.
TOO_LARGE = 100_000_000

WHOLE = r"\A[+-]?[0-9]+(\.0*)?\z"
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def _rule(field: str) -> Column:
    """The rule that a field's value breaks, or NULL.  Absent fields and nulls break none."""
    text = F.try_variant_get("_body", f"$.{field}", "string")
    if field in TEXT_LENGTHS:
        is_text = F.schema_of_variant(F.try_variant_get("_body", f"$.{field}", "variant")) == "STRING"
        return F.when(is_text & (F.length(text) > TEXT_LENGTHS[field]), "too_long")
    # Objects and arrays have a text form too, which no pattern below matches.
    if field in ID_FIELDS:
        fits = text.rlike(WHOLE) & F.regexp_replace(text, r"\..*", "").try_cast("long").isNotNull()
    elif field in DATE_FIELDS:
        fits = text.rlike(DATE) & text.try_cast("date").isNotNull()
    elif field in TIME_FIELDS:
        fits = text.rlike(TIME)
    else:
        cents = F.round(text.try_cast("decimal(38,10)"), 2)
        return (F.when(~text.rlike(NUMBER), "unparsable")
                .when(text.isNotNull() & F.coalesce(F.abs(cents) >= TOO_LARGE, F.lit(True)), "too_large"))
    return F.when(text.isNotNull() & ~fits, "unparsable")


def check_request_values(requests: DataFrame) -> DataFrame:
    """(request_seq, column_name, rule) for every value of a request body that its column cannot hold.

    Rules are too_long, unparsable and too_large.  A body that is no JSON object gives
    one row, malformed, without a column name.  A string that holds just a number counts
    as that number; nothing is trimmed.
    """
    fields = (*TEXT_LENGTHS, *ID_FIELDS, *DATE_FIELDS, *TIME_FIELDS, *AMOUNT_FIELDS)
    # An object that repeats a name is no variant; of such a name the last value counts.
    repeating = F.when(F.json_object_keys("body").isNotNull(), F.to_variant_object(
        F.from_json("body", ", ".join(f"{f} variant" for f in fields))))
    parsed = requests.select("request_seq", F.coalesce(F.try_parse_json("body"), repeating).alias("_body"))
    is_object = F.coalesce(F.schema_of_variant("_body").startswith("OBJECT"), F.lit(False))
    broken = F.array(*[F.struct(F.lit(f).alias("column_name"), _rule(f).alias("rule")) for f in fields])
    malformed = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("malformed").alias("rule")))
    return (parsed.select("request_seq", F.explode(F.when(is_object, broken).otherwise(malformed)).alias("_found"))
            .select("request_seq", "_found.column_name", "_found.rule").where("rule is not null"))
