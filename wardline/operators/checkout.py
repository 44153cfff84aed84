"""Batch checkout: complete a visit, add its prescription and its bill.

All three table changes derive from one decision set, so a rejected request
changes nothing and an accepted one changes all three.  Within one
appointment only the first request that passes every rule is accepted;
later ones see the visit completed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import expressions as X

from wardline.operators.ranking import assign_ids_together
from wardline.operators.registration import first_reason, too_long
from wardline.operators.reports import checkout_totals
from wardline.operators.visits import _static_reason, _with_stored
from wardline.session import materialize

FEES = ("consultation_fee", "medicine_charges", "lab_charges")
CHECKOUT_LIMITS = {"medication_name": 100, "dosage": 50, "payment_method": 20}


def _has_rows(table: DataFrame, flag: str, asked: DataFrame) -> DataFrame:
    """Asked appointment ids that ``table`` already has a row for."""
    return (table.select("appointment_id").join(asked, "appointment_id", "left_semi").distinct()
            .withColumn(flag, F.lit(True)))


def checkout_rows(with_bill: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The prescriptions and bills of accepted checkouts, which have their new ids and ``total``."""
    new_rx = with_bill.select(
        "prescription_id", "appointment_id", "medication_name", "dosage",
        F.lit(None).cast("string").alias("frequency"), F.lit(None).cast("int").alias("duration_days"),
        F.lit(None).cast("string").alias("notes"), F.lit(now.date()).alias("issued_date"),
        F.lit(None).cast("long").alias("patient_id"), F.lit(None).cast("long").alias("doctor_id"))
    new_bills = with_bill.select(
        "bill_id", "appointment_id", *FEES, F.col("total").alias("total_amount"),
        F.lit("Paid").alias("payment_status"), "payment_method",
        X.wall_clock(now).alias("bill_date"), F.lit(None).cast("long").alias("patient_id"))
    return new_rx, new_bills


def checkout(appointments: DataFrame, prescriptions: DataFrame, billing: DataFrame,
             requests: DataFrame, now: dt.datetime, tax_rate: float = 0.05,
             discount_rate: float = 0.0, revalidate: bool = True):
    """Decide checkout requests (parsed complete_checkout rows, defaults filled).

    Reasons, first failing: bad_value, not_found, already_cancelled,
    already_completed, the stored-visit rules, duplicate_prescription,
    bad_bill (a negative fee), duplicate_bill.  An explicit NULL fee counts
    0 and a NULL method is Cash.  Returns ``(outcome, new_tables)``.
    """
    req = _with_stored(requests, appointments, now)
    asked = requests.select("appointment_id").filter(F.col("appointment_id").isNotNull()).distinct()
    req = req.join(_has_rows(prescriptions, "_has_rx", asked), "appointment_id", "left") \
        .join(_has_rows(billing, "_has_bill", asked), "appointment_id", "left")
    for fee in FEES:
        req = req.withColumn(fee, F.coalesce(F.col(fee), F.lit(0).cast("decimal(10,2)")))
    req = req.withColumn("payment_method", F.coalesce(F.col("payment_method"), F.lit("Cash")))
    current = F.lower("_stored_status")
    negative = F.lit(False)
    for fee in FEES:
        negative = negative | (F.col(fee) < 0)
    static = _static_reason(revalidate)
    pairs = [
        (F.col("reject_reason").isNotNull() | too_long(CHECKOUT_LIMITS), "bad_value"),
        (F.col("_found").isNull(), "not_found"),
        (current == "cancelled", "already_cancelled"),
        (current == "completed", "already_completed"),
    ]
    if static is not None:
        pairs += [(F.col("not_future"), "not_future"), (F.col("outside_hours"), "outside_hours"),
                  (F.col("slot_conflict"), "slot_conflict")]
    pairs += [(F.col("_has_rx"), "duplicate_prescription"), (negative, "bad_bill"),
              (F.col("_has_bill"), "duplicate_bill")]
    req = req.withColumn("_pre", first_reason(*pairs))
    first = (req.filter(F.col("_pre").isNull()).groupBy("appointment_id")
             .agg(F.min("request_seq").alias("_first")))
    early = F.col("_pre").isin("bad_value", "not_found")
    decided = req.join(first, "appointment_id", "left").withColumn(
        "_reason", F.when(early, F.col("_pre"))
        .when(F.col("request_seq") > F.col("_first"), F.lit("already_completed"))
        .otherwise(F.col("_pre")))
    priced = materialize(checkout_totals(decided, tax_rate, discount_rate))
    ok = priced.filter(F.col("_reason").isNull())
    with_bill = materialize(assign_ids_together(ok, "request_seq", [
        (prescriptions, "prescription_id", "prescription_id"), (billing, "bill_id", "bill_id")]))
    outcome = (priced.select("request_seq", "appointment_id", F.col("_reason").alias("reject_reason"))
               .join(with_bill.select("request_seq", "prescription_id", "bill_id",
                                      F.col("total").alias("total_amount")), "request_seq", "left")
               .select("request_seq", "appointment_id", "prescription_id", "bill_id", "total_amount",
                       "reject_reason"))
    new_rx, new_bills = checkout_rows(with_bill, now)
    done = with_bill.select("appointment_id", F.lit(True).alias("_done"))
    cols = appointments.columns
    updated = (appointments.join(done, "appointment_id", "left")
               .withColumn("status", F.when(F.col("_done"), F.lit("completed")).otherwise(F.col("status")))
               .select(*cols))
    return outcome, {"appointments": updated,
                     "prescriptions": prescriptions.unionByName(new_rx),
                     "billing": billing.unionByName(new_bills)}


def checkout_doc(appointments: DataFrame, prescriptions: DataFrame, billing: DataFrame,
                 requests: DataFrame, now: dt.datetime):
    """Document-store checkout: always completes, bills the plain sum, repeats bill again.

    ``requests`` are parsed complete_checkout rows (absent fields defaulted).
    Reasons: bad_id (malformed body or no numeric appointment id),
    not_found, bad_bill (a fee that is NULL or not a number).  Patient and
    doctor ids of the visit are copied to the new rows.
    """
    visits = appointments.select("appointment_id", F.col("patient_id").alias("_pid"),
                                 F.col("doctor_id").alias("_did"), F.lit(True).alias("_found"))
    req = requests.join(visits, "appointment_id", "left")
    missing_fee = F.lit(False)
    for fee in FEES:
        missing_fee = missing_fee | F.col(fee).isNull()
    req = req.withColumn("_reason", first_reason(
        ((F.col("reject_reason") == "malformed") | F.col("appointment_id").isNull(), "bad_id"),
        (F.col("_found").isNull(), "not_found"),
        (missing_fee, "bad_bill")))
    total = (F.col("consultation_fee") + F.col("medicine_charges") + F.col("lab_charges")).cast("decimal(10,2)")
    req = materialize(req.withColumn("_total", F.when(F.col("_reason").isNull(), total)))
    ok = req.filter(F.col("_reason").isNull())
    with_bill = materialize(assign_ids_together(ok, "request_seq", [
        (prescriptions, "prescription_id", "prescription_id"), (billing, "bill_id", "bill_id")]))
    outcome = req.select("request_seq", "appointment_id", F.col("_total").alias("total_amount"),
                         F.col("_reason").alias("reject_reason"))
    new_rx = with_bill.select(
        "prescription_id", "appointment_id", "medication_name", "dosage",
        F.lit(None).cast("string").alias("frequency"), F.lit(None).cast("int").alias("duration_days"),
        F.lit(None).cast("string").alias("notes"), F.lit(now.date()).alias("issued_date"),
        F.col("_pid").alias("patient_id"), F.col("_did").alias("doctor_id"))
    new_bills = with_bill.select(
        "bill_id", "appointment_id", *FEES, F.col("_total").alias("total_amount"),
        F.lit("Paid").alias("payment_status"), F.coalesce("payment_method", F.lit("Cash")).alias("payment_method"),
        X.wall_clock(now).alias("bill_date"), F.col("_pid").alias("patient_id"))
    done = ok.select("appointment_id").distinct().withColumn("_done", F.lit(True))
    cols = appointments.columns
    updated = (appointments.join(done, "appointment_id", "left")
               .withColumn("status", F.when(F.col("_done"), F.lit("Completed")).otherwise(F.col("status")))
               .select(*cols))
    return outcome, {"appointments": updated,
                     "prescriptions": prescriptions.unionByName(new_rx),
                     "billing": billing.unionByName(new_bills)}
