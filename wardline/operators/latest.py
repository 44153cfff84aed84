"""Latest-row lookups and dense id assignment.

"Latest" picks the row with the highest id per key.  It is an aggregate
(``max_by`` over the key), not a window, so a key held by many rows is
reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key_cols: list, id_col: str) -> DataFrame:
    """The whole row with the highest ``id_col`` per non-NULL key."""
    cols = df.columns
    complete = F.lit(True)
    for c in key_cols:
        complete = complete & F.col(c).isNotNull()
    row = F.struct(*[F.col(c) for c in cols])
    return (df.filter(complete).groupBy(*key_cols).agg(F.max_by(row, F.col(id_col)).alias("_row"))
            .select(*[F.col("_row." + c).alias(c) for c in cols]))


def latest_bill(billing: DataFrame) -> DataFrame:
    """Per appointment, the bill with the highest bill_id."""
    return latest_by(billing, ["appointment_id"], "bill_id")


def latest_prescription(prescriptions: DataFrame) -> DataFrame:
    """Per appointment, the prescription with the highest prescription_id."""
    return latest_by(prescriptions, ["appointment_id"], "prescription_id")


SLOT_COLUMNS = ["patient_id", "doctor_id", "appointment_date", "appointment_time"]


def latest_booking(slots: DataFrame, appointments: DataFrame) -> DataFrame:
    """For each requested slot, the stored appointment with the highest id in that slot."""
    wanted = slots.select(*SLOT_COLUMNS).dropna().distinct()
    stored = appointments.join(wanted, SLOT_COLUMNS, "left_semi")
    latest = latest_by(stored.select(*SLOT_COLUMNS, "appointment_id", "status", "reason_for_visit",
                                     "created_at"), SLOT_COLUMNS, "appointment_id")
    return latest
