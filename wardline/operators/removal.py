"""Batch deletes with their cascades, and cascading key updates.

Deletes in one batch touch disjoint row sets (a visit belongs to one
patient and one doctor), so each request's cascade is counted with grouped
aggregates and the rows are removed with anti joins.  The first valid
request per id removes the rows; later ones find nothing (``not_found``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import materialize


def _first_valid(requests: DataFrame, id_col: str, parents: DataFrame):
    """Decide requests naming ``id_col``: bad_value, not_found, or accepted (first per id)."""
    stored = parents.select(F.col(id_col), F.lit(True).alias("_found"))
    req = requests.join(stored, id_col, "left")
    valid = F.col("reject_reason").isNull() & F.col("_found").isNotNull()
    first = req.filter(valid).groupBy(id_col).agg(F.min("request_seq").alias("_first"))
    req = req.join(first, id_col, "left")
    reason = (F.when(F.col("reject_reason").isNotNull(), F.lit("bad_value"))
              .when(F.col("_found").isNull() | (F.col("request_seq") != F.col("_first")), F.lit("not_found")))
    decided = materialize(req.withColumn("_reason", reason))
    removed_ids = decided.filter(F.col("_reason").isNull()).select(id_col)
    return decided, removed_ids


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _visit_children(appointments_removed: DataFrame, prescriptions: DataFrame, billing: DataFrame,
                    owner: str | None):
    """Per removed visit: its bills and prescriptions, summed per ``owner`` if given."""
    named = appointments_removed.select("appointment_id")
    bills = _count_by(billing.join(named, "appointment_id", "left_semi"), "appointment_id", "_bills")
    rx = _count_by(prescriptions.join(named, "appointment_id", "left_semi"), "appointment_id", "_rx")
    per_visit = (appointments_removed.join(bills, "appointment_id", "left")
                 .join(rx, "appointment_id", "left"))
    if owner is None:
        return per_visit
    return per_visit.groupBy(owner).agg(F.count(F.lit(1)).alias("_visits"),
                                        F.sum("_bills").alias("_bills"), F.sum("_rx").alias("_rx"))


def _zero(c):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _counted(decided, counts, id_col, names):
    joined = decided.join(counts, id_col, "left")
    ok = F.col("_reason").isNull()
    return joined.select("request_seq", id_col,
                         *[F.when(ok, _zero(src)).otherwise(F.lit(0).cast("long")).alias(out)
                           for src, out in names],
                         F.col("_reason").alias("reject_reason"))


def delete_appointments(appointments: DataFrame, prescriptions: DataFrame, billing: DataFrame,
                        requests: DataFrame):
    """Delete appointments with their bills and prescriptions."""
    decided, removed = _first_valid(requests, "appointment_id", appointments)
    counts = _visit_children(removed, prescriptions, billing, None)
    outcome = _counted(decided, counts, "appointment_id",
                       [("_bills", "removed_bills"), ("_rx", "removed_prescriptions")])
    return outcome, {
        "appointments": appointments.join(removed, "appointment_id", "left_anti"),
        "prescriptions": prescriptions.join(removed, "appointment_id", "left_anti"),
        "billing": billing.join(removed, "appointment_id", "left_anti"),
    }


def delete_patients(patients: DataFrame, appointments: DataFrame, prescriptions: DataFrame,
                    billing: DataFrame, requests: DataFrame):
    """Delete patients, their visits, and those visits' bills and prescriptions."""
    decided, removed = _first_valid(requests, "patient_id", patients)
    visits = appointments.select("appointment_id", "patient_id").join(removed, "patient_id", "left_semi")
    counts = _visit_children(visits, prescriptions, billing, "patient_id")
    outcome = _counted(decided, counts, "patient_id",
                       [("_visits", "removed_appointments"), ("_bills", "removed_bills"),
                        ("_rx", "removed_prescriptions")])
    gone = visits.select("appointment_id")
    return outcome, {
        "patients": patients.join(removed, "patient_id", "left_anti"),
        "appointments": appointments.join(gone, "appointment_id", "left_anti"),
        "prescriptions": prescriptions.join(gone, "appointment_id", "left_anti"),
        "billing": billing.join(gone, "appointment_id", "left_anti"),
    }


def delete_doctors(doctors: DataFrame, specializations: DataFrame, appointments: DataFrame,
                   prescriptions: DataFrame, billing: DataFrame, requests: DataFrame):
    """Delete doctors, their specializations, visits, and those visits' bills and prescriptions."""
    decided, removed = _first_valid(requests, "doctor_id", doctors)
    visits = appointments.select("appointment_id", "doctor_id").join(removed, "doctor_id", "left_semi")
    counts = (_visit_children(visits, prescriptions, billing, "doctor_id")
              .join(_count_by(specializations.join(removed, "doctor_id", "left_semi"), "doctor_id", "_specs"),
                    "doctor_id", "full"))
    outcome = _counted(decided, counts, "doctor_id",
                       [("_specs", "removed_specializations"), ("_visits", "removed_appointments"),
                        ("_bills", "removed_bills"), ("_rx", "removed_prescriptions")])
    gone = visits.select("appointment_id")
    return outcome, {
        "doctors": doctors.join(removed, "doctor_id", "left_anti"),
        "doctor_specializations": specializations.join(removed, "doctor_id", "left_anti"),
        "appointments": appointments.join(gone, "appointment_id", "left_anti"),
        "prescriptions": prescriptions.join(gone, "appointment_id", "left_anti"),
        "billing": billing.join(gone, "appointment_id", "left_anti"),
    }


def delete_patients_doc(patients: DataFrame, appointments: DataFrame, prescriptions: DataFrame,
                        billing: DataFrame, requests: DataFrame):
    """Document-store delete: remove rows of four tables by their own patient_id.

    Prescriptions and bills match only on their own copied patient_id (NULL
    never matches).  ``not_found`` when no patient row was removed, although
    the other removals still happen.
    """
    valid = F.col("reject_reason").isNull() & F.col("patient_id").isNotNull()
    first = materialize(requests.filter(valid).groupBy("patient_id").agg(F.min("request_seq").alias("_first")))
    removed = first.select("patient_id")
    counts = removed
    for name, table in (("_p", patients), ("_a", appointments), ("_rx", prescriptions), ("_b", billing)):
        counts = counts.join(_count_by(table.join(removed, "patient_id", "left_semi"), "patient_id", name),
                             "patient_id", "left")
    decided = requests.join(first, "patient_id", "left").join(counts, "patient_id", "left")
    is_first = valid & (F.col("request_seq") == F.col("_first"))

    def n(c):
        return F.when(is_first, _zero(c)).otherwise(F.lit(0).cast("long"))

    reason = (F.when(~valid, F.lit("bad_value"))
              .when(n("_p") == 0, F.lit("not_found")))
    outcome = decided.select("request_seq", "patient_id", n("_p").alias("removed_patients"),
                             n("_a").alias("removed_appointments"), n("_rx").alias("removed_prescriptions"),
                             n("_b").alias("removed_bills"), reason.alias("reject_reason"))
    return outcome, {name: table.join(removed, "patient_id", "left_anti")
                     for name, table in (("patients", patients), ("appointments", appointments),
                                         ("prescriptions", prescriptions), ("billing", billing))}


def cascade_key_update(patients: DataFrame, appointments: DataFrame, mapping: DataFrame):
    """Renumber patient ids by ``mapping`` (old_id, new_id) and carry it to appointments.

    The whole mapping is refused (``collision``) when an old_id repeats or
    the renumbered patients would share an id.  An old_id that is no stored
    patient gets ``not_found`` and moves nothing.  Both checks are
    aggregates read as scalar subqueries.
    """
    stored = patients.select(F.col("patient_id").alias("old_id"), F.lit(True).alias("_found"))
    m = mapping.select("old_id", "new_id").join(stored, "old_id", "left")
    applied = m.filter(F.col("_found").isNotNull())
    repeated = mapping.groupBy("old_id").count().filter(F.col("count") > 1)
    renumbered = (patients.select("patient_id")
                  .join(applied.select(F.col("old_id").alias("patient_id"), "new_id"), "patient_id", "left")
                  .select(F.coalesce("new_id", "patient_id").alias("_id")))
    clashing = renumbered.groupBy("_id").count().filter(F.col("count") > 1)
    refused = (repeated.select(F.lit(1).alias("_x")).unionByName(clashing.select(F.lit(1).alias("_x")))
               .select(F.count(F.lit(1)) > 0).scalar())
    moves = (appointments.filter(F.col("patient_id").isNotNull())
             .groupBy(F.col("patient_id").alias("old_id")).agg(F.count(F.lit(1)).alias("_moved")))
    outcome = m.join(moves, "old_id", "left").select(
        "old_id", "new_id",
        F.when(refused | F.col("_found").isNull(), F.lit(0).cast("long"))
        .otherwise(_zero("_moved")).alias("moved_appointments"),
        F.when(refused, F.lit("collision")).when(F.col("_found").isNull(), F.lit("not_found"))
        .alias("reject_reason"))
    live = applied.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    pcols, acols = patients.columns, appointments.columns
    new_patients = (patients.join(live, patients["patient_id"] == live["_old"], "left")
                    .withColumn("patient_id", F.when(~refused & F.col("_new").isNotNull(), F.col("_new"))
                                .otherwise(F.col("patient_id"))).select(*pcols))
    new_visits = (appointments.join(live, appointments["patient_id"] == live["_old"], "left")
                  .withColumn("patient_id", F.when(~refused & F.col("_new").isNotNull(), F.col("_new"))
                              .otherwise(F.col("patient_id"))).select(*acols))
    return outcome, {"patients": new_patients, "appointments": new_visits}
