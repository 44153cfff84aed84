"""Apply a mixed batch of API requests of every kind to the registry, in order of arrival.

The result equals applying the requests one at a time: a deleted visit frees its
slot, a deleted patient may register again, and a request may name a row that an
earlier one made.  See ``wardline.operators.timeline`` for how the requests are
decided together.

Everything is decided before any table is written, and each table is written once.
The result is one outcome row per request: request_seq, kind, the id it made or
named, and reject_reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.functions import expressions as X
from wardline.operators.checkout import CHECKOUT_LIMITS, checkout_rows
from wardline.operators.ranking import assign_ids_together
from wardline.operators.registration import patient_rows, register_doctors
from wardline.operators.reports import checkout_totals
from wardline.operators.timeline import FOREVER, STORED, decide_changes, patient_lives, visit_lives, with_end
from wardline.plans import params
from wardline.session import materialize, run_dir
from wardline.sources.requests import parse_requests
from wardline.sources.store import write_table
from wardline.sources.tables import load_dataset, load_table

CHANGES = ("update_appointment", "cancel_appointment", "complete_checkout")
DELETIONS = {"delete_patient": "patient_id", "delete_doctor": "doctor_id", "delete_appointment": "appointment_id"}
QUESTIONS = ("check_availability", "search")


def apply_requests(ds: dict[str, DataFrame], requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The outcomes of ``requests`` and the seven tables after them."""
    parsed = materialize(parse_requests(requests))
    now, stays = params.NOW, F.col("gone") == FOREVER

    def of(*kinds: str) -> DataFrame:
        return parsed.where(F.col("kind").isin(*kinds))

    def deletes(kind: str) -> DataFrame:
        return of(kind).where("reject_reason is null").select(DELETIONS[kind], "request_seq").dropna()

    made, tables = register_doctors(ds["doctors"], ds["doctor_specializations"], ds["departments"], of("add_doctor"))
    new_doctors = made.where("doctor_id is not null").select("doctor_id", F.col("request_seq").alias("born"))
    doctors = materialize(with_end(ds["doctors"].select("doctor_id", F.lit(STORED).alias("born")).unionByName(new_doctors),
                                   deletes("delete_doctor"), "doctor_id"))
    patients, registrations = patient_lives(ds["patients"], of("add_patient"), deletes("delete_patient"), now)
    patients, registrations = materialize(patients), materialize(registrations)
    stored, deleted, bookings, times = visit_lives(ds["appointments"], of("add_appointment"), deletes("delete_appointment"),
                                                   of(*CHANGES).select("appointment_id"), patients, doctors, now)
    bookings = materialize(bookings)
    changes = decide_changes(of(*CHANGES), stored, bookings, times, ds["prescriptions"], ds["billing"], CHECKOUT_LIMITS, now)
    changes = materialize(changes)

    # Rows whose owner is deleted go; what stays is written with its last status.
    for name in ("doctors", "doctor_specializations"):
        tables[name] = tables[name].join(doctors.where(~stays).select("doctor_id"), "doctor_id", "left_anti")
    new_patients = patient_rows(registrations.where("reason is null"))
    tables["patients"] = ds["patients"].unionByName(new_patients).join(
        patients.where(~stays).select("patient_id"), "patient_id", "left_anti")
    last = (changes.where("reason is null").groupBy("appointment_id", "born")
            .agg(F.max_by("wanted", "request_seq").alias("last_status")))
    booked = bookings.where(F.col("reason").isNull() & stays).select(
        "appointment_id", F.col("request_seq").alias("born"), "patient_id", "doctor_id", "appointment_date", "appointment_time",
        F.col("new_status").alias("status"), "reason_for_visit", X.wall_clock(now).alias("created_at"))
    visits = (ds["appointments"].join(deleted, "appointment_id", "left_anti").withColumn("born", F.lit(STORED))
              .unionByName(booked).join(last, ["appointment_id", "born"], "left"))
    tables["appointments"] = visits.withColumn("status", F.coalesce("last_status", "status"))
    paid = checkout_totals(changes.where("kind = 'complete_checkout' and reason is null")
                           .withColumn("payment_method", F.coalesce("payment_method", F.lit("Cash"))),
                           params.TAX_RATE, params.DISCOUNT_RATE)
    paid = assign_ids_together(materialize(paid.drop("prescription_id", "bill_id")), "request_seq", [
        (ds["prescriptions"], "prescription_id", "prescription_id"), (ds["billing"], "bill_id", "bill_id")])
    dead = deleted.select("appointment_id").unionByName(
        bookings.where(F.col("reason").isNull() & ~stays).select("appointment_id")).distinct()
    for name, rows in zip(("prescriptions", "billing"), checkout_rows(paid.where(stays), now)):
        tables[name] = ds[name].join(dead, "appointment_id", "left_anti").unionByName(rows)
    tables = {name: tables.get(name, ds[name]).select(*ds[name].columns) for name in schemas.REGISTRY}

    def outcome(decided: DataFrame, entity: str | None, reason: str = "reason") -> DataFrame:
        id_ = F.lit(None) if entity is None else F.col(entity)
        return decided.select("request_seq", "kind", id_.cast("long").alias("entity_id"), F.col(reason).alias("reject_reason"))

    outcomes = [outcome(made.withColumn("kind", F.lit("add_doctor")), "doctor_id", "reject_reason"),
                outcome(registrations, "patient_id"), outcome(bookings, "appointment_id"), outcome(changes, "appointment_id")]
    ends = {"delete_patient": patients, "delete_doctor": doctors, "delete_appointment": deleted.unionByName(
        bookings.where("reason is null").select("appointment_id", "gone"))}
    for kind, key in DELETIONS.items():
        hits = ends[kind].where(~stays).select(key, F.col("gone").alias("request_seq")).withColumn("hit", F.lit(True))
        outcomes.append(outcome(of(kind).join(hits, [key, "request_seq"], "left").withColumn(
            "reason", F.when(F.col("reject_reason").isNotNull(), "bad_value").when(F.col("hit").isNull(), "not_found")), key))
    outcomes.append(outcome(of(*QUESTIONS).withColumn(
        "reason", F.when(F.col("reject_reason").isNotNull(), "bad_value")), None))
    known = ("add_doctor", "add_patient", "add_appointment", *CHANGES, *DELETIONS, *QUESTIONS)
    outcomes.append(outcome(parsed.where(~F.col("kind").isin(*known)).withColumn("reason", F.lit("unknown_kind")), None))
    return reduce(DataFrame.unionByName, outcomes), tables


def apply_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply all of the dataset's API requests; write the new dataset and the outcomes."""
    folder = run_dir(spark, "apply_api_requests")
    outcomes, tables = apply_requests(load_dataset(spark, root), load_table(spark, root, "api_requests"))
    for name, table in tables.items():
        write_table(table, f"{folder}/dataset", name)
    return spark.read.parquet(write_table(outcomes, folder, "outcome", "request_seq"))
