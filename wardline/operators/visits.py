"""Batch booking, status changes and cancellations of appointments.

Each operator equals applying its requests one by one in ``request_seq``
order and returns ``(outcome, new_tables)``.

Booking is greedy: an accepted request blocks later requests of the same
doctor and day within 30 minutes, a rejected one blocks nobody.  The rules
that do not depend on order (values, references, future slot, opening
hours, stored conflicts) are decided with joins.  Only the remaining
candidates are folded in request order per doctor-day; first each exact
time collapses to its earliest candidate (a later request at an identical
time can never be accepted), so a doctor-day holds at most one entry per
second of opening hours and at most 16 accepted times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import expressions as X
from wardline.operators.ranking import assign_ids
from wardline.operators.registration import first_reason, too_long
from wardline.operators.scans import last_earlier
from wardline.operators.validation import appointment_rule_flags, with_slot_conflict
from wardline.session import materialize

_ACCEPTED_TYPE = "array<struct<request_seq:bigint,_secs:int>>"


def _exists_id(df: DataFrame, table: DataFrame, col: str, flag: str) -> DataFrame:
    return df.join(table.select(F.col(col), F.lit(True).alias(flag)), col, "left")


def greedy_accept(candidates: DataFrame) -> DataFrame:
    """Accepted (doctor_id, appointment_date) -> array of (request_seq, _secs).

    ``candidates`` are requests that pass every order-independent rule, with
    ``request_seq, doctor_id, appointment_date, _secs`` all non-NULL.  Walks
    each doctor-day's candidates in request order and keeps a request when
    no kept one lies under 1800 s away.
    """
    per_time = (candidates.groupBy("doctor_id", "appointment_date", "_secs")
                .agg(F.min("request_seq").alias("request_seq")))
    seqs = (per_time.groupBy("doctor_id", "appointment_date")
            .agg(F.sort_array(F.collect_list(F.struct("request_seq", "_secs"))).alias("_todo")))
    empty = F.array().cast(_ACCEPTED_TYPE)
    fold = F.aggregate(
        "_todo", empty,
        lambda acc, x: F.when(F.exists(acc, lambda a: F.abs(a["_secs"] - x["_secs"]) < X.SLOT_GAP_SECONDS),
                              acc).otherwise(F.concat(acc, F.array(x))))
    return seqs.select("doctor_id", "appointment_date", fold.alias("_accepted"))


def book_appointments(appointments: DataFrame, patients: DataFrame, doctors: DataFrame,
                      requests: DataFrame, now: dt.datetime | None = None,
                      now_col: str | None = None):
    """Decide booking requests; append accepted ones with dense ids and ``created_at = now``.

    Reasons, first failing: bad_value, unknown_patient, unknown_doctor,
    not_future, outside_hours, slot_conflict (stored visit of any status or
    earlier accepted request, same doctor and day, under 1800 s), bad_status.
    With ``now_col`` each request is judged against its own time (a UTC
    instant read as wall clock); otherwise against ``now``.
    """
    req = requests.withColumn("_secs", X.time_seconds("appointment_time")) \
        .withColumn("_status", X.normalised_status("status"))
    req = _exists_id(req, patients, "patient_id", "_pat")
    req = _exists_id(req, doctors, "doctor_id", "_doc")
    stored = appointments.select("doctor_id", "appointment_date",
                                 X.time_seconds("appointment_time").alias("_secs"))
    asked = requests.select("doctor_id", "appointment_date").distinct()
    stored = stored.join(asked, ["doctor_id", "appointment_date"], "left_semi")
    req = with_slot_conflict(req, stored, "_stored_conflict", self_included=False)
    if now_col is not None:
        not_future = F.when(F.col("_secs").isNotNull() & F.col("appointment_date").isNotNull(),
                            X.slot_epoch_micros("appointment_date", "_secs") <= F.unix_micros(F.col(now_col)))
    else:
        not_future = X.slot_at_or_before("appointment_date", "_secs", now)
    bad = F.col("reject_reason").isNotNull() | too_long({"status": 20})
    pre = first_reason(
        (bad, "bad_value"),
        (F.col("patient_id").isNotNull() & F.col("_pat").isNull(), "unknown_patient"),
        (F.col("doctor_id").isNotNull() & F.col("_doc").isNull(), "unknown_doctor"),
        (not_future, "not_future"),
        (X.outside_hours("_secs"), "outside_hours"),
        (F.col("_stored_conflict"), "slot_conflict"))
    bad_status = ~F.col("_status").isin(list(X.VISIT_STATUSES))
    req = req.withColumn("_pre", pre).withColumn("_bad_status", bad_status)
    foldable = (F.col("_pre").isNull() & ~F.col("_bad_status") & F.col("doctor_id").isNotNull()
                & F.col("appointment_date").isNotNull() & F.col("_secs").isNotNull())
    accepted_days = greedy_accept(req.filter(foldable).select("request_seq", "doctor_id",
                                                              "appointment_date", "_secs"))
    req = req.join(accepted_days, ["doctor_id", "appointment_date"], "left")
    blocked = F.coalesce(F.exists(
        F.coalesce(F.col("_accepted"), F.array().cast(_ACCEPTED_TYPE)),
        lambda a: (a["request_seq"] < F.col("request_seq"))
        & (F.abs(a["_secs"] - F.col("_secs")) < X.SLOT_GAP_SECONDS)), F.lit(False))
    reason = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(blocked, F.lit("slot_conflict"))
              .when(F.col("_bad_status"), F.lit("bad_status")))
    decided = req.withColumn("_reason", reason)
    return decided


def book_appointments_batch(appointments: DataFrame, patients: DataFrame, doctors: DataFrame,
                            requests: DataFrame, now: dt.datetime):
    """Batch booking with id assignment: ``(outcome, new_tables)``."""
    decided = materialize(book_appointments(appointments, patients, doctors, requests, now=now)
                          .drop("_accepted"))
    ok = decided.filter(F.col("_reason").isNull())
    numbered = materialize(assign_ids(appointments, "appointment_id", ok, "request_seq"))
    new_rows = numbered.select(
        "appointment_id", "patient_id", "doctor_id", "appointment_date", "appointment_time",
        F.col("_status").alias("status"), "reason_for_visit",
        X.wall_clock(now).alias("created_at"))
    outcome = (decided.select("request_seq", F.col("_reason").alias("reject_reason"),
                              F.when(F.col("_reason").isNull(), F.col("_status")).alias("status"))
               .join(numbered.select("request_seq", "appointment_id"), "request_seq", "left")
               .select("request_seq", "appointment_id", "status", "reject_reason"))
    return outcome, {"appointments": appointments.unionByName(new_rows)}


def book_appointments_doc(appointments: DataFrame, requests: DataFrame, now: dt.datetime):
    """Document-store booking: append every well-formed request with the next id.

    ``requests`` are parsed add_appointment rows joined with their raw
    ``body``.  Only a malformed body or unparsable ids or date are rejected
    (``bad_value``); time is stored verbatim and status as given, or
    ``Scheduled`` when absent, NULL or empty.
    """
    body = F.col("body")
    raw_time = F.get_json_object(body, "$.appointment_time")
    raw_status = F.get_json_object(body, "$.status")
    raw_reason = F.get_json_object(body, "$.reason_for_visit")
    bad = F.json_object_keys(body).isNull()
    for c in ("patient_id", "doctor_id", "appointment_date"):
        raw = F.get_json_object(body, "$." + c)
        bad = bad | (raw.isNotNull() & F.col(c).isNull())
    status = F.when(raw_status.isNull() | (raw_status == ""), F.lit("Scheduled")).otherwise(raw_status)
    decided = materialize(requests.select("request_seq", "patient_id", "doctor_id", "appointment_date",
                                          raw_time.alias("appointment_time"), status.alias("_status"),
                                          raw_reason.alias("reason_for_visit"),
                                          F.when(bad, F.lit("bad_value")).alias("_reason")))
    numbered = materialize(assign_ids(appointments, "appointment_id", decided.filter(F.col("_reason").isNull()),
                                      "request_seq"))
    new_rows = numbered.select(
        "appointment_id", "patient_id", "doctor_id", "appointment_date", "appointment_time",
        F.col("_status").alias("status"), "reason_for_visit",
        X.wall_clock(now).alias("created_at"))
    outcome = (decided.select("request_seq", F.col("_reason").alias("reject_reason"),
                              F.when(F.col("_reason").isNull(), F.col("_status")).alias("status"))
               .join(numbered.select("request_seq", "appointment_id"), "request_seq", "left")
               .select("request_seq", "appointment_id", "status", "reject_reason"))
    return outcome, {"appointments": appointments.unionByName(new_rows)}


def _static_reason(revalidate: bool):
    if not revalidate:
        return None
    return first_reason((F.col("not_future"), "not_future"), (F.col("outside_hours"), "outside_hours"),
                        (F.col("slot_conflict"), "slot_conflict"))


def _with_stored(requests: DataFrame, appointments: DataFrame, now: dt.datetime) -> DataFrame:
    """Requests with their stored visit's status and rule flags (NULL when not found).

    Only the visits the requests name, and the visits sharing their
    doctor-days, are read beyond the key lookup.
    """
    asked = requests.select("appointment_id").filter(F.col("appointment_id").isNotNull())
    flags = appointment_rule_flags(appointments, now, only=asked)
    stored = (appointments.join(asked.distinct(), "appointment_id", "left_semi")
              .select("appointment_id", F.col("status").alias("_stored_status"), F.lit(True).alias("_found")))
    return requests.join(stored.join(flags, "appointment_id"), "appointment_id", "left")


def update_appointment_status(appointments: DataFrame, requests: DataFrame, now: dt.datetime,
                              revalidate: bool = True):
    """Apply status changes in request order, each seeing earlier changes.

    The new status is lower-cased (NULL or blank: scheduled).  A change to
    cancelled follows the cancellation rules; with ``revalidate`` the
    stored visit must still pass the future-slot, opening-hours and
    30-minute rules; statuses other than scheduled, completed and cancelled
    are ``bad_status``.

    The status a request sees is the last accepted one before it.  Accepted
    moves to scheduled or completed always succeed on a visit that passes
    the rules, and a cancellation succeeds unless the status is completed or
    cancelled; so the status seen is the last earlier scheduled/completed
    request, turned cancelled by any cancellation after it.  Both are found
    with a range-split scan per appointment, not a fold.
    """
    req = _with_stored(requests, appointments, now).withColumn("_new", X.normalised_status("status"))
    valid = F.col("reject_reason").isNull() & F.col("_found").isNotNull()
    static = _static_reason(revalidate)
    static_ok = F.lit(True) if static is None else static.isNull()
    setter = valid & static_ok & F.col("_new").isin("scheduled", "completed")
    canceller = valid & static_ok & (F.col("_new") == "cancelled")
    scanned = last_earlier(req.filter(F.col("_found").isNotNull()), ["appointment_id"], "request_seq", {
        "_last_set": (setter, F.col("_new")),
        "_last_cancel": (canceller, F.lit(True)),
    })
    base = F.when(F.col("_last_set").isNotNull(), F.col("_last_set.value")).otherwise(F.col("_stored_status"))
    cancelled_since = F.col("_last_cancel").isNotNull() & (
        F.col("_last_set").isNull() | (F.col("_last_cancel.seq") > F.col("_last_set.seq")))
    seen = (F.when(F.lower(base).isin("completed", "cancelled"), base)
            .when(cancelled_since, F.lit("cancelled")).otherwise(base))
    scanned = scanned.withColumn("_seen", seen)
    reasons = [
        (F.col("reject_reason").isNotNull(), "bad_value"),
        ((F.col("_new") == "cancelled") & (F.lower("_seen") == "completed"), "already_completed"),
        ((F.col("_new") == "cancelled") & (F.lower("_seen") == "cancelled"), "already_cancelled"),
    ]
    if revalidate:
        reasons += [(F.col("not_future"), "not_future"), (F.col("outside_hours"), "outside_hours"),
                    (F.col("slot_conflict"), "slot_conflict")]
    reasons.append((~F.col("_new").isin(list(X.VISIT_STATUSES)), "bad_status"))
    decided = scanned.withColumn("_reason", first_reason(*reasons))
    decided = materialize(decided.withColumn(
        "_after", F.when(F.col("_reason").isNull(), F.col("_new")).otherwise(F.col("_seen"))))
    missing = (req.filter(F.col("_found").isNull())
               .select("request_seq", "appointment_id",
                       F.lit(None).cast("string").alias("status"),
                       F.when(F.col("reject_reason").isNotNull(), F.lit("bad_value"))
                       .otherwise(F.lit("not_found")).alias("reject_reason")))
    outcome = decided.select("request_seq", "appointment_id", F.col("_after").alias("status"),
                             F.col("_reason").alias("reject_reason")).unionByName(missing)
    final = (decided.filter(F.col("_reason").isNull())
             .groupBy("appointment_id").agg(F.max_by("_new", "request_seq").alias("_final")))
    cols = appointments.columns
    updated = (appointments.join(final, "appointment_id", "left")
               .withColumn("status", F.coalesce(F.col("_final"), F.col("status"))).select(*cols))
    return outcome, {"appointments": updated}


def cancel_appointments(appointments: DataFrame, requests: DataFrame, now: dt.datetime,
                        revalidate: bool = True):
    """Cancel stored appointments in request order.

    Reasons, first failing: bad_value, not_found, already_completed,
    already_cancelled (current status, any case), then the stored-visit
    rules.  The first valid request for a cancellable visit succeeds; later
    ones see it cancelled.
    """
    req = _with_stored(requests, appointments, now)
    current = F.lower("_stored_status")
    static = _static_reason(revalidate)
    pre = first_reason(
        (F.col("reject_reason").isNotNull(), "bad_value"),
        (F.col("_found").isNull(), "not_found"),
        (current == "completed", "already_completed"),
        (current == "cancelled", "already_cancelled"))
    pre = F.coalesce(pre, static) if static is not None else pre
    req = req.withColumn("_pre", pre)
    first = (req.filter(F.col("_pre").isNull()).groupBy("appointment_id")
             .agg(F.min("request_seq").alias("_first")))
    decided = materialize(req.join(first, "appointment_id", "left").withColumn(
        "_reason", F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("request_seq") > F.col("_first"), F.lit("already_cancelled"))))
    first = decided.filter(F.col("_reason").isNull()).select("appointment_id").distinct()
    outcome = decided.select("request_seq", "appointment_id", F.col("_reason").alias("reject_reason"))
    cols = appointments.columns
    updated = (appointments.join(first.withColumn("_cancel", F.lit(True)),
                                 "appointment_id", "left")
               .withColumn("status", F.when(F.col("_cancel"), F.lit("cancelled")).otherwise(F.col("status")))
               .select(*cols))
    return outcome, {"appointments": updated}


def update_appointment_status_doc(appointments: DataFrame, requests: DataFrame):
    """Document-store status change: store any status verbatim; the last request wins.

    ``requests`` are parsed update_appointment rows joined with ``body``.
    An absent status leaves the stored one unchanged.
    """
    raw_status = F.get_json_object(F.col("body"), "$.status")
    has_status = F.coalesce(F.array_contains(F.json_object_keys(F.col("body")), "status"), F.lit(False))
    stored = appointments.select("appointment_id", F.lit(True).alias("_found"))
    bad = F.json_object_keys(F.col("body")).isNull() | F.col("appointment_id").isNull()
    req = requests.join(stored, "appointment_id", "left").withColumn(
        "_reason", F.when(bad, F.lit("bad_value")).when(F.col("_found").isNull(), F.lit("not_found")))
    req = materialize(req.withColumn("_stores", F.col("_reason").isNull() & has_status)
                      .withColumn("_value", raw_status))
    outcome = req.select("request_seq", "appointment_id",
                         F.when(F.col("_stores"), F.col("_value")).alias("status"),
                         F.col("_reason").alias("reject_reason"))
    final = (req.filter(F.col("_stores")).groupBy("appointment_id")
             .agg(F.max_by(F.struct(F.col("_value").alias("v")), "request_seq").alias("_final")))
    cols = appointments.columns
    updated = (appointments.join(final, "appointment_id", "left")
               .withColumn("status", F.when(F.col("_final").isNotNull(), F.col("_final.v"))
                           .otherwise(F.col("status"))).select(*cols))
    return outcome, {"appointments": updated}
