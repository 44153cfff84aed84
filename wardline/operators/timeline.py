"""Requests of all kinds in one order of arrival: who exists when, and what each request finds.

A registry row lives from the request that made it (``born``) to the first
accepted deletion that takes it away (``gone``).  Most of what a request finds follows
from these lives alone, so requests are decided together and not one by one:

- a doctor's life depends on no other row;
- a patient's life depends on earlier patients of the same identity;
- a visit's life depends on its patient, its doctor and its doctor-day;
- status changes and checkouts depend on their own visit and on its neighbours' lives.

Only one thing reaches further: a deletion may name an id that was given out earlier in
the same batch.  Lives are first worked out as if no deletion did.  If one does, they
are worked out again with what was found, until nothing changes.  Every row
depends on earlier requests only, so this ends, and with the one right result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import expressions as X
from wardline.operators.ranking import assign_ids, global_row_number
from wardline.operators.registration import GENDERS, PATIENT_LIMITS, first_reason, too_long
from wardline.operators.scans import last_earlier
from wardline.session import materialize

# Positions in the order of arrival before and after all requests.
STORED, FOREVER = -(1 << 62), 1 << 62
FEES = ("consultation_fee", "medicine_charges", "lab_charges")
_HOLDERS = "array<struct<request_seq: bigint, secs: int, gone: bigint>>"


def with_end(lives: DataFrame, deletes: DataFrame, key: str, name: str = "gone") -> DataFrame:
    """Adds the first of ``deletes`` (``key``, request_seq) that comes after the row's ``born``; FOREVER if none does."""
    ends = (lives.select(key, "born").join(deletes.select(key, "request_seq"), key)
            .where("request_seq > born").groupBy(key, "born").agg(F.min("request_seq").alias(name)))
    return lives.join(ends, [key, "born"], "left").fillna(FOREVER, name)


def _early_ends(born: DataFrame) -> tuple:
    """A fingerprint of the rows made and deleted in the same batch."""
    return tuple(born.where(F.col("gone") < FOREVER).agg(
        F.count("*"), F.sum(F.xxhash64("request_seq", "gone").cast("decimal(38,0)"))).first())


def _accept_in_turn(candidates: DataFrame, group: list[str]) -> DataFrame:
    """Per group the accepted requests as array ``holders``: those that no living accepted one is in the way of.

    ``candidates`` has request_seq, gone and secs; one is in another's way within 30 minutes.
    Between two deletions only the first request for an exact time can be accepted, so
    the walk through a group sees at most one request per time and deletion.
    """
    ends = candidates.groupBy(*group).agg(F.collect_set(F.when(F.col("gone") < FOREVER, F.col("gone"))).alias("ends"))
    period = F.size(F.filter("ends", lambda end: end < F.col("request_seq")))
    firsts = (candidates.join(ends, group).groupBy(*group, "secs", period.alias("period"))
              .agg(F.min(F.struct("request_seq", "secs", "gone")).alias("first")))
    todo = firsts.groupBy(*group).agg(F.sort_array(F.collect_list("first")).alias("todo"))
    return todo.select(*group, F.aggregate(
        "todo", F.array().cast(_HOLDERS),
        lambda kept, new: F.when(_blocked(kept, new["request_seq"], new["secs"]), kept)
        .otherwise(F.concat(kept, F.array(new)))).alias("holders"))


def _blocked(holders: Column, request_seq: Column, secs: Column) -> Column:
    """Whether an earlier accepted request that still lives is under 30 minutes away."""
    return F.coalesce(F.exists(holders, lambda other: (other["request_seq"] < request_seq) & (other["gone"] > request_seq)
                               & (F.abs(other["secs"] - secs) < X.SLOT_GAP_SECONDS)), F.lit(False))


def patient_lives(patients: DataFrame, adds: DataFrame, deletes: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(patient_id, born, gone) of stored and new patients, and the decided ``adds`` with patient_id and ``reason``.

    A registration repeats another while that patient exists; once deleted, the patient may register again.
    """
    identity = X.identity_key("first_name", "last_name", "phone", "date_of_birth")
    stored = materialize(with_end(patients.select("patient_id", identity.alias("identity"), F.lit(STORED).alias("born")),
                                  deletes, "patient_id"))
    until = stored.where("identity is not null").groupBy("identity").agg(F.max("gone").alias("until"))
    rule = first_reason((F.col("date_of_birth") > F.lit(now.date()), "future_birth_date"),
                        (~F.lower("gender").isin(list(GENDERS)), "bad_gender"))
    adds = materialize(adds.withColumn("identity", identity).join(until, "identity", "left")
                       .withColumn("bad", F.col("reject_reason").isNotNull() | too_long(PATIENT_LIMITS))
                       .withColumn("rule", rule).withColumn("stored", F.coalesce(F.col("until") > F.col("request_seq"), F.lit(False))))
    ends, before = None, (0, None)
    while True:
        known = adds.withColumn("gone", F.lit(FOREVER)) if ends is None else adds.join(ends, "request_seq", "left").fillna(FOREVER, "gone")
        free = known.where("not bad and rule is null and not stored and identity is not null").withColumn("secs", F.lit(0))
        decided = known.join(_accept_in_turn(free, ["identity"]), "identity", "left")
        again = F.col("stored") | _blocked(F.col("holders"), F.col("request_seq"), F.lit(0))
        decided = materialize(decided.withColumn("reason", F.coalesce(
            first_reason((F.col("bad"), "bad_value"), (again, "duplicate_patient")), "rule"))
            .drop("gone", "holders", "until", "identity", "bad", "rule", "stored", "patient_id"))
        new = materialize(with_end(assign_ids(patients, "patient_id", decided.where("reason is null").select("request_seq"),
                                              "request_seq").withColumn("born", F.col("request_seq")), deletes, "patient_id"))
        now_ends = _early_ends(new)
        if now_ends == before:
            break
        ends, before = new.where(F.col("gone") < FOREVER).select("request_seq", "gone"), now_ends
    lives = stored.select("patient_id", "born", "gone").unionByName(new.select("patient_id", "born", "gone"))
    return lives, decided.join(new.select("request_seq", "patient_id"), "request_seq", "left")


def _day_times(visits: DataFrame) -> DataFrame:
    """Per doctor-day, for each exact time until when a visit and until when a second visit is there."""
    last = F.col("gone") == FOREVER
    times = visits.groupBy("doctor_id", "appointment_date", "secs").agg(
        F.count_if(last).alias("staying"), F.sort_array(F.collect_list(F.when(~last, F.col("gone"))), asc=False).alias("ends"))

    def nth(n: int) -> Column:
        early = F.get("ends", F.lit(n - 1) - F.col("staying").cast("int"))
        return F.when(F.col("staying") >= n, F.lit(FOREVER)).otherwise(F.coalesce(early, F.lit(STORED)))

    return times.groupBy("doctor_id", "appointment_date").agg(
        F.collect_list(F.struct("secs", nth(1).alias("until"), nth(2).alias("second"))).alias("times"))


def _number_visits(accepted: DataFrame, deleted: DataFrame, top: int) -> DataFrame:
    """``accepted`` (request_seq, gone) with appointment_id: each the highest id then stored plus one.

    A visit that stays is above all earlier ones for ever, so numbering starts anew after
    it.  Only runs of visits that are all deleted again in this batch are walked through.
    ``deleted`` are stored visits with their end, ``top`` is the highest stored id that stays.
    """
    stays = (F.col("gone") == FOREVER).cast("long")
    order = [F.col("request_seq")]
    runs = materialize(global_row_number(accepted.withColumn("stays", stays), "request_seq", order, "run", weight="stays")
                       .withColumn("run", F.col("run") - F.col("stays")))
    above = deleted.where(F.col("appointment_id") > top).select(
        F.lit(0).cast("long").alias("run"), F.lit(STORED).alias("request_seq"), "gone", (F.col("appointment_id") - top).alias("id"))
    event = F.struct("request_seq", "gone", "id")
    walks = (runs.select("run", "request_seq", "gone", F.lit(None).cast("long").alias("id")).unionByName(above)
             .groupBy("run").agg(F.sort_array(F.collect_list(event)).alias("events")))
    type_ = "array<struct<request_seq: bigint, gone: bigint, id: bigint>>"

    def take(done: Column, new: Column) -> Column:
        living = F.transform(F.filter(done, lambda other: other["gone"] > new["request_seq"]), lambda other: other["id"])
        id_ = F.coalesce(new["id"], F.coalesce(F.array_max(living), F.lit(0).cast("long")) + 1)
        return F.concat(done, F.array(F.struct(new["request_seq"].alias("request_seq"), new["gone"].alias("gone"), id_.alias("id"))))

    steps = walks.select(F.inline(F.aggregate("events", F.array().cast(type_), take))).where(F.col("request_seq") > STORED)
    steps = materialize(steps.withColumn("step", F.when(F.col("gone") == FOREVER, F.col("id")).otherwise(0)))
    numbered = global_row_number(steps, "request_seq", order, "base", weight="step")
    return numbered.select("request_seq", "gone", (F.lit(top) + F.col("base") + F.col("id") - F.col("step")).alias("appointment_id"))


def visit_lives(appointments: DataFrame, adds: DataFrame, deletes: DataFrame, named: DataFrame, patients: DataFrame,
                doctors: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Stored visits that requests can meet, those deleted, decided bookings, and the times taken per doctor-day.

    ``patients`` and ``doctors`` are lives; ``named`` has the appointment_id of changes.
    Stored visits: appointment_id, born, gone, status, doctor_id, appointment_date, secs, named.
    Deleted ones: appointment_id, gone.  Bookings: the columns of ``adds`` with
    appointment_id, gone, secs, new_status and ``reason``.
    """
    ends = appointments.select("appointment_id", "patient_id", "doctor_id", F.lit(STORED).alias("born"))
    for lives, key in ((patients, "patient_id"), (doctors, "doctor_id")):
        ends = ends.join(lives.where(F.col("gone") < FOREVER).select(key, F.col("gone").alias(f"{key}_gone")), key, "left")
    first_delete = deletes.groupBy("appointment_id").agg(F.min("request_seq").alias("direct_gone"))
    ends = ends.join(first_delete, "appointment_id", "left").withColumn(
        "gone", F.least("patient_id_gone", "doctor_id_gone", "direct_gone"))
    deleted = materialize(ends.where("gone is not null").select("appointment_id", "gone"))
    top = appointments.join(deleted, "appointment_id", "left_anti").agg(
        F.coalesce(F.max("appointment_id"), F.lit(0)).cast("long")).first()[0]

    named = named.where("appointment_id is not null").select("appointment_id").distinct().withColumn("named", F.lit(True))
    day = ["doctor_id", "appointment_date"]
    days = adds.select(*day).unionByName(appointments.join(named, "appointment_id", "left_semi").select(*day)).distinct()
    visits = (appointments.select("appointment_id", "status", *day, X.time_seconds("appointment_time").alias("secs"))
              .join(named, "appointment_id", "left").join(days.withColumn("asked", F.lit(True)), day, "left").where("named or asked"))
    visits = materialize(visits.join(deleted, "appointment_id", "left").fillna(FOREVER, "gone").withColumn("born", F.lit(STORED)))
    times = materialize(_day_times(visits.where("asked and secs is not null")))

    adds = adds.withColumn("secs", X.time_seconds("appointment_time")).withColumn("new_status", X.normalised_status("status"))
    owner_ends = [F.lit(FOREVER)]
    for lives, key in ((patients, "patient_id"), (doctors, "doctor_id")):
        adds = adds.join(lives.select(key, F.col("born").alias(f"{key}_born"), F.col("gone").alias(f"{key}_gone")), key, "left")
        owner_ends.append(F.col(f"{key}_gone"))

    def unknown(key: str) -> Column:
        lives = (F.col(f"{key}_born") < F.col("request_seq")) & (F.col(f"{key}_gone") > F.col("request_seq"))
        return F.col(key).isNotNull() & ~F.coalesce(lives, F.lit(False))

    taken = F.exists("times", lambda t: (F.abs(t["secs"] - F.col("secs")) < X.SLOT_GAP_SECONDS) & (t["until"] > F.col("request_seq")))
    adds = adds.join(times, ["doctor_id", "appointment_date"], "left").withColumn("rule", first_reason(
        (F.col("reject_reason").isNotNull() | too_long({"status": 20}), "bad_value"),
        (unknown("patient_id"), "unknown_patient"), (unknown("doctor_id"), "unknown_doctor"),
        (X.slot_at_or_before("appointment_date", "secs", now), "not_future"), (X.outside_hours("secs"), "outside_hours"),
        (taken, "slot_conflict")))
    adds = materialize(adds.withColumn("owner_gone", F.least(*owner_ends)).withColumn("known", F.col("new_status").isin(list(X.VISIT_STATUSES)))
                       .drop("times", "appointment_id", *(f"{key}_{end}" for key in ("patient_id", "doctor_id") for end in ("born", "gone"))))

    direct, before = None, (0, None)
    while True:
        known = adds.withColumn("gone", F.col("owner_gone")) if direct is None else (
            adds.join(direct, "request_seq", "left").withColumn("gone", F.least("owner_gone", "direct_gone")))
        free = known.where("rule is null and known").dropna(subset=[*day, "secs"])
        decided = known.join(_accept_in_turn(free, day), day, "left")
        decided = materialize(decided.withColumn("reason", F.coalesce("rule", first_reason(
            (_blocked(F.col("holders"), F.col("request_seq"), F.col("secs")), "slot_conflict"), (~F.col("known"), "bad_status"))))
            .drop("holders", "direct_gone"))
        ids = materialize(_number_visits(decided.where("reason is null").select("request_seq", "gone"), deleted, top)
                          .select("request_seq", "appointment_id", F.col("request_seq").alias("born")))
        found = materialize(with_end(ids, deletes, "appointment_id").where(F.col("gone") < FOREVER).select("request_seq", "gone"))
        now_ends = _early_ends(found)
        if now_ends == before:
            break
        direct, before = found.withColumnRenamed("gone", "direct_gone"), now_ends
    bookings = decided.join(ids.select("request_seq", "appointment_id"), "request_seq", "left")
    return visits, deleted, bookings.drop("rule", "known", "owner_gone"), times


def decide_changes(changes: DataFrame, stored: DataFrame, bookings: DataFrame, times: DataFrame, with_prescription: DataFrame,
                   with_bill: DataFrame, limits: dict, now: dt.datetime) -> DataFrame:
    """Status changes, cancellations and checkouts with ``reason``, the status ``wanted``, and their visit's ``born`` and ``gone``.

    At most one checkout of a visit succeeds, the first that finds it open; what others
    set is found without looking at checkouts, so two scans in order of arrival answer all.
    """
    day = ["doctor_id", "appointment_date"]
    lives = stored.where("named").select("appointment_id", "born", "gone", F.col("status").alias("first_status"), *day, "secs").unionByName(
        bookings.where("reason is null").select("appointment_id", F.col("request_seq").alias("born"), "gone",
                                                F.col("new_status").alias("first_status"), *day, "secs"))
    # A prescription or bill stored for an id belongs to the first visit that has the id.
    first = lives.groupBy("appointment_id").agg(F.min("born").alias("born"))
    for table, flag in ((with_prescription, "prescribed"), (with_bill, "billed")):
        first = first.join(table.select("appointment_id").distinct().withColumn(flag, F.lit(True)), "appointment_id", "left")
    lives = lives.join(first, ["appointment_id", "born"], "left").join(times, day, "left")
    for fee in FEES:
        changes = changes.withColumn(fee, F.coalesce(F.col(fee), F.lit(0).cast("decimal(10,2)")))
    checkout = F.col("kind") == "complete_checkout"
    wanted = F.when(checkout, "completed").when(F.col("kind") == "cancel_appointment", "cancelled").otherwise(X.normalised_status("status"))
    changes = changes.drop(*day).withColumn("wanted", wanted).withColumn(
        "bad", F.col("reject_reason").isNotNull() | (checkout & too_long(limits)))
    at = F.col("request_seq")

    def near(t: Column) -> Column:
        same = (t["secs"] == F.col("secs")) & (t["until"] == F.col("gone"))
        return (F.abs(t["secs"] - F.col("secs")) < X.SLOT_GAP_SECONDS) & (F.when(same, t["second"]).otherwise(t["until"]) > at)

    rule = first_reason((X.slot_at_or_before("appointment_date", "secs", now), "not_future"), (X.outside_hours("secs"), "outside_hours"),
                        ((F.col("born") == STORED) & F.exists("times", near), "slot_conflict"))
    met = changes.join(lives, "appointment_id").where((F.col("born") < at) & (F.col("gone") > at)).withColumn("rule", rule).drop("times")
    met = materialize(met)
    works = ~F.col("bad") & F.col("rule").isNull() & ~checkout
    met = last_earlier(met, ["appointment_id", "born"], "request_seq", {
        "last_set": (works & F.col("wanted").isin("scheduled", "completed"), F.col("wanted")),
        "last_cancel": (works & (F.col("wanted") == "cancelled"), F.lit(True))})

    def seen(set_: Column) -> Column:
        base = F.when(set_.isNotNull(), set_["value"]).otherwise(F.col("first_status"))
        since = F.col("last_cancel").isNotNull() & (set_.isNull() | (F.col("last_cancel.seq") > set_["seq"]))
        return F.when(F.lower(base).isin("completed", "cancelled"), base).when(since, F.lit("cancelled")).otherwise(base)

    negative = (F.col(FEES[0]) < 0) | (F.col(FEES[1]) < 0) | (F.col(FEES[2]) < 0)
    met = materialize(met.withColumn("open", checkout & ~F.col("bad") & F.col("rule").isNull() & ~negative & F.col("prescribed").isNull()
                                     & F.col("billed").isNull()
                                     & ~F.coalesce(F.lower(seen(F.col("last_set"))).isin("completed", "cancelled"), F.lit(False))))
    paid = met.where("open").groupBy("appointment_id", "born").agg(F.min("request_seq").alias("paid"))
    after_paid = F.coalesce(F.col("paid") < at, F.lit(False))
    done = F.when(after_paid & (F.col("last_set").isNull() | (F.col("last_set.seq") < F.col("paid"))),
                  F.struct(F.col("paid").alias("seq"), F.lit("completed").alias("value"))).otherwise(F.col("last_set"))
    met = met.join(paid, ["appointment_id", "born"], "left").withColumn("seen", seen(done))
    was, ends_visit = F.lower("seen"), F.col("wanted") == "cancelled"
    met = met.withColumn("reason", F.coalesce(
        first_reason((F.col("bad"), "bad_value"), ((checkout | ends_visit) & (was == "cancelled"), "already_cancelled"),
                     ((checkout | ends_visit) & (was == "completed"), "already_completed")), "rule",
        first_reason((checkout & (F.col("prescribed") | after_paid), "duplicate_prescription"), (checkout & negative, "bad_bill"),
                     (checkout & F.col("billed"), "duplicate_bill"),
                     (~F.col("wanted").isin(list(X.VISIT_STATUSES)), "bad_status"))))
    met = materialize(met.drop("last_set", "last_cancel", "open", "paid", "rule", "prescribed", "billed", "secs", *day))
    missed = changes.join(met.select("request_seq"), "request_seq", "left_anti").withColumn(
        "reason", F.when(F.col("bad"), "bad_value").otherwise("not_found"))
    return met.unionByName(missed, allowMissingColumns=True)
