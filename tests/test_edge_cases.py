"""Hand-worked edge cases of the booking, audit, registration and status rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators import dedup, latest, listings, reports, validation, visits
from wardline.sources.requests import parse_requests

NOW = dt.datetime(2024, 1, 15, 12, 0, 0)
DAY = dt.date(2024, 1, 20)


def _requests(spark, kind, bodies):
    rows = [(i + 1, kind, json.dumps(b) if not isinstance(b, str) else b,
             dt.datetime(2024, 1, 15, 12, 0, i, tzinfo=dt.timezone.utc)) for i, b in enumerate(bodies)]
    return parse_requests(spark.createDataFrame(rows, schemas.API_REQUESTS))


def _visits(spark, rows):
    full = [(i + 1, 1, r[0], r[1], r[2], r[3], None, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.APPOINTMENTS)


def _people(spark):
    patients = spark.createDataFrame([(1, "Ana", "Lee", None, "Female", None, None, None, None, None, None)],
                                     schemas.PATIENTS)
    doctors = spark.createDataFrame([(d, "Doc", str(d), None, None, 5, None, 1, None) for d in (7, 8)],
                                    schemas.DOCTORS)
    return patients, doctors


def _book(spark, stored, bodies):
    patients, doctors = _people(spark)
    decided = visits.book_appointments(stored, patients, doctors, _requests(spark, "add_appointment", bodies),
                                       now=NOW)
    return [r._reason for r in decided.orderBy("request_seq").collect()]


def _slot(t, doctor=7, day=DAY, status=None):
    body = {"patient_id": 1, "doctor_id": doctor, "appointment_date": day.isoformat(), "appointment_time": t}
    if status is not None:
        body["status"] = status
    return body


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], schemas.APPOINTMENTS)


def test_greedy_booking_keeps_first_and_third(spark, empty):
    assert _book(spark, empty, [_slot("10:00"), _slot("10:20"), _slot("10:40")]) == \
        [None, "slot_conflict", None]


def test_greedy_booking_order_matters(spark, empty):
    assert _book(spark, empty, [_slot("10:20"), _slot("10:00"), _slot("10:40")]) == \
        [None, "slot_conflict", "slot_conflict"]


def test_a_gap_of_exactly_1800_seconds_is_allowed(spark):
    stored = _visits(spark, [(7, DAY, "10:00:00", "Scheduled")])
    assert _book(spark, stored, [_slot("10:29:59"), _slot("10:30:00")]) == ["slot_conflict", None]


def test_opening_hours_bounds(spark, empty):
    bodies = [_slot("08:59:59"), _slot("09:00:00", doctor=8), _slot("16:59:59"), _slot("17:00:00", doctor=8)]
    assert _book(spark, empty, bodies) == ["outside_hours", None, None, "outside_hours"]


def test_a_slot_exactly_at_now_is_not_future(spark, empty):
    assert _book(spark, empty, [_slot("12:00:00", day=NOW.date())]) == ["not_future"]


def test_cancelled_visits_block_booking_but_not_availability(spark):
    stored = _visits(spark, [(7, DAY, "10:00:00", "Cancelled")])
    assert _book(spark, stored, [_slot("10:10")]) == ["slot_conflict"]
    probes = spark.createDataFrame([(1, 7, DAY, "10:10:00")],
                                   "request_seq long, doctor_id long, appointment_date date, appointment_time string")
    row = reports.doctor_availability(probes, stored).first()
    assert row.is_available and row.booked_slots == []


def test_status_normalisation(spark, empty):
    bodies = [_slot("10:00", status=s, doctor=d) for s, d in ((None, 7), (" ", 8))]
    bodies += [_slot("11:00", status="COMPLETED"), _slot("12:00", status=" scheduled", doctor=8)]
    decided = visits.book_appointments(empty, *_people(spark), _requests(spark, "add_appointment", bodies), now=NOW)
    got = [(r._status if r._reason is None else None, r._reason) for r in decided.orderBy("request_seq").collect()]
    assert got == [("scheduled", None), ("scheduled", None), ("completed", None), (None, "bad_status")]


def test_audits_are_not_greedy(spark):
    stored = _visits(spark, [(7, DAY, "10:00:00", "Scheduled"), (7, DAY, "10:20:00", "Cancelled"),
                             (7, DAY, "10:40:00", None), (8, DAY, "10:00:00", None),
                             (8, DAY + dt.timedelta(days=1), "00:10:00", None), (8, DAY, "23:50:00", None)])
    assert validation.conflict_audit(stored).first()[0] == 2
    rules = {(r.appointment_id, r.rule) for r in validation.check_appointment_rules(stored, NOW).collect()}
    assert {(1, "slot_conflict"), (2, "slot_conflict"), (3, "slot_conflict")} <= rules
    assert not any(rule == "slot_conflict" for a, rule in rules if a > 3)


def test_latest_bill_is_the_opposite_of_deduplication(spark):
    bills = spark.createDataFrame([(1, 5, None, None, None, None, None, None, None, None),
                                   (2, 5, None, None, None, None, None, None, None, None)], schemas.BILLING)
    assert [r.bill_id for r in latest.latest_bill(bills).collect()] == [2]


def test_status_changes_see_earlier_ones(spark):
    stored = _visits(spark, [(7, DAY, "10:00:00", "Scheduled")])
    bodies = [{"appointment_id": 1, "status": s} for s in ("completed", "cancelled", "scheduled", "cancelled",
                                                            "cancelled", "No-show")]
    bodies.append({"appointment_id": 99, "status": "completed"})
    outcome, tables = visits.update_appointment_status(stored, _requests(spark, "update_appointment", bodies), NOW)
    got = [(r.status, r.reject_reason) for r in outcome.orderBy("request_seq").collect()]
    assert got == [("completed", None), ("completed", "already_completed"), ("scheduled", None),
                   ("cancelled", None), ("cancelled", "already_cancelled"), ("cancelled", "bad_status"),
                   (None, "not_found")]
    assert tables["appointments"].select("status").first()[0] == "cancelled"


def test_dense_ids_follow_request_order(spark):
    from wardline.operators.ranking import assign_ids
    existing = spark.createDataFrame([(5,), (9,)], "patient_id long")
    new_rows = spark.range(100, 160).select(F.col("id").alias("request_seq"))
    out = assign_ids(existing, "patient_id", new_rows, "request_seq").orderBy("request_seq").collect()
    assert [r.patient_id for r in out] == list(range(10, 70))


def test_shared_keys_are_found_over_many_tasks(spark, monkeypatch):
    """Every task gets a bounded number of rows, and every member of a shared key is listed."""
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 10)
    ids = [*range(100), 7, 7, 8]
    bills = spark.createDataFrame([(i, n // 2 if n < 6 else None) for n, i in enumerate(ids)],
                                  "bill_id long, appointment_id long")
    ds = {name: spark.createDataFrame([], schema) for name, schema in schemas.REGISTRY.items()} | {"billing": bills}
    found = validation.check_unique_keys(ds)
    assert sorted((r.rule, r.row_id) for r in found.collect()) == (
        [("primary_key", i) for i in (7, 7, 7, 8, 8)] + [("unique_appointment_id", i) for i in range(6)])
    assert found.rdd.getNumPartitions() > 20


def test_slot_conflicts_are_found_over_many_tasks(spark, monkeypatch):
    """Visits are dealt by doctor and day, and a missing part never conflicts."""
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 1)
    times = [(1, DAY, "10:00:00"), (1, DAY, "10:29:59"), (1, DAY, "10:59:59"), (2, DAY, "11:00:00"), (2, DAY, "11:00:00"),
             (None, DAY, "10:00:00"), (None, DAY, "10:00:00"), (3, None, "10:00:00"), (3, None, "10:00:00"),
             (4, DAY, None), (4, DAY, None), (4, DAY, "12:00:00")]
    stored = _visits(spark, [(doctor, day, time, "scheduled") for doctor, day, time in times])
    flags = validation.appointment_rule_flags(stored, NOW)
    assert sorted(r.appointment_id for r in flags.where("slot_conflict").collect()) == [1, 2, 4, 5]
    assert flags.count() == len(times) < flags.rdd.getNumPartitions()
    assert [r.slot_conflict for r in validation.appointment_rule_flags(stored, NOW, stored.select("appointment_id").limit(1)).collect()] == [True]


def test_contract_violations_are_found_over_many_tasks(spark, monkeypatch):
    """Violations are dealt by row, and one found several times is listed once."""
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 1)
    ds = {name: spark.createDataFrame([], schema) for name, schema in schemas.REGISTRY.items()}
    ds["appointments"] = _visits(spark, [(7, DAY, "10:00:00", "unknown")] * 30).union(_visits(spark, [(7, DAY, "10:00:00", "unknown")]))
    found = validation.check_contracts(ds, ds["doctors"].withColumn("specialization", F.lit("Surgery")))
    assert sorted((r.rule, r.row_id) for r in found.collect()) == sorted(
        (rule, i) for rule in ("enum_status", "required_created_at") for i in range(1, 31))
    assert found.rdd.getNumPartitions() == 32


def test_repeated_rows_are_found_over_many_tasks(spark, monkeypatch):
    """The ids of a large table are compared in many tasks, and the lowest id of every key stays."""
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 1)
    bills = spark.createDataFrame([(i, i // 3 if i < 30 else None) for i in range(40)], "bill_id long, appointment_id long")
    extras = dedup._extras(bills, ["appointment_id"], "bill_id", False, bills.count())
    assert sorted(r.bill_id for r in extras.collect()) == [i for i in range(30) if i % 3]
    assert extras.rdd.getNumPartitions() == 41


def test_search_candidates_are_not_shuffled(spark):
    """Matches are confirmed where patients are read; only the first ones of each term are dealt."""
    patients = spark.createDataFrame([(i, "Ana" if i % 2 else "Banana", "Lee", None, None, f"+1555{i:04}", None, None, None, None, None)
                                      for i in range(60)], schemas.PATIENTS)
    terms = spark.createDataFrame([(1, "ana l"), (2, "555005"), (3, "b%LEE"), (4, "anan"), (5, "zoe")], "request_seq long, term string")
    found = listings.match_search_terms(terms, patients)
    want = {1: [*range(1, 24, 2)], 2: [51, 53, 55, 57, 59, 50, 52, 54, 56, 58], 3: [*range(0, 24, 2)], 4: [*range(0, 24, 2)]}
    assert [(r.request_seq, r.rank, r.patient_id) for r in found.orderBy("request_seq", "rank").collect()] == [
        (seq, rank, i) for seq, ids in want.items() for rank, i in enumerate(ids, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*patient_id", plan)
