"""Batches where one key holds a third of the rows still equal one-at-a-time replay.

The request bodies are made up for the tests.  Requests of one doctor-day and
of one appointment are spread over every range of ``request_seq``, so the
range-split scans and the per-time collapse are exercised.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import brute
from wardline import schemas
from wardline.operators import visits
from wardline.sources.requests import parse_requests

NOW = brute.NOW
DAY = dt.date(2024, 1, 20)


def _raw(spark, kind, bodies):
    rows = [(i + 1, kind, json.dumps(b), dt.datetime(2024, 1, 15, 12, 0, 0, tzinfo=dt.timezone.utc))
            for i, b in enumerate(bodies)]
    return rows, spark.createDataFrame(rows, schemas.API_REQUESTS)


def test_hot_doctor_day_booking(spark):
    rng = random.Random(7)
    bodies = []
    for _ in range(300):
        hot = rng.random() < 0.34
        minute = rng.choice(range(8 * 60, 18 * 60, 5))
        bodies.append({"patient_id": rng.choice([1, 2, 3, 99]), "doctor_id": 7 if hot else rng.choice([8, 9]),
                       "appointment_date": (DAY if hot else DAY + dt.timedelta(days=rng.randint(0, 2))).isoformat(),
                       "appointment_time": f"{minute // 60:02d}:{minute % 60:02d}",
                       "status": rng.choice([None, "scheduled", "Completed", "pending"])})
    rows, raw = _raw(spark, "add_appointment", bodies)
    stored_rows = [(1, 1, 7, DAY, "13:00:00", "Cancelled", None, None), (2, 2, 8, DAY, "09:30:00", None, None, None)]
    stored = spark.createDataFrame(stored_rows, schemas.APPOINTMENTS)
    patients = spark.createDataFrame([(p, "P", str(p), None, None, None, None, None, None, None, None)
                                      for p in (1, 2, 3)], schemas.PATIENTS)
    doctors = spark.createDataFrame([(d, "D", str(d), None, None, 1, None, 1, None) for d in (7, 8, 9)],
                                    schemas.DOCTORS)
    outcome, _ = visits.book_appointments_batch(stored, patients, doctors, parse_requests(raw), NOW)
    got = {r.request_seq: (r.appointment_id, r.status, r.reject_reason) for r in outcome.collect()}
    requests = [{"request_seq": r[0], "body": r[2]} for r in rows]
    want = brute.book_appointments([dict(zip(schemas.APPOINTMENTS.fieldNames(), r)) for r in stored_rows],
                                   [{"patient_id": p} for p in (1, 2, 3)], [{"doctor_id": d} for d in (7, 8, 9)],
                                   requests)
    assert got == want


def test_hot_appointment_status_changes(spark):
    rng = random.Random(11)
    statuses = ["scheduled", "completed", "cancelled", "Cancelled", None, "", "no-show"]
    bodies = [{"appointment_id": 1 if rng.random() < 0.4 else rng.choice([2, 3, 4]), "status": rng.choice(statuses)}
              for _ in range(400)]
    rows, raw = _raw(spark, "update_appointment", bodies)
    stored_rows = [(1, 1, 7, DAY, "10:00:00", "Scheduled", None, None), (2, 1, 7, DAY, "12:00:00", "completed", None, None),
                   (3, 1, 8, DAY, "16:30:00", None, None, None), (4, 1, 8, DAY, "16:45:00", "Cancelled", None, None)]
    stored = spark.createDataFrame(stored_rows, schemas.APPOINTMENTS)
    outcome, tables = visits.update_appointment_status(stored, parse_requests(raw), NOW)
    got = {r.request_seq: (r.status, r.reject_reason) for r in outcome.collect()}
    want, final = brute.update_appointment_status([dict(zip(schemas.APPOINTMENTS.fieldNames(), r)) for r in stored_rows],
                                                  [{"request_seq": r[0], "body": r[2]} for r in rows])
    assert got == want
    assert {r.appointment_id: r.status for r in tables["appointments"].collect()} == \
        {k: v["status"] for k, v in final.items()}
