"""A mixed batch of every request kind equals applying the requests one at a time."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import brute
import pyarrow.parquet as pq
import pytest

from wardline import schemas
from wardline.plans.apply import apply_requests
from wardline.sources.tables import load_dataset, load_table


def check(spark, ds, requests, tables, rows):
    outcomes, after = apply_requests(ds, requests)
    want, left = brute.apply_all(tables, rows)
    got = {r.request_seq: (r.kind, r.entity_id, r.reject_reason) for r in outcomes.collect()}
    assert {k: (want.get(k), got.get(k)) for k in want | got if want.get(k) != got.get(k)} == {}
    assert outcomes.count() == len(rows)
    for name, schema in schemas.REGISTRY.items():
        assert sorted(map(tuple, after[name].collect()), key=str) == sorted(
            (tuple(row[c] for c in schema.names) for row in left[name]), key=str), name


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_requests(spark, data_root, name):
    root = os.path.join(data_root, name)
    rows = {t: pq.read_table(os.path.join(root, f"{t}.parquet")).to_pylist() for t in [*schemas.REGISTRY, "api_requests"]}
    check(spark, load_dataset(spark, root), load_table(spark, root, "api_requests"), rows, rows["api_requests"])


def busy_registry(draw):
    """A made-up registry of few rows that requests keep meeting; some rows name ids that do not exist yet."""
    blank = {name: dict.fromkeys(schema.names) for name, schema in schemas.REGISTRY.items()}

    def rows(name, values):
        return [blank[name] | v for v in values]

    day = dt.date(2024, 2, 1)
    return {
        "departments": rows("departments", [{"department_id": 1, "department_name": "General"}]),
        "patients": rows("patients", [{"patient_id": i, "first_name": f"P{i % 3}", "last_name": "X"} for i in (1, 2, 3, 5)]),
        "doctors": rows("doctors", [{"doctor_id": i, "first_name": "D"} for i in (1, 2)]),
        "doctor_specializations": rows("doctor_specializations", [{"id": 1, "doctor_id": 1}, {"id": 2, "doctor_id": 3}]),
        "appointments": rows("appointments", [
            {"appointment_id": i, "patient_id": draw.choice([1, 2, 3, 6, None]), "doctor_id": draw.choice([1, 2, 3]),
             "appointment_date": day, "appointment_time": f"{draw.randrange(9, 16):02}:{draw.choice([0, 15, 45]):02}:00",
             "status": draw.choice(["Scheduled", None, "COMPLETED"])} for i in range(1, 9)]),
        "prescriptions": rows("prescriptions", [{"prescription_id": 1, "appointment_id": 2}, {"prescription_id": 4, "appointment_id": 10}]),
        "billing": rows("billing", [{"bill_id": 1, "appointment_id": 3}, {"bill_id": 2, "appointment_id": 9}]),
    }


def busy_requests(draw, n):
    """Made-up requests that delete, reuse and name each other's rows."""
    kinds = ["add_patient", "add_doctor", *["add_appointment"] * 6, *["update_appointment"] * 2, "cancel_appointment",
             *["complete_checkout"] * 2, "delete_patient", "delete_doctor", *["delete_appointment"] * 3, "search"]
    result = []
    for seq in range(n):
        kind = draw.choice(kinds)
        body = {"patient_id": draw.randrange(1, 9), "doctor_id": draw.randrange(1, 5), "appointment_id": draw.randrange(1, 16),
                "appointment_date": "2024-02-01", "appointment_time": f"{draw.randrange(9, 17):02}:{draw.choice(['00', '20', '40'])}",
                "status": draw.choice(["scheduled", "Completed", "cancelled", "no-show"]), "first_name": f"P{draw.randrange(3)}",
                "last_name": "X", "medication_name": "M", "lab_charges": draw.choice([0, 5, -1])}
        wanted = {"add_patient": ("first_name", "last_name"), "add_doctor": ("first_name", "last_name"),
                  "delete_patient": ("patient_id",), "delete_doctor": ("doctor_id",), "search": ("first_name",)}.get(kind, tuple(body))
        result.append({"request_seq": seq * 3, "kind": kind, "body": json.dumps({k: body[k] for k in wanted}),
                       "requested_at": dt.datetime(2024, 1, 15)})
    return result


@pytest.mark.parametrize("seed", range(4))
def test_requests_that_meet_each_other(spark, seed):
    draw = random.Random(seed)
    tables, requests = busy_registry(draw), busy_requests(draw, 150)
    ds = {name: spark.createDataFrame([tuple(r[c] for c in schema.names) for r in tables[name]], schema)
          for name, schema in schemas.REGISTRY.items()}
    frame = spark.createDataFrame([tuple(r.values()) for r in requests], schemas.API_REQUESTS)
    check(spark, ds, frame, tables, requests)
