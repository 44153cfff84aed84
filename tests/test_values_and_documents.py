"""Raw request values, response contracts, JSON documents and renumbering on small made-up rows."""

from __future__ import annotations

import gzip
import json
import os
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators.documents import registry_documents
from wardline.operators.renumbering import renumber_registry
from wardline.operators.request_values import check_request_values
from wardline.operators.validation import EMAIL_PATTERN
from wardline.plans import datasets
from wardline.sources.tables import load_dataset

# Made-up request bodies, some of them deliberately damaged, and the faults they hold.
BODIES = [
    ('{"patient_id": 5, "phone": "123456789012345", "appointment_time": "09:30"}', set()),
    ('{"patient_id": "5", "doctor_id": null, "lab_charges": "-3.5", "other": "x"}', set()),
    ('{"phone": "1234567890123456", "gender": "12345678901"}', {("phone", "too_long"), ("gender", "too_long")}),
    ('{"patient_id": " 5", "doctor_id": 1.5, "appointment_id": "", "department_id": "9223372036854775808"}',
     {(c, "unparsable") for c in ("patient_id", "doctor_id", "appointment_id", "department_id")}),
    ('{"date_of_birth": "2023-02-29", "appointment_date": "2024-1-5", "appointment_time": "24:00"}',
     {(c, "unparsable") for c in ("date_of_birth", "appointment_date", "appointment_time")}),
    ('{"consultation_fee": 99999999.99, "medicine_charges": 99999999.995, "lab_charges": "-1e40"}',
     {("medicine_charges", "too_large"), ("lab_charges", "too_large")}),
    ('{"consultation_fee": "ten", "lab_charges": ""}', {("consultation_fee", "unparsable"), ("lab_charges", "unparsable")}),
    ('{"phone": "12345678901234567", "phone": "1", "gender": "m", "gender": "12345678901", "doctor_id": 7}', {("gender", "too_long")}),
    ('{}', set()), ('{"patient_id": 5', {(None, "malformed")}), ('[1]', {(None, "malformed")}), ('', {(None, "malformed")}),
]


def test_request_values(spark):
    rows = [(i, body) for i, (body, _) in enumerate(BODIES)]
    found = check_request_values(spark.createDataFrame(rows, "request_seq long, body string")).collect()
    for i, (body, faults) in enumerate(BODIES):
        assert {(r.column_name, r.rule) for r in found if r.request_seq == i} == faults, body


def test_email_form(spark):
    # Made-up addresses.
    good, bad = ["a.b@c-d.org", "o'x+1@h.co"], [".a@b.org", "a..b@c.org", "a@b", "a b@c.org", "a.@b.org", "a@b.org\n"]
    mails = spark.createDataFrame([(m,) for m in good + bad], "m string")
    assert {r.m for r in mails.where(F.col("m").rlike(EMAIL_PATTERN)).collect()} == set(good)


def test_documents_hold_every_row_and_the_ids_of_their_visit(spark, data_root):
    ds = load_dataset(spark, os.path.join(data_root, "odd"))
    rows = registry_documents(ds).collect()
    visits = {r.appointment_id: r for r in ds["appointments"].collect()}
    for name, table in ds.items():
        found = {r.row_id: r for r in rows if r.collection == name}
        stored = table.collect()
        assert len(stored) == len(found) == sum(r.collection == name for r in rows)
        for row in stored:
            document = json.loads(found[row[0]].document)
            wanted = row.asDict()
            if name in ("prescriptions", "billing") and row.appointment_id in visits:
                wanted |= {c: visits[row.appointment_id][c] for c in ("patient_id", "doctor_id") if c in wanted}
            assert set(document) == {"phone_number" if c == "phone" else c for c in table.columns}
            for c in ("patient_id", "doctor_id"):
                assert document.get(c) == wanted.get(c) == found[row[0]][c]
            assert document.get("phone_number") == wanted.get("phone")


def test_written_collections_are_compressed_lines(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(datasets, "run_dir", lambda *_: str(tmp_path / "documents"))
    documents = datasets.migrate_to_documents(spark, os.path.join(data_root, "odd")).where("collection = 'patients'")
    lines = []
    for path in (tmp_path / "documents" / "collection=patients").glob("part-*"):
        with gzip.open(path, "rt", encoding="utf-8", newline="\n") as file:
            lines += [json.loads(line) for line in file]
    key = itemgetter("patient_id")
    assert sorted(lines, key=key) == sorted([json.loads(r.document) for r in documents.collect()], key=key)


def test_renumbering_keeps_pairs_and_refuses_collisions(spark, data_root):
    ds = load_dataset(spark, os.path.join(data_root, "odd"))
    mapping = ds["doctors"].select(F.lit("doctors").alias("table_name"), F.col("doctor_id").alias("old_id"),
                                   (F.col("doctor_id") + 10 ** 9).alias("new_id"))
    outcome, tables = renumber_registry(ds, mapping)
    assert set(tables) == set(schemas.SIZED_TABLES)
    doctors = {r.doctor_id for r in ds["doctors"].collect()}
    before = {r.appointment_id: r.doctor_id for r in ds["appointments"].collect()}
    after = {r.appointment_id: r.doctor_id for r in tables["appointments"].collect()}
    assert after == {k: d + 10 ** 9 if d in doctors else d for k, d in before.items()}
    specializations = [r.doctor_id for r in ds["doctor_specializations"].collect()]
    moved = {r.old_id: r.moved_references for r in outcome.where("table_name = 'doctors'").collect()}
    assert moved == {d: list(before.values()).count(d) + specializations.count(d) for d in doctors}
    with pytest.raises(ValueError):
        renumber_registry(ds, mapping.withColumn("new_id", F.lit(7).cast("long")))
