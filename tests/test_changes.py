"""Batch change jobs equal applying their requests one at a time."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from wardline.plans import changes


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def requests_of(root, kind):
    return [r for r in rows(root, "api_requests") if r["kind"] == kind]


def test_register_patients(spark, root):
    got = {r.request_seq: (r.patient_id, r.reject_reason)
           for r in changes.register_patients(spark, root).collect()}
    assert got == brute.register_patients(rows(root, "patients"), requests_of(root, "add_patient"))


def test_book_appointments(spark, root):
    got = {r.request_seq: (r.appointment_id, r.status, r.reject_reason)
           for r in changes.book_appointments(spark, root).collect()}
    want = brute.book_appointments(rows(root, "appointments"), rows(root, "patients"),
                                   rows(root, "doctors"), requests_of(root, "add_appointment"))
    assert got == want


def test_update_appointment_status(spark, root):
    got = {r.request_seq: (r.status, r.reject_reason)
           for r in changes.update_appointment_status(spark, root).collect()}
    want, _ = brute.update_appointment_status(rows(root, "appointments"),
                                              requests_of(root, "update_appointment"))
    assert got == want


def test_cancel_appointments(spark, root):
    got = {r.request_seq: r.reject_reason for r in changes.cancel_appointments(spark, root).collect()}
    assert got == brute.cancel_appointments(rows(root, "appointments"),
                                            requests_of(root, "cancel_appointment"))


def test_checkout(spark, root):
    got = {r.request_seq: (r.prescription_id, r.bill_id, r.total_amount, r.reject_reason)
           for r in changes.checkout(spark, root).collect()}
    want = brute.checkout(rows(root, "appointments"), rows(root, "prescriptions"), rows(root, "billing"),
                          requests_of(root, "complete_checkout"))
    assert got == want


@pytest.mark.parametrize("job,kind,table,key", [
    ("delete_appointments", "delete_appointment", "appointments", "appointment_id"),
    ("delete_patients", "delete_patient", "patients", "patient_id"),
    ("delete_doctors", "delete_doctor", "doctors", "doctor_id"),
])
def test_delete_reasons(spark, root, job, kind, table, key):
    got = {r.request_seq: r.reject_reason for r in getattr(changes, job)(spark, root).collect()}
    assert got == brute.delete_cascade(kind, rows(root, table), key, requests_of(root, kind))


def test_checkout_doc_totals_are_plain_sums(spark, root):
    out = changes.checkout_doc(spark, root).collect()
    for r in out:
        if r.reject_reason is None:
            assert isinstance(r.total_amount, Decimal)
        else:
            assert r.total_amount is None
