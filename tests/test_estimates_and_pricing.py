"""Approximate reports stay within their bounds; checkout pricing follows its rules."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import sqlcheck
from wardline.operators.reports import checkout_totals
from wardline.operators.listings import clamp_limit, match_search_terms
from wardline.plans import latency, reports, lookups


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_workload_estimate_within_five_percent(spark, root):
    con = sqlcheck.duck(root)
    exact = dict(con.sql("""SELECT d.doctor_id, count(DISTINCT a.patient_id) FROM doctors d
                            LEFT JOIN appointments a ON a.doctor_id = d.doctor_id GROUP BY 1""").fetchall())
    got = reports.doctor_workload_approx(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[r.doctor_id]
        assert abs(r.approx_unique_patients - want) <= 0.05 * want


def test_latency_estimate_within_two_percent(spark, root):
    exact = latency.latency_slo_report(spark, root).first()
    approx = latency.latency_slo_report_approx(spark, root).first()
    assert approx.requests == exact.requests
    assert approx.failure_rate == pytest.approx(exact.failure_rate)
    assert abs(approx.p95_ms - exact.p95_ms) <= 0.02 * exact.p95_ms
    assert abs(approx.p99_ms - exact.p99_ms) <= 0.02 * exact.p99_ms


def test_checkout_pricing_examples(spark):
    rows = [(1, "10.10", None, "0"), (2, "50", "-5", "0"), (3, "50.00", "20.00", "0.00"), (4, "0.005", "0", "0")]
    charges = spark.createDataFrame(rows, "seq int, a string, b string, c string").select(
        "seq", *[F.col(c).cast("decimal(10,2)").alias(n)
                 for c, n in (("a", "consultation_fee"), ("b", "medicine_charges"), ("c", "lab_charges"))])
    got = {r.seq: r.total for r in checkout_totals(charges).collect()}
    assert got[1] == Decimal("10.61")
    assert got[2] == Decimal("52.50")
    assert got[3] == Decimal("73.50")
    assert got[4] == Decimal("0.01")


def test_checkout_totals_job_prices_every_request(spark, root):
    out = reports.checkout_totals(spark, root)
    assert out.columns == ["request_seq", "subtotal", "tax", "total"]
    for r in out.collect():
        if r.total is not None:
            assert r.total == r.subtotal + r.tax


def test_limit_rule():
    assert [clamp_limit(x) for x in (0, -3, 999, "x", None, 7)] == [20, 1, 50, 20, 20, 7]


def test_search_terms_route_and_rank(spark):
    # Made-up patients and search terms for the test.
    patients = spark.createDataFrame(
        [(1, "Ann", "Lee", "+1555000111", "ann@example.org"), (2, "ann", None, None, "ANN@x.org"),
         (3, "Bob", "Ray", "+1 (555) 222", None), (4, None, "Ann", "+1555000333", None)],
        "patient_id long, first_name string, last_name string, phone string, email string")
    terms = spark.createDataFrame(
        [(1, " ann "), (2, "@x.org"), (3, "(555)"), (4, "   "), (5, "a_n"), (6, "100%")],
        "request_seq long, term string")
    got = {(r.request_seq, r.rank): r.patient_id for r in match_search_terms(terms, patients).collect()}
    assert [got[(1, k)] for k in (1, 2, 3)] == [1, 2, 4]
    assert got[(2, 1)] == 2 and (2, 2) not in got
    assert got[(3, 1)] == 3 and (3, 2) not in got
    assert not any(s == 4 for s, _ in got)
    assert {got[(5, k)] for k in (1, 2, 3)} == {1, 2, 4}
    assert not any(s == 6 for s, _ in got)


def test_assign_ids_are_dense_and_after_the_stored_maximum(spark, root):
    out = lookups.assign_ids(spark, root).orderBy("request_seq").collect()
    top = spark.read.parquet(os.path.join(root, "patients.parquet")).agg(F.max("patient_id")).first()[0] or 0
    assert [r.patient_id for r in out] == list(range(top + 1, top + 1 + len(out)))


def test_requested_doctors_report_and_rejects(spark, root):
    # Made-up requested ids: two stored doctors and one id no doctor has.
    requested = spark.createDataFrame([(1,), (2,), (10 ** 12,)], "doctor_id long")
    rows, rejected = reports.per_doctor_for(spark, root, requested)
    assert {r.doctor_id for r in rows.collect()} <= {1, 2}
    assert [(r.doctor_id, r.reject_reason) for r in rejected.collect()] == [(10 ** 12, "not_found")]
    rows, rejected = reports.per_doctor_for(spark, root, requested, "doctor_completed_revenue")
    assert rows.columns == ["doctor_id", "revenue"]
