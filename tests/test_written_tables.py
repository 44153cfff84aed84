"""Tables that change jobs write, and inputs that once needed special care."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardline.operators import latency
from wardline.operators.reports import doctor_workload
from wardline.plans import changes
from wardline.sources.csv_lines import split_fields
from wardline.sources.tables import load_table


@pytest.mark.parametrize("job, table, key", [
    (changes.register_patients, "patients", "patient_id"), (changes.register_patients_doc, "patients", "patient_id"),
    (changes.register_doctors, "doctors", "doctor_id"), (changes.book_appointments, "appointments", "appointment_id"),
    (changes.book_appointments_doc, "appointments", "appointment_id")])
def test_append_jobs_write_stored_and_new_rows(spark, sf0001, job, table, key):
    outcome = job(spark, sf0001)
    folder = os.path.dirname(os.path.dirname(outcome.inputFiles()[0].removeprefix("file://")))
    written, stored = spark.read.parquet(os.path.join(folder, table)), load_table(spark, sf0001, table)
    assert stored.exceptAll(written).count() == 0
    new = written.join(stored, key, "left_anti").select(key)
    accepted = outcome.where("reject_reason is null")
    assert new.count() == accepted.count() > 0
    # Patients of the document store are appended as given, without an id.
    if key in outcome.columns:
        assert new.exceptAll(accepted.select(key)).count() == 0
    assert written.count() == stored.count() + accepted.count()


def test_csv_fields_with_many_quotes_and_empty_ends(spark):
    # Made-up CSV lines.
    lines = {"": [""], ",a,": ["", "a", ""], 'x,"a,""b"" c",y': ["x", 'a,"b" c', "y"], '"open,b': ['"open', "b"],
             '1,"' + '""' * 20_000 + '",2': ["1", '"' * 20_000, "2"]}
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", split_fields(F.col("line")))
    assert {r[0]: r[1] for r in found.collect()} == lines


def test_percentiles_when_most_requests_share_one_duration(spark):
    durations = [250.0] * 900 + [float(i) for i in range(1000, 1100)]
    log = spark.createDataFrame([(i, "a", "b", 200, d) for i, d in enumerate(durations)],
                                "request_id long, backend string, operation string, status int, duration_ms double")
    row = latency.latency_slo_report(log).first()
    # Positions 950.05 and 990.01 of 1,000 sorted durations.
    assert (row.requests, row.failure_rate) == (1000, 0.0)
    assert row.p95_ms == pytest.approx(1049.05) and row.p99_ms == pytest.approx(1089.01)


def test_workload_filters_alone_and_together(spark):
    doctors = spark.createDataFrame([(1, "Ann", "Lo", 1), (2, "Bob", "Ray", 2), (3, "Cy", None, None)],
                                    "doctor_id long, first_name string, last_name string, department_id long")
    departments = spark.createDataFrame([(1, "General"), (2, "Surgery")], "department_id long, department_name string")
    specs = spark.createDataFrame([(1, 1, "A")], "id long, doctor_id long, specialization string")
    visits = spark.sql("SELECT 1L AS doctor_id, 7L AS patient_id, DATE'2024-01-05' AS appointment_date, 'Completed' AS status "
                       "UNION ALL SELECT 2L, 8L, DATE'2024-02-01', 'Scheduled' UNION ALL SELECT 3L, 8L, NULL, 'Scheduled'")

    def ids(**filters):
        found = doctor_workload(doctors, specs, departments, visits, **filters)
        return [r.doctor_id for r in found.collect()]

    assert sorted(ids()) == [1, 2, 3] and ids(department="GENER") == [1] and sorted(ids(doctor_name="y")) == [2, 3]
    assert ids(start_date="2024-02-01") == [2] and ids(end_date="2024-01-05") == [1]
    assert ids(start_date="2024-01-01", end_date="2024-12-31", department="surg", doctor_name="bob") == [2]
    assert ids(start_date="2025-01-01") == []
