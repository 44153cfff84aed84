"""Results do not depend on how many partitions or ranges the data is cut into."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators import validation
from wardline.operators.ranking import global_row_number
from wardline.operators.scans import last_earlier
from wardline.plans import changes, listings


@pytest.fixture()
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", ["book_appointments", "update_appointment_status", "checkout"])
def test_batch_outcomes_do_not_depend_on_partitions(spark, data_root, partitions, job):
    root = os.path.join(data_root, "odd")
    results = []
    for n in (3, 17):
        partitions(n)
        results.append(sorted(tuple(r) for r in getattr(changes, job)(spark, root).collect()))
    assert results[0] == results[1]


def test_pages_do_not_depend_on_partitions(spark, data_root, partitions):
    root = os.path.join(data_root, "sf0.01")
    results = []
    for n in (1, 5, 23):
        partitions(n)
        results.append(sorted(tuple(r) for r in listings.paginate(spark, root).collect()))
    assert results[0] == results[1] == results[2]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.booleans(), st.integers(0, 9)), min_size=1, max_size=60),
       st.integers(1, 9))
def test_range_split_scan_equals_a_sequential_scan(spark, rows, ranges):
    data = [(i + 1, k, flag, v) for i, (k, flag, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k long, flag boolean, v long")
    out = last_earlier(df, ["k"], "seq", {"prev": (F.col("flag"), F.col("v"))}, ranges=ranges)
    got = {r.seq: (r.prev.value if r.prev is not None else None) for r in out.collect()}
    last = {}
    want = {}
    for seq, k, flag, v in data:
        want[seq] = last.get(k)
        if flag:
            last[k] = v
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=80, unique=True), st.integers(1, 12))
def test_global_numbering_is_a_dense_rank(spark, keys, ranges):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.row_number for r in global_row_number(df, "k", [F.col("k")], ranges=ranges).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


@pytest.fixture()
def no_broadcasts(spark):
    """Small tables are joined as ones too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _most_rows_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def _table(spark, name, **columns):
    """Rows 1 to 1,000 of a registry table; columns that are not given are NULL."""
    return spark.range(1, 1001).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                         for f in schemas.REGISTRY[name].fields])


def test_lost_references_are_found_in_as_many_tasks_as_the_table_needs(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 100)
    row, none = F.col("id"), F.lit(None)
    ds = {name: _table(spark, name, **{schemas.KEY[name]: row}) for name in schemas.REGISTRY}
    # Every second bill names a visit that is not stored; the others share one stored visit.
    visit = F.when(row % 2 == 0, row + 5000).otherwise(7)
    ds["billing"] = _table(spark, "billing", bill_id=row, appointment_id=visit)
    ds["doctors"] = _table(spark, "doctors", doctor_id=row, department_id=F.when(row == 3, 4000).otherwise(none))
    lost = validation.check_foreign_keys(ds)
    assert sorted(map(tuple, lost.collect())) == [
        *(("billing", i, "fk_appointment_id") for i in range(2, 1001, 2)), ("doctors", 3, "fk_department_id")]
    assert _most_rows_in_a_task(lost) < 200


def test_repeated_patients_are_found_in_as_many_tasks_as_the_table_needs(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 100)
    person = F.col("id") % 500
    patients = _table(spark, "patients", patient_id=F.col("id"), first_name=F.concat(F.lit("P"), person),
                      last_name=F.lit("Made Up"), phone=person + 5550000, date_of_birth=F.lit("1990-01-01"))
    found = validation.find_duplicate_patients(patients)
    assert sorted(map(tuple, found.collect())) == [(i, i - 500) for i in range(501, 1001)]
    assert _most_rows_in_a_task(found) < 200
