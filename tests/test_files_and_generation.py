"""Round trips of the CSV and JSON outputs, the typed load, reset and generated data."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline import schemas
from wardline.plans import datasets
from wardline.sources import files
from wardline.sources.generate import generate_dataset
from wardline.sources.tables import load_dataset


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _to_millis(df):
    return df.select(*[F.date_trunc("millisecond", F.col(f.name)).cast("timestamp_ntz").alias(f.name)
                       if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name) for f in df.schema.fields])


def test_csv_export_reads_back_to_the_same_rows(spark, root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in load_dataset(spark, root).items():
        path = os.path.join(folder, name)
        files.write_csv(df, path)
        back = files.read_csv_typed(spark, path, schemas.REGISTRY[name])
        assert files.same_rows(_to_millis(df), back).first()[0], name
        header = open(sorted(glob.glob(os.path.join(path, "part-*.csv")))[0], encoding="utf-8").readline()
        assert header.strip() == ",".join(f.name for f in schemas.REGISTRY[name].fields)


def test_export_counts_match_tables(spark, root):
    counts = {r.table_name: r.rows_written for r in datasets.export_dataset_csv(spark, root).collect()}
    tables = load_dataset(spark, root)
    assert counts == {n: df.count() for n, df in tables.items()}


def test_json_history_keeps_nulls_and_nesting(spark, root):
    out = datasets.export_results_json(spark, root)
    rows = out.collect()
    assert len(rows) == load_dataset(spark, root, ["patients"])["patients"].count()
    for r in rows[:200]:
        obj = json.loads(r.json)
        assert set(obj) == {f.name for f in schemas.PATIENTS.fields} | {"appointments"}
        ids = [a["appointment_id"] for a in obj["appointments"]]
        assert ids == sorted(ids)
        assert obj["patient_id"] == r.patient_id


def test_reset_keeps_departments_and_schemas(spark, root):
    counts = {r.table_name: r.row_count for r in datasets.reset_dataset(spark, root).collect()}
    assert counts["departments"] == load_dataset(spark, root, ["departments"])["departments"].count()
    assert all(counts[n] == 0 for n in schemas.SIZED_TABLES)


def test_generated_tables_keep_their_promises(spark):
    tables = generate_dataset(spark, 400, seed=3)
    again = generate_dataset(spark, 400, seed=3)
    for name, df in tables.items():
        first = df.columns[0]
        if name in schemas.REGISTRY or name == "api_requests":
            assert df.filter(F.col(first).isNull()).count() == 0, name
            assert df.select(first).distinct().count() == df.count(), name
        assert df.exceptAll(again[name]).count() == 0, name
    n = tables["patients"].count()
    assert tables["doctors"].count() == n // 20
    assert tables["appointments"].count() == 3 * n
    assert tables["prescriptions"].count() == tables["billing"].count() == 2 * n
    specs = tables["doctor_specializations"].groupBy("doctor_id").count()
    assert specs.filter((F.col("count") < 1) | (F.col("count") > 2)).count() == 0
    assert specs.agg(F.min("count"), F.max("count")).first()[:] == (1, 2)
    assert tables["doctor_specializations"].distinct().count() == tables["doctor_specializations"].select(
        "doctor_id", "specialization").distinct().count()


@pytest.mark.parametrize("table, column, low, high", [
    ("billing", "consultation_fee", 200, 1000), ("billing", "medicine_charges", 100, 500),
    ("billing", "lab_charges", 0, 800), ("prescriptions", "duration_days", 3, 14),
    ("doctors", "years_of_experience", 1, 40)])
def test_generated_amounts_span_their_range(spark, table, column, low, high):
    found = generate_dataset(spark, 2000, seed=3)[table].agg(F.min(column), F.max(column)).first()
    assert low <= found[0] <= low + (high - low) * 0.05 and high - (high - low) * 0.05 <= found[1] <= high


def test_a_frequent_month_is_written_by_several_tasks(spark):
    from wardline.plans.datasets import write_dataset
    bills = generate_dataset(spark, 20000, seed=3)["billing"].repartition(6)
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "200k")
    try:
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        path = write_dataset({"billing": bills}, folder)["billing"]
    finally:
        spark.conf.set(setting, before)
    assert len(glob.glob(os.path.join(path, "month=2024-01", "part-*"))) > 1
    assert spark.read.parquet(path).count() == 40000


def test_tables_are_compared_in_one_pass(spark):
    """Rows count as often as they occur, empty text equals NULL, and each table is shuffled once."""
    rows = [(1, "a"), (1, "a"), (2, None), (None, "b")]
    table = spark.createDataFrame(rows, "id long, name string")
    same = spark.createDataFrame([(None, "b"), (2, ""), (1, "a"), (1, "a")], table.schema)
    compared = files.same_rows(table, same)
    assert compared.first()[0]
    assert compared._jdf.queryExecution().optimizedPlan().toString().count("Union") == 1
    for other in (rows[1:], [*rows, rows[0]], [*rows[1:], rows[2]], []):
        assert not files.same_rows(table, spark.createDataFrame(other, table.schema)).first()[0]
