"""Deduplication of the registry with the delete cascade.

Step 1 keeps the lowest doctor_id per non-NULL licence (every NULL licence
is kept) and removes the other doctors with their specializations, visits,
and those visits' bills and prescriptions.  Step 2, on what remains, keeps
the lowest bill and prescription per non-NULL appointment and the lowest
specialization row per (doctor, specialization), NULL specializations
grouping together.  The lowest id per key is an aggregate, so a hot key is
reduced before the shuffle; removed rows are picked with joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.validation import ROWS_PER_TASK


def _extras(df: DataFrame, keys: list, id_col: str, null_keys_group: bool, rows: int) -> DataFrame:
    """Ids of rows that are not the lowest id of their key, among at most ``rows`` rows.

    Grouping puts NULL keys in one group; without ``null_keys_group`` rows
    with a NULL key part are left out (each is its own value).  Ids are compared in as
    many tasks as the table needs, so the memory of a task does not grow with the table.
    """
    source = df
    if not null_keys_group:
        for k in keys:
            source = source.filter(F.col(k).isNotNull())
    lowest = source.groupBy(*keys).agg(F.min(id_col).alias(id_col))
    tasks = rows // ROWS_PER_TASK + 1
    return (source.select(id_col).repartition(tasks, id_col)
            .join(lowest.select(id_col).repartition(tasks, id_col), id_col, "left_anti"))


def _removed(table: str, ids: DataFrame, id_col: str, reason: str) -> DataFrame:
    return ids.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                      F.lit(reason).alias("reason"))


def deduplicate(ds: dict):
    """``(removed, cleaned)``: removed rows (table_name, row_id, reason) and the cleaned tables."""
    doctors, specs = ds["doctors"], ds["doctor_specializations"]
    visits, rx, bills = ds["appointments"], ds["prescriptions"], ds["billing"]
    dup_doctors = _extras(doctors, ["license_number"], "doctor_id", False, doctors.count())
    cascade_specs = specs.join(dup_doctors, "doctor_id", "left_semi").select("id")
    cascade_visits = visits.join(dup_doctors, "doctor_id", "left_semi").select("appointment_id")
    cascade_rx = rx.join(cascade_visits, "appointment_id", "left_semi").select("prescription_id")
    cascade_bills = bills.join(cascade_visits, "appointment_id", "left_semi").select("bill_id")
    doctors1 = doctors.join(dup_doctors, "doctor_id", "left_anti")
    specs1 = specs.join(cascade_specs, "id", "left_anti")
    visits1 = visits.join(cascade_visits, "appointment_id", "left_anti")
    rx1 = rx.join(cascade_rx, "prescription_id", "left_anti")
    bills1 = bills.join(cascade_bills, "bill_id", "left_anti")
    dup_bills = _extras(bills1, ["appointment_id"], "bill_id", False, bills.count())
    dup_rx = _extras(rx1, ["appointment_id"], "prescription_id", False, rx.count())
    dup_specs = _extras(specs1, ["doctor_id", "specialization"], "id", True, specs.count())
    removed = reduce(DataFrame.unionByName, [
        _removed("doctors", dup_doctors, "doctor_id", "duplicate"),
        _removed("doctor_specializations", cascade_specs, "id", "cascade"),
        _removed("appointments", cascade_visits, "appointment_id", "cascade"),
        _removed("prescriptions", cascade_rx, "prescription_id", "cascade"),
        _removed("billing", cascade_bills, "bill_id", "cascade"),
        _removed("billing", dup_bills, "bill_id", "duplicate"),
        _removed("prescriptions", dup_rx, "prescription_id", "duplicate"),
        _removed("doctor_specializations", dup_specs, "id", "duplicate"),
    ])
    cleaned = dict(ds)
    cleaned.update({
        "doctors": doctors1,
        "doctor_specializations": specs1.join(dup_specs, "id", "left_anti"),
        "appointments": visits1,
        "prescriptions": rx1.join(dup_rx, "prescription_id", "left_anti"),
        "billing": bills1.join(dup_bills, "bill_id", "left_anti"),
    })
    return removed, cleaned
