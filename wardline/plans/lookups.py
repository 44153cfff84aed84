"""Latest-row lookups and id assignment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import latest as Lt
from wardline.operators.ranking import assign_ids as _assign_ids
from wardline.sources.requests import parse_requests
from wardline.sources.tables import load_table


def latest_bill(spark: SparkSession, root: str) -> DataFrame:
    """Per appointment, the bill with the highest bill id."""
    return Lt.latest_bill(load_table(spark, root, "billing"))


def latest_prescription(spark: SparkSession, root: str) -> DataFrame:
    """Per appointment, the prescription with the highest prescription id."""
    return Lt.latest_prescription(load_table(spark, root, "prescriptions"))


def latest_booking(spark: SparkSession, root: str) -> DataFrame:
    """For every requested booking slot, the stored appointment with the highest id there."""
    slots = parse_requests(load_table(spark, root, "api_requests"), "add_appointment")
    return Lt.latest_booking(slots, load_table(spark, root, "appointments"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New patient ids for every add_patient request, densely after the largest stored id."""
    new_rows = (load_table(spark, root, "api_requests").filter(F.col("kind") == "add_patient")
                .select("request_seq"))
    return _assign_ids(load_table(spark, root, "patients"), "patient_id", new_rows, "request_seq") \
        .select("request_seq", "patient_id")
