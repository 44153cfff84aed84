"""Registry rows as JSON documents, one collection per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import schemas

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Keys that documents call otherwise than the table's column.
DOCUMENT_KEYS = {"phone": "phone_number"}

# Ids that a document copies from the visit it names.
COPIED_IDS = {"prescriptions": ("patient_id", "doctor_id"), "billing": ("patient_id",)}


def with_visit_ids(table: DataFrame, appointments: DataFrame, ids: tuple[str, ...]) -> DataFrame:
    """``table`` with ``ids`` taken from the stored visit; rows without one keep their own."""
    visits = appointments.select(F.col("appointment_id").alias("_visit"), *[F.col(c).alias("_" + c) for c in ids])
    found = F.col("_visit").isNotNull()
    return (table.join(visits, F.col("appointment_id") == F.col("_visit"), "left")
            .select(*[F.when(found, F.col("_" + c)).otherwise(F.col(c)).alias(c) if c in ids else F.col(c)
                      for c in table.columns]))


def registry_documents(ds: dict[str, DataFrame]) -> DataFrame:
    """One row per registry row: collection, row_id, patient_id, doctor_id, document.

    A document holds all columns of its row, nulls included.  The two ids are those in
    the document, NULL where it has no such key.
    """
    parts = []
    for name in schemas.REGISTRY:
        table = ds[name]
        if name in COPIED_IDS:
            table = with_visit_ids(table, ds["appointments"], COPIED_IDS[name])
        ids = [(F.col(c) if c in table.columns else F.lit(None)).cast("long").alias(c) for c in ("patient_id", "doctor_id")]
        fields = F.struct(*[F.col(c).alias(DOCUMENT_KEYS.get(c, c)) for c in table.columns])
        parts.append(table.select(F.lit(name).alias("collection"), F.col(schemas.KEY[name]).alias("row_id"), *ids,
                                  F.to_json(fields, JSON_OPTIONS).alias("document")))
    return reduce(DataFrame.unionByName, parts)
