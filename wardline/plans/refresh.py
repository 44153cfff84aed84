"""The nightly refresh: import files, deduplication and API requests, one after the other.

Every step reads the dataset that the step before it published and publishes its own:
all tables appear together, under one new folder.  A refresh that was stopped goes on
after its last published step when it is run again on the same folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline import schemas
from wardline.operators import dedup
from wardline.plans.apply import apply_requests
from wardline.plans.cleaning import quality_audit_fixed
from wardline.plans.reports import revenue_report
from wardline.session import run_dir
from wardline.sources import csv_lines
from wardline.sources.store import is_published, publish_tables
from wardline.sources.tables import load_dataset, load_table

Tables = dict[str, DataFrame]


def _import_patients(spark: SparkSession, root: str, ds: Tables) -> Tables:
    patients, quarantine, counts = csv_lines.csv_import_upsert(ds["patients"], load_table(spark, root, "import_lines"))
    return ds | {"patients": patients, "quarantine": quarantine, "file_counts": counts}


def _deduplicate(spark: SparkSession, root: str, ds: Tables) -> Tables:
    removed, cleaned = dedup.deduplicate(ds)
    return cleaned | {"removed": removed}


def _apply_requests(spark: SparkSession, root: str, ds: Tables) -> Tables:
    outcome, tables = apply_requests(ds, load_table(spark, root, "api_requests"))
    return tables | {"outcome": outcome}


# Each takes (spark, folder with the night's input, dataset) and returns the new dataset and its own reports.
STEPS: dict[str, Callable[[SparkSession, str, Tables], Tables]] = {
    "1_import": _import_patients, "2_deduplicate": _deduplicate, "3_apply_requests": _apply_requests}


def refresh(spark: SparkSession, root: str, folder: str) -> str:
    """Bring the dataset at ``root`` up to date; returns the folder of the new one, inside ``folder``.

    Beside the seven tables, the steps' folders hold quarantine and file_counts, removed,
    and outcome; the last one of them, ``4_audit``, holds the violations left, counted by audit, table and rule.
    """
    current = root
    for name, step in STEPS.items():
        target = f"{folder}/{name}"
        if not is_published(spark, target):
            publish_tables(step(spark, root, load_dataset(spark, current, list(schemas.REGISTRY))), target)
        current = target
    if not is_published(spark, f"{folder}/4_audit"):
        publish_tables({"counts": quality_audit_fixed(spark, current)}, f"{folder}/4_audit")
    return current


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the registry in a new folder and report revenue on its new state."""
    return revenue_report(spark, refresh(spark, root, run_dir(spark, "nightly_refresh")))
