"""Plan checks: report, listing and audit plans stay in the JVM and never pair every row with every row."""

from __future__ import annotations

import os

import pytest

from wardline.plans import apply, catalog, changes, datasets, imports, streams

WRITING = {name for name, job in catalog.JOBS.items()
           if job.__module__ in (changes.__name__, datasets.__name__, streams.__name__, apply.__name__)
           or job is imports.csv_import_upsert or name in ("deduplicate_dataset", "quality_audit")}
READ_ONLY = sorted(set(catalog.JOBS) - WRITING)


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_and_no_cartesian_product(spark, data_root, name):
    df = catalog.JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_reports_push_filters_to_the_scan(spark, data_root):
    df = catalog.JOBS["list_appointments"](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(appointment_date), GreaterThanOrEqual(appointment_date" in plan
