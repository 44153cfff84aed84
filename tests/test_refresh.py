"""The nightly refresh, also when it is stopped between its steps."""

from __future__ import annotations

import os
import tempfile

import pytest

from wardline import schemas
from wardline.plans import refresh
from wardline.plans.reports import revenue_report
from wardline.sources.tables import load_dataset


def rows(spark, folder):
    return {name: sorted(map(str, df.collect())) for name, df in load_dataset(spark, folder, list(schemas.REGISTRY)).items()}


def test_a_stopped_refresh_ends_with_the_same_tables(spark, data_root, monkeypatch):
    root, base = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = rows(spark, root)
    whole = refresh.refresh(spark, root, f"{base}/whole")

    def stop(*_):
        raise RuntimeError("stopped")

    calls = []

    def counted(name, step):
        return lambda *given: calls.append(name) or step(*given)

    steps = {name: counted(name, step) for name, step in refresh.STEPS.items()}
    monkeypatch.setattr(refresh, "STEPS", steps | {"3_apply_requests": stop})
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh(spark, root, f"{base}/resumed")
    monkeypatch.setattr(refresh, "STEPS", steps)
    resumed = refresh.refresh(spark, root, f"{base}/resumed")
    assert calls == ["1_import", "2_deduplicate", "3_apply_requests"]
    assert rows(spark, resumed) == rows(spark, whole)
    assert rows(spark, root) == before
    report = revenue_report(spark, resumed).collect()
    assert {r.doctor_id for r in report} == {r.doctor_id for r in load_dataset(spark, resumed, ["doctors"])["doctors"].collect()}
