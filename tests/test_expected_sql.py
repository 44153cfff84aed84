"""Every job that has expected-result SQL returns exactly what the SQL returns.

Run over the regular tables and over the small tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

import sqlcheck
from wardline import plans
from wardline.plans import catalog

NAMES = plans.expected_sql_names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(root):
    return sqlcheck.duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, root, con, name):
    job = catalog.JOBS[name]
    sqlcheck.assert_same(job(spark, root), con, plans.expected_sql(name))
