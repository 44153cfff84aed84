"""End-to-end jobs over a dataset folder.

Each job takes ``(spark, root)``: it loads the tables it reads from
``root``, runs the operators with the packaged parameters, writes what it
must write under the shared checkpoint folder, and returns its result
DataFrame.  SQL stating the expected result of a job, where it can be stated in SQL,
sits beside it as ``sql/<name>.sql`` and is read with ``expected_sql``.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def expected_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
