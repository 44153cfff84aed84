"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date, dt.time)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v])
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, con, sql, ordered=False):
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, (scols, dcols)
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for i, (a, b) in enumerate(zip(srows, drows)):
        assert a == b, (i, a, b)
