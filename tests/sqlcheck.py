"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "float": "FLOAT",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}


def duck_type(spark_type: str) -> str:
    if spark_type.startswith("array<"):
        return duck_type(spark_type[6:-1]) + "[]"
    return SPARK_TO_DUCK.get(spark_type, spark_type.upper())


def run_sql(tables: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), [str(t) for t in rel.types], rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _sort_key(row):
    return tuple((v is None, repr(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def assert_matches_sql(df, tables: str, sql: str, key: list[str] | None = None, rel: float = 1e-9,
                       check_types: bool = True) -> int:
    """Assert that ``df`` equals ``sql`` in column names, types and rows (any order)."""
    cols, types, expected = run_sql(tables, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    if check_types:
        got = [duck_type(f.dataType.simpleString()) for f in df.schema.fields]
        assert got == types, f"types {got} != {types}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    ka = sorted(actual, key=lambda r: _sort_key([r[i] for i in idx]))
    ke = sorted(expected, key=lambda r: _sort_key([r[i] for i in idx]))
    for ra, re_ in zip(ka, ke):
        for c, x, y in zip(cols, ra, re_):
            assert _same(x, y, rel), f"column {c}: {x!r} != {y!r} in row {ra} vs {re_}"
    return len(actual)
