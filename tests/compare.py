"""Order-free comparison of a Spark result with a DuckDB expected-result query."""

from __future__ import annotations

import math
import os

import duckdb

from ledgerwatch.sources.tables import WAREHOUSE_TABLES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in WAREHOUSE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    names, expected = duckdb_rows(folder, sql)
    columns = columns or spark_df.columns
    ours = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    index = [names.index(c) for c in columns]
    theirs = [tuple(_norm(r[i]) for i in index) for r in expected]
    assert len(ours) == len(theirs), f"row counts differ: {len(ours)} vs {len(theirs)}"
    ours.sort(key=_key)
    theirs.sort(key=_key)
    for a, b in zip(ours, theirs):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
