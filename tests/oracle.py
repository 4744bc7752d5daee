"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "census_institutions",
    "census_courses",
    "registry_snapshots",
    "quality_index",
    "customer_contracts",
    "group_membership",
    "group_clusters",
    "holding_clusters",
    "account_executives",
    "contract_terms",
    "institution_successions",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if hasattr(v, "isoformat"):
        s = v.isoformat()
        return (3, s.replace("+00:00", ""))
    if isinstance(v, bool):
        return (4, int(v))
    return (5, v) if isinstance(v, (int,)) else (6, str(v))


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, float_tol=1e-9):
    """Same columns and the same multiset of rows (floats compared with a tolerance)."""
    d = con.execute(sql)
    dcols = [c[0] for c in d.description]
    assert spark_df.columns == dcols, (spark_df.columns, dcols)
    a = sorted(rows_of_spark(spark_df))
    b = sorted(tuple(_norm(v) for v in r) for r in d.fetchall())
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if ra != rb:
            for x, y in zip(ra, rb):
                if x[0] == 2 and y[0] == 2 and abs(x[1] - y[1]) <= float_tol * max(1.0, abs(y[1])):
                    continue
                assert x == y, f"row differs:\n spark {ra}\n duck  {rb}"
