"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("robots", "trajectories", "target_intervals", "robot_csv_lines",
          "trajectory_csv_lines", "interval_csv_lines", "arena_trajectories", "redelivery_csv_lines")


def duck_rows(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) or not math.isnan(v) else "nan") for v in row)


def same_rows(spark_df, path: str, sql: str, digits: int = 6, ordered: bool = False):
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    cols, expected = duck_rows(path, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected]
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b)), (g, e)
            else:
                assert a == b, (g, e)
    return len(got)
