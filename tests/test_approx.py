"""Estimates within their stated error of exact values computed in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from fleetlens.plans import approx, pairs
from fleetlens.plans.common import SAMPLES_SQL, SEGMENTS_SQL


def _duck(path, sql):
    con = duckdb.connect()
    for t in ("robots", "trajectories"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _rank_ok(values, got, q, tol):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    slack = max(1, tol * n) if n > (100 if tol == 0.01 else 200) else 0
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact) <= slack for r in ranks)


def test_step_speed_quantiles_within_rank_error(spark, medium):
    rows = _duck(medium, SEGMENTS_SQL + " SELECT robot_id, distance / elapsed FROM segments")
    by = {}
    for rid, v in rows:
        by.setdefault(rid, []).append(v)
    got = approx.approx_step_speed_quantiles(spark, medium).collect()
    assert {r.robot_id for r in got} == set(by)
    for r in got:
        assert r.segments == len(by[r.robot_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by[r.robot_id], v, q, 0.01), (r.robot_id, q)


def test_robust_extent_within_rank_error(spark, medium):
    rows = _duck(medium, SAMPLES_SQL + " SELECT s.robot_id, x_coord, y_coord FROM samples s "
                 "JOIN robots r USING (robot_id)")
    xs, ys = {}, {}
    for rid, x, y in rows:
        xs.setdefault(rid, []).append(x)
        ys.setdefault(rid, []).append(y)
    for r in approx.approx_robust_extent(spark, medium).collect():
        assert r.samples == len(xs[r.robot_id])
        for vals, q, v in ((xs, 0.01, r.x_p01), (xs, 0.99, r.x_p99), (ys, 0.01, r.y_p01), (ys, 0.99, r.y_p99)):
            assert _rank_ok(vals[r.robot_id], v, q, 0.005)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_active_robots_per_day_within_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(_duck(path, approx.APPROX_ACTIVE_ROBOTS_PER_DAY_SQL))
    got = {r.window_start: r.robots for r in approx.approx_active_robots_per_day(spark, path).collect()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        assert (got[w] == n) if n <= 10 else abs(got[w] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_close_ticks_total_within_error(spark, request, folder):
    medium = request.getfixturevalue(folder)
    exact = _duck(medium, approx.APPROX_CLOSE_TICKS_TOTAL_SQL)[0]
    got = approx.approx_close_ticks_total(spark, medium).collect()[0]
    assert abs(got.close_pair_ticks - exact[0]) <= 0.1 * exact[0]
    assert abs(got.pairs - exact[1]) <= 0.1 * exact[1]
    total = sum(r.close_ticks for r in pairs.all_pairs_close_duration(spark, medium).collect())
    assert got.close_pair_ticks == total
