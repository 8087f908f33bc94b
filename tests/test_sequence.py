"""Bucketed scans against plain Python over small made-up tracks.

Tiny bucket widths force many bucket boundaries, including empty buckets
and rows that are alone in theirs.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.sequence import consecutive_runs, running_max, with_previous


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for robot in (1, 2, 3):
        ticks = sorted(rnd.sample(range(1, 200), 40 if robot != 3 else 1))
        for t in ticks:
            rows.append((robot, t, float(rnd.randint(-5, 5)), None if rnd.random() < 0.1 else t * 2))
    return rows


@pytest.mark.parametrize("width", [1, 3, 7, 1000])
def test_previous_matches_python(spark, width):
    rows = _rows(width)
    df = spark.createDataFrame(rows, "robot_id BIGINT, tick BIGINT, v DOUBLE, w BIGINT")
    prev = {(r.robot_id, r.tick): (r.prev_tick, r.prev_v, r.prev_w)
            for r in with_previous(df, ["robot_id"], "tick", ["v", "w"], width).collect()}
    by_robot = {}
    for r in rows:
        by_robot.setdefault(r[0], []).append(r)
    for robot, rs in by_robot.items():
        rs.sort(key=lambda r: r[1])
        for i, r in enumerate(rs):
            p = rs[i - 1] if i else None
            assert prev[(robot, r[1])] == ((p[1], p[2], p[3]) if p else (None, None, None))


@pytest.mark.parametrize("width", [1, 4, 50])
def test_running_max_and_runs(spark, width):
    rows = [(1, t) for t in [1, 2, 3, 5, 6, 9, 10, 11, 12, 20, 40, 41]] + [(2, 7)]
    df = spark.createDataFrame(rows, "robot_id BIGINT, tick BIGINT")
    runs = consecutive_runs(df, ["robot_id"], "tick", width)
    got = {(r.robot_id, r.tick): r.run_start for r in runs.collect()}
    assert got[(1, 3)] == 1 and got[(1, 6)] == 5 and got[(1, 12)] == 9
    assert got[(1, 20)] == 20 and got[(1, 41)] == 40 and got[(2, 7)] == 7
    m = running_max(df.withColumn("v", F.when(F.col("tick") % 2 == 0, F.col("tick"))),
                    ["robot_id"], "tick", "v", "m", width)
    got = {(r.robot_id, r.tick): r.m for r in m.collect()}
    assert got[(1, 1)] is None and got[(1, 3)] == 2 and got[(1, 9)] == 6 and got[(1, 41)] == 40
    assert got[(2, 7)] is None


def test_runs_property_random_inputs(spark):
    # Random made-up tick sets per key, checked against a direct Python scan.
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.dictionaries(st.integers(1, 4), st.sets(st.integers(1, 120), min_size=1, max_size=40),
                           min_size=1, max_size=3),
           st.sampled_from([1, 2, 5, 16, 1000]))
    def check(ticks_by_key, width):
        rows = [(k, t) for k, ts in ticks_by_key.items() for t in ts]
        df = spark.createDataFrame(rows, "robot_id BIGINT, tick BIGINT")
        got = {(r.robot_id, r.tick): r.run_start
               for r in consecutive_runs(df, ["robot_id"], "tick", width).collect()}
        for k, ts in ticks_by_key.items():
            start = None
            prev = None
            for t in sorted(ts):
                if prev is None or t != prev + 1:
                    start = t
                assert got[(k, t)] == start
                prev = t

    check()


@pytest.mark.parametrize("width", [3, 1 << 20])
def test_bucketed_dedup_equals_plain(spark, odd, width):
    from fleetlens.operators.samples import unique_samples
    from fleetlens.sources.tables import read_table
    traj = read_table(spark, odd, "trajectories")
    plain = unique_samples(traj)
    bucketed = unique_samples(traj, scan_bucket=width).drop("bucket")
    assert plain.exceptAll(bucketed).count() == 0
    assert bucketed.exceptAll(plain).count() == 0
