"""A hand-computed case end to end: landed CSV lines -> store -> the five core analyses."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetlens.plans import extents, ingest, proximity

# Made-up robots and tracks.  Robot 5 has no file; t9.csv has no robot.
ROBOTS = ["1,alpha", "2,beta", "3,gamma", "4,delta", "5,epsilon"]
TRACKS = {
    "t1.csv": ["0,0", "3,4", "3,4", "6,8", "", "6,8", "9,12", "9,12"],
    "t2.csv": ["0.75,0.75", "3.5,4", "4,4", "6,8.5", "6,8.5", "6,8.5", "9,12.5", "9,14"],
    "t3.csv": ["0,0", "abc,1", "7", "1,2,3", "nan,0", "1,0"],
    "t4.csv": ["-2,-3", "-2,-3"],
    "t9.csv": ["0,0"],
}
INTERVALS = ["start_time,end_time,event_type", "1,8,a", "2,4,b", "8,8,c", "6,2,d"]


@pytest.fixture(scope="module")
def folder(spark):
    land = tempfile.mkdtemp(prefix="fleetlens-golden-land-")
    rows = {
        "robot_csv_lines": [("registry/robots.csv", i + 1, x) for i, x in enumerate(ROBOTS)],
        "trajectory_csv_lines": [(f"landing/{f}", i + 1, x)
                                 for f, lines in TRACKS.items() for i, x in enumerate(lines)],
        "interval_csv_lines": [("plans/target_interval.csv", i + 1, x) for i, x in enumerate(INTERVALS)],
    }
    for name, r in rows.items():
        spark.createDataFrame(r, "path STRING, line_no BIGINT, line STRING").write.parquet(
            os.path.join(land, f"{name}.parquet"))
    store = tempfile.mkdtemp(prefix="fleetlens-golden-store-")
    summary = {r.table_name: r for r in ingest.rebuild_store(spark, land, store).collect()}
    assert summary["trajectories"].rows_written == 20
    return store


def test_extents(spark, folder):
    x = {r[0]: (r[1], r[2]) for r in extents.x_extent(spark, folder).collect()}
    y = {r[0]: (r[1], r[2]) for r in extents.y_extent(spark, folder).collect()}
    assert x == {"alpha": (9, 0), "beta": (9, 0.75), "delta": (-2, -2), "gamma": (1, 0)}
    assert y == {"alpha": (12, 0), "beta": (14, 0.75), "delta": (-3, -3), "gamma": (0, 0)}


def test_episodes_and_duration(spark, folder):
    ep = [tuple(r) for r in proximity.proximity_episodes(spark, folder, "alpha", "beta").collect()]
    assert ep == [(1, 2, 0, 3, 0, 4), (4, 4, 6, 6, 8, 8), (6, 7, 6, 9, 8, 12)]
    swapped = [tuple(r) for r in proximity.proximity_episodes(spark, folder, "beta", "alpha").collect()]
    assert [r[:2] for r in swapped] == [r[:2] for r in ep]
    assert swapped[0][2:] == (0.75, 3.5, 0.75, 4)
    assert proximity.proximity_duration(spark, folder, "alpha", "beta").collect()[0][0] == 5
    assert proximity.proximity_duration(spark, folder, "alpha", "epsilon").collect()[0][0] == 0
