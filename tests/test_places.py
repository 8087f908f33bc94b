"""Dwell places against a comparison of all pairs of dwells."""

from __future__ import annotations

import random

import pytest

from fleetlens.operators.density import dense_places
from fleetlens.plans.places import dwell_places


def clustered(spots, eps, least):
    near = {s: [t for t in spots if abs(s[2] - t[2]) < eps and abs(s[3] - t[3]) < eps] for s in spots}
    busy = {s for s in spots if len({t[0] for t in near[s]}) >= least}
    left, found = set(busy), []
    while left:
        place, todo = set(), [left.pop()]
        while todo:
            s = todo.pop()
            place.add(s)
            more = [t for t in near[s] if t in left]
            left.difference_update(more)
            todo += more
        inside = {t for s in place for t in near[s]}
        x, y = [t[2] for t in inside], [t[3] for t in inside]
        found.append((*min(place)[:2], min(x), max(x), min(y), max(y), len({t[0] for t in inside}), len(inside)))
    return sorted(found)


@pytest.mark.parametrize("seed, floor", [(1, 60), (2, 120), (3, 200)])
def test_places_equal_a_comparison_of_all_pairs(spark, seed, floor):
    draw = random.Random(seed)
    spots = [(draw.randrange(1, 9), i, float(draw.randrange(-floor, floor)), draw.uniform(-floor, floor)) for i in range(200)]
    spots += [(m, 1000 + i, 500.0, 500.0) for i in range(20) for m in (1, 2, 3)] + [(4, 2000 + i, -500.0, 0.0) for i in range(9)]
    found = dense_places(spark.createDataFrame(spots, "member long, id long, x double, y double"), 10.0, 3).collect()
    assert sorted(map(tuple, found)) == clustered(spots, 10.0, 3) and len(found) > 1


def test_only_slow_minutes_are_dwells(spark, tmp_path):
    rows = []
    for robot in (1, 2, 3, 4):
        for tick in range(1, 241):
            x = 0.1 * tick if robot == 4 else 5.0 if tick <= 60 or tick > 180 else 5.0 + (tick % 2)
            rows.append((len(rows), robot, tick, x, float(robot)))
    rows += [(len(rows), 5, 1, 5.0, 1.0), (len(rows) + 1, 6, 1, float("inf"), 1.0), (len(rows) + 2, 6, 2, 5.0, None)]
    made = spark.createDataFrame(rows, "trajectory_id long, robot_id long, tick long, x_coord double, y_coord double")
    made.write.parquet(str(tmp_path / "some" / "trajectories.parquet"))
    (place,) = dwell_places(spark, str(tmp_path / "some")).collect()
    # Robot 4's mean x is 3.05, 9.05 and 15.05 in its first minutes: the second is near the others' spots, the third near it.
    assert tuple(place)[:2] == (1, 0) and place.robots == 4 and place.dwells == 2 * 3 + 3 and place.x_max == pytest.approx(15.05)
    made.limit(0).write.parquet(str(tmp_path / "none" / "trajectories.parquet"))
    assert dwell_places(spark, str(tmp_path / "none")).count() == 0
