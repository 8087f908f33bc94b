"""Nearest neighbours of fleets that are spread far more widely than one floor."""

from __future__ import annotations

import math
import random

import pytest

from fleetlens.operators.neighbours import nearest_neighbours
from fleetlens.plans.pairs import nearest_neighbour_per_tick
from tests.test_plans import _plan


def test_neighbours_at_any_distance(spark):
    draw = random.Random(4)
    places = {(robot, tick): (draw.uniform(-1, 1) * 10.0 ** draw.randrange(1, 12), draw.uniform(-1, 1) * 10.0 ** draw.randrange(1, 12))
              for robot in range(30) for tick in range(8)}
    places[99, 100] = (0.0, 0.0)  # alone at its tick
    rows = [(*key, *p) for key, p in places.items()]
    found = nearest_neighbours(spark.createDataFrame(rows, "robot_id long, tick long, x_coord double, y_coord double")).collect()
    assert len(found) == len(rows) - 1
    for r in found:
        distances = {other: math.dist(places[r.robot_id, r.tick], p) for (other, tick), p in places.items()
                     if tick == r.tick and other != r.robot_id}
        assert r.distance == pytest.approx(min(distances.values())) == distances[r.neighbour_id]


def test_equally_near_and_infinitely_far_neighbours(spark):
    inf = math.inf
    places = [(5, 1, 0.0, 0.0), (4, 1, 1.0, 0.0), (3, 1, -1.0, 0.0), (2, 1, 0.0, 1.0),
              (1, 2, inf, 0.0), (2, 2, inf, 0.0), (3, 2, 7.0, 0.0)]
    found = nearest_neighbours(spark.createDataFrame(places, "robot_id long, tick long, x_coord double, y_coord double"))
    got = {(r.tick, r.robot_id): (r.neighbour_id, r.distance) for r in found.collect()}
    assert got[1, 5] == (2, 1.0)
    assert got[2, 1] == got[2, 2] == (3, inf) and got[2, 3] == (1, inf)


def test_neighbour_search_shuffles_samples_once(spark, small):
    sent = _plan(nearest_neighbour_per_tick(spark, small)).split("(1) Scan")[-1].count("\nArguments: hashpartitioning(")
    assert sent == 1
