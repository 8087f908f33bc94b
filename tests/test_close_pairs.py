"""Close pairs of the whole fleet: few samples are shuffled, and none of a pair is lost."""

from __future__ import annotations

import random
import re

import pytest

from fleetlens.operators import proximity as prox
from fleetlens.plans import pairs
from tests.test_plans import _plan

SAMPLES = "robot_id long, tick long, x_coord double, y_coord double"


def test_lone_samples_are_left_out_before_the_join(spark):
    rows = [(1, 1, 0.0, 0.0), (2, 1, 0.5, 90.0), (3, 1, 7.0, 0.0), (4, 2, 0.2, 0.0), (5, 1, 8.0, 0.0)]
    kept = prox.with_company(spark.createDataFrame(rows, SAMPLES), 1.0).collect()
    assert sorted(r.robot_id for r in kept) == [1, 2]


def test_close_pairs_equal_brute_force(spark):
    draw = random.Random(7)
    # Coarse coordinates, so that many robots share an x or are exactly eps apart; some lie beyond the grid.
    places = {(robot, tick): (draw.randrange(-8, 8) / 4 + far, draw.randrange(-8, 8) / 4)
              for tick in range(12) for far in [draw.choice([0.0, 0.0, 2.0 ** 30])] for robot in range(12)}
    places |= {(20, 1): (float("inf"), 0.0), (21, 1): (float("inf"), 0.0)}
    found = prox.close_pairs(spark.createDataFrame([(*k, *p) for k, p in places.items()], SAMPLES), 1.0)
    want = {(t, a, b) for (a, t), p in places.items() for (b, u), q in places.items()
            if t == u and a < b and abs(p[0] - q[0]) < 1 and abs(p[1] - q[1]) < 1}
    got = [(r.tick, r.robot_a, r.robot_b) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("query", [pairs.all_pairs_episodes, pairs.first_contact])
def test_samples_are_not_shuffled_by_robot_first(spark, small, query):
    assert not re.search(r"hashpartitioning\(robot_id#\d+L, tick", _plan(query(spark, small)))


@pytest.mark.parametrize("query", [pairs.escort_pairs, pairs.contact_reachability, pairs.proximity_groups_per_tick])
def test_close_pairs_come_from_samples_spread_by_tick(spark, small, monkeypatch, query):
    plans, join = [], prox.close_pairs
    monkeypatch.setattr(prox, "close_pairs", lambda samples, eps: plans.append(_plan(samples)) or join(samples, eps))
    query(spark, small)
    assert re.search(r"hashpartitioning\(tick", plans[0]) and "hashpartitioning(robot_id" not in plans[0]
