"""Each query against its DuckDB SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from fleetlens.plans import (approx, pairs, proximity
                             )


def test_duration_equals_episode_lengths(spark, medium):
    ep = proximity.proximity_episodes(spark, medium).collect()
    total = proximity.proximity_duration(spark, medium).collect()[0][0]
    assert total == sum(r.region_end_time - r.region_start_time + 1 for r in ep) > 0


def test_swapping_the_pair_keeps_times(spark, medium):
    a, b = proximity.A, proximity.B
    one = [(r[0], r[1]) for r in proximity.proximity_episodes(spark, medium, a, b).collect()]
    two = [(r[0], r[1]) for r in proximity.proximity_episodes(spark, medium, b, a).collect()]
    assert one == two


def test_unknown_name_gives_zero_duration(spark, small):
    rows = proximity.proximity_duration(spark, small, "Pathfinder-0000001", "no such robot").collect()
    assert rows[0][0] == 0
    assert proximity.proximity_episodes(spark, small, "x", "y").count() == 0
