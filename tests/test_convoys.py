"""Convoys against a search over all periods of small random logs."""

from __future__ import annotations

import random

import pytest

from fleetlens.plans import convoys


def groups_at(places, eps):
    """Groups of robots linked by chains of near ones."""
    group = {r: {r} for r in places}
    for a in places:
        for b in places:
            if all(round(abs(p - q), 6) < eps for p, q in zip(places[a], places[b])):
                joined = group[a] | group[b]
                for r in joined:
                    group[r] = joined
    return {frozenset(x) for x in group.values()}


def searched(ticks, min_robots, min_ticks):
    """Every set that shares groups over a period and cannot be extended."""
    def together(start, end):
        sets = ticks.get(start, set())
        for t in range(start + 1, end + 1):
            sets = {a & b for a in sets for b in ticks.get(t, set())}
        return {x for x in sets if len(x) >= min_robots}

    last = max(ticks)
    return {(",".join(map(str, sorted(x))), start, end, len(x))
            for start in range(1, last + 1) for end in range(start + min_ticks - 1, last + 1) for x in together(start, end)
            if x not in together(start - 1, end) and x not in together(start, end + 1)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_convoys_equal_a_search_over_all_periods(spark, tmp_path, seed):
    draw = random.Random(seed)
    x = {r: float(draw.randrange(0, 60)) for r in range(1, 10)}
    rows, ticks = [], {}
    for t in range(1, 46):
        x = {r: min(60.0, max(0.0, v + draw.choice([-5.0, 0.0, 0.0, 0.0, 5.0]))) for r, v in x.items()}
        ticks[t] = groups_at({r: (v, 0.0) for r, v in x.items()}, 10.0) if t != 30 else set()
        rows += [(len(rows) + i, r, t if t < 30 else t + 20, v, 0.0) for i, (r, v) in enumerate(x.items()) if t != 30]
    ticks = {t if t < 30 else t + 20: v for t, v in ticks.items()}  # an outage of all robots
    spark.createDataFrame(rows, "trajectory_id long, robot_id long, tick long, x_coord double, y_coord double").write.parquet(
        str(tmp_path / "trajectories.parquet"))
    expected = searched(ticks, 3, 3)
    for stretch in (4, 7, 1 << 14):
        found = convoys.convoys(spark, str(tmp_path), min_ticks=3, stretch=stretch).collect()
        assert len(found) == len(expected) > 5 and set(map(tuple, found)) == expected
