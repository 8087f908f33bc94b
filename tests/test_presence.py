"""Shared ticks from presence words, and the folder that holds intermediate data."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from fleetlens.plans.pairs import shared_ticks
from fleetlens.session import ensure_checkpoint_dir


def test_shared_ticks_of_sparse_loggers(spark):
    ticks = {1: range(1, 400, 2), 2: range(1, 400, 3), 3: range(2, 400, 2), 4: [59, 60, 119, 10**9], 5: [10**9]}
    rows = [(r, t) for r, ts in ticks.items() for t in ts] * 2
    found = {(r[0], r[1]): tuple(r)[2:] for r in shared_ticks(spark.createDataFrame(rows, "robot_id long, tick long")).collect()}
    expected = {}
    for a in ticks:
        for b in ticks:
            both = set(ticks[a]) & set(ticks[b])
            if a < b and both:
                expected[a, b] = (len(both), min(both), max(both))
    assert found == expected


def test_cluster_needs_a_shared_folder():
    nothing = SimpleNamespace(isDefined=lambda: False)
    context = SimpleNamespace(master="spark://host:7077",
                              _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: nothing)))
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
