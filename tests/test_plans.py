"""Plan shapes that matter at scale, read from ``explain``."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from fleetlens.llm import simhash
from fleetlens.plans import arena, audit, extents, fleet, pairs, proximity


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", [
    extents.x_extent, proximity.proximity_episodes,
     pairs.all_pairs_close_duration,
    pairs.co_presence, fleet.interval_sample_coverage,
])
def test_no_python_and_keyed_windows(spark, small, query):
    plan = _plan(query(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if line.strip().startswith("Arguments:") and "windowspecdefinition" in line:
            # A window with no partition keys is only allowed over the
            # per-bucket summaries (at most clock / bucket width rows).
            unkeyed = re.search(r"\], \[\], \[", line)
            assert not unkeyed or re.search(r"_bo|_bmax|_b_|_last", line), line


def test_named_pair_filter_reaches_the_scan(spark, medium):
    plan = _plan(proximity.close_samples(spark, medium))
    assert re.search(r"PushedFilters: \[.*In\(robot_id", plan) or "EqualTo(robot_id" in plan


def test_extent_reads_only_needed_columns(spark, small):
    plan = _plan(extents.x_extent(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    traj = [s for s in schemas if "tick" in s]
    assert traj and all("trajectory_id" in s for s in traj)


def test_close_pairs_are_joined_once(spark, small):
    joins = lambda query: len(re.findall(r"^\(\d+\) \w+Join", _plan(query(spark, small)), re.M))
    assert joins(pairs.first_contact) == joins(pairs.top_close_pairs) > 0


def test_fingerprint_index_is_not_broadcast(spark):
    fps = spark.range(100).selectExpr("xxhash64(id) AS fp")
    assert "BroadcastHashJoin" not in _plan(simhash.shared_bytes(fps))


def test_close_pairs_are_not_broadcast(spark, small):
    plan = _plan(arena.collision_warnings(spark, small))
    keys = re.findall(r"BroadcastHashJoin.*\nLeft keys \[\d+\]: \[([^\n]*)", plan)
    assert not [x for x in keys if "cell" in x or "cx" in x]


@pytest.mark.parametrize("query", [
    pairs.all_pairs_close_duration, pairs.first_contact, pairs.all_pairs_episodes,
])
def test_pair_join_sends_one_column_for_the_cell(spark, small, query):
    sent = re.findall(r"Exchange\nInput \[\d+\]: \[([^\n]*\bax#[^\n]*)\]", _plan(query(spark, small)))
    assert sent and all(len(x.split(",")) == 5 for x in sent)


@pytest.mark.parametrize("query, key", [
    (audit.sample_quality_audit, "tick"),
])
def test_ticks_are_not_merged_into_few_tasks(spark, small, query, key):
    assert re.search(rf"hashpartitioning\(robot_id#\d+L, {key}#\d+L, \d+\), REPARTITION_BY_NUM", _plan(query(spark, small)))
