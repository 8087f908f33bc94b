"""Appends and replacements in the versioned store are idempotent."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import ingest
from fleetlens.sources import landed
from fleetlens.sources import store as st
from fleetlens.sources.tables import read_table


def _seeded(spark, path, *tables):
    store = tempfile.mkdtemp(prefix="fleetlens-store-")
    st.ensure_tables(spark, store)
    for t in tables:
        st.replace(spark, store, t, read_table(spark, path, t))
    return store


def test_append_trajectory_batch_runs_once(spark, small):
    store = _seeded(spark, small, "trajectories")
    before = st.read(spark, store, "trajectories").count()
    added = ingest.append_trajectory_batch(spark, small, store)
    n = added.count()
    after = st.read(spark, store, "trajectories")
    assert after.count() == before + n
    # Added rows never share (robot_id, tick) with stored ones, and ids continue the stored ones.
    stored = read_table(spark, small, "trajectories")
    assert added.join(stored, ["robot_id", "tick"], "left_semi").count() == 0
    top = stored.agg(F.max("trajectory_id")).collect()[0][0]
    ids = sorted(r[0] for r in added.select("trajectory_id").collect())
    assert ids == list(range(top + 1, top + 1 + n))
    again = ingest.append_trajectory_batch(spark, small, store)
    assert again.count() == n
    assert st.read(spark, store, "trajectories").count() == before + n


def test_append_robot_registry_keeps_stored_robots(spark, small):
    store = _seeded(spark, small, "robots")
    stored = read_table(spark, small, "robots")
    added = ingest.append_robot_registry(spark, small, store)
    now = st.read(spark, store, "robots")
    assert now.count() == stored.count() + added.count()
    assert now.select("robot_id").distinct().count() == now.count()
    assert now.select("name").distinct().count() == now.count()
    assert stored.exceptAll(now).count() == 0
    ingest.append_robot_registry(spark, small, store)
    assert st.read(spark, store, "robots").count() == now.count()


def test_append_robots_again_after_a_stop_or_a_replacement(spark, small, monkeypatch):
    store = _seeded(spark, small, "robots")
    publish, calls = st._publish, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        publish(*args)

    monkeypatch.setattr(st, "_publish", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.append_robot_registry(spark, small, store)
    monkeypatch.undo()
    added = sorted(ingest.append_robot_registry(spark, small, store).collect())
    assert added == sorted(ingest.append_robot_registry(spark, small, store).collect()) != []
    st.replace(spark, store, "robots", read_table(spark, small, "robots"))
    assert added == sorted(ingest.append_robot_registry(spark, small, store).collect())
    assert st.read(spark, store, "robots").count() == read_table(spark, small, "robots").count() + len(added)


def test_rejects_are_stored_again_after_a_rebuild(spark, small):
    store = tempfile.mkdtemp(prefix="fleetlens-store-")
    ingest.rebuild_store(spark, small, store)
    loaded = st.read(spark, store, "trajectories")
    rejects = lambda: st.read(spark, store, "trajectory_rejects").where("reason = 'duplicate'").count()
    assert ingest.append_trajectory_batch(spark, small, store).count() == 0
    again = rejects()
    st.replace(spark, store, "trajectories", loaded)
    assert ingest.append_trajectory_batch(spark, small, store).count() == 0
    assert again >= loaded.count() and rejects() == 2 * again


def test_compact_reads_the_store_it_is_given(spark, small):
    store = _seeded(spark, small, "trajectories")
    added = ingest.append_trajectory_batch(spark, small, store).count()
    before = st.read(spark, store, "trajectories").select("trajectory_id").distinct().count()
    assert added and ingest.compact_trajectories(spark, small, store).count() == before


def test_rebuild_twice_gives_same_tables(spark, small):
    store = tempfile.mkdtemp(prefix="fleetlens-store-")
    a = sorted(ingest.rebuild_store(spark, small, store).collect())
    t1 = st.read(spark, store, "trajectories").collect()
    b = sorted(ingest.rebuild_store(spark, small, store).collect())
    assert a == b
    assert sorted(t1) == sorted(st.read(spark, store, "trajectories").collect())


def test_compact_keeps_one_row_per_id(spark, odd):
    out = ingest.compact_trajectories(spark, odd)
    raw = read_table(spark, odd, "trajectories")
    assert out.count() == raw.select("trajectory_id").distinct().count()
    assert out.exceptAll(raw.dropDuplicates(["trajectory_id"])).count() == 0


def test_unpublished_attempt_is_invisible(spark, small):
    store = tempfile.mkdtemp(prefix="fleetlens-store-")
    st.ensure_tables(spark, store)
    rows, _ = landed.load_intervals(read_table(spark, small, "interval_csv_lines"))
    # A stopped writer leaves a data folder that no commit lists.
    rows.drop("path", "line_no").write.parquet(f"{store}/target_intervals/data-stopped")
    assert st.read(spark, store, "target_intervals").count() == 0
