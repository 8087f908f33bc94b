"""Streaming jobs over made-up arrival orders, with a restart part-way."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetlens import schemas
from fleetlens.plans import extents, fleet, proximity
from fleetlens.sources import landed
from fleetlens.sources import store as st
from fleetlens.sources.tables import read_table
from fleetlens.streaming import jobs
from tests.oracle import same_rows
from tests.test_plans import _plan


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)


def _staged_folder(spark, path, table, pieces):
    """A table folder whose ``table`` is split into arrival-ordered files.

    The rows are cut into ``pieces`` files in an order that puts late runs
    and repeated rows into later files; other tables are linked as they are.
    """
    folder = tempfile.mkdtemp(prefix="fleetlens-arrivals-")
    for name in ("robots", "target_intervals", "trajectories", "robot_csv_lines",
                 "trajectory_csv_lines", "interval_csv_lines"):
        if name != table:
            os.symlink(os.path.join(path, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    df = read_table(spark, path, table)
    key = "trajectory_id" if table == "trajectories" else "line_no"
    rows = sorted(df.collect(), key=lambda r: (hash((r[key] * 7919) % 101), r[key]))
    out = os.path.join(folder, f"{table}.parquet")
    os.makedirs(out)
    size = len(rows) // pieces + 1
    return folder, out, [rows[i:i + size] for i in range(0, len(rows), size)], df.schema


def _same_rows(got, want):
    """Equal rows; floating sums may differ in the last bits with summation order."""
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=lambda r: tuple(str(v) for v in r)),
                    sorted(want, key=lambda r: tuple(str(v) for v in r))):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)


def _land(spark, out, chunk, schema, i):
    spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(out, f"_tmp{i}"))
    src = os.path.join(out, f"_tmp{i}")
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(out, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("job,batch_query", [
    (jobs.stream_extents, extents.robot_extent),
    (jobs.stream_activity_windows, fleet.active_robots_per_window),
    (jobs.stream_close_alerts, proximity.close_samples),
    (jobs.stream_episodes, proximity.proximity_episodes),
])
def test_stream_equals_batch_after_restart(spark, odd, job, batch_query):
    folder, out, chunks, schema = _staged_folder(spark, odd, "trajectories", 4)
    store = tempfile.mkdtemp(prefix="fleetlens-stream-")
    for i, c in enumerate(chunks[:2]):
        _land(spark, out, c, schema, i)
    job(spark, folder, store=store)
    for i, c in enumerate(chunks[2:], start=2):
        _land(spark, out, c, schema, i)
    got = job(spark, folder, store=store)
    want = batch_query(spark, odd)
    _same_rows(got.collect(), want.collect())


def test_silences_equal_sql_after_restart(spark, odd):
    """Late, repeated and re-sent rows arrive in other batches than their neighbours."""
    folder, out, chunks, schema = _staged_folder(spark, odd, "trajectories", 4)
    store = tempfile.mkdtemp(prefix="fleetlens-stream-")
    for i, c in enumerate(chunks[:2]):
        _land(spark, out, c, schema, i)
    early = {tuple(r) for r in jobs.stream_silence_alerts(spark, folder, store=store).collect()}
    for i, c in enumerate(chunks[2:], start=2):
        _land(spark, out, c, schema, i)
    got = jobs.stream_silence_alerts(spark, folder, store=store)
    assert same_rows(got, odd, jobs.STREAM_SILENCE_ALERTS_SQL) > 10
    assert early - {tuple(r) for r in got.collect()}  # late rows withdrew or changed some alerts


def test_stream_ingest_equals_batch_load(spark, odd):
    folder, out, chunks, schema = _staged_folder(spark, odd, "trajectory_csv_lines", 3)
    store = tempfile.mkdtemp(prefix="fleetlens-stream-")
    _land(spark, out, chunks[0], schema, 0)
    jobs.stream_ingest_trajectory_files(spark, folder, store=store)
    for i, c in enumerate(chunks[1:], start=1):
        _land(spark, out, c, schema, i)
    got = jobs.stream_ingest_trajectory_files(spark, folder, store=store)
    _same_as_batch_load(spark, store, got, read_table(spark, odd, "trajectory_csv_lines"))


def _same_as_batch_load(spark, store, got, lines):
    want, rejects = landed.load_tracks(lines)
    cols = ["robot_id", "tick", "x_coord", "y_coord"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    assert got.select("trajectory_id").distinct().count() == got.count()
    assert sorted(st.read(spark, store, "trajectory_rejects").collect()) == sorted(rejects.collect())


@pytest.mark.parametrize("arrivals", [["ab"], ["a", "b"], ["b", "a"], ["b", "ab", "b"]])
def test_two_files_of_one_robot_in_any_order(spark, arrivals):
    # Made-up lines: both files name robot 7; tick 2 is bad in the first file, tick 4 is only in the second.
    files = {"a": [("a/t7.csv", 1, "1,1"), ("a/t7.csv", 2, "oops"), ("a/t7.csv", 3, "3,3")],
             "b": [("b/t7.csv", n, f"{n}0,0") for n in (1, 2, 3, 4)]}
    folder = tempfile.mkdtemp(prefix="fleetlens-arrivals-")
    out = os.path.join(folder, "trajectory_csv_lines.parquet")
    os.makedirs(out)
    store, ids = tempfile.mkdtemp(prefix="fleetlens-stream-"), {}
    arrived = []
    for i, names in enumerate(arrivals):
        rows = [r for name in names for r in files[name]]
        arrived += rows
        _land(spark, out, rows, schemas.CSV_LINES, i)
        got = jobs.stream_ingest_trajectory_files(spark, folder, store=store)
        _same_as_batch_load(spark, store, got, spark.createDataFrame(arrived, schemas.CSV_LINES))
        now = {(r.tick, r.x_coord): r.trajectory_id for r in got.collect()}
        assert all(now[k] == ids[k] for k in now.keys() & ids.keys())
        ids = now


def test_stream_ingest_resumes_between_its_commits(spark, monkeypatch):
    # Made-up lines; the job stops after it has stored the rejects and before the samples.
    folder = tempfile.mkdtemp(prefix="fleetlens-arrivals-")
    out = os.path.join(folder, "trajectory_csv_lines.parquet")
    os.makedirs(out)
    lines = [("a/t7.csv", 1, "1,1"), ("a/t7.csv", 2, "oops"), ("b/t7.csv", 1, "2,2")]
    _land(spark, out, lines, schemas.CSV_LINES, 0)
    store = tempfile.mkdtemp(prefix="fleetlens-stream-")
    append = st.append

    def stop(spark, store, table, *rest):
        if table == "trajectories":
            raise RuntimeError("stopped")
        return append(spark, store, table, *rest)

    monkeypatch.setattr(st, "append", stop)
    with pytest.raises(Exception, match="stopped"):
        jobs.stream_ingest_trajectory_files(spark, folder, store=store)
    monkeypatch.undo()
    got = jobs.stream_ingest_trajectory_files(spark, folder, store=store)
    _same_as_batch_load(spark, store, got, spark.createDataFrame(lines, schemas.CSV_LINES))


def test_stream_registry_equals_batch_append(spark, odd):
    folder, out, chunks, schema = _staged_folder(spark, odd, "robot_csv_lines", 3)
    store = tempfile.mkdtemp(prefix="fleetlens-stream-")
    _land(spark, out, chunks[0], schema, 0)
    jobs.stream_registry_appends(spark, folder, store=store)
    for i, c in enumerate(chunks[1:], start=1):
        _land(spark, out, c, schema, i)
    got = jobs.stream_registry_appends(spark, folder, store=store)
    stored = read_table(spark, odd, "robots")
    acc, _ = landed.load_registry(read_table(spark, odd, "robot_csv_lines"), stored)
    want = stored.unionByName(acc.select("robot_id", "name"))
    assert sorted(got.collect()) == sorted(want.collect())
    rejects = st.read_any(spark, store, "registry_rejects", schemas.REJECTS)
    assert rejects.count() > 0


def test_stream_extents_with_narrow_buckets(spark, odd):
    folder, out, chunks, schema = _staged_folder(spark, odd, "trajectories", 4)
    store = tempfile.mkdtemp(prefix="fleetlens-stream-")
    for i, c in enumerate(chunks):
        _land(spark, out, c, schema, i)
        if i == 1:
            jobs.stream_extents(spark, folder, store=store, width=50)
    got = jobs.stream_extents(spark, folder, store=store, width=50)
    _same_rows(got.collect(), extents.robot_extent(spark, odd).collect())


def test_update_episodes_merges_and_splits(spark):
    def close_df(ticks):
        # Made-up close ticks of one pair; robot a sits at x = tick.
        return spark.createDataFrame([(t, float(t), 0.0, float(t), 0.5) for t in ticks],
                                     "tick BIGINT, a_x DOUBLE, a_y DOUBLE, b_x DOUBLE, b_y DOUBLE")

    def episodes(close):
        return jobs._episode_rows(close)

    before = [1, 2, 3, 5, 6, 10, 11, 12, 20]
    after = [1, 2, 3, 4, 5, 6, 10, 12, 20, 30]     # 4 joins, 11 leaves, 30 is new
    touched = spark.createDataFrame([(4,), (11,), (30,)], "tick BIGINT")
    got = jobs.update_episodes(episodes(close_df(before)), close_df(after), touched)
    want = episodes(close_df(after))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("job,table", [
    (jobs.stream_episodes, "episodes"),
    (jobs.stream_silence_alerts, "silences"),
    (jobs.stream_close_alerts, "close"),
    (jobs.stream_interval_totals, "totals"),
    (jobs.stream_extents, "extents"),
    (jobs.stream_activity_windows, "windows"),
])
def test_small_files_share_a_batch(spark, odd, monkeypatch, job, table):
    monkeypatch.undo()
    folder, out, chunks, schema = _staged_folder(spark, odd, "trajectories", 3)
    store = tempfile.mkdtemp(prefix="fleetlens-stream-")
    for i, c in enumerate(chunks):
        _land(spark, out, c, schema, i)
    job(spark, folder, store=store)
    assert st.applied_marker(spark, store, table) == "0"


def test_first_batch_is_not_joined_with_an_empty_log(spark, small, tmp_path):
    merged = jobs.merge_samples(spark, str(tmp_path), read_table(spark, small, "trajectories"), 0)
    assert "Join" not in _plan(merged)


def test_changes_are_read_back_without_the_log(spark, odd, tmp_path):
    rows = read_table(spark, odd, "trajectories")
    late = rows.where("trajectory_id % 3 = 0")
    jobs.merge_samples(spark, str(tmp_path), late, 0)
    merged = jobs.merge_samples(spark, str(tmp_path), rows, 1)
    assert "Join" not in _plan(merged)
    assert {r.improved for r in merged.select("improved").distinct().collect()} == {True, False}
