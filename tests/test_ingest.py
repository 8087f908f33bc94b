"""The loaders against a plain-Python reading of the same landed lines."""

from __future__ import annotations

import csv
import os
import re

import duckdb
import pytest

from fleetlens.plans import ingest
from fleetlens.sources import landed
from fleetlens.sources.tables import read_table

_INT = re.compile(r"\s*[+-]?[0-9]+\s*")
_DEC = re.compile(r"\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|infinity|nan)\s*",
                  re.IGNORECASE)


def _lines(path, table):
    f = os.path.join(path, f"{table}.parquet")
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT path, line_no, line FROM read_parquet('{f}') ORDER BY path, line_no").fetchall()
    out = []
    for p, n, line in rows:
        raw = line[1:] if line.startswith("﻿") else line
        raw = raw[:-1] if raw.endswith("\r") else raw
        out.append((p, n, raw, next(csv.reader([raw])) if raw else []))
    return out


def _int(s):
    if not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if -2**63 <= v < 2**63 else None


def plain_registry(path):
    ids, names, accepted, rejects = set(), set(), [], {}
    for p, n, raw, f in _lines(path, "robot_csv_lines"):
        if raw == "":
            rejects[(p, n)] = "blank"
        elif len(f) != 2:
            rejects[(p, n)] = "field_count"
        elif _int(f[0]) is None:
            rejects[(p, n)] = "bad_value"
        elif _int(f[0]) in ids or f[1] in names:
            rejects[(p, n)] = "duplicate"
        else:
            ids.add(_int(f[0]))
            names.add(f[1])
            accepted.append((_int(f[0]), f[1], p, n))
    return accepted, rejects


def plain_tracks(path):
    valid, rejects = [], {}
    for p, n, raw, f in _lines(path, "trajectory_csv_lines"):
        m = re.search(r"t([0-9]+)\.csv$", p)
        if raw == "":
            rejects[(p, n)] = "blank"
        elif len(f) != 2:
            rejects[(p, n)] = "field_count"
        elif not (_DEC.fullmatch(f[0]) and _DEC.fullmatch(f[1])) or not m:
            rejects[(p, n)] = "bad_value"
        elif float(f[0]) != float(f[0]) or float(f[1]) != float(f[1]):
            rejects[(p, n)] = "non_finite"
        else:
            valid.append((int(m.group(1)), p, n, float(f[0]), float(f[1])))
    first = {}
    for rid, p, n, x, y in valid:
        first[(rid, n)] = min(first.get((rid, n), p), p)
    kept = []
    for rid, p, n, x, y in valid:
        if first[(rid, n)] == p:
            kept.append((rid, p, n, x, y))
        else:
            rejects[(p, n)] = "duplicate"
    kept.sort()
    return [(i + 1, r[0], r[2], r[3], r[4]) for i, r in enumerate(kept)], rejects


def plain_intervals(path):
    out, rejects = [], {}
    for p, n, raw, f in _lines(path, "interval_csv_lines"):
        if n == 1:
            continue
        if raw == "":
            rejects[(p, n)] = "blank"
        elif len(f) != 3:
            rejects[(p, n)] = "field_count"
        elif _int(f[0]) is None or _int(f[1]) is None:
            rejects[(p, n)] = "bad_value"
        else:
            out.append((_int(f[0]), _int(f[1]), f[2]))
    return [(i + 1, *r) for i, r in enumerate(out)], rejects


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_loaders_match_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    acc, rej = landed.load_registry(read_table(spark, path, "robot_csv_lines"))
    want_acc, want_rej = plain_registry(path)
    assert sorted(tuple(r) for r in acc.collect()) == sorted(want_acc)
    assert {(r.path, r.line_no): r.reason for r in rej.collect()} == want_rej

    rows, trej = landed.load_tracks(read_table(spark, path, "trajectory_csv_lines"))
    want_rows, want_trej = plain_tracks(path)
    got = sorted((r.trajectory_id, r.robot_id, r.tick, r.x_coord, r.y_coord) for r in rows.collect())
    assert got == want_rows
    assert {(r.path, r.line_no): r.reason for r in trej.collect()} == want_trej

    ivs, irej = landed.load_intervals(read_table(spark, path, "interval_csv_lines"))
    want_iv, want_irej = plain_intervals(path)
    assert sorted((r.interval_id, r.start_time, r.end_time, r.event_type) for r in ivs.collect()) == want_iv
    assert {(r.path, r.line_no): r.reason for r in irej.collect()} == want_irej


def test_reconciliation_accounts_for_every_line(spark, odd):
    for r in ingest.load_reconciliation(spark, odd).collect():
        assert r.lines == r.accepted + r.rejected + r.header_lines


def test_two_unique_keys_take_rounds(spark):
    # Made-up registry lines: the second key must not be reserved by a rejected line.
    lines = [("f.csv", i + 1, t) for i, t in enumerate(["1,A", "2,A", "2,B", "3,C", "3,D", "4,D"])]
    df = spark.createDataFrame(lines, "path STRING, line_no BIGINT, line STRING")
    acc, rej = landed.load_registry(df)
    assert sorted((r.robot_id, r.name) for r in acc.collect()) == [(1, "A"), (2, "B"), (3, "C"), (4, "D")]
    assert sorted(r.line_no for r in rej.collect()) == [2, 5]


def test_rebuild_store_counts_add_up(spark, small):
    out = {r.table_name: r for r in ingest.rebuild_store(spark, small).collect()}
    con = duckdb.connect()
    for table, src in (("robots", "robot_csv_lines"), ("trajectories", "trajectory_csv_lines"),
                       ("target_intervals", "interval_csv_lines")):
        f = os.path.join(small, f"{src}.parquet")
        n = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT path, line_no FROM read_parquet('{f}'))").fetchone()[0]
        r = out[table]
        assert r.rows_written + r.lines_rejected + r.header_lines == n


def test_position_lines_are_not_merged_into_few_tasks(spark, small):
    lines = read_table(spark, small, "trajectory_csv_lines")
    assert landed.classify_tracks(lines).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
