"""Loader and report edge cases on small made-up landed lines."""

from __future__ import annotations

import os
import tempfile
from fleetlens.sources import landed


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path STRING, line_no BIGINT, line STRING")


def test_registry_edge_lines(spark):
    # Made-up registry file with BOM, CRLF, quoting, spaces and bad ids.
    rows = [("r.csv", 1, "﻿6,\"a,b\"\r"), ("r.csv", 2, "7,\"a\"\"b\"\r"), ("r.csv", 3, "8,\r"),
            ("r.csv", 4, "9, z \r"), ("r.csv", 5, "17.0,x"), ("r.csv", 6, " "),
            ("r.csv", 7, "x123,y"), ("r.csv", 8, " 10 ,padded"), ("r.csv", 8, " 10 ,padded"),
            ("r.csv", 9, "")]
    acc, rej = landed.load_registry(_lines(spark, rows))
    names = {r.robot_id: r.name for r in acc.collect()}
    assert names == {6: "a,b", 7: 'a"b', 8: "", 9: " z ", 10: "padded"}
    reasons = {r.line_no: r.reason for r in rej.collect()}
    assert reasons == {5: "bad_value", 6: "field_count", 7: "bad_value", 9: "blank"}


def test_track_header_uses_a_tick_and_bad_numbers(spark):
    rows = [("landing/t3.csv", 1, "x,y"), ("landing/t3.csv", 2, "1,2"), ("landing/t3.csv", 3, "1d,2"),
            ("landing/t3.csv", 4, "inf,-Infinity"), ("landing/t3.csv", 5, "nan,1"),
            ("landing/t3.csv", 6, "\"1.5\", 2.5"), ("landing/t3.csv", 7, "1,2,"),
            ("landing/t03.csv", 2, "9,9"), ("landing/t03.csv", 8, "4,4")]
    kept, rej = landed.valid_tracks(_lines(spark, rows))
    got = sorted((r.robot_id, r.tick, r.path, r.x_coord, r.y_coord) for r in kept.collect())
    assert got == [(3, 2, "landing/t03.csv", 9.0, 9.0), (3, 4, "landing/t3.csv", float("inf"), float("-inf")),
                   (3, 6, "landing/t3.csv", 1.5, 2.5), (3, 8, "landing/t03.csv", 4.0, 4.0)]
    reasons = {(r.path, r.line_no): r.reason for r in rej.collect()}
    assert reasons == {("landing/t3.csv", 1): "bad_value", ("landing/t3.csv", 3): "bad_value",
                       ("landing/t3.csv", 5): "non_finite", ("landing/t3.csv", 7): "field_count",
                       ("landing/t3.csv", 2): "duplicate"}


def test_interval_files_drop_line_one(spark):
    rows = [("a.csv", 1, "start_time,end_time,event_type"), ("a.csv", 2, "5,9,x"),
            ("a.csv", 3, "4500.0,9,bad"), ("a.csv", 4, " 7 , 8 ,\"p, q\""),
            ("b.csv", 1, "1,2,lost"), ("b.csv", 2, "3,1,")]
    ivs, rej = landed.load_intervals(_lines(spark, rows))
    got = [(r.interval_id, r.start_time, r.end_time, r.event_type)
           for r in ivs.orderBy("interval_id").collect()]
    assert got == [(1, 5, 9, "x"), (2, 7, 8, "p, q"), (3, 3, 1, "")]
    assert {r.line_no: r.reason for r in rej.collect()} == {3: "bad_value"}


def test_resend_conflicts_with_three_positions(spark):
    from fleetlens.plans import audit
    folder = tempfile.mkdtemp(prefix="fleetlens-resend-")
    # Made-up re-sends: three positions at (1, 5), two at (1, 6), a NaN and a copy.
    traj = [(1, 1, 5, 0.0, 0.0), (2, 1, 5, 3.0, 4.0), (3, 1, 5, 1.0, 1.0), (3, 1, 5, 1.0, 1.0),
            (4, 1, 6, 0.0, 0.0), (5, 1, 6, -6.0, 8.0), (6, 1, 7, float("nan"), 0.0), (7, 1, 7, 2.0, 2.0),
            (8, 1, 8, 1.0, 1.0)]
    spark.createDataFrame(traj, "trajectory_id BIGINT, robot_id BIGINT, tick BIGINT, x_coord DOUBLE, "
                                "y_coord DOUBLE").write.parquet(os.path.join(folder, "trajectories.parquet"))
    got = {r.tick: (r.versions, r.kept_id, r.max_shift) for r in audit.resend_conflicts(spark, folder).collect()}
    assert got == {5: (3, 1, 5.0), 6: (2, 4, 10.0), 7: (2, 7, 0.0)}
