"""Validate landed CSV lines into table rows, accounting for every line.

Each landed table has one row per physical line: (path, line_no, line).
Rows equal in (path, line_no) are copies and count once.  A line is either
accepted, rejected with a reason, or (line 1 of an interval file) dropped
as a header.  Reasons, first failing check wins:

* ``blank``        the line is empty
* ``field_count``  not the expected number of CSV fields
* ``bad_value``    a field is not a valid number
* ``non_finite``   a coordinate is NaN
* ``duplicate``    the key was already taken by an earlier line

Everything is expressed with built-in column functions (regular
expressions, ``try_cast``), so parsing runs inside whole-stage code
generation with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.parsing import (clean_line, csv_fields, parse_decimal, parse_integer,
                                         unquote)
from fleetlens.operators.numbering import dense_number
from fleetlens.operators.partitions import spread
from fleetlens.session import cut

REJECT_COLS = ["path", "line_no", "raw", "reason"]
_TRACK_FILE = r"t([0-9]+)\.csv$"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no) with ``raw`` (BOM and trailing CR removed) and ``fields``."""
    d = lines.select("path", "line_no", "line").distinct()
    d = d.select("path", "line_no", clean_line(F.col("line")).alias("raw"))
    quoted = F.transform(csv_fields(F.col("raw")), unquote)
    return d.withColumn("fields", F.when(F.contains("raw", F.lit('"')), quoted).otherwise(F.split("raw", ",")))


def _settle(classified: DataFrame) -> DataFrame:
    """Materialise classified lines once (reliable checkpoint).

    Accepted rows, rejects and counts are all derived from the same
    classification; without this, filters on the reason would be pushed
    into the parsing projection and the parse expressions inlined many
    times over.
    """
    return cut(classified)


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def track_robot_id(path: Column) -> Column:
    """N of a path ending in t<N>.csv (leading zeros allowed), else null."""
    return F.regexp_extract(path, _TRACK_FILE, 1).try_cast("bigint")


# ---------------------------------------------------------------- registry

def classify_registry(lines: DataFrame) -> DataFrame:
    """Registry lines with reason (null when the line is a candidate), robot_id and name."""
    d = distinct_lines(lines)
    rid = parse_integer(_field(0))
    reason = (F.when(F.col("raw") == "", F.lit("blank"))
              .when(F.size("fields") != 2, F.lit("field_count"))
              .when(rid.isNull(), F.lit("bad_value")))
    return _settle(d.select("path", "line_no", "raw", reason.alias("reason"),
                            rid.alias("robot_id"), F.coalesce(_field(1), F.lit("")).alias("name")))


def first_wins(candidates: DataFrame, taken: DataFrame | None = None):
    """Accept candidates in (path, line_no) order, keeping robot_id and name unique.

    A line is rejected when its id or its name equals that of an earlier
    accepted line (or of a robot in ``taken``).  A rejected line reserves
    nothing, so the two keys cannot be de-duplicated one after the other.
    Work proceeds in rounds: the lines that come first for both their id
    and their name among the still-open lines are accepted, the open lines
    sharing an id or a name with them are rejected, and the rest go to the
    next round.  Clean data takes one round; each round is checkpointed.

    Returns (accepted, duplicates) with the candidate columns.
    """
    cols = candidates.columns
    open_ = candidates.withColumn("_o", F.struct("path", "line_no"))
    dup = []
    if taken is not None:
        ids = taken.select("robot_id").distinct()
        names = taken.select("name").distinct()
        clash = (open_.join(ids, "robot_id", "left_semi")
                 .unionByName(open_.join(names, "name", "left_semi")))
        dup.append(clash.select(*cols).distinct())
        open_ = open_.join(ids, "robot_id", "left_anti").join(names, "name", "left_anti")
    open_ = cut(open_)
    accepted = []
    while open_.limit(1).count() > 0:
        by_id = open_.groupBy("robot_id").agg(F.min("_o").alias("_oi"))
        by_name = open_.groupBy("name").agg(F.min("_o").alias("_on"))
        ranked = open_.join(by_id, "robot_id").join(by_name, "name")
        winners = ranked.where((F.col("_o") == F.col("_oi")) & (F.col("_o") == F.col("_on")))
        winners = cut(winners.select(*cols, "_o"))
        accepted.append(winners.select(*cols))
        rest = (open_.join(winners.select("robot_id"), "robot_id", "left_anti")
                .join(winners.select("name"), "name", "left_anti"))
        losers = open_.join(winners.select("_o"), "_o", "left_anti").join(
            rest.select("_o"), "_o", "left_anti")
        dup.append(losers.select(*cols))
        open_ = cut(rest)
    spark = candidates.sparkSession
    empty = spark.createDataFrame([], candidates.schema)
    acc = empty
    for a in accepted:
        acc = acc.unionByName(a)
    rej = empty
    for r in dup:
        rej = rej.unionByName(r)
    return acc, rej


def load_registry(lines: DataFrame, stored: DataFrame | None = None):
    """(accepted robots with path and line_no, rejects) from registry lines."""
    c = classify_registry(lines)
    bad = c.where(F.col("reason").isNotNull()).select(*REJECT_COLS)
    cand = c.where(F.col("reason").isNull()).select("robot_id", "name", "path", "line_no", "raw")
    acc, dup = first_wins(cand, stored)
    rejects = bad.unionByName(dup.select("path", "line_no", "raw", F.lit("duplicate").alias("reason")))
    return acc.select("robot_id", "name", "path", "line_no"), rejects


# ------------------------------------------------------------- trajectories

def classify_tracks(lines: DataFrame) -> DataFrame:
    """Position lines with reason (null when valid), robot_id, tick, x and y.

    Of valid lines for the same robot and tick, the one with the first path
    counts; the others are duplicates.
    """
    d = distinct_lines(spread(lines, "path", "line_no"))
    d = d.select("path", "line_no", "raw", F.size("fields").alias("n"),
                 parse_decimal(_field(0)).alias("x_coord"), parse_decimal(_field(1)).alias("y_coord"),
                 track_robot_id(F.col("path")).alias("robot_id"))
    x, y = F.col("x_coord"), F.col("y_coord")
    reason = (F.when(F.col("raw") == "", F.lit("blank"))
              .when(F.col("n") != 2, F.lit("field_count"))
              .when(x.isNull() | y.isNull() | F.col("robot_id").isNull(), F.lit("bad_value"))
              .when(F.isnan(x) | F.isnan(y), F.lit("non_finite")))
    d = d.select("path", "line_no", "raw", reason.alias("reason"), "robot_id",
                 F.col("line_no").alias("tick"), "x_coord", "y_coord")
    first = F.min(F.when(F.col("reason").isNull(), F.col("path"))).over(Window.partitionBy("robot_id", "tick"))
    again = F.col("reason").isNull() & (F.col("path") != F.col("first"))
    return _settle(spread(d, "robot_id", "tick").withColumn("first", first)
                   .withColumn("reason", F.when(again, F.lit("duplicate")).otherwise(F.col("reason"))).drop("first"))


def valid_tracks(lines: DataFrame):
    """(valid rows, rejects) of position lines."""
    c = classify_tracks(lines)
    return c.where(F.col("reason").isNull()).drop("reason"), c.where(F.col("reason").isNotNull()).select(*REJECT_COLS)


def load_tracks(lines: DataFrame, first_id: int = 1):
    """(trajectories rows numbered from ``first_id`` in (robot_id, path, tick) order, rejects)."""
    kept, rejects = valid_tracks(lines)
    rows = kept.select("robot_id", "path", "tick", "x_coord", "y_coord")
    numbered = dense_number(rows, ["robot_id", "path", "tick"], "_n")
    out = numbered.select((F.col("_n") + F.lit(int(first_id) - 1)).alias("trajectory_id"),
                          "robot_id", "tick", "x_coord", "y_coord", "path")
    return out, rejects


# ---------------------------------------------------------------- intervals

def classify_intervals(lines: DataFrame) -> DataFrame:
    """Interval lines with reason; line 1 of each file gets reason null and header true."""
    d = distinct_lines(lines)
    s, e = parse_integer(_field(0)), parse_integer(_field(1))
    header = F.col("line_no") == 1
    reason = (F.when(header, F.lit(None).cast("string"))
              .when(F.col("raw") == "", F.lit("blank"))
              .when(F.size("fields") != 3, F.lit("field_count"))
              .when(s.isNull() | e.isNull(), F.lit("bad_value")))
    return _settle(d.select("path", "line_no", "raw", header.alias("header"), reason.alias("reason"),
                            s.alias("start_time"), e.alias("end_time"),
                            F.coalesce(_field(2), F.lit("")).alias("event_type")))


def load_intervals(lines: DataFrame):
    """(intervals numbered 1..n in (path, line_no) order, rejects, header count frame)."""
    c = classify_intervals(lines)
    rejects = c.where(F.col("reason").isNotNull()).select(*REJECT_COLS)
    ok = c.where(F.col("reason").isNull() & ~F.col("header")).select(
        "path", "line_no", "start_time", "end_time", "event_type")
    numbered = dense_number(ok, ["path", "line_no"], "interval_id")
    return (numbered.select("interval_id", "start_time", "end_time", "event_type", "path", "line_no"),
            rejects)
