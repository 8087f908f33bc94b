"""Closeness between robots at the same tick.

Two different robots are close at tick t when both have a sample at t and
they are strictly less than ``eps`` apart on both axes.

For one named pair the two robots' samples are joined on the tick.  For the
whole fleet the samples are joined on (tick, grid cell): a sample on one
side is copied into each cell its open eps-square touches (1 to 4 cells of
side 4*eps) that is not before its own cell, the other side sits in its own
cell, so every close pair meets exactly once and the candidate count
grows with the number of truly close pairs rather than with the square of
the robots logging at a tick.  Coordinates too large for exact cell
arithmetic (and never-close infinities) are handled by a plain tick join
over just those rare samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import is_finite, within_square
from fleetlens.functions.ticks import SCAN_BUCKET
from fleetlens.operators.sequence import consecutive_runs

# Relative widening of the grid so rounding in x / cell can never push a
# close partner outside the probed cells.
_MARGIN = 1e-6
# Coordinates up to this many eps use the grid; larger ones use the tick join.
_GRID_LIMIT = float(1 << 30)


def _cell(x, y):
    """One number for the grid cell (x, y), whose parts stay below 2**30 within the grid limit."""
    return x * F.lit(1 << 31) + y


def pair_close(samples: DataFrame, id_a, id_b, eps: float = 1.0) -> DataFrame:
    """Close ticks of robots ``id_a`` and ``id_b``: tick, a_x, a_y, b_x, b_y.

    ``id_a``/``id_b`` may be None (an unknown name); a robot is never paired
    with itself.
    """
    if id_a is None or id_b is None or id_a == id_b:
        return samples.sparkSession.createDataFrame(
            [], "tick BIGINT, a_x DOUBLE, a_y DOUBLE, b_x DOUBLE, b_y DOUBLE")
    a = samples.where(F.col("robot_id") == F.lit(id_a)).select(
        "tick", F.col("x_coord").alias("a_x"), F.col("y_coord").alias("a_y"))
    b = samples.where(F.col("robot_id") == F.lit(id_b)).select(
        "tick", F.col("x_coord").alias("b_x"), F.col("y_coord").alias("b_y"))
    return (a.join(b, "tick")
            .where(within_square(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y"), eps))
            .select("tick", "a_x", "a_y", "b_x", "b_y"))


def pair_shared(samples: DataFrame, id_a, id_b) -> DataFrame:
    """Ticks at which both robots have a sample, with both positions."""
    if id_a is None or id_b is None or id_a == id_b:
        return samples.sparkSession.createDataFrame(
            [], "tick BIGINT, a_x DOUBLE, a_y DOUBLE, b_x DOUBLE, b_y DOUBLE")
    a = samples.where(F.col("robot_id") == F.lit(id_a)).select(
        "tick", F.col("x_coord").alias("a_x"), F.col("y_coord").alias("a_y"))
    b = samples.where(F.col("robot_id") == F.lit(id_b)).select(
        "tick", F.col("x_coord").alias("b_x"), F.col("y_coord").alias("b_y"))
    return a.join(b, "tick")


def episodes(close: DataFrame, keys: Sequence[str] = (), width: int = SCAN_BUCKET) -> DataFrame:
    """Maximal runs of consecutive close ticks per ``keys``, with a's bounding box.

    ``close`` has ``keys`` + tick, a_x, a_y.  Returns ``keys`` + start_tick,
    end_tick, ticks, x_min, x_max, y_min, y_max.  The run labels come from
    the bucketed scan, so one long-lived pair is not one task; the final
    grouping is algebraic and combines map-side.
    """
    keys = list(keys)
    runs = consecutive_runs(close.select(*keys, "tick", "a_x", "a_y"), keys, "tick", width,
                            out="start_tick")
    return (runs.groupBy(*keys, "start_tick").agg(
        F.max("tick").alias("end_tick"),
        F.count(F.lit(1)).alias("ticks"),
        F.min("a_x").alias("x_min"), F.max("a_x").alias("x_max"),
        F.min("a_y").alias("y_min"), F.max("a_y").alias("y_max")))


def with_company(samples: DataFrame, eps: float) -> DataFrame:
    """Samples less than ``eps`` from another one along x at their tick.

    Of all samples at a tick, the next one along x is the nearest along x, so
    no sample of a close pair is left out.
    """
    along = Window.partitionBy("tick").orderBy("x_coord")
    x = F.col("x_coord")
    near = (x - F.lag("x_coord").over(along) < F.lit(eps)) | (F.lead("x_coord").over(along) - x < F.lit(eps))
    return samples.withColumn("_near", near).where("_near").drop("_near")


def close_pairs(samples: DataFrame, eps: float = 1.0) -> DataFrame:
    """Every close (tick, robot_a < robot_b) of the fleet, with both positions.

    Columns: tick, robot_a, robot_b, a_x, a_y, b_x, b_y.  Samples that already
    are spread by tick are shuffled again only where others are near.
    """
    eps = float(eps)
    cell = 4.0 * eps * (1.0 + _MARGIN)
    reach = eps * (1.0 + _MARGIN)
    s = with_company(samples.select("robot_id", "tick", "x_coord", "y_coord"), eps)
    small = (F.abs(F.col("x_coord")) < F.lit(_GRID_LIMIT * eps)) & \
            (F.abs(F.col("y_coord")) < F.lit(_GRID_LIMIT * eps))
    grid = s.where(small)

    def at(c, shift=0.0):
        return F.floor((F.col(c) + F.lit(shift)) / F.lit(cell)).cast("bigint")

    # A sample probes only the touched cells at or after its own cell (in
    # (x, y) order), so two samples in different cells meet exactly once.
    probe = (grid.withColumn("cx", F.explode(F.sequence(at("x_coord"), at("x_coord", reach))))
             .withColumn("cy", F.explode(F.sequence(at("y_coord", -reach), at("y_coord", reach))))
             .where((F.col("cx") > at("x_coord")) | (F.col("cy") >= at("y_coord")))
             .select("tick", _cell(F.col("cx"), F.col("cy")).alias("cell"), F.col("robot_id").alias("ra"),
                     F.col("x_coord").alias("ax"), F.col("y_coord").alias("ay")))
    # Spark's size estimate leaves out the copies and how well positions were
    # compressed, so without the hint it may broadcast far too large a side.
    home = grid.select(F.col("tick").alias("home_tick"), F.col("robot_id").alias("rb"),
                       F.col("x_coord").alias("bx"), F.col("y_coord").alias("by")).hint("merge")
    same = F.col("cell") == _cell(at("ax"), at("ay"))
    pairs = (probe.join(home, (F.col("tick") == F.col("home_tick")) & (F.col("cell") == _cell(at("bx"), at("by"))))
             .where(F.col("ra") != F.col("rb"))
             .where(~same | (F.col("ra") < F.col("rb")))
             .where(within_square(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), eps)))
    lower = F.col("ra") < F.col("rb")
    kept = pairs.select(
        "tick", F.least("ra", "rb").alias("robot_a"), F.greatest("ra", "rb").alias("robot_b"),
        F.when(lower, F.col("ax")).otherwise(F.col("bx")).alias("a_x"),
        F.when(lower, F.col("ay")).otherwise(F.col("by")).alias("a_y"),
        F.when(lower, F.col("bx")).otherwise(F.col("ax")).alias("b_x"),
        F.when(lower, F.col("by")).otherwise(F.col("ay")).alias("b_y"))
    # Rare samples outside the grid range: only each other can be close.
    edge_band = (F.abs(F.col("x_coord")) >= F.lit((_GRID_LIMIT - 4.0) * eps)) | \
                (F.abs(F.col("y_coord")) >= F.lit((_GRID_LIMIT - 4.0) * eps))
    # Infinite coordinates are never close to anything.
    far = s.where(edge_band & is_finite(F.col("x_coord")) & is_finite(F.col("y_coord")))
    fa = far.select("tick", F.col("robot_id").alias("robot_a"),
                    F.col("x_coord").alias("a_x"), F.col("y_coord").alias("a_y"),
                    small.alias("a_small"))
    fb = far.select("tick", F.col("robot_id").alias("robot_b"),
                    F.col("x_coord").alias("b_x"), F.col("y_coord").alias("b_y"),
                    small.alias("b_small"))
    extra = (fa.join(fb, "tick")
             .where(F.col("robot_a") < F.col("robot_b"))
             .where(~(F.col("a_small") & F.col("b_small")))
             .where(within_square(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y"), eps))
             .select("tick", "robot_a", "robot_b", "a_x", "a_y", "b_x", "b_y"))
    return kept.unionByName(extra)
