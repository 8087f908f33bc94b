"""Crowded arena runs: where the floor is congested and who is about to collide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import grid_cell, is_finite
from fleetlens.functions.ticks import SCAN_BUCKET
from fleetlens.operators import proximity as prox
from fleetlens.operators.samples import unique_samples
from fleetlens.operators.sequence import consecutive_runs, with_previous
from fleetlens.plans.common import SAMPLES_SQL, load


def arena_samples(spark: SparkSession, path: str, scan_bucket: int | None = None) -> DataFrame:
    """The clean arena samples with finite coordinates."""
    (traj,) = load(spark, path, "arena_trajectories")
    return unique_samples(traj, scan_bucket).where(is_finite(F.col("x_coord")) & is_finite(F.col("y_coord")))


def congestion_episodes(spark: SparkSession, path: str, size: float = 5.0, min_robots: int = 20,
                        scan_bucket: int = SCAN_BUCKET) -> DataFrame:
    """Spells of consecutive ticks in which one floor cell held at least ``min_robots`` robots."""
    placed = arena_samples(spark, path).select(
        grid_cell(F.col("x_coord"), size).alias("cell_x"), grid_cell(F.col("y_coord"), size).alias("cell_y"),
        "tick", "robot_id")
    cell = ["cell_x", "cell_y"]
    busy = placed.groupBy(*cell, "tick").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= int(min_robots))
    spells = consecutive_runs(busy, cell, "tick", scan_bucket, out="start_tick")
    return (placed.join(spells, [*cell, "tick"]).groupBy(*cell, "start_tick").agg(
        F.max("tick").alias("end_tick"), F.max("n").alias("peak_robots"),
        F.count_distinct("robot_id").alias("robots")).orderBy(*cell, "start_tick"))


def collision_warnings(spark: SparkSession, path: str, eps: float = 1.0, horizon: int = 5,
                       scan_bucket: int = SCAN_BUCKET) -> DataFrame:
    """Pairs not yet close that will be within ``horizon`` ticks if both keep their velocity.

    Each moving robot is placed where it will be after 0 to ``horizon`` ticks,
    and the grid join finds the pairs close at each of these times.
    """
    moves = with_previous(arena_samples(spark, path, scan_bucket), ["robot_id"], "tick",
                          ["x_coord", "y_coord"], scan_bucket).where(F.col("prev_tick") == F.col("tick") - 1)
    steps = int(horizon) + 1
    ahead = moves.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(int(horizon))))).select(
        "robot_id", (F.col("tick") * steps + F.col("j")).alias("tick"),
        *[(F.col(c) + F.col("j") * (F.col(c) - F.col(f"prev_{c}"))).alias(c) for c in ("x_coord", "y_coord")])
    # Differences count to six decimals, so the join looks a little further.
    met = prox.close_pairs(ahead, eps + 1e-6)
    for axis in ("x", "y"):
        met = met.where(F.abs(F.round(F.col(f"a_{axis}") - F.col(f"b_{axis}"), 6)) < F.lit(float(eps)))
    first = (met.groupBy(F.floor(F.col("tick") / F.lit(steps)).cast("bigint").alias("at"), "robot_a", "robot_b")
             .agg(F.min(F.pmod("tick", F.lit(steps))).cast("bigint").alias("lead_ticks")))
    return (first.where("lead_ticks > 0").select(F.col("at").alias("tick"), "robot_a", "robot_b", "lead_ticks")
            .orderBy("tick", "robot_a", "robot_b"))


ARENA_SQL = SAMPLES_SQL.replace("FROM trajectories", "FROM arena_trajectories") + """,
arena AS (SELECT * FROM samples WHERE NOT isinf(x_coord) AND NOT isinf(y_coord))"""

CONGESTION_EPISODES_SQL = ARENA_SQL + """,
placed AS (SELECT *, floor(x_coord / 5.0)::BIGINT AS cell_x, floor(y_coord / 5.0)::BIGINT AS cell_y FROM arena),
busy AS (SELECT cell_x, cell_y, tick, count(*) AS n FROM placed GROUP BY ALL HAVING count(*) >= 20),
runs AS (SELECT *, tick - row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY tick) AS run FROM busy)
SELECT cell_x, cell_y, min(tick) AS start_tick, max(tick) AS end_tick, max(n) AS peak_robots,
       count(DISTINCT robot_id) AS robots
FROM placed JOIN runs USING (cell_x, cell_y, tick) GROUP BY cell_x, cell_y, run"""

COLLISION_WARNINGS_SQL = ARENA_SQL + """,
moving AS (
  SELECT n.robot_id, n.tick, n.x_coord AS x, n.y_coord AS y, n.x_coord - p.x_coord AS vx, n.y_coord - p.y_coord AS vy
  FROM arena n JOIN arena p ON p.robot_id = n.robot_id AND p.tick = n.tick - 1),
met AS (
  SELECT a.tick, a.robot_id AS robot_a, b.robot_id AS robot_b, min(j) AS lead_ticks
  FROM moving a JOIN moving b ON a.tick = b.tick AND a.robot_id < b.robot_id, range(6) AS steps(j)
  WHERE abs(round(a.x + j * a.vx - b.x - j * b.vx, 6)) < 1 AND abs(round(a.y + j * a.vy - b.y - j * b.vy, 6)) < 1
  GROUP BY 1, 2, 3)
SELECT * FROM met WHERE lead_ticks > 0"""
