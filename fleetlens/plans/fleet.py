"""Fleet-wide views: activity per window, swarm centroid, floor occupancy,
and what lies inside each target interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import grid_cell, is_finite
from fleetlens.functions.ticks import HOUR, window_start
from fleetlens.operators.intervals import in_interval, overlapping_pairs
from fleetlens.operators.samples import sample_keys, unique_samples
from fleetlens.plans.common import SAMPLES_SQL, load


def window_activity(keys: DataFrame, w: int) -> DataFrame:
    """(window_start, robots, samples) from distinct (robot_id, tick) keys.

    Distinct robots are counted in two exact steps, (window, robot) first,
    so no distinct-count state is held per window.
    """
    k = keys.withColumn("window_start", window_start(F.col("tick"), w))
    per_robot = k.groupBy("window_start", "robot_id").agg(F.count(F.lit(1)).alias("n"))
    return per_robot.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("robots"), F.sum("n").alias("samples"))


def active_robots_per_window(spark: SparkSession, path: str, w: int = HOUR) -> DataFrame:
    """Robots logging and samples sent in each fixed window of ``w`` ticks."""
    (traj,) = load(spark, path, "trajectories")
    return window_activity(sample_keys(traj), w).orderBy("window_start")


def swarm_centroid_per_tick(spark: SparkSession, path: str) -> DataFrame:
    """Head count and centre of mass of the fleet at every tick with data."""
    (traj,) = load(spark, path, "trajectories")
    return (unique_samples(traj).groupBy("tick").agg(
        F.count(F.lit(1)).alias("robots"), F.avg("x_coord").alias("mean_x"),
        F.avg("y_coord").alias("mean_y")).orderBy("tick"))


def cells(samples: DataFrame, size: float) -> DataFrame:
    """Samples with finite coordinates, tagged with their grid cell."""
    return (samples.where(is_finite(F.col("x_coord")) & is_finite(F.col("y_coord")))
            .withColumn("cell_x", grid_cell(F.col("x_coord"), size))
            .withColumn("cell_y", grid_cell(F.col("y_coord"), size)))


def grid_occupancy(spark: SparkSession, path: str, size: float = 100.0) -> DataFrame:
    """Samples and distinct robots per square grid cell of side ``size`` cm."""
    (traj,) = load(spark, path, "trajectories")
    c = cells(unique_samples(traj), size)
    per_robot = c.groupBy("cell_x", "cell_y", "robot_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_robot.groupBy("cell_x", "cell_y").agg(
        F.sum("n").alias("samples"), F.count(F.lit(1)).alias("robots"))
        .orderBy("cell_x", "cell_y"))


def robot_cell_coverage(spark: SparkSession, path: str, size: float = 100.0) -> DataFrame:
    """Distinct grid cells each robot visited."""
    (traj,) = load(spark, path, "trajectories")
    c = cells(unique_samples(traj), size)
    per_cell = c.groupBy("robot_id", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))
    return (per_cell.groupBy("robot_id").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("samples")).orderBy("robot_id"))


def interval_sample_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Samples, robots and distinct ticks inside every target interval (0 when empty)."""
    traj, intervals = load(spark, path, "trajectories", "target_intervals")
    inside = in_interval(unique_samples(traj).select("robot_id", "tick"), intervals)
    per_robot = inside.groupBy("interval_id", "robot_id").agg(F.count(F.lit(1)).alias("n"))
    a = per_robot.groupBy("interval_id").agg(F.sum("n").alias("samples"),
                                             F.count(F.lit(1)).alias("robots"))
    t = inside.select("interval_id", "tick").distinct().groupBy("interval_id").agg(
        F.count(F.lit(1)).alias("ticks"))
    out = intervals.select("interval_id").join(a, "interval_id", "left").join(t, "interval_id", "left")
    return out.select("interval_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ("samples", "robots", "ticks")]).orderBy("interval_id")


def interval_robot_extent(spark: SparkSession, path: str) -> DataFrame:
    """Bounding box of each registered robot inside each target interval."""
    traj, robots, intervals = load(spark, path, "trajectories", "robots", "target_intervals")
    inside = in_interval(unique_samples(traj).select("robot_id", "tick", "x_coord", "y_coord"),
                         intervals)
    boxes = inside.groupBy("interval_id", "robot_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("x_coord").alias("min_x"), F.max("x_coord").alias("max_x"),
        F.min("y_coord").alias("min_y"), F.max("y_coord").alias("max_y"))
    return (boxes.join(robots, "robot_id")
            .select("interval_id", "robot_id", F.col("name").alias("robot_name"), "samples",
                    "min_x", "max_x", "min_y", "max_y")
            .orderBy("interval_id", "robot_id"))


def interval_overlaps(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of target intervals sharing ticks, with the shared range."""
    (intervals,) = load(spark, path, "target_intervals")
    return overlapping_pairs(intervals).orderBy("interval_a", "interval_b")


ACTIVE_ROBOTS_PER_WINDOW_SQL = SAMPLES_SQL + """
SELECT ((tick - 1) // 3600) * 3600 + 1 AS window_start, count(DISTINCT robot_id) AS robots,
       count(*) AS samples
FROM samples GROUP BY 1"""

SWARM_CENTROID_PER_TICK_SQL = SAMPLES_SQL + """
SELECT tick, count(*) AS robots, avg(x_coord) AS mean_x, avg(y_coord) AS mean_y
FROM samples GROUP BY tick"""

GRID_OCCUPANCY_SQL = SAMPLES_SQL + """
SELECT CAST(floor(x_coord / 100.0) AS BIGINT) AS cell_x, CAST(floor(y_coord / 100.0) AS BIGINT) AS cell_y,
       count(*) AS samples, count(DISTINCT robot_id) AS robots
FROM samples WHERE NOT isinf(x_coord) AND NOT isinf(y_coord) GROUP BY 1, 2"""

ROBOT_CELL_COVERAGE_SQL = SAMPLES_SQL + """
SELECT robot_id,
       count(DISTINCT (CAST(floor(x_coord / 100.0) AS BIGINT), CAST(floor(y_coord / 100.0) AS BIGINT))) AS cells,
       count(*) AS samples
FROM samples WHERE NOT isinf(x_coord) AND NOT isinf(y_coord) GROUP BY robot_id"""

INTERVAL_SAMPLE_COVERAGE_SQL = SAMPLES_SQL + """
SELECT i.interval_id, count(s.tick) AS samples, count(DISTINCT s.robot_id) AS robots,
       count(DISTINCT s.tick) AS ticks
FROM target_intervals i LEFT JOIN samples s ON s.tick BETWEEN i.start_time AND i.end_time
GROUP BY i.interval_id"""

INTERVAL_ROBOT_EXTENT_SQL = SAMPLES_SQL + """
SELECT i.interval_id, r.robot_id, any_value(r.name) AS robot_name, count(*) AS samples,
       min(s.x_coord) AS min_x, max(s.x_coord) AS max_x,
       min(s.y_coord) AS min_y, max(s.y_coord) AS max_y
FROM target_intervals i JOIN samples s ON s.tick BETWEEN i.start_time AND i.end_time
JOIN robots r ON r.robot_id = s.robot_id
GROUP BY i.interval_id, r.robot_id"""

INTERVAL_OVERLAPS_SQL = """
SELECT a.interval_id AS interval_a, b.interval_id AS interval_b,
       greatest(a.start_time, b.start_time) AS overlap_start,
       least(a.end_time, b.end_time) AS overlap_end,
       a.start_time = b.start_time AND a.end_time = b.end_time AS same_bounds
FROM target_intervals a JOIN target_intervals b ON a.interval_id < b.interval_id
WHERE greatest(a.start_time, b.start_time) <= least(a.end_time, b.end_time)
  AND a.start_time <= a.end_time AND b.start_time <= b.end_time"""
