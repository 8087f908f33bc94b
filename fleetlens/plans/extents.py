"""How far each robot ranged: bounding boxes of its samples.

The samples are aggregated per robot_id first (partial aggregation on the
map side), and only the per-robot result is joined to the registry, so the
join sees one row per robot instead of one per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.samples import unique_samples
from fleetlens.plans.common import SAMPLES_SQL, load


def robot_boxes(samples: DataFrame) -> DataFrame:
    return samples.groupBy("robot_id").agg(
        F.max("x_coord").alias("max_x"), F.min("x_coord").alias("min_x"),
        F.max("y_coord").alias("max_y"), F.min("y_coord").alias("min_y"),
        F.count(F.lit(1)).alias("samples"))


def extent(traj: DataFrame, robots: DataFrame) -> DataFrame:
    """Per registered robot with samples: robot_id, robot_name, max/min x and y, samples."""
    boxes = robot_boxes(unique_samples(traj))
    return (boxes.join(robots, "robot_id")
            .select("robot_id", F.col("name").alias("robot_name"), "max_x", "min_x",
                    "max_y", "min_y", "samples"))


def x_extent(spark: SparkSession, path: str) -> DataFrame:
    """Largest and smallest x each registered robot reached, by name."""
    traj, robots = load(spark, path, "trajectories", "robots")
    return (extent(traj, robots)
            .select("robot_name", F.col("max_x").alias("max_x_reached"),
                    F.col("min_x").alias("min_x_reached"))
            .orderBy("robot_name"))


def y_extent(spark: SparkSession, path: str) -> DataFrame:
    """Largest and smallest y each registered robot reached, by name."""
    traj, robots = load(spark, path, "trajectories", "robots")
    return (extent(traj, robots)
            .select("robot_name", F.col("max_y").alias("max_y_reached"),
                    F.col("min_y").alias("min_y_reached"))
            .orderBy("robot_name"))


def robot_extent(spark: SparkSession, path: str) -> DataFrame:
    """Both axes' bounds and the sample count of every registered robot, in one pass."""
    traj, robots = load(spark, path, "trajectories", "robots")
    return extent(traj, robots).orderBy("robot_id")


X_EXTENT_SQL = SAMPLES_SQL + """
SELECT r.name AS robot_name, max(s.x_coord) AS max_x_reached, min(s.x_coord) AS min_x_reached
FROM samples s JOIN robots r ON r.robot_id = s.robot_id
GROUP BY r.name ORDER BY r.name"""

Y_EXTENT_SQL = SAMPLES_SQL + """
SELECT r.name AS robot_name, max(s.y_coord) AS max_y_reached, min(s.y_coord) AS min_y_reached
FROM samples s JOIN robots r ON r.robot_id = s.robot_id
GROUP BY r.name ORDER BY r.name"""

ROBOT_EXTENT_SQL = SAMPLES_SQL + """
SELECT r.robot_id, any_value(r.name) AS robot_name,
       max(s.x_coord) AS max_x, min(s.x_coord) AS min_x,
       max(s.y_coord) AS max_y, min(s.y_coord) AS min_y, count(*) AS samples
FROM samples s JOIN robots r ON r.robot_id = s.robot_id
GROUP BY r.robot_id ORDER BY r.robot_id"""
