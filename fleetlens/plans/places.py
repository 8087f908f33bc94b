"""Places on the floor that robots use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import euclidean, is_finite
from fleetlens.operators.density import dense_places
from fleetlens.operators.samples import unique_samples
from fleetlens.plans.common import load

MINUTE = 60


def dwell_places(spark: SparkSession, path: str, eps: float = 10.0, min_robots: int = 3, max_speed: float = 0.2) -> DataFrame:
    """Places where at least ``min_robots`` robots lingered, at the same time or not, with their extent and use.

    A robot lingers in a minute in which it moved at less than ``max_speed``
    cm/s; its spot is its mean position in that minute.  Spots less than ``eps``
    cm apart on both axes are near, and places grow along chains of near spots.
    A place is named by the first robot and minute among its busy spots.
    """
    (traj,) = load(spark, path, "trajectories")
    minute = F.floor((F.col("tick") - 1) / MINUTE).alias("minute")
    samples = (unique_samples(traj).where(is_finite(F.col("x_coord")) & is_finite(F.col("y_coord")))
               .select("robot_id", minute, "tick", F.col("x_coord").alias("x"), F.col("y_coord").alias("y")))
    order = Window.partitionBy("robot_id", "minute").orderBy("tick")
    step = euclidean(F.col("x") - F.lag("x").over(order), F.col("y") - F.lag("y").over(order))
    minutes = samples.withColumn("step", step).groupBy("robot_id", "minute").agg(
        F.sum("step").alias("length"), (F.max("tick") - F.min("tick")).alias("elapsed"),
        F.avg("x").alias("x"), F.avg("y").alias("y"))
    spots = minutes.where((F.col("elapsed") > 0) & (F.col("length") / F.nullif("elapsed", F.lit(0)) < max_speed)).select(
        F.col("robot_id").alias("member"), F.col("minute").alias("id"), "x", "y")
    return dense_places(spots, eps, min_robots).select(
        F.col("member").alias("robot_id"), F.col("id").alias("minute"), "x_min", "x_max", "y_min", "y_max",
        F.col("members").alias("robots"), F.col("spots").alias("dwells")).orderBy("robot_id", "minute")
