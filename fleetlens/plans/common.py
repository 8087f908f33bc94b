"""Shared pieces of the query plans: table loading, name lookup, oracle SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import tables

# The fleet's long-running lead robot and the robot that usually escorts it;
# the named-pair analyses default to this pair.
DEFAULT_PAIR = ("Pathfinder-0000001", "Żuraw-0000008")


def robot_id_by_name(robots: DataFrame, name: str):
    """The id of the robot with exactly this name, or None.

    Names are unique, so at most one row reaches the driver.  Having the id
    as a literal lets the filter reach the Parquet scan of the samples.
    """
    rows = robots.where(F.col("name") == F.lit(name)).select("robot_id").limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"robot name {name!r} is not unique")
    return rows[0][0] if rows else None


def load(spark: SparkSession, path: str, *names: str) -> list[DataFrame]:
    return [tables.read_table(spark, path, n) for n in names]


# SQL (DuckDB dialect) for the clean samples, written with a window rather
# than a grouped choice so the oracles check the Spark plans independently.
SAMPLES_SQL = """
WITH samples AS (
  SELECT trajectory_id, robot_id, tick, x_coord, y_coord
  FROM trajectories
  WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL
    AND NOT isnan(x_coord) AND NOT isnan(y_coord)
  QUALIFY row_number() OVER (PARTITION BY robot_id, tick ORDER BY trajectory_id) = 1
)"""

# Segments between successive samples of a robot, in DuckDB SQL.
SEGMENTS_SQL = SAMPLES_SQL + """,
segs AS (
  SELECT robot_id, tick,
         lag(tick) OVER w AS prev_tick,
         x_coord, y_coord,
         lag(x_coord) OVER w AS prev_x, lag(y_coord) OVER w AS prev_y
  FROM samples
  WINDOW w AS (PARTITION BY robot_id ORDER BY tick)
),
segments AS (
  SELECT robot_id, prev_tick, tick,
         sqrt(pow(x_coord - prev_x, 2) + pow(y_coord - prev_y, 2)) AS distance,
         tick - prev_tick AS elapsed
  FROM segs WHERE prev_tick IS NOT NULL
)"""
