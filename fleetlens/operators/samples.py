"""The clean sample set every analysis reads.

A stored row is a *sample* when both coordinates are present and not NaN.
Of the rows sharing (robot_id, tick) only the one with the smallest
trajectory_id counts, once; rows equal in trajectory_id are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geometry import is_valid_position
from fleetlens.functions.ticks import bucket
from fleetlens.operators.partitions import spread

KEY = ["robot_id", "tick"]


def valid_rows(traj: DataFrame) -> DataFrame:
    return traj.where(is_valid_position())


def unique_samples(traj: DataFrame, scan_bucket: int | None = None) -> DataFrame:
    """One valid row per (robot_id, tick): the first stored one wins.

    Invalid rows are dropped *before* choosing, so they never hold a key
    against a later valid row.  The choice is a grouped ``min_by``: a hash
    aggregate with map-side combining, no sort.

    With ``scan_bucket`` the result also carries ``bucket = tick div
    scan_bucket`` and is hash-partitioned by (robot_id, bucket), the layout
    the ordered scans in :mod:`fleetlens.operators.sequence` need, so the
    de-duplication and the scan share one shuffle.  A robot's history is then
    spread over many tasks instead of one.
    """
    rows = valid_rows(traj).select("trajectory_id", "robot_id", "tick", "x_coord", "y_coord")
    keys = list(KEY)
    if scan_bucket:
        rows = rows.withColumn("bucket", bucket(F.col("tick"), scan_bucket))
        rows = spread(rows, "robot_id", "bucket")
        keys = ["robot_id", "bucket", "tick"]
    out = rows.groupBy(*keys).agg(
        F.min("trajectory_id").alias("trajectory_id"),
        F.min_by("x_coord", "trajectory_id").alias("x_coord"),
        F.min_by("y_coord", "trajectory_id").alias("y_coord"),
    )
    cols = ["trajectory_id", "robot_id", "tick", "x_coord", "y_coord"]
    if scan_bucket:
        cols.append("bucket")
    return out.select(*cols)


def sample_keys(traj: DataFrame) -> DataFrame:
    """Distinct (robot_id, tick) holding a sample; coordinates are not needed."""
    return valid_rows(traj).select(*KEY).distinct()
