"""Segments: the step between two successive samples of one robot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geometry import euclidean
from fleetlens.functions.ticks import SCAN_BUCKET
from fleetlens.operators.samples import unique_samples
from fleetlens.operators.sequence import with_previous


def segments_of(samples: DataFrame, width: int = SCAN_BUCKET) -> DataFrame:
    """One row per segment of clean samples (robot_id, tick, x_coord, y_coord).

    Columns: robot_id, prev_tick, tick, distance, elapsed, bucket, plus the
    end positions prev_x, prev_y, x_coord, y_coord.  A segment bridges
    missing ticks; a robot's first sample starts none.
    """
    prev = with_previous(samples.select("robot_id", "tick", "x_coord", "y_coord",
                                        *(["bucket"] if "bucket" in samples.columns else [])),
                         ["robot_id"], "tick", ["x_coord", "y_coord"], width)
    return (prev.where(F.col("prev_tick").isNotNull())
            .select("robot_id", "bucket", "prev_tick", "tick",
                    F.col("prev_x_coord").alias("prev_x"), F.col("prev_y_coord").alias("prev_y"),
                    "x_coord", "y_coord",
                    euclidean(F.col("x_coord") - F.col("prev_x_coord"),
                              F.col("y_coord") - F.col("prev_y_coord")).alias("distance"),
                    (F.col("tick") - F.col("prev_tick")).alias("elapsed")))


def segments(traj: DataFrame, width: int = SCAN_BUCKET) -> DataFrame:
    """Segments straight from the stored trajectories table.

    De-duplication and the ordered scan share one shuffle on
    (robot_id, tick bucket).
    """
    return segments_of(unique_samples(traj, scan_bucket=width), width)
