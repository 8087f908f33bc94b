"""Robots that travel together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.convoys import find_convoys
from fleetlens.operators.proximity import close_pairs
from fleetlens.plans.tracks import gap_filled_tracks


def convoys(spark: SparkSession, path: str, eps: float = 10.0, min_robots: int = 3, min_ticks: int = 60,
            stretch: int = 1 << 14) -> DataFrame:
    """Which groups of robots travelled together, from when to when.

    Robots are near if they are less than ``eps`` cm apart on both axes, to six
    decimals; short gaps in their logs are filled in.  A convoy is a set of
    robots that were linked by chains of near robots, which may change and pass
    through others, at each of at least ``min_ticks`` ticks in a row.
    """
    near = close_pairs(gap_filled_tracks(spark, path), eps + 1e-5)
    apart = lambda axis: F.round(F.abs(F.col(f"a_{axis}") - F.col(f"b_{axis}")), 6) < F.lit(float(eps))
    found = find_convoys(near.where(apart("x") & apart("y")), min_robots, min_ticks, stretch)
    return found.select(F.array_join(F.col("members").cast("array<string>"), ",").alias("members"), "start_tick", "end_tick",
                        F.size("members").cast("long").alias("robots")).orderBy("start_tick", "members")
