"""Iterative graph jobs over close-contact edges, as rounds of joins.

Each round is an ordinary join and grouped minimum; the state table is cut
from its lineage with a reliable checkpoint after every round, and the loop
ends when a round changes nothing (an exact fixpoint, no round cap).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import cut


def both_ways(edges: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Each edge (robot_a, robot_b) as (u, v) and (v, u); the edges are computed once."""
    ends = F.array(F.struct(F.col("robot_a").alias("u"), F.col("robot_b").alias("v")),
                   F.struct(F.col("robot_b").alias("u"), F.col("robot_a").alias("v")))
    return edges.select(*key, F.inline(ends))


def earliest_reach(edges: DataFrame, source: int, t0: int) -> DataFrame:
    """Earliest tick each robot can be reached from ``source`` starting at ``t0``.

    A robot becomes reached at tick t when at t it is close to a robot
    reached at or before t; within a tick this spreads along chains.
    Returns robot_id, reached_tick.
    """
    spark = edges.sparkSession
    e = cut(both_ways(edges.where(F.col("tick") >= F.lit(int(t0))), ["tick"]))
    reached = spark.createDataFrame([(int(source), int(t0), True)], "robot_id BIGINT, reached_tick BIGINT, changed BOOLEAN")
    while True:
        # The other robots have made their offers in earlier rounds.
        asking = reached.where("changed").select(F.col("robot_id").alias("u"), F.col("reached_tick").alias("ru"))
        offer = (e.join(asking, "u")
                 .where(F.col("tick") >= F.col("ru"))
                 .groupBy(F.col("v").alias("robot_id")).agg(F.min("tick").alias("offer")))
        nxt = cut(reached.join(offer, "robot_id", "full")
                  .select("robot_id",
                          F.least("reached_tick", "offer").alias("reached_tick"),
                          F.coalesce(F.col("offer") < F.col("reached_tick"), F.col("reached_tick").isNull()).alias("changed")))
        if nxt.where("changed").limit(1).count() == 0:
            return nxt.drop("changed")
        reached = nxt
