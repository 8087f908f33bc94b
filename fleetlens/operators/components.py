"""Connected components of an edge table, by alternating star contractions.

Each round first hangs every node's larger neighbours on the node's smallest
neighbour, then does the same with its smaller neighbours.  Paths shrink
geometrically, so even long chains end after a few rounds, and the edge
table never grows beyond the given edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import cut


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has the columns ``a`` and ``b`` in either direction, and the
    columns ``keys``, which separate independent graphs.  Returns ``keys``,
    ``node`` and ``component``, one row per node that is not itself the
    smallest of its component.  Nodes without edges have no row either.
    """
    keys = list(keys)
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    state = cut(edges.where(F.col("a") != F.col("b")).select(*keys, high, low).distinct())
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64(*state.columns).cast("decimal(38,0)"))).first()
        if mark == seen:
            return state.select(*keys, F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        state = cut(_hang_smaller(_hang_larger(state, keys), keys))


def _hang_larger(edges: DataFrame, keys: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
    root = both.groupBy(*keys, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(root, [*keys, "u"])
            .select(*keys, F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _hang_smaller(edges: DataFrame, keys: list[str]) -> DataFrame:
    root = edges.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    moved = (edges.join(root, [*keys, "u"]).where(F.col("v") != F.col("m"))
             .select(*keys, F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(root.select(*keys, "u", F.col("m").alias("v"))).distinct()
