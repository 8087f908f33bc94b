"""Density clustering of places on the floor.

Two spots are near if they are less than ``eps`` apart on both axes.  On a grid
with cells of that size, all spots of one cell are near each other, so a crowded
cell needs no comparison inside.  Across a border only the outermost spots
matter: for each corner of a cell, those with no other spot nearer to that
corner on both axes.  So a place where millions of spots lie together costs no
more comparisons than its outline has spots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import grid_cell, within_square
from fleetlens.operators.components import connected_components
from fleetlens.session import cut

CELL = ["cell_x", "cell_y"]
#: For each corner of a cell, as signs of x and y, the cells that see its spots from there, by their offset.
VIEWS = {(1, 1): [(-1, 0), (0, -1), (-1, -1)], (-1, -1): [(1, 0), (0, 1), (1, 1)], (1, -1): [(-1, 1)], (-1, 1): [(1, -1)]}


def _outlines(spots: DataFrame, keys: list[str]) -> DataFrame:
    """The outermost spots (``out_x``, ``out_y``) of each cell and ``keys``, in every neighbouring cell that sees them.

    ``from_x`` and ``from_y`` is the cell in which a spot lies.
    """
    cells = lambda seen: F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in seen])
    corners = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), cells(seen).alias("seen"))
                                  for (a, b), seen in VIEWS.items()]))
    rows = (spots.select(*CELL, *keys, "x", "y").distinct().select("*", corners.alias("c"))
            .select(*CELL, *keys, "x", "y", "c.*", (F.col("c.a") * F.col("x")).alias("across"),
                    (F.col("c.b") * F.col("y")).alias("up")))
    before = Window.partitionBy(*CELL, *keys, "a", "b").orderBy("across", "up").rowsBetween(Window.unboundedPreceding, -1)
    outer = rows.withColumn("lowest", F.min("up").over(before)).where(F.col("lowest").isNull() | (F.col("up") < F.col("lowest")))
    return outer.select(*keys, F.col("cell_x").alias("from_x"), F.col("cell_y").alias("from_y"), F.col("x").alias("out_x"),
                        F.col("y").alias("out_y"), F.explode("seen").alias("s")).select(
        "*", (F.col("from_x") + F.col("s.i")).alias("cell_x"), (F.col("from_y") + F.col("s.j")).alias("cell_y")).drop("s")


def dense_places(spots: DataFrame, eps: float, min_members: int) -> DataFrame:
    """Places where spots of at least ``min_members`` members lie near each other.

    ``spots`` has ``member``, ``id`` (unique for a member), ``x`` and ``y``.  A
    spot is busy if spots of enough members are near it, its own included.
    Chains of near busy spots form a place, and spots near one of them belong to
    it, perhaps to several places.  Returns the smallest ``member`` and ``id`` among
    a place's busy spots, its bounds, and the numbers of its members and spots.
    """
    near = within_square(F.col("x"), F.col("y"), F.col("out_x"), F.col("out_y"), eps)
    # Equal spots of one member are one row from here on.
    spots = cut(spots.groupBy("member", "x", "y").agg(F.min("id").alias("id"), F.count("*").alias("spots"))
                .select("*", grid_cell(F.col("x"), eps).alias("cell_x"), grid_cell(F.col("y"), eps).alias("cell_y")))
    inside = spots.groupBy(*CELL).agg(F.count_distinct("member").alias("inside"))
    sized = spots.join(inside, CELL)
    # In a cell with too few members, look for others across its borders.
    sparse = sized.where(F.col("inside") < min_members)
    others = _outlines(spots.withColumn("other", F.col("member")), ["other"])
    own = spots.select(*CELL, F.col("member").alias("other")).distinct()
    met = (sparse.join(others, CELL).where(near).select("member", "x", "y", "other")
           .unionByName(sparse.join(own, CELL).select("member", "x", "y", "other")))
    crowded = met.groupBy("member", "x", "y").agg(F.count_distinct("other").alias("n")).where(F.col("n") >= min_members)
    found = sized.join(crowded, ["member", "x", "y"], "left")
    spots = cut(found.select(*spots.columns, ((F.col("inside") >= min_members) | F.col("n").isNotNull()).alias("busy")))

    busy = spots.where("busy")
    outlines = cut(_outlines(busy, []))
    here, there = F.struct(*CELL), F.struct(F.col("from_x").alias("cell_x"), F.col("from_y").alias("cell_y"))
    outer = outlines.select(F.col("from_x").alias("cell_x"), F.col("from_y").alias("cell_y"), F.col("out_x").alias("x"),
                            F.col("out_y").alias("y")).distinct()
    links = outer.join(outlines, CELL).where(near).select(here.alias("a"), there.alias("b")).distinct()
    joined = connected_components(links)
    places = cut(busy.select(here.alias("node")).distinct().join(joined, "node", "left")
                 .select("node.*", F.coalesce("component", "node").alias("place")))

    beside = (spots.where("not busy").join(outlines, CELL).where(near)
              .select(*spots.columns, there.alias("at")).join(places.select(here.alias("at"), "place"), "at").drop("at"))
    members = spots.join(places, CELL).unionByName(beside).distinct()
    first = F.min(F.when(F.col("busy"), F.struct("member", "id"))).alias("first")
    return members.groupBy("place").agg(
        first, *_bounds("x"), *_bounds("y"), F.count_distinct("member").alias("members"), F.sum("spots").alias("spots")
    ).select("first.*", "x_min", "x_max", "y_min", "y_max", "members", "spots")


def _bounds(axis: str) -> list[Column]:
    return [F.min(axis).alias(f"{axis}_min"), F.max(axis).alias(f"{axis}_max")]
