"""Planar geometry on position columns (centimetres)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_position(x: str = "x_coord", y: str = "y_coord") -> Column:
    """Both coordinates present and not NaN; infinities count as valid."""
    return (F.col(x).isNotNull() & F.col(y).isNotNull()
            & ~F.isnan(F.col(x)) & ~F.isnan(F.col(y)))


def euclidean(dx: Column, dy: Column) -> Column:
    """Length of the step (dx, dy): sqrt(dx^2 + dy^2)."""
    return F.sqrt(F.pow(dx, 2) + F.pow(dy, 2))


def within_square(ax: Column, ay: Column, bx: Column, by: Column, eps: float) -> Column:
    """Closeness test: strictly less than eps apart on both axes (a square, not a circle)."""
    return (F.abs(ax - bx) < F.lit(eps)) & (F.abs(ay - by) < F.lit(eps))


def grid_cell(c: Column, size: float) -> Column:
    """Index of the square grid cell of side ``size`` holding coordinate ``c``."""
    return F.floor(c / F.lit(float(size))).cast("bigint")


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
