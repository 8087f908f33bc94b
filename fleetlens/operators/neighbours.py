"""The nearest other robot at the same tick.

Samples are shuffled once, by tick.  Each task then sorts the robots of its
ticks along x and lets every robot look to both sides, until the next robot is
further away along x alone than the nearest one found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ["tick", "robot_id", "x_coord", "y_coord"]


def nearest_neighbours(samples: DataFrame) -> DataFrame:
    """For every sample, the nearest other robot at its tick (ties: smallest id).

    Samples alone at their tick have no row.  Samples that already are spread
    by tick are not shuffled again.
    """
    together = F.count(F.lit(1)).over(Window.partitionBy("tick"))
    met = samples.select(*COLUMNS, together.alias("n")).where("n > 1").select(*COLUMNS)
    return met.mapInArrow(_search, "robot_id long, tick long, neighbour_id long, distance double")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tick, robot, x, y in _whole_ticks(batches):
        order = np.lexsort((x, tick))
        tick, robot = tick[order], robot[order]
        neighbour, distance = nearest(tick, robot, x[order], y[order])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (robot, tick, neighbour, distance)],
                                         ["robot_id", "tick", "neighbour_id", "distance"])


def _whole_ticks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of the batches, which are sorted by tick, cut only between ticks."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held and held[-1][0][-1] != columns[0][0]:
            yield [np.concatenate(c) for c in zip(*held)]
            held = []
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if last:
            held.append([c[:last] for c in columns])
            yield [np.concatenate(c) for c in zip(*held)]
            held = []
        held.append([c[last:] for c in columns])
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def nearest(tick: np.ndarray, robot: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest other row of its tick, as robot and distance; rows are sorted by tick and x.

    A distance between infinite coordinates is NaN and counts as the largest.
    """
    found, distance = np.full(len(tick), np.iinfo(np.int64).max), np.full(len(tick), np.nan)

    def look(rows: np.ndarray, step: int) -> np.ndarray:
        """Compare rows with those ``step`` places on; return the rows that have to look further."""
        rows = rows[(rows + step >= 0) & (rows + step < len(tick))]
        rows = rows[tick[rows] == tick[rows + step]]
        across = np.square(x[rows] - x[rows + step])
        near = ~(np.sqrt(across) > distance[rows])
        rows, across = rows[near], across[near]
        new, old, other = np.sqrt(across + np.square(y[rows] - y[rows + step])), distance[rows], robot[rows + step]
        equal = (new == old) | (np.isnan(new) & np.isnan(old))
        better = (new < old) | (np.isnan(old) & ~np.isnan(new)) | (equal & (other < found[rows]))
        found[rows[better]], distance[rows[better]] = other[better], new[better]
        return rows

    left = right = np.arange(len(tick))
    step = 1
    with np.errstate(invalid="ignore", over="ignore"):
        while len(left) or len(right):
            left, right = look(left, -step), look(right, step)
            step += 1
    return found, distance
