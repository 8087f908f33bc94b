"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Unit vectors are projected on many random directions.  The projections of two
vectors at the smallest cosine that counts differ by a known normal variable,
whatever the data.  In a band of a few directions two vectors collide if each
lies in the window around the other in all of them.  Colliding bands are counted
for each pair, and the pairs that reach the count which true links reach with
the wanted recall are verified on the whole vectors.

Windows are found by sorting projections into cells of a window's width, which
a window overlaps in two at most.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import comb, erf, floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import materialise, read_table
from fleetlens.operators.components import connected_components

BANDS, DIRECTIONS = 8, 4
#: Half the width of a window, in units of the largest distance that counts.
REACH = 1.5


def needed_collisions(recall: float) -> int:
    """The largest number of colliding bands that a link at the limit reaches with probability ``recall``."""
    p = erf(REACH / sqrt(2)) ** DIRECTIONS
    reached = lambda least: sum(comb(BANDS, i) * p**i * (1 - p) ** (BANDS - i) for i in range(least, BANDS + 1))
    return max([1, *(n for n in range(1, BANDS + 1) if reached(n) >= recall)])


def _dot(a: Column, b: Column) -> Column:
    product_ = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(product_, F.lit(0.0), lambda total, x: total + x)


def _cells(vectors: DataFrame, distance: float, seed: int) -> DataFrame:
    """Each vector's projections, once for its own cell in each band and once for every cell its window meets."""
    half = REACH * distance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = np.array(list(product((-1, 1), repeat=DIRECTIONS)))
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                ids, rows = batch.column(0).to_numpy(), batch.column(1).to_pylist()
                sizes = np.array([len(x) for x in rows])
                for size in np.unique(sizes):
                    mine = np.flatnonzero(sizes == size)
                    x = np.array([rows[i] for i in mine], float)
                    x /= np.abs(x).max(axis=1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    directions = np.random.default_rng([seed, size]).standard_normal((size, BANDS * DIRECTIONS))
                    p = (x @ directions).reshape(len(x), BANDS, 1, DIRECTIONS)
                    own = np.floor(p / (2 * half))
                    met = np.floor((p + probes * half) / (2 * half))
                    cells = np.concatenate([own, met], axis=2).astype(np.int64)
                    n = cells.shape[2]
                    band = np.broadcast_to(np.arange(BANDS)[None, :, None], cells.shape[:3])
                    key = (cells & 0x3FFF) @ (1 << 14 * np.arange(DIRECTIONS, dtype=np.int64))
                    values = np.broadcast_to(p, cells.shape).reshape(-1, DIRECTIONS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[mine], BANDS * n)), pa.array(np.full(key.size, size, np.int32)),
                         pa.array(band.reshape(-1).astype(np.int32)), pa.array(key.reshape(-1)),
                         pa.array(np.tile(np.arange(n) > 0, len(x) * BANDS)), *(pa.array(v) for v in values.T.copy())],
                        ["id", "size", "band", "cell", "probe", *(f"p{i}" for i in range(DIRECTIONS))])

    labelled = vectors.select("id", "vector")
    columns = ", ".join(f"p{i} double" for i in range(DIRECTIONS))
    return labelled.mapInArrow(project, f"id long, size int, band int, cell long, probe boolean, {columns}")


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.98, recall: float = 0.98, seed: int = 7) -> DataFrame:
    """Pairs ``a < b`` of ``id`` with equal ``label`` whose cosine is at least ``least_cosine``.

    ``vectors`` has distinct ``id``, ``label`` and ``vector``.  No pair below the
    limit is returned; each one at or above it is found with probability
    ``recall`` or more.
    """
    distance = sqrt(2 - 2 * least_cosine)
    cells = materialise(_cells(vectors, distance, seed).join(vectors.select("id", "label"), "id"), "cells")
    near = [F.abs(F.col(f"a.p{i}") - F.col(f"b.p{i}")) <= REACH * distance for i in range(DIRECTIONS)]
    a, b = cells.where("probe").alias("a"), cells.where("not probe").alias("b")
    same = [F.col(f"a.{x}") == F.col(f"b.{x}") for x in ("label", "size", "band", "cell")]
    condition = F.col("a.id") < F.col("b.id")
    for x in same + near:
        condition = condition & x
    met = (a.join(b, condition).groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).count()
           .where(F.col("count") >= needed_collisions(recall)).select("a", "b"))
    pairs = (met.join(vectors.select(F.col("id").alias("a"), F.col("vector").alias("va")), "a")
             .join(vectors.select(F.col("id").alias("b"), F.col("vector").alias("vb")), "b"))
    cosine = _dot(F.col("va"), F.col("vb")) / (F.sqrt(_dot(F.col("va"), F.col("va"))) * F.sqrt(_dot(F.col("vb"), F.col("vb"))))
    return pairs.where(cosine >= least_cosine).select("a", "b")


def vector_groups(rows: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """``id``, ``n_links`` and ``component`` for each row of ``id``, ``vector`` and ``label``.

    ``n_links`` counts the other rows linked directly, copies included;
    ``component`` is the smallest id reachable over links.  Rows without a
    label, and vectors that are null, empty, zero or hold a null or non-finite
    component, link with nothing.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.coalesce(~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0), F.lit(False)))
    marked = rows.select("id", "label", "vector", usable.alias("usable"))
    distinct = materialise(marked.where("usable").groupBy("label", "vector")
                           .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    links = materialise(linked_vectors(distinct, least_cosine), "vector-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = (both.join(distinct.select(F.col("id").alias("b"), "copies"), "b")
              .groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others")))
    roots = connected_components(links).withColumnRenamed("node", "id")
    known = (distinct.join(counts, "id", "left").join(roots, "id", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    alone = marked.where(~F.col("usable")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return (marked.where("usable").select("id", "label", "vector").join(known, ["label", "vector"])
            .select("id", "n_links", "component").unionByName(alone))


def embedding_groups(spark: SparkSession, tables_path: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding, and whether it stands for its group."""
    rows = read_table(spark, tables_path, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), "label")
    return vector_groups(rows).select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                                      (F.col("id") == F.col("component")).alias("kept"))
