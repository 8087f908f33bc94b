"""Cheap fleet-scale estimates: sketches and approximate quantiles.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``),
which combine map-side and are exact for small counts.  Quantiles use
``percentile_approx`` (a mergeable Greenwald-Khanna summary) with a rank
error far below the reporting tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.ticks import DAY, SCAN_BUCKET, window_start
from fleetlens.operators import proximity as prox
from fleetlens.operators.samples import unique_samples, valid_rows
from fleetlens.operators.segments import segments_of
from fleetlens.plans.common import SAMPLES_SQL, SEGMENTS_SQL, load
from fleetlens.plans.fleet import cells

# log2 of the HLL register count: about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000


def approx_distinct(c) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def approx_active_robots_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct robots logging per day-long window."""
    (traj,) = load(spark, path, "trajectories")
    # A sketch takes each robot once however often it occurs, so copies need no removal.
    k = valid_rows(traj).withColumn("window_start", window_start(F.col("tick"), DAY))
    return (k.groupBy("window_start").agg(approx_distinct(F.col("robot_id")).alias("robots"))
            .orderBy("window_start"))


def approx_step_speed_quantiles(spark: SparkSession, path: str,
                                scan_bucket: int = SCAN_BUCKET) -> DataFrame:
    """Median, 90th and 99th percentile of each robot's step speeds."""
    (traj,) = load(spark, path, "trajectories")
    s = segments_of(unique_samples(traj, scan_bucket=scan_bucket), scan_bucket)
    speed = F.col("distance") / F.col("elapsed")
    q = F.percentile_approx(speed, [0.5, 0.9, 0.99], ACCURACY)
    return (s.groupBy("robot_id").agg(F.count(F.lit(1)).alias("segments"), q.alias("q"))
            .select("robot_id", "segments", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy("robot_id"))


def approx_robust_extent(spark: SparkSession, path: str) -> DataFrame:
    """Each registered robot's 1st and 99th percentile of x and y."""
    traj, robots = load(spark, path, "trajectories", "robots")
    s = unique_samples(traj).join(robots.select("robot_id"), "robot_id", "left_semi")
    qx = F.percentile_approx("x_coord", [0.01, 0.99], ACCURACY)
    qy = F.percentile_approx("y_coord", [0.01, 0.99], ACCURACY)
    return (s.groupBy("robot_id").agg(F.count(F.lit(1)).alias("samples"), qx.alias("qx"),
                                      qy.alias("qy"))
            .select("robot_id", "samples", F.col("qx")[0].alias("x_p01"),
                    F.col("qx")[1].alias("x_p99"), F.col("qy")[0].alias("y_p01"),
                    F.col("qy")[1].alias("y_p99"))
            .orderBy("robot_id"))


def approx_top_cells(spark: SparkSession, path: str, k: int = 20, size: float = 100.0) -> DataFrame:
    """The ``k`` busiest grid cells in one pass over the samples.

    Cell counts are combined map-side, so the shuffle carries one partial
    count per cell and task; the top k are taken without a global sort.
    The counts are exact, well inside the allowed error.
    """
    (traj,) = load(spark, path, "trajectories")
    c = cells(unique_samples(traj), size)
    counts = c.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("samples"))
    return counts.orderBy(F.col("samples").desc(), "cell_x", "cell_y").limit(int(k))


def approx_close_ticks_total(spark: SparkSession, path: str, eps: float = 1.0) -> DataFrame:
    """Fleet-wide close (tick, pair) count and an estimate of the distinct close pairs.

    The grid join emits candidate pairs only near each other; they are
    counted and sketched in the same aggregation, never materialised.
    """
    (traj,) = load(spark, path, "trajectories")
    close = prox.close_pairs(unique_samples(traj), eps)
    agg = close.agg(F.count(F.lit(1)).alias("close_pair_ticks"),
                    F.hll_sketch_agg(F.xxhash64("robot_a", "robot_b"), HLL_LG_K).alias("s"))
    return agg.select("close_pair_ticks",
                      F.when(F.col("close_pair_ticks") == 0, F.lit(0))
                      .otherwise(F.hll_sketch_estimate("s")).cast("bigint").alias("pairs"))


APPROX_ACTIVE_ROBOTS_PER_DAY_SQL = SAMPLES_SQL + """
SELECT ((tick - 1) // 86400) * 86400 + 1 AS window_start, count(DISTINCT robot_id) AS robots
FROM samples GROUP BY 1"""

# Exact quantiles at rank ceil(q * n), which the estimates must be near.
APPROX_STEP_SPEED_QUANTILES_SQL = SEGMENTS_SQL + """
SELECT robot_id, count(*) AS segments,
       quantile_disc(distance / elapsed, 0.5) AS p50,
       quantile_disc(distance / elapsed, 0.9) AS p90,
       quantile_disc(distance / elapsed, 0.99) AS p99
FROM segments GROUP BY robot_id"""

APPROX_ROBUST_EXTENT_SQL = SAMPLES_SQL + """
SELECT s.robot_id, count(*) AS samples,
       quantile_disc(x_coord, 0.01) AS x_p01, quantile_disc(x_coord, 0.99) AS x_p99,
       quantile_disc(y_coord, 0.01) AS y_p01, quantile_disc(y_coord, 0.99) AS y_p99
FROM samples s JOIN robots r ON r.robot_id = s.robot_id GROUP BY s.robot_id"""

APPROX_TOP_CELLS_SQL = SAMPLES_SQL + """
SELECT CAST(floor(x_coord / 100.0) AS BIGINT) AS cell_x, CAST(floor(y_coord / 100.0) AS BIGINT) AS cell_y,
       count(*) AS samples
FROM samples WHERE NOT isinf(x_coord) AND NOT isinf(y_coord)
GROUP BY 1, 2 ORDER BY samples DESC, cell_x, cell_y LIMIT 20"""

APPROX_CLOSE_TICKS_TOTAL_SQL = SAMPLES_SQL + """,
close AS (
  SELECT a.tick, a.robot_id AS robot_a, b.robot_id AS robot_b
  FROM samples a JOIN samples b ON a.tick = b.tick AND a.robot_id < b.robot_id
  WHERE abs(a.x_coord - b.x_coord) < 1.0 AND abs(a.y_coord - b.y_coord) < 1.0)
SELECT count(*) AS close_pair_ticks, count(DISTINCT (robot_a, robot_b)) AS pairs FROM close"""
