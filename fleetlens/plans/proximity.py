"""When, where and for how long two named robots were close.

Close means strictly less than ``eps`` apart on both axes at the same tick
(a square, not a circle); nothing is interpolated.  Names are matched
exactly.  The two robot ids are looked up first, so the samples scan reads
only those two robots (the filter is pushed into Parquet), and the pair is
joined on the tick.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import euclidean
from fleetlens.functions.ticks import SCAN_BUCKET
from fleetlens.operators import proximity as prox
from fleetlens.operators.samples import unique_samples
from fleetlens.plans.common import DEFAULT_PAIR, SAMPLES_SQL, load, robot_id_by_name

A, B = DEFAULT_PAIR

# A few listed pairs for the many-pairs job: the default pair both ways,
# a second escort pair, and a pair naming no robot.
DEFAULT_PAIR_LIST = (
    (A, B), (B, A), ("Şimşek-0000014", "Jasper-0000018"), (A, "No-Such-Robot"),
)


def _pair_samples(spark: SparkSession, path: str, a: str, b: str):
    traj, robots = load(spark, path, "trajectories", "robots")
    ida, idb = robot_id_by_name(robots, a), robot_id_by_name(robots, b)
    ids = [i for i in (ida, idb) if i is not None]
    samples = unique_samples(traj.where(F.col("robot_id").isin(ids)) if ids else traj.limit(0))
    return samples, ida, idb


def close_ticks(spark: SparkSession, path: str, a: str, b: str, eps: float) -> DataFrame:
    samples, ida, idb = _pair_samples(spark, path, a, b)
    return prox.pair_close(samples, ida, idb, eps)


def close_samples(spark: SparkSession, path: str, a: str = A, b: str = B,
                  eps: float = 1.0) -> DataFrame:
    """Ticks at which robots ``a`` and ``b`` were close, with both positions."""
    return close_ticks(spark, path, a, b, eps).orderBy("tick")


def proximity_episodes(spark: SparkSession, path: str, a: str = A, b: str = B,
                       eps: float = 1.0, width: int = SCAN_BUCKET) -> DataFrame:
    """Maximal runs of close ticks of ``a`` and ``b``, boxed by ``a``'s positions."""
    ep = prox.episodes(close_ticks(spark, path, a, b, eps), (), width)
    return ep.select(F.col("start_tick").alias("region_start_time"),
                     F.col("end_tick").alias("region_end_time"),
                     F.col("x_min").alias("region_x_min"), F.col("x_max").alias("region_x_max"),
                     F.col("y_min").alias("region_y_min"), F.col("y_max").alias("region_y_max")
                     ).orderBy("region_start_time")


def proximity_duration(spark: SparkSession, path: str, a: str = A, b: str = B,
                       eps: float = 1.0) -> DataFrame:
    """Seconds (ticks) ``a`` and ``b`` spent close; one row, 0 when never."""
    close = close_ticks(spark, path, a, b, eps)
    return close.agg(F.count_distinct("tick").alias("total_close_duration_secs"))


def pair_distance_series(spark: SparkSession, path: str, a: str = A, b: str = B) -> DataFrame:
    """Offsets and Euclidean distance of ``a`` from ``b`` at every shared tick."""
    samples, ida, idb = _pair_samples(spark, path, a, b)
    shared = prox.pair_shared(samples, ida, idb)
    dx, dy = F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y")
    return shared.select("tick", dx.alias("dx"), dy.alias("dy"),
                         euclidean(dx, dy).alias("distance")).orderBy("tick")


def closest_approach(spark: SparkSession, path: str, a: str = A, b: str = B) -> DataFrame:
    """The smallest distance between ``a`` and ``b``, its earliest tick and ``a``'s position."""
    samples, ida, idb = _pair_samples(spark, path, a, b)
    shared = prox.pair_shared(samples, ida, idb).withColumn(
        "distance", euclidean(F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y")))
    best = F.min_by(F.struct("distance", "tick", "a_x", "a_y"), F.struct("distance", "tick"))
    agg = shared.agg(best.alias("b"), F.count(F.lit(1)).alias("shared_ticks"))
    return agg.where(F.col("shared_ticks") > 0).select(
        F.col("b.distance").alias("min_distance"), F.col("b.tick").alias("tick"),
        F.col("b.a_x").alias("a_x"), F.col("b.a_y").alias("a_y"), "shared_ticks")


def episodes_for_pairs(traj: DataFrame, robots: DataFrame, pairs: DataFrame,
                       eps: float = 1.0, width: int = SCAN_BUCKET) -> DataFrame:
    """Episodes for many named pairs in one job.

    ``pairs`` (name_a, name_b) is a caller-supplied list; it is resolved to
    ids against the registry and broadcast.  Each side's samples are tagged
    with the listed pairs they belong to and the sides are joined on
    (pair, tick).
    """
    p = pairs.select("name_a", "name_b").distinct()
    ra = robots.select(F.col("robot_id").alias("id_a"), F.col("name").alias("name_a"))
    rb = robots.select(F.col("robot_id").alias("id_b"), F.col("name").alias("name_b"))
    resolved = (p.join(ra, "name_a").join(rb, "name_b")
                .where(F.col("id_a") != F.col("id_b")))
    ids = resolved.select(F.col("id_a").alias("robot_id")).union(
        resolved.select(F.col("id_b").alias("robot_id"))).distinct()
    samples = unique_samples(traj.join(ids, "robot_id", "left_semi"))
    sa = samples.join(resolved, samples.robot_id == resolved.id_a).select(
        "name_a", "name_b", "tick", F.col("x_coord").alias("a_x"), F.col("y_coord").alias("a_y"))
    sb = samples.join(resolved, samples.robot_id == resolved.id_b).select(
        "name_a", "name_b", "tick", F.col("x_coord").alias("b_x"), F.col("y_coord").alias("b_y"))
    close = (sa.join(sb, ["name_a", "name_b", "tick"])
             .where((F.abs(F.col("a_x") - F.col("b_x")) < F.lit(eps))
                    & (F.abs(F.col("a_y") - F.col("b_y")) < F.lit(eps))))
    ep = prox.episodes(close, ["name_a", "name_b"], width)
    return ep.select("name_a", "name_b",
                     F.col("start_tick").alias("region_start_time"),
                     F.col("end_tick").alias("region_end_time"),
                     F.col("x_min").alias("region_x_min"), F.col("x_max").alias("region_x_max"),
                     F.col("y_min").alias("region_y_min"), F.col("y_max").alias("region_y_max"))


def proximity_episodes_many_pairs(spark: SparkSession, path: str,
                                  pairs: Iterable[tuple[str, str]] = DEFAULT_PAIR_LIST,
                                  eps: float = 1.0, width: int = SCAN_BUCKET) -> DataFrame:
    """Proximity episodes for a list of (name_a, name_b) pairs in one job."""
    traj, robots = load(spark, path, "trajectories", "robots")
    pairs_df = spark.createDataFrame(list(pairs), "name_a STRING, name_b STRING")
    return episodes_for_pairs(traj, robots, pairs_df, eps, width).orderBy(
        "name_a", "name_b", "region_start_time")


def _pair_sql(body: str, a: str = A, b: str = B) -> str:
    def q(s):
        return "'" + s.replace("'", "''") + "'"
    return SAMPLES_SQL + f""",
pa AS (SELECT s.* FROM samples s JOIN robots r USING (robot_id) WHERE r.name = {q(a)}),
pb AS (SELECT s.* FROM samples s JOIN robots r USING (robot_id) WHERE r.name = {q(b)}),
shared AS (
  SELECT pa.tick, pa.x_coord AS a_x, pa.y_coord AS a_y, pb.x_coord AS b_x, pb.y_coord AS b_y
  FROM pa JOIN pb ON pa.tick = pb.tick AND pa.robot_id <> pb.robot_id
),
close AS (SELECT * FROM shared WHERE abs(a_x - b_x) < 1.0 AND abs(a_y - b_y) < 1.0)
""" + body


CLOSE_SAMPLES_SQL = _pair_sql("SELECT tick, a_x, a_y, b_x, b_y FROM close ORDER BY tick")

PROXIMITY_EPISODES_SQL = _pair_sql("""
, grouped AS (SELECT *, tick - row_number() OVER (ORDER BY tick) AS grp FROM close)
SELECT min(tick) AS region_start_time, max(tick) AS region_end_time,
       min(a_x) AS region_x_min, max(a_x) AS region_x_max,
       min(a_y) AS region_y_min, max(a_y) AS region_y_max
FROM grouped GROUP BY grp ORDER BY region_start_time""")

PROXIMITY_DURATION_SQL = _pair_sql(
    "SELECT count(DISTINCT tick) AS total_close_duration_secs FROM close")

PAIR_DISTANCE_SERIES_SQL = _pair_sql("""
SELECT tick, a_x - b_x AS dx, a_y - b_y AS dy,
       sqrt(pow(a_x - b_x, 2) + pow(a_y - b_y, 2)) AS distance
FROM shared ORDER BY tick""")

CLOSEST_APPROACH_SQL = _pair_sql("""
, d AS (SELECT tick, a_x, a_y, sqrt(pow(a_x - b_x, 2) + pow(a_y - b_y, 2)) AS distance FROM shared)
SELECT distance AS min_distance, tick, a_x, a_y, (SELECT count(*) FROM shared) AS shared_ticks
FROM d ORDER BY distance, tick LIMIT 1""")


def _values(pairs) -> str:
    def q(x):
        return "'" + x.replace("'", "''") + "'"
    return ", ".join(f"({q(a)}, {q(b)})" for a, b in pairs)


PROXIMITY_EPISODES_MANY_PAIRS_SQL = SAMPLES_SQL + f""",
listed AS (SELECT DISTINCT * FROM (VALUES {_values(DEFAULT_PAIR_LIST)}) v(name_a, name_b)),
ids AS (
  SELECT l.name_a, l.name_b, ra.robot_id AS id_a, rb.robot_id AS id_b
  FROM listed l JOIN robots ra ON ra.name = l.name_a JOIN robots rb ON rb.name = l.name_b
  WHERE ra.robot_id <> rb.robot_id
),
close AS (
  SELECT i.name_a, i.name_b, a.tick, a.x_coord AS a_x, a.y_coord AS a_y
  FROM ids i JOIN samples a ON a.robot_id = i.id_a
  JOIN samples b ON b.robot_id = i.id_b AND b.tick = a.tick
  WHERE abs(a.x_coord - b.x_coord) < 1.0 AND abs(a.y_coord - b.y_coord) < 1.0
),
g AS (SELECT *, tick - row_number() OVER (PARTITION BY name_a, name_b ORDER BY tick) AS grp FROM close)
SELECT name_a, name_b, min(tick) AS region_start_time, max(tick) AS region_end_time,
       min(a_x) AS region_x_min, max(a_x) AS region_x_max, min(a_y) AS region_y_min,
       max(a_y) AS region_y_max
FROM g GROUP BY name_a, name_b, grp"""
