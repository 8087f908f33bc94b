"""Data-quality views of the stored tables: the clean sample set, orphans,
copies, re-sends, dense ids and registry name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geometry import euclidean, is_valid_position
from fleetlens.functions.text import fold
from fleetlens.operators.numbering import dense_number
from fleetlens.operators.partitions import spread
from fleetlens.operators.samples import unique_samples as unique_samples_op
from fleetlens.plans.common import DEFAULT_PAIR, SAMPLES_SQL, load


def unique_samples(spark: SparkSession, path: str) -> DataFrame:
    """One valid position per robot and tick, the first stored row winning."""
    (traj,) = load(spark, path, "trajectories")
    return unique_samples_op(traj).orderBy("robot_id", "tick")


def orphan_samples(spark: SparkSession, path: str) -> DataFrame:
    """Robots with samples but no registry row, with their sample counts and spans."""
    traj, robots = load(spark, path, "trajectories", "robots")
    per = unique_samples_op(traj).groupBy("robot_id").agg(
        F.count(F.lit(1)).alias("samples"), F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"))
    return per.join(robots, "robot_id", "left_anti").orderBy("robot_id")


def surrogate_ids(spark: SparkSession, path: str) -> DataFrame:
    """The clean samples renumbered 1..n in stored (trajectory_id) order."""
    (traj,) = load(spark, path, "trajectories")
    s = unique_samples_op(traj).select("trajectory_id", "robot_id", "tick")
    return dense_number(s, ["trajectory_id"], "new_id").select(
        "new_id", "trajectory_id", "robot_id", "tick")


def quality_counts(traj: DataFrame, robots: DataFrame) -> DataFrame:
    """Per robot_id: rows, copies, invalid rows, re-sent ticks, samples, registered."""
    rows = traj.select("robot_id", "tick", "trajectory_id", (~is_valid_position()).cast("int").alias("bad"))
    per_id = spread(rows, "robot_id", "tick").groupBy("robot_id", "tick", "trajectory_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad"))
    per_tick = per_id.groupBy("robot_id", "tick").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("ids"),
        F.sum("bad").alias("invalid"), F.min("bad").alias("all_bad"))
    per_robot = per_tick.groupBy("robot_id").agg(
        F.sum("rows").alias("rows"), F.sum("ids").alias("ids"),
        F.sum("invalid").alias("invalid"),
        F.count(F.when(F.col("ids") >= 2, 1)).alias("resent_ticks"),
        F.count(F.when(F.col("all_bad") == 0, 1)).alias("samples"))
    reg = robots.select("robot_id", F.lit(True).alias("registered"))
    return per_robot.join(reg, "robot_id", "left").select(
        "robot_id", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("ids")).cast("bigint").alias("copies"),
        F.col("invalid").cast("bigint").alias("invalid"), "resent_ticks", "samples",
        F.coalesce("registered", F.lit(False)).alias("registered"))


def sample_quality_audit(spark: SparkSession, path: str) -> DataFrame:
    """Per robot, the stored rows analyses ignore: copies, invalid rows, re-sent ticks."""
    traj, robots = load(spark, path, "trajectories", "robots")
    return quality_counts(traj, robots).orderBy("robot_id")


def resend_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Ticks reported more than once, the version analyses keep and how far versions disagree.

    With at most two distinct valid positions at a key (the usual re-send),
    the largest shift is the hypotenuse of their x and y ranges, taken from
    aggregates.  Only keys with three or more distinct positions compare
    positions pairwise.
    """
    (traj,) = load(spark, path, "trajectories")
    versions = traj.groupBy("robot_id", "tick", "trajectory_id").agg(
        F.first("x_coord").alias("x"), F.first("y_coord").alias("y"))
    per_key = versions.groupBy("robot_id", "tick").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.when(is_valid_position("x", "y"), F.col("trajectory_id"))).alias("kept_id"))
    conflicts = per_key.where(F.col("versions") >= 2)
    valid = (versions.join(conflicts.select("robot_id", "tick"), ["robot_id", "tick"], "left_semi")
             .where(is_valid_position("x", "y"))
             .select("robot_id", "tick", "x", "y").distinct())
    spread = valid.groupBy("robot_id", "tick").agg(
        F.count(F.lit(1)).alias("positions"),
        euclidean(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("span"))
    many = spread.where(F.col("positions") >= 3).select("robot_id", "tick")
    pts = valid.join(many, ["robot_id", "tick"], "left_semi")
    a = pts.select("robot_id", "tick", F.col("x").alias("ax"), F.col("y").alias("ay"))
    b = pts.select("robot_id", "tick", F.col("x").alias("bx"), F.col("y").alias("by"))
    pairwise = (a.join(b, ["robot_id", "tick"])
                .groupBy("robot_id", "tick")
                .agg(F.max(euclidean(F.col("ax") - F.col("bx"), F.col("ay") - F.col("by")))
                     .alias("wide")))
    shift = (spread.join(pairwise, ["robot_id", "tick"], "left")
             .select("robot_id", "tick",
                     F.when(F.col("positions") >= 3, F.col("wide"))
                     .when(F.col("positions") == 2, F.col("span"))
                     .otherwise(F.lit(0.0)).alias("max_shift")))
    return (conflicts.join(shift, ["robot_id", "tick"], "left")
            .select("robot_id", "tick", "versions", "kept_id",
                    F.coalesce("max_shift", F.lit(0.0)).alias("max_shift"))
            .orderBy("robot_id", "tick"))


def name_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Registered robots whose names differ only in case or surrounding white space."""
    (robots,) = load(spark, path, "robots")
    r = robots.withColumn("normal_name", fold(F.col("name")))
    sizes = r.groupBy("normal_name").agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") >= 2)
    return (r.join(sizes, "normal_name")
            .select("robot_id", "name", "normal_name", "group_size").orderBy("robot_id"))


def robot_by_name(spark: SparkSession, path: str, name: str = DEFAULT_PAIR[0]) -> DataFrame:
    """The robot whose name equals ``name`` exactly, code point for code point."""
    (robots,) = load(spark, path, "robots")
    return spark.sql("SELECT robot_id, name FROM {robots} WHERE name = :name",
                     args={"name": name}, robots=robots)


UNIQUE_SAMPLES_SQL = SAMPLES_SQL + """
SELECT trajectory_id, robot_id, tick, x_coord, y_coord FROM samples"""

ORPHAN_SAMPLES_SQL = SAMPLES_SQL + """
SELECT robot_id, count(*) AS samples, min(tick) AS first_tick, max(tick) AS last_tick
FROM samples WHERE robot_id NOT IN (SELECT robot_id FROM robots) GROUP BY robot_id"""

SURROGATE_IDS_SQL = SAMPLES_SQL + """
SELECT row_number() OVER (ORDER BY trajectory_id) AS new_id, trajectory_id, robot_id, tick
FROM samples"""

SAMPLE_QUALITY_AUDIT_SQL = """
WITH ids AS (
  SELECT DISTINCT trajectory_id, robot_id, tick,
         (x_coord IS NULL OR y_coord IS NULL OR isnan(x_coord) OR isnan(y_coord)) AS bad
  FROM trajectories),
ticks AS (
  SELECT robot_id, tick, count(*) AS ids, bool_and(bad) AS all_bad FROM ids GROUP BY ALL)
SELECT t.robot_id,
       (SELECT count(*) FROM trajectories x WHERE x.robot_id = t.robot_id) AS rows,
       (SELECT count(*) FROM trajectories x WHERE x.robot_id = t.robot_id)
         - (SELECT count(*) FROM ids i WHERE i.robot_id = t.robot_id) AS copies,
       (SELECT count(*) FROM ids i WHERE i.robot_id = t.robot_id AND i.bad) AS invalid,
       count(*) FILTER (WHERE t.ids >= 2) AS resent_ticks,
       count(*) FILTER (WHERE NOT t.all_bad) AS samples,
       t.robot_id IN (SELECT robot_id FROM robots) AS registered
FROM ticks t GROUP BY t.robot_id"""

RESEND_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT trajectory_id, robot_id, tick, x_coord, y_coord FROM trajectories),
k AS (
  SELECT robot_id, tick, count(*) AS versions,
         min(trajectory_id) FILTER (WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL
                                    AND NOT isnan(x_coord) AND NOT isnan(y_coord)) AS kept_id
  FROM v GROUP BY robot_id, tick HAVING count(*) >= 2),
ok AS (SELECT * FROM v WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL
                         AND NOT isnan(x_coord) AND NOT isnan(y_coord))
SELECT k.robot_id, k.tick, k.versions, k.kept_id,
       coalesce((SELECT max(sqrt(pow(a.x_coord - b.x_coord, 2) + pow(a.y_coord - b.y_coord, 2)))
                 FROM ok a JOIN ok b ON a.robot_id = b.robot_id AND a.tick = b.tick
                 WHERE a.robot_id = k.robot_id AND a.tick = k.tick), 0.0) AS max_shift
FROM k"""

NAME_COLLISIONS_SQL = """
WITH n AS (SELECT robot_id, name, lower(trim(name)) AS normal_name FROM robots)
SELECT robot_id, name, normal_name, count(*) OVER (PARTITION BY normal_name) AS group_size
FROM n QUALIFY count(*) OVER (PARTITION BY normal_name) >= 2"""

ROBOT_BY_NAME_SQL = """
SELECT robot_id, name FROM robots WHERE name = 'Pathfinder-0000001'"""
