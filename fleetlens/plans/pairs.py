"""Proximity across the whole fleet: every pair of robots at once.

Close pairs come from the grid join of :func:`fleetlens.operators.proximity.close_pairs`,
so work grows with the number of close pairs, not with the square of the
robots logging at a tick.  Co-presence (same ticks, any distance) joins
presence words: one number per robot and minute whose bits are the ticks it
logged, so a minute that two robots share costs one row however many ticks
they share in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.ticks import SCAN_BUCKET
from fleetlens.operators import graph
from fleetlens.operators import proximity as prox
from fleetlens.operators.components import connected_components
from fleetlens.operators.intervals import in_interval
from fleetlens.operators.neighbours import nearest_neighbours
from fleetlens.operators.partitions import spread
from fleetlens.operators.samples import unique_samples, valid_rows
from fleetlens.plans.common import SAMPLES_SQL, load
from fleetlens.session import cut

# Ticks in a presence word; fewer than 63, so that no word is negative.
WORD = 60


def fleet_close(spark: SparkSession, path: str, eps: float = 1.0) -> DataFrame:
    (traj,) = load(spark, path, "trajectories")
    return prox.close_pairs(unique_samples(spread(traj, "tick")), eps)


def pair_episodes(close: DataFrame, width: int = SCAN_BUCKET) -> DataFrame:
    return prox.episodes(close.select("robot_a", "robot_b", "tick", "a_x", "a_y"),
                         ["robot_a", "robot_b"], width)


def all_pairs_close_duration(spark: SparkSession, path: str, eps: float = 1.0,
                             scan_bucket: int = SCAN_BUCKET) -> DataFrame:
    """For every pair that ever came close: close ticks, episodes, longest, first and last."""
    ep = pair_episodes(fleet_close(spark, path, eps), scan_bucket)
    return (ep.groupBy("robot_a", "robot_b").agg(
        F.sum("ticks").cast("bigint").alias("close_ticks"),
        F.count(F.lit(1)).alias("episodes"),
        F.max("ticks").alias("longest_episode"),
        F.min("start_tick").alias("first_close_tick"),
        F.max("end_tick").alias("last_close_tick"))
        .orderBy("robot_a", "robot_b"))


def all_pairs_episodes(spark: SparkSession, path: str, eps: float = 1.0,
                       scan_bucket: int = SCAN_BUCKET) -> DataFrame:
    """Every pair's proximity episodes, boxed by the lower-id robot's positions."""
    ep = pair_episodes(fleet_close(spark, path, eps), scan_bucket)
    return ep.select("robot_a", "robot_b", "start_tick", "end_tick", "ticks",
                     F.col("x_min").alias("a_x_min"), F.col("x_max").alias("a_x_max"),
                     F.col("y_min").alias("a_y_min"), F.col("y_max").alias("a_y_max")
                     ).orderBy("robot_a", "robot_b", "start_tick")


def pair_close_ticks(close: DataFrame) -> DataFrame:
    return close.groupBy("robot_a", "robot_b").agg(F.count(F.lit(1)).alias("close_ticks"))


def top_close_pairs(spark: SparkSession, path: str, k: int = 100, eps: float = 1.0) -> DataFrame:
    """The ``k`` pairs with the most close ticks (ties by ids), ranked 1..k."""
    counts = pair_close_ticks(fleet_close(spark, path, eps))
    order = [F.col("close_ticks").desc(), F.col("robot_a"), F.col("robot_b")]
    top = counts.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "robot_a", "robot_b", "close_ticks").orderBy("rank")


def first_contact(spark: SparkSession, path: str, eps: float = 1.0) -> DataFrame:
    """Each robot's first tick in contact with another, the smallest partner then, and how many."""
    close = fleet_close(spark, path, eps).select("tick", "robot_a", "robot_b")
    met = (graph.both_ways(close, ["tick"]).groupBy(F.col("u").alias("robot_id"), "tick")
           .agg(F.min("v").alias("partner_id"), F.count(F.lit(1)).alias("partners")))
    first = met.groupBy("robot_id").agg(F.min(F.struct("tick", "partner_id", "partners")).alias("m"))
    return first.select("robot_id", F.col("m.tick").alias("first_contact_tick"),
                        "m.partner_id", "m.partners").orderBy("robot_id")


def presence_words(rows: DataFrame) -> DataFrame:
    """(robot_id, word, bits): bit i is set if the robot logged at tick ``word * WORD + i``.

    Repeated ticks set the same bit, so the rows need no de-duplication.
    """
    bit = F.expr(f"shiftleft(1L, cast(pmod(tick, {WORD}) AS INT))")
    return (rows.groupBy("robot_id", F.floor(F.col("tick") / F.lit(WORD)).cast("bigint").alias("word"))
            .agg(F.bit_or(bit).alias("bits")))


def shared_ticks(rows: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Per pair a < b: ticks at which both log, first and last such tick.

    With ``only`` (robot_a, robot_b) the work is limited to those pairs: each
    robot's words are tagged with its listed partners and joined on
    (partner, word), so robots that never meet are never compared.
    """
    words = presence_words(rows)
    a = words.select(F.col("robot_id").alias("robot_a"), F.col("bits").alias("bits_a"), "word")
    b = words.select(F.col("robot_id").alias("robot_b"), F.col("bits").alias("bits_b"), "word")
    if only is None:
        met = a.join(b, "word").where(F.col("robot_a") < F.col("robot_b"))
    else:
        met = a.join(only.select("robot_a", "robot_b"), "robot_a").join(b, ["robot_b", "word"])
    both = F.col("bits_a").bitwiseAND(F.col("bits_b"))
    ends = (met.select("robot_a", "robot_b", "word", both.alias("both")).where("both <> 0")
            .groupBy("robot_a", "robot_b").agg(
                F.sum(F.bit_count("both")).cast("bigint").alias("shared_ticks"),
                F.min(F.struct("word", "both")).alias("lo"), F.max(F.struct("word", "both")).alias("hi")))
    lowest = F.bit_count(F.bitwise_not("lo.both").bitwiseAND(F.col("lo.both") - 1))
    highest = F.length(F.bin("hi.both")) - 1
    return ends.select("robot_a", "robot_b", "shared_ticks",
                       (F.col("lo.word") * WORD + lowest).alias("first_shared_tick"),
                       (F.col("hi.word") * WORD + highest).alias("last_shared_tick"))


def co_presence(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of robots logging at the same ticks, regardless of distance."""
    (traj,) = load(spark, path, "trajectories")
    return shared_ticks(valid_rows(traj)).orderBy("robot_a", "robot_b")


def escorts(traj: DataFrame, eps: float = 1.0, min_shared: int = 100, share: float = 0.5) -> DataFrame:
    """Pairs close on at least ``share`` of the (at least ``min_shared``) ticks both logged.

    With ``share`` > 0 only pairs that were close at least once can
    qualify, so shared ticks are counted for those pairs alone.
    """
    close = cut(pair_close_ticks(prox.close_pairs(unique_samples(spread(traj, "tick")), eps)))
    shared = shared_ticks(valid_rows(traj), close if share > 0 else None)
    j = (shared.where(F.col("shared_ticks") >= F.lit(int(min_shared)))
         .join(close, ["robot_a", "robot_b"], "left")
         .select("robot_a", "robot_b", "shared_ticks",
                 F.coalesce("close_ticks", F.lit(0)).alias("close_ticks"))
         .withColumn("close_share", F.col("close_ticks") / F.col("shared_ticks")))
    return j.where(F.col("close_share") >= F.lit(float(share)))


def escort_pairs(spark: SparkSession, path: str, eps: float = 1.0, min_shared: int = 100,
                 share: float = 0.5) -> DataFrame:
    """Pairs of robots that kept close for most of the time both were logged."""
    (traj,) = load(spark, path, "trajectories")
    return escorts(traj, eps, min_shared, share).orderBy("robot_a", "robot_b")


def robot_teams(spark: SparkSession, path: str, eps: float = 10.0) -> DataFrame:
    """Teams of robots linked by chains of escorts, which keep within ``eps`` of each other."""
    (traj,) = load(spark, path, "trajectories")
    links = cut(escorts(traj, eps).select("robot_a", "robot_b"))
    degree = graph.both_ways(links).groupBy(F.col("u").alias("robot_id")).agg(F.count(F.lit(1)).alias("links"))
    roots = connected_components(links.toDF("a", "b")).withColumnRenamed("node", "robot_id")
    member = degree.join(roots, "robot_id", "left").select(
        "robot_id", F.coalesce("component", "robot_id").alias("team_id"), "links")
    sizes = member.groupBy("team_id").agg(F.count(F.lit(1)).alias("team_size"))
    return (member.join(sizes, "team_id").select("robot_id", "team_id", "team_size", "links")
            .orderBy("robot_id"))


def interval_close_pairs(spark: SparkSession, path: str, eps: float = 1.0) -> DataFrame:
    """Close ticks of each pair inside each target interval."""
    traj, intervals = load(spark, path, "trajectories", "target_intervals")
    close = prox.close_pairs(unique_samples(spread(traj, "tick")), eps).select("tick", "robot_a", "robot_b")
    inside = in_interval(close, intervals)
    return (inside.groupBy("interval_id", "robot_a", "robot_b")
            .agg(F.count(F.lit(1)).alias("close_ticks"))
            .orderBy("interval_id", "robot_a", "robot_b"))


def nearest_neighbour_per_tick(spark: SparkSession, path: str) -> DataFrame:
    """For every sample, the nearest other robot logged at the same tick."""
    (traj,) = load(spark, path, "trajectories")
    # One shuffle serves both the choice of the first stored rows and the search.
    return nearest_neighbours(unique_samples(spread(traj, "tick"))).orderBy("robot_id", "tick")


def proximity_groups_per_tick(spark: SparkSession, path: str, eps: float = 1.0) -> DataFrame:
    """Connected groups of robots under closeness at each tick."""
    close = fleet_close(spark, path, eps).select("tick", "robot_a", "robot_b")
    found = cut(connected_components(close.withColumnsRenamed({"robot_a": "a", "robot_b": "b"}), ["tick"]))
    smallest = found.select("tick", F.col("component").alias("robot_id"), F.col("component").alias("group_id")).distinct()
    labels = found.select("tick", F.col("node").alias("robot_id"), F.col("component").alias("group_id")).unionByName(smallest)
    sizes = labels.groupBy("tick", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, ["tick", "group_id"])
            .select("tick", "robot_id", "group_id", "group_size").orderBy("tick", "robot_id"))


def contact_reachability(spark: SparkSession, path: str, source: int = 1, t0: int = 1,
                         eps: float = 1.0) -> DataFrame:
    """Robots reachable from ``source`` through chains of close contacts from tick ``t0``."""
    close = fleet_close(spark, path, eps).select("tick", "robot_a", "robot_b")
    return graph.earliest_reach(close, source, t0).orderBy("robot_id")


CLOSE_PAIRS_SQL = SAMPLES_SQL + """,
close AS (
  SELECT a.tick, a.robot_id AS robot_a, b.robot_id AS robot_b,
         a.x_coord AS a_x, a.y_coord AS a_y
  FROM samples a JOIN samples b ON a.tick = b.tick AND a.robot_id < b.robot_id
  WHERE abs(a.x_coord - b.x_coord) < 1.0 AND abs(a.y_coord - b.y_coord) < 1.0
),
grp AS (
  SELECT *, tick - row_number() OVER (PARTITION BY robot_a, robot_b ORDER BY tick) AS g FROM close
),
eps AS (
  SELECT robot_a, robot_b, min(tick) AS start_tick, max(tick) AS end_tick, count(*) AS ticks,
         min(a_x) AS a_x_min, max(a_x) AS a_x_max, min(a_y) AS a_y_min, max(a_y) AS a_y_max
  FROM grp GROUP BY robot_a, robot_b, g
)"""

ALL_PAIRS_CLOSE_DURATION_SQL = CLOSE_PAIRS_SQL + """
SELECT robot_a, robot_b, sum(ticks)::BIGINT AS close_ticks, count(*) AS episodes,
       max(ticks) AS longest_episode, min(start_tick) AS first_close_tick,
       max(end_tick) AS last_close_tick
FROM eps GROUP BY robot_a, robot_b"""

ALL_PAIRS_EPISODES_SQL = CLOSE_PAIRS_SQL + """
SELECT robot_a, robot_b, start_tick, end_tick, end_tick - start_tick + 1 AS ticks,
       a_x_min, a_x_max, a_y_min, a_y_max FROM eps"""

TOP_CLOSE_PAIRS_SQL = CLOSE_PAIRS_SQL + """
, c AS (SELECT robot_a, robot_b, count(*) AS close_ticks FROM close GROUP BY ALL)
SELECT row_number() OVER (ORDER BY close_ticks DESC, robot_a, robot_b) AS rank,
       robot_a, robot_b, close_ticks
FROM c ORDER BY rank LIMIT 100"""

FIRST_CONTACT_SQL = CLOSE_PAIRS_SQL + """
, both_ AS (SELECT tick, robot_a AS robot_id, robot_b AS partner FROM close
            UNION ALL SELECT tick, robot_b, robot_a FROM close),
f AS (SELECT robot_id, min(tick) AS t FROM both_ GROUP BY robot_id)
SELECT f.robot_id, f.t AS first_contact_tick, min(b.partner) AS partner_id, count(*) AS partners
FROM f JOIN both_ b ON b.robot_id = f.robot_id AND b.tick = f.t GROUP BY f.robot_id, f.t"""

CO_PRESENCE_SQL = SAMPLES_SQL + """
SELECT a.robot_id AS robot_a, b.robot_id AS robot_b, count(*) AS shared_ticks,
       min(a.tick) AS first_shared_tick, max(a.tick) AS last_shared_tick
FROM samples a JOIN samples b ON a.tick = b.tick AND a.robot_id < b.robot_id
GROUP BY 1, 2"""

ESCORT_PAIRS_SQL = SAMPLES_SQL + """,
sh AS (
  SELECT a.robot_id AS robot_a, b.robot_id AS robot_b, count(*) AS shared_ticks,
         count(*) FILTER (WHERE abs(a.x_coord - b.x_coord) < 1.0
                          AND abs(a.y_coord - b.y_coord) < 1.0) AS close_ticks
  FROM samples a JOIN samples b ON a.tick = b.tick AND a.robot_id < b.robot_id
  GROUP BY 1, 2)
SELECT robot_a, robot_b, shared_ticks, close_ticks, close_ticks / shared_ticks AS close_share
FROM sh WHERE shared_ticks >= 100 AND close_ticks / shared_ticks >= 0.5"""

ROBOT_TEAMS_SQL = SAMPLES_SQL.replace("WITH samples", "WITH RECURSIVE samples", 1) + """,
links AS (
  SELECT a.robot_id AS robot_a, b.robot_id AS robot_b
  FROM samples a JOIN samples b ON a.tick = b.tick AND a.robot_id < b.robot_id
  GROUP BY 1, 2
  HAVING count(*) >= 100 AND count(*) FILTER (WHERE abs(a.x_coord - b.x_coord) < 10.0
                                              AND abs(a.y_coord - b.y_coord) < 10.0) / count(*) >= 0.5),
e AS (SELECT robot_a AS u, robot_b AS v FROM links UNION SELECT robot_b, robot_a FROM links),
reach AS (SELECT DISTINCT u AS src, u AS dst FROM e
          UNION SELECT r.src, e.v FROM reach r JOIN e ON e.u = r.dst)
SELECT src AS robot_id, min(dst) AS team_id, count(DISTINCT dst) AS team_size,
       (SELECT count(*) FROM e WHERE u = src) AS links
FROM reach GROUP BY src"""

INTERVAL_CLOSE_PAIRS_SQL = CLOSE_PAIRS_SQL + """
SELECT i.interval_id, c.robot_a, c.robot_b, count(*) AS close_ticks
FROM target_intervals i JOIN close c ON c.tick BETWEEN i.start_time AND i.end_time
GROUP BY 1, 2, 3"""

NEAREST_NEIGHBOUR_PER_TICK_SQL = SAMPLES_SQL + """
SELECT a.robot_id, a.tick, b.robot_id AS neighbour_id,
       sqrt(pow(a.x_coord - b.x_coord, 2) + pow(a.y_coord - b.y_coord, 2)) AS distance
FROM samples a JOIN samples b ON a.tick = b.tick AND a.robot_id <> b.robot_id
QUALIFY row_number() OVER (PARTITION BY a.robot_id, a.tick
                           ORDER BY sqrt(pow(a.x_coord - b.x_coord, 2) + pow(a.y_coord - b.y_coord, 2)),
                                    b.robot_id) = 1"""

PROXIMITY_GROUPS_PER_TICK_SQL = CLOSE_PAIRS_SQL.replace("WITH samples", "WITH RECURSIVE samples", 1) + """
, e AS (SELECT tick, robot_a AS u, robot_b AS v FROM close
        UNION SELECT tick, robot_b, robot_a FROM close),
reach AS (
  SELECT DISTINCT tick, u AS src, u AS dst FROM e
  UNION
  SELECT r.tick, r.src, e.v FROM reach r JOIN e ON e.tick = r.tick AND e.u = r.dst
)
SELECT tick, src AS robot_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY tick, src"""

CONTACT_REACHABILITY_SQL = CLOSE_PAIRS_SQL.replace("WITH samples", "WITH RECURSIVE samples", 1) + """
, e AS (SELECT tick, robot_a AS u, robot_b AS v FROM close WHERE tick >= 1
        UNION SELECT tick, robot_b, robot_a FROM close WHERE tick >= 1),
reach(robot_id, t) AS (
  SELECT 1::BIGINT, 1::BIGINT
  UNION
  SELECT e.v, e.tick FROM reach r JOIN e ON e.u = r.robot_id AND e.tick >= r.t
)
SELECT robot_id, min(t) AS reached_tick FROM reach GROUP BY robot_id"""
