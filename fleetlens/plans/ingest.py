"""Loading landed CSV lines into the store, and accounting for every line.

The loaders parse the landed line tables of a tables folder (robot,
trajectory and interval CSV lines).  Jobs that write take a ``store``
folder (see :mod:`fleetlens.sources.store`); when none is given they write
to a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.geometry import is_valid_position
from fleetlens.operators.numbering import dense_number
from fleetlens.operators.partitions import spread
from fleetlens.session import cut, scratch_path
from fleetlens.sources import landed, store as st
from fleetlens.sources.csv_files import read_lines
from fleetlens.sources.tables import read_table


def _lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_table(spark, path, name)


def batch_fingerprint(lines: DataFrame) -> str:
    """A content id for a landed batch: distinct line count and an order-free hash of the lines."""
    d = lines.select("path", "line_no", "line").distinct()
    row = d.agg(F.count(F.lit(1)).alias("n"),
                F.bit_xor(F.xxhash64("path", "line_no", "line")).alias("h")).collect()[0]
    return f"{row['n']:x}-{(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


# ------------------------------------------------------------------ loaders

def load_robot_registry(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Validated robots from the landed registry lines; id and name each stay unique.

    Replaces the store's robots table with the accepted rows and its
    robot_rejects table with the rejected lines.
    """
    store = store or scratch_path(spark, "store")
    acc, rejects = landed.load_registry(_lines(spark, path, "robot_csv_lines"))
    acc = cut(acc)
    st.replace(spark, store, "robot_rejects", rejects)
    st.replace(spark, store, "robots", acc.select("robot_id", "name"), sort_within=["robot_id"])
    return acc.orderBy("robot_id")


def load_trajectory_files(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """One samples table from per-robot position files; robot from the file name, tick from the line."""
    store = store or scratch_path(spark, "store")
    rows, rejects = landed.load_tracks(_lines(spark, path, "trajectory_csv_lines"))
    st.replace(spark, store, "trajectory_rejects", rejects)
    # Numbering already range-partitioned and sorted the rows by robot and tick.
    st.replace(spark, store, "trajectories", rows.drop("path"))
    return st.read(spark, store, "trajectories").orderBy("robot_id", "tick")


def load_target_intervals(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Numbered target intervals from the landed interval lines, each file's header dropped."""
    store = store or scratch_path(spark, "store")
    rows, rejects = landed.load_intervals(_lines(spark, path, "interval_csv_lines"))
    st.replace(spark, store, "interval_rejects", rejects)
    st.replace(spark, store, "target_intervals",
               rows.select("interval_id", "start_time", "end_time", "event_type"),
               sort_within=["interval_id"])
    return st.read(spark, store, "target_intervals").orderBy("interval_id")


# -------------------------------------------------------------- accounting

def all_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines of all three loaders, run from scratch."""
    _, r1 = landed.load_registry(_lines(spark, path, "robot_csv_lines"))
    _, r2 = landed.valid_tracks(_lines(spark, path, "trajectory_csv_lines"))
    c3 = landed.classify_intervals(_lines(spark, path, "interval_csv_lines"))
    r3 = c3.where(F.col("reason").isNotNull()).select(*landed.REJECT_COLS)
    return r1.unionByName(r2).unionByName(r3)


def ingest_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Every landed line the loaders reject: file, line number, text and reason."""
    return all_rejects(spark, path).orderBy("path", "line_no")


def rejects_by_reason(spark: SparkSession, path: str) -> DataFrame:
    """Rejected landed lines counted per file and reason."""
    return (all_rejects(spark, path).groupBy("path", "reason")
            .agg(F.count(F.lit(1)).alias("lines")).orderBy("path", "reason"))


def load_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Per landed file: lines read, accepted, rejected and dropped as header."""
    parts = []
    reg = landed.classify_registry(_lines(spark, path, "robot_csv_lines"))
    acc, dup = landed.first_wins(
        reg.where(F.col("reason").isNull()).select("robot_id", "name", "path", "line_no", "raw"))
    status = (reg.where(F.col("reason").isNotNull()).select("path", F.lit("rejected").alias("s"))
              .unionByName(acc.select("path", F.lit("accepted").alias("s")))
              .unionByName(dup.select("path", F.lit("rejected").alias("s"))))
    parts.append(status.withColumn("source", F.lit("robot_csv_lines")))
    kept, rej = landed.valid_tracks(_lines(spark, path, "trajectory_csv_lines"))
    parts.append(kept.select("path", F.lit("accepted").alias("s"))
                 .unionByName(rej.select("path", F.lit("rejected").alias("s")))
                 .withColumn("source", F.lit("trajectory_csv_lines")))
    iv = landed.classify_intervals(_lines(spark, path, "interval_csv_lines"))
    parts.append(iv.select("path", F.when(F.col("header"), "header")
                           .when(F.col("reason").isNotNull(), "rejected")
                           .otherwise("accepted").alias("s"))
                 .withColumn("source", F.lit("interval_csv_lines")))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (allp.groupBy("source", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("s") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("s") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("s") == "header", 1)).alias("header_lines"))
        .orderBy("source", "path"))


def missing_track_files(spark: SparkSession, path: str) -> DataFrame:
    """Registered robots with no position file in the landing batch."""
    robots = read_table(spark, path, "robots")
    ids = (_lines(spark, path, "trajectory_csv_lines").select("path").distinct()
           .select(landed.track_robot_id(F.col("path")).alias("robot_id"))
           .where(F.col("robot_id").isNotNull()).distinct())
    return (robots.join(ids, "robot_id", "left_anti")
            .select("robot_id", "name",
                    F.concat(F.lit("landing/t"), F.col("robot_id").cast("string"),
                             F.lit(".csv")).alias("expected_path"))
            .orderBy("robot_id"))


# ---------------------------------------------------------- store jobs

def rebuild_store(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Rebuild robots, trajectories and target intervals from the landed lines.

    Every table is written as a new version and published only when
    complete, so a rerun after a stop leaves the same tables.  Also writes
    one rejects table for all three sources.  Returns, per table, rows
    written, lines rejected and header lines dropped.
    """
    return store_lines(spark, *[_lines(spark, path, name) for name in
                                ("robot_csv_lines", "trajectory_csv_lines", "interval_csv_lines")],
                       store or scratch_path(spark, "store"))


def load_csv_folders(spark: SparkSession, robots: str, tracks: str, intervals: str, store: str) -> DataFrame:
    """Rebuild a store from three folders of CSV files; returns what :func:`rebuild_store` does."""
    return store_lines(spark, *[read_lines(spark, x) for x in (robots, tracks, intervals)], store)


def store_lines(spark: SparkSession, robot_lines: DataFrame, track_lines: DataFrame,
                interval_lines: DataFrame, store: str) -> DataFrame:
    """Replace all tables of ``store`` by what the given lines hold."""
    st.ensure_tables(spark, store)
    robots, r_rej = landed.load_registry(robot_lines)
    tracks, t_rej = landed.load_tracks(track_lines)
    ivs, i_rej = landed.load_intervals(interval_lines)
    rejects = (r_rej.withColumn("source", F.lit("robots"))
               .unionByName(t_rej.withColumn("source", F.lit("trajectories")))
               .unionByName(i_rej.withColumn("source", F.lit("target_intervals"))))
    st.replace(spark, store, "rejects", rejects.select(*landed.REJECT_COLS))
    st.replace(spark, store, "robots", robots.select("robot_id", "name"), sort_within=["robot_id"])
    st.replace(spark, store, "trajectories", tracks.drop("path"))
    st.replace(spark, store, "target_intervals",
               ivs.select("interval_id", "start_time", "end_time", "event_type"))
    headers = landed.classify_intervals(interval_lines).where("header").count()
    rej_counts = {r["source"]: r["n"] for r in
                  rejects.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for table in ("robots", "trajectories", "target_intervals"):
        written = st.read(spark, store, table).count()
        rows.append((table, written, rej_counts.get(table, 0),
                     headers if table == "target_intervals" else 0))
    return spark.createDataFrame(
        rows, "table_name STRING, rows_written BIGINT, lines_rejected BIGINT, header_lines BIGINT")


def append_trajectory_batch(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Merge a landed batch of position files into the stored samples.

    Stored rows never change; a batch sample whose (robot_id, tick) is
    already stored is rejected as a duplicate.  Added rows are numbered on
    from the stored maximum trajectory_id in (robot_id, path, tick) order.
    The batch is identified by its content, so a rerun after completion or
    after a stop adds nothing twice, until the stored samples are replaced.
    Returns the added rows.
    """
    lines = _lines(spark, path, "trajectory_csv_lines")
    batch = batch_fingerprint(lines)
    done = st.published_batch(spark, store, "trajectories", batch)
    if done is None:
        version = (st.current(spark, store, "trajectories") or {"version": 0})["version"]
        stored = st.read(spark, store, "trajectories")
        kept, rejects = landed.valid_tracks(lines)
        keys = spread(stored.select("robot_id", "tick"), "robot_id", "tick").distinct()
        again = kept.join(keys, ["robot_id", "tick"], "left_semi").select(
            "path", "line_no", "raw", F.lit("duplicate").alias("reason"))
        new = kept.join(keys, ["robot_id", "tick"], "left_anti").select(
            "robot_id", "path", "tick", "x_coord", "y_coord")
        top = stored.agg(F.max("trajectory_id")).collect()[0][0] or 0
        numbered = dense_number(new, ["robot_id", "path", "tick"], "_n").select(
            (F.col("_n") + F.lit(int(top))).alias("trajectory_id"),
            "robot_id", "tick", "x_coord", "y_coord")
        st.append(spark, store, "trajectory_rejects", rejects.unionByName(again), f"{batch}-{version}")
        done = st.append(spark, store, "trajectories", numbered, batch)
    return spark.read.schema(schemas.TRAJECTORIES).parquet(done).orderBy("robot_id", "tick")


def landing_batch_diff(spark: SparkSession, path: str) -> DataFrame:
    """Per robot, how many re-delivered samples are new, differ from the stored ones or equal them.

    Looks ahead of :func:`append_trajectory_batch`, which adds the new ones only.
    """
    key = ["robot_id", "tick"]
    batch, _ = landed.valid_tracks(_lines(spark, path, "redelivery_csv_lines"))
    batch = batch.select(*key, "x_coord", "y_coord")
    row = F.when(is_valid_position(), F.struct("trajectory_id", "x_coord", "y_coord"))
    stored = (read_table(spark, path, "trajectories").join(batch.select(*key), key, "left_semi")
              .groupBy(*key).agg(F.min(row).alias("old"), F.lit(True).alias("known")))
    same = F.coalesce((F.col("x_coord") == F.col("old.x_coord")) & (F.col("y_coord") == F.col("old.y_coord")), F.lit(False))
    return (batch.join(stored, key, "left").groupBy("robot_id").agg(
        F.count_if(F.col("known").isNull()).alias("added"),
        F.count_if(F.col("known").isNotNull() & ~same).alias("changed"),
        F.count_if(F.col("known").isNotNull() & same).alias("unchanged")).orderBy("robot_id"))


def append_robot_registry(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Register newly landed robots; stored robots keep their ids and names.

    A line whose id or exact name matches a stored robot or an earlier
    accepted line is rejected as a duplicate.  Idempotent per landed batch,
    until the robots table is replaced.  Returns the added robots with the
    line each came from.  Both are stored by one commit: the added part also
    holds the lines, which readers of the robots table do not see.
    """
    lines = _lines(spark, path, "robot_csv_lines")
    batch = batch_fingerprint(lines)
    done = st.published_batch(spark, store, "robots", batch)
    if done is None:
        version = (st.current(spark, store, "robots") or {"version": 0})["version"]
        acc, rejects = landed.load_registry(lines, st.read(spark, store, "robots"))
        st.append(spark, store, "robot_rejects", rejects, f"{batch}-{version}")
        done = st.append(spark, store, "robots", acc, batch)
    return spark.read.schema(schemas.ROBOT_ADDITIONS).parquet(done).orderBy("robot_id")


def compact_trajectories(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Rewrite the stored samples without repeated copies, clustered by robot and tick.

    Rows are range-partitioned and sorted by (robot_id, tick), so Parquet
    row-group statistics let range reads skip data.  The new version is
    published only when complete; readers see the old table until then.
    Compacts ``store``; without one, writes the compacted rows of the tables
    folder to a new store.
    """
    traj = (st.read_any(spark, store, "trajectories", schemas.TRACK_ADDITIONS) if store
            else read_table(spark, path, "trajectories"))
    store = store or scratch_path(spark, "store")
    st.replace(spark, store, "trajectories", traj.dropDuplicates(["trajectory_id"]),
               cluster_by=["robot_id", "tick"], sort_within=["robot_id", "tick"])
    return st.read(spark, store, "trajectories")


# ---------------------------------------------------------------- oracles

# Landed lines in DuckDB: distinct (path, line_no), BOM and trailing CR removed,
# fields split by the same CSV rule.
_LINES_SQL = """
WITH d AS (
  SELECT DISTINCT path, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS raw
  FROM {table}
),
f AS (
  SELECT *, regexp_extract_all(',' || raw, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) AS fields FROM d
),
u AS (
  SELECT *, list_transform(fields, lambda x: CASE WHEN regexp_matches(x, '^"((?:[^"]|"")*)"([^,]*)$')
        THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"([^,]*)$', 1), '""', '"')
             || regexp_extract(x, '^"((?:[^"]|"")*)"([^,]*)$', 2)
        ELSE x END) AS vals
  FROM f
)"""

LOAD_TARGET_INTERVALS_SQL = _LINES_SQL.format(table="interval_csv_lines") + """,
c AS (
  SELECT *,
    CASE WHEN regexp_matches(vals[1], '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(vals[1]) AS BIGINT) END AS s,
    CASE WHEN regexp_matches(vals[2], '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(vals[2]) AS BIGINT) END AS e
  FROM u WHERE line_no > 1 AND raw <> '' AND len(fields) = 3
)
SELECT row_number() OVER (ORDER BY path, line_no) AS interval_id, s AS start_time, e AS end_time,
       vals[3] AS event_type
FROM c WHERE s IS NOT NULL AND e IS NOT NULL"""

MISSING_TRACK_FILES_SQL = """
SELECT robot_id, name, 'landing/t' || robot_id || '.csv' AS expected_path FROM robots
WHERE robot_id NOT IN (
  SELECT TRY_CAST(regexp_extract(path, 't([0-9]+)\\.csv$', 1) AS BIGINT)
  FROM trajectory_csv_lines WHERE regexp_matches(path, 't([0-9]+)\\.csv$'))"""

LOAD_TRAJECTORY_FILES_SQL = _LINES_SQL.format(table="trajectory_csv_lines") + """,
n AS (
  SELECT path, line_no, vals,
         TRY_CAST(regexp_extract(path, 't([0-9]+)\\.csv$', 1) AS BIGINT) AS robot_id
  FROM u WHERE raw <> '' AND len(fields) = 2
),
ok AS (
  SELECT robot_id, path, line_no AS tick,
         TRY_CAST(trim(vals[1]) AS DOUBLE) AS x_coord, TRY_CAST(trim(vals[2]) AS DOUBLE) AS y_coord
  FROM n
  WHERE robot_id IS NOT NULL
    AND regexp_full_match(vals[1], '\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\\s*')
    AND regexp_full_match(vals[2], '\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\\s*')
),
fin AS (SELECT * FROM ok WHERE NOT isnan(x_coord) AND NOT isnan(y_coord)),
kept AS (SELECT * FROM fin QUALIFY path = min(path) OVER (PARTITION BY robot_id, tick))
SELECT row_number() OVER (ORDER BY robot_id, path, tick) AS trajectory_id, robot_id, tick,
       x_coord, y_coord
FROM kept"""

_LOADED_SQL = LOAD_TRAJECTORY_FILES_SQL.replace("trajectory_csv_lines", "redelivery_csv_lines")
LANDING_BATCH_DIFF_SQL = _LOADED_SQL[:_LOADED_SQL.rindex("SELECT row_number()")].rstrip() + """,
stored AS (
  SELECT robot_id, tick,
         min_by(struct_pack(x := x_coord, y := y_coord), trajectory_id)
           FILTER (WHERE NOT isnan(x_coord) AND NOT isnan(y_coord)) AS old
  FROM trajectories GROUP BY ALL),
diff AS (
  SELECT k.robot_id, s.robot_id IS NOT NULL AS known,
         coalesce(k.x_coord = s.old.x AND k.y_coord = s.old.y, false) AS same
  FROM kept k LEFT JOIN stored s ON s.robot_id = k.robot_id AND s.tick = k.tick)
SELECT robot_id, count(*) FILTER (WHERE NOT known) AS added, count(*) FILTER (WHERE known AND NOT same) AS changed,
       count(*) FILTER (WHERE known AND same) AS unchanged
FROM diff GROUP BY robot_id"""
