"""Structured Streaming jobs over arriving positions and landed lines.

Each job reads its source table as a stream and hands every micro-batch to
a ``foreachBatch`` function.  Exactly-once behaviour comes from two rules:

* inputs are appended to an append-only log in the store under the
  micro-batch id, and a batch already published there is never written
  again (see :mod:`fleetlens.sources.store`);
* a result table records the last batch it applied; a replayed batch
  recomputes its changes from the log (relative to the log as it stood
  before that batch) and is skipped if already applied.

Progress is checkpointed by Spark in ``checkpoint``; a restart resumes from
the last committed batch.  Late rows are never dropped: a late sample only
changes the result rows it touches (its robot's extent, its window, its
tick, its robot's interval totals).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from fleetlens import schemas
from fleetlens.functions.geometry import euclidean
from fleetlens.functions.ticks import HOUR, SCAN_BUCKET, bucket, window_start
from fleetlens.operators import proximity as prox
from fleetlens.operators.intervals import in_interval
from fleetlens.operators.numbering import dense_number
from fleetlens.operators.partitions import spread, spread_by_range
from fleetlens.operators.samples import unique_samples, valid_rows
from fleetlens.operators.segments import segments_of
from fleetlens.plans.common import DEFAULT_PAIR, robot_id_by_name
from fleetlens.plans.speed import interval_segment_totals
from fleetlens.session import cut, scratch_path
from fleetlens.sources import landed
from fleetlens.sources import store as st
from fleetlens.sources.tables import read_table

KEY = ["robot_id", "tick"]

CHANGES_SCHEMA = StructType([*schemas.TRAJECTORIES.fields, StructField("improved", BooleanType())])
EXTENT_SCHEMA = StructType([
    StructField("robot_id", LongType(), False), StructField("max_x", DoubleType()),
    StructField("min_x", DoubleType()), StructField("max_y", DoubleType()),
    StructField("min_y", DoubleType()), StructField("samples", LongType())])
BUCKET_EXTENT_SCHEMA = StructType([
    StructField("robot_id", LongType(), False), StructField("bucket", LongType(), False),
    *EXTENT_SCHEMA.fields[1:]])
WINDOW_SCHEMA = StructType([
    StructField("window_start", LongType(), False), StructField("robots", LongType()),
    StructField("samples", LongType())])
CLOSE_SCHEMA = StructType([
    StructField("tick", LongType(), False), StructField("a_x", DoubleType()),
    StructField("a_y", DoubleType()), StructField("b_x", DoubleType()),
    StructField("b_y", DoubleType())])
EPISODE_SCHEMA = StructType([
    StructField("region_start_time", LongType()), StructField("region_end_time", LongType()),
    StructField("region_x_min", DoubleType()), StructField("region_x_max", DoubleType()),
    StructField("region_y_min", DoubleType()), StructField("region_y_max", DoubleType())])
TOTALS_SCHEMA = StructType([
    StructField("interval_id", LongType()), StructField("robot_id", LongType()),
    StructField("distance", DoubleType()), StructField("elapsed", LongType()),
    StructField("segments", LongType())])


# ------------------------------------------------------------ plumbing

#: Size of the files that one micro-batch reads.  Each micro-batch reads the log and writes results anew,
#: so a backlog of many small files is worked off together.
BATCH_BYTES = 1 << 30


def source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table folder's table as a file stream, in arrival (file) order."""
    schema = schemas.STORED.get(table) or schemas.CSV_LINES
    # A table may be one Parquet file or a folder of part files.  The file
    # source wants a folder as its base, so the table is named by a glob
    # (matching just itself) under the table folder as base path.
    pattern = f"{path.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .option("basePath", path).parquet(pattern))


def run(stream: DataFrame, fn, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _applied(spark, store, table, batch_id: int) -> bool:
    m = st.applied_marker(spark, store, table)
    return m is not None and int(m) >= batch_id


def within(rows: DataFrame, *columns: str) -> Column:
    """Whether a row lies in the ranges that ``columns`` have in ``rows``.

    The ranges are constants, so a scan of the log, whose files are sorted by
    robot and tick, skips the files and row groups outside them.
    """
    ends = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).collect()[0]
    inside = F.lit(True)
    for c in columns:
        low, high = ends[f"min_{c}"], ends[f"max_{c}"]
        inside = inside & (F.lit(False) if low is None else F.col(c).between(low, high))
    return inside


def canonical(rows: DataFrame) -> DataFrame:
    """First-stored valid row per (robot_id, tick)."""
    return rows.groupBy(*KEY).agg(
        F.min("trajectory_id").alias("trajectory_id"),
        F.min_by("x_coord", "trajectory_id").alias("x_coord"),
        F.min_by("y_coord", "trajectory_id").alias("y_coord"))


def merge_samples(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Log the batch's new or better samples; return them with an ``improved`` flag.

    A row is logged when its (robot_id, tick) has no logged sample yet
    (``improved`` false) or only ones with a larger trajectory_id
    (``improved`` true: it replaces the sample analyses used so far).  The flag
    is logged too, so the changes are read back without another look at the log.
    """
    bid = f"b{batch_id}"
    before = st.parts_before(spark, store, "trajectories", bid)
    part = st.published_batch(spark, store, "trajectories", bid)
    if part is None:
        if before:
            rows = unique_samples(batch)
            # Only the logged rows of keys this batch touches matter.  The semi-join
            # filters the log as it is read; adaptive execution broadcasts the
            # batch's keys when they prove small at run time.
            old = (st.read_parts(spark, "trajectories", before).where(within(batch, *KEY))
                   .join(rows.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(F.min("trajectory_id").alias("_old")))
            fresh = (rows.join(old, KEY, "left")
                     .where(F.col("_old").isNull() | (F.col("trajectory_id") < F.col("_old")))
                     .select(*schemas.TRAJECTORIES.names, F.col("_old").isNotNull().alias("improved"))
                     .repartitionByRange(*KEY))
        else:
            # One sort serves both the choice of the first stored rows and the order of the log.
            first = F.row_number().over(Window.partitionBy(*KEY).orderBy("trajectory_id"))
            fresh = (spread_by_range(valid_rows(batch), *KEY).withColumn("_n", first).where("_n = 1")
                     .select(*schemas.TRAJECTORIES.names, F.lit(False).alias("improved")))
        part = st.append(spark, store, "trajectories", fresh.sortWithinPartitions(*KEY), bid)
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(part)
    # A constant lets Spark leave out all work on improved samples.
    return changes if before else changes.withColumn("improved", F.lit(False))


def _paths(spark, store, checkpoint, name):
    store = store or scratch_path(spark, f"{name}-store")
    checkpoint = checkpoint or f"{store.rstrip('/')}/_stream_checkpoint"
    return store, checkpoint


# -------------------------------------------------------------- extents

def stream_extents(spark: SparkSession, path: str, store: str | None = None,
                   checkpoint: str | None = None, width: int = SCAN_BUCKET) -> DataFrame:
    """Keep every registered robot's bounding box current as positions stream in.

    Boxes are kept per robot and tick bucket.  New samples widen their
    bucket's box and add to its count; when a better (earlier stored) row
    replaces a sample already counted, only that bucket's box is recomputed
    from the log.  A robot's box is the union of its bucket boxes.
    """
    store, checkpoint = _paths(spark, store, checkpoint, "extents")
    w = F.lit(int(width))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(spark, store, "extents", batch_id):
            return
        changes = merge_samples(spark, store, batch, batch_id).withColumn(
            "bucket", F.floor(F.col("tick") / w).cast("bigint"))
        redo = changes.where("improved").select("robot_id", "bucket").distinct()
        keys = ["robot_id", "bucket"]
        delta = (changes.where(~F.col("improved")).join(redo, keys, "left_anti")
                 .groupBy(*keys).agg(
                     F.max("x_coord").alias("dmax_x"), F.min("x_coord").alias("dmin_x"),
                     F.max("y_coord").alias("dmax_y"), F.min("y_coord").alias("dmin_y"),
                     F.count(F.lit(1)).alias("dn")))
        cur = st.read_any(spark, store, "extents", BUCKET_EXTENT_SCHEMA).join(redo, keys, "left_anti")
        merged = cur.join(delta, keys, "full").select(
            *keys,
            F.greatest("max_x", "dmax_x").alias("max_x"), F.least("min_x", "dmin_x").alias("min_x"),
            F.greatest("max_y", "dmax_y").alias("max_y"), F.least("min_y", "dmin_y").alias("min_y"),
            (F.coalesce("samples", F.lit(0)) + F.coalesce("dn", F.lit(0))).alias("samples"))
        logged = st.read(spark, store, "trajectories").where(within(batch, "robot_id")).withColumn(
            "bucket", F.floor(F.col("tick") / w).cast("bigint")).join(redo, keys, "left_semi")
        again = (canonical(logged).withColumn("bucket", F.floor(F.col("tick") / w).cast("bigint"))
                 .groupBy(*keys).agg(
                     F.max("x_coord").alias("max_x"), F.min("x_coord").alias("min_x"),
                     F.max("y_coord").alias("max_y"), F.min("y_coord").alias("min_y"),
                     F.count(F.lit(1)).alias("samples")))
        st.replace_with_marker(spark, store, "extents", merged.unionByName(again), str(batch_id))

    run(source(spark, path, "trajectories"), apply, checkpoint)
    robots = read_table(spark, path, "robots")
    boxes = st.read_any(spark, store, "extents", BUCKET_EXTENT_SCHEMA).groupBy("robot_id").agg(
        F.max("max_x").alias("max_x"), F.min("min_x").alias("min_x"),
        F.max("max_y").alias("max_y"), F.min("min_y").alias("min_y"),
        F.sum("samples").alias("samples"))
    return (boxes.join(robots, "robot_id")
            .select("robot_id", F.col("name").alias("robot_name"), "max_x", "min_x", "max_y",
                    "min_y", "samples").orderBy("robot_id"))


# ------------------------------------------------------ activity windows

def stream_activity_windows(spark: SparkSession, path: str, w: int = HOUR,
                            store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Active robots and samples per window, kept current as positions stream in."""
    store, checkpoint = _paths(spark, store, checkpoint, "windows")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(spark, store, "windows", batch_id):
            return
        bid = f"b{batch_id}"
        before = st.read_parts(spark, "trajectories", st.parts_before(spark, store, "trajectories", bid)).where(
            within(batch, "robot_id"))
        changes = merge_samples(spark, store, batch, batch_id).where(~F.col("improved"))
        new = changes.withColumn("window_start", window_start(F.col("tick"), w))
        touched = new.select("robot_id", "window_start").distinct()
        seen = (before.select("robot_id", window_start(F.col("tick"), w).alias("window_start"))
                .join(touched, ["robot_id", "window_start"], "left_semi").distinct())
        new_robots = (new.select("window_start", "robot_id").distinct()
                      .join(seen, ["window_start", "robot_id"], "left_anti")
                      .groupBy("window_start").agg(F.count(F.lit(1)).alias("dr")))
        new_samples = new.groupBy("window_start").agg(F.count(F.lit(1)).alias("ds"))
        cur = st.read_any(spark, store, "windows", WINDOW_SCHEMA)
        merged = (cur.join(new_samples, "window_start", "full").join(new_robots, "window_start", "full")
                  .select("window_start",
                          (F.coalesce("robots", F.lit(0)) + F.coalesce("dr", F.lit(0))).alias("robots"),
                          (F.coalesce("samples", F.lit(0)) + F.coalesce("ds", F.lit(0))).alias("samples")))
        st.replace_with_marker(spark, store, "windows", merged, str(batch_id))

    run(source(spark, path, "trajectories"), apply, checkpoint)
    return st.read_any(spark, store, "windows", WINDOW_SCHEMA).orderBy("window_start")


# ------------------------------------------------------ pair proximity

def _pair_stream(spark, path, a, b):
    robots = read_table(spark, path, "robots")
    ida, idb = robot_id_by_name(robots, a), robot_id_by_name(robots, b)
    ids = [i for i in (ida, idb) if i is not None]
    s = source(spark, path, "trajectories")
    return s.where(F.col("robot_id").isin(ids) if ids else F.lit(False)), ida, idb


def _update_close(spark, store, batch, batch_id, ida, idb, eps):
    """Refresh the pair's close ticks for the ticks this batch touched; return (close, ticks)."""
    changes = merge_samples(spark, store, batch, batch_id)
    ticks = changes.select("tick").distinct()
    cur = st.read_any(spark, store, "close", CLOSE_SCHEMA).join(ticks, "tick", "left_anti")
    if ida is None or idb is None or ida == idb:
        fresh = spark.createDataFrame([], CLOSE_SCHEMA)
    else:
        s = canonical(st.read(spark, store, "trajectories").where(within(batch, "tick")).join(ticks, "tick", "left_semi"))
        fresh = prox.pair_close(s, ida, idb, eps)
    return cur.unionByName(fresh), ticks


def _episode_rows(close: DataFrame) -> DataFrame:
    return prox.episodes(close).select(
        F.col("start_tick").alias("region_start_time"), F.col("end_tick").alias("region_end_time"),
        F.col("x_min").alias("region_x_min"), F.col("x_max").alias("region_x_max"),
        F.col("y_min").alias("region_y_min"), F.col("y_max").alias("region_y_max"))


def update_episodes(old: DataFrame, close: DataFrame, ticks: DataFrame) -> DataFrame:
    """Episodes after the close ticks changed at ``ticks``.

    Only episodes that contain or border a touched tick can grow, split,
    merge or vanish; the close ticks in their span and at the touched ticks
    are regrouped, every other episode is kept as it was.
    """
    reach = old.select("region_start_time", (F.col("region_start_time") - 1).alias("start_time"),
                       (F.col("region_end_time") + 1).alias("end_time"))
    near = in_interval(ticks, reach, interval_cols=("region_start_time",))
    hit = old.join(near.select("region_start_time").distinct(), "region_start_time", "left_semi")
    kept = old.join(hit.select("region_start_time"), "region_start_time", "left_anti")
    spans = hit.select(F.explode(F.sequence("region_start_time", "region_end_time")).alias("tick"))
    region = spans.unionByName(ticks).distinct()
    redone = _episode_rows(close.join(region, "tick", "left_semi"))
    return kept.unionByName(redone)


def stream_close_alerts(spark: SparkSession, path: str, a: str = DEFAULT_PAIR[0],
                        b: str = DEFAULT_PAIR[1], eps: float = 1.0, store: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """One alert per tick at which robots ``a`` and ``b`` are close, as positions stream in."""
    store, checkpoint = _paths(spark, store, checkpoint, "alerts")
    stream, ida, idb = _pair_stream(spark, path, a, b)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(spark, store, "close", batch_id):
            return
        close, _ = _update_close(spark, store, batch, batch_id, ida, idb, eps)
        st.replace_with_marker(spark, store, "close", close, str(batch_id))

    run(stream, apply, checkpoint)
    return st.read_any(spark, store, "close", CLOSE_SCHEMA).orderBy("tick")


def stream_episodes(spark: SparkSession, path: str, a: str = DEFAULT_PAIR[0],
                    b: str = DEFAULT_PAIR[1], eps: float = 1.0, store: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Proximity episodes of ``a`` and ``b`` kept current; late rows extend or join episodes."""
    store, checkpoint = _paths(spark, store, checkpoint, "episodes")
    stream, ida, idb = _pair_stream(spark, path, a, b)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(spark, store, "episodes", batch_id):
            return
        if not _applied(spark, store, "close", batch_id):
            close, _ = _update_close(spark, store, batch, batch_id, ida, idb, eps)
            st.replace_with_marker(spark, store, "close", close, str(batch_id))
        # The ticks this batch touched, read back from its logged samples.
        part = st.published_batch(spark, store, "trajectories", f"b{batch_id}")
        ticks = spark.read.schema(schemas.TRAJECTORIES).parquet(part).select("tick").distinct()
        close = st.read_any(spark, store, "close", CLOSE_SCHEMA)
        old = st.read_any(spark, store, "episodes", EPISODE_SCHEMA)
        st.replace_with_marker(spark, store, "episodes", update_episodes(old, close, ticks),
                               str(batch_id))

    run(stream, apply, checkpoint)
    return st.read_any(spark, store, "episodes", EPISODE_SCHEMA).orderBy("region_start_time")


# ------------------------------------------------------ interval totals

def touched_ranges(ticks: DataFrame, changed: DataFrame, width: int) -> DataFrame:
    """Per robot and changed bucket, a tick range [lo, hi] holding every segment of ``ticks``
    that contains a changed tick of the bucket.

    lo is the last tick of ``ticks`` before the bucket (or the bucket's first
    tick), hi the first one after it (or the bucket's last tick): no row of
    ``ticks`` lies between lo and the bucket, so a segment reaching out of
    the bucket ends exactly there.  Only per-bucket minima and maxima are
    ordered.
    """
    w = F.lit(int(width))
    cb = changed.select("robot_id", F.floor(F.col("tick") / w).cast("bigint").alias("bucket")).distinct()
    ob = (ticks.groupBy("robot_id", F.floor(F.col("tick") / w).cast("bigint").alias("bucket"))
          .agg(F.min("tick").alias("_first"), F.max("tick").alias("_last")))
    u = (ob.withColumn("_changed", F.lit(False))
         .unionByName(cb.select("robot_id", "bucket", F.lit(None).cast("bigint").alias("_first"),
                                F.lit(None).cast("bigint").alias("_last"), F.lit(True).alias("_changed"))))
    before = (Window.partitionBy("robot_id").orderBy(F.col("bucket"), F.col("_changed").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    after = (Window.partitionBy("robot_id").orderBy(F.col("bucket"), F.col("_changed"))
             .rowsBetween(1, Window.unboundedFollowing))
    u = u.select("robot_id", "bucket", "_changed",
                 F.max("_last").over(before).alias("_prev"), F.min("_first").over(after).alias("_next"))
    return u.where("_changed").select(
        "robot_id", "bucket",
        F.coalesce("_prev", F.col("bucket") * w).alias("lo"),
        F.coalesce("_next", (F.col("bucket") + 1) * w - 1).alias("hi"))


def _range_rows(rows: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """Rows inside each range, tagged with the range's bucket (a row may be in several)."""
    w = F.lit(int(width))
    spans = ranges.withColumn("_b", F.explode(F.sequence(
        F.floor(F.col("lo") / w).cast("bigint"), F.floor(F.col("hi") / w).cast("bigint"))))
    tagged = rows.withColumn("_b", F.floor(F.col("tick") / w).cast("bigint"))
    return (tagged.join(spans.withColumnRenamed("bucket", "range_bucket"), ["robot_id", "_b"])
            .where(F.col("tick").between(F.col("lo"), F.col("hi")))
            .drop("_b", "lo", "hi"))


def _touching_segments(in_range: DataFrame, changed: DataFrame, width: int) -> DataFrame:
    """Segments between consecutive rows of a range that contain one of its changed ticks.

    Changed ticks are merged into the ordered rows as marks.  A running count
    of marks then tells whether one lies in a segment, so a range is read once
    however many of its ticks changed.
    """
    marks = changed.select("robot_id", F.floor(F.col("tick") / F.lit(int(width))).cast("bigint").alias("range_bucket"),
                           "tick", F.lit(None).cast("double").alias("x_coord"),
                           F.lit(None).cast("double").alias("y_coord"), F.lit(1).alias("mark"))
    rows = (in_range.select("robot_id", "range_bucket", "tick", "x_coord", "y_coord", F.lit(0).alias("mark"))
            .unionByName(marks).groupBy("robot_id", "range_bucket", "tick")
            .agg(F.max("x_coord").alias("x_coord"), F.max("y_coord").alias("y_coord"), F.max("mark").alias("mark")))
    win = Window.partitionBy("robot_id", "range_bucket").orderBy("tick")
    upto = F.sum("mark").over(win.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = rows.withColumn("upto", upto).where(F.col("x_coord").isNotNull())
    before = F.lag(F.struct("tick", "x_coord", "y_coord", (F.col("upto") - F.col("mark")).alias("marks"))).over(win)
    hit = (kept.withColumn("prev", before).where(F.col("upto") > F.col("prev.marks"))
           .select("robot_id", F.col("prev.tick").alias("prev_tick"), "tick", F.col("prev.x_coord").alias("prev_x"),
                   F.col("prev.y_coord").alias("prev_y"), "x_coord", "y_coord").distinct())
    return hit.select("robot_id", "prev_tick", "tick",
                      euclidean(F.col("x_coord") - F.col("prev_x"),
                                F.col("y_coord") - F.col("prev_y")).alias("distance"),
                      (F.col("tick") - F.col("prev_tick")).alias("elapsed"))


def stream_interval_totals(spark: SparkSession, path: str, store: str | None = None,
                           checkpoint: str | None = None, width: int = SCAN_BUCKET) -> DataFrame:
    """Per interval and robot path length and elapsed ticks, kept current as positions stream in.

    A batch's samples can only change segments whose tick range contains
    one of the changed ticks.  On each side (the samples before the batch,
    and after it) those segments lie between that side's last sample before
    and first sample after each changed tick bucket, so only these small
    neighbourhoods are read again; the totals change by the new segments'
    sums minus the old ones'.
    """
    store, checkpoint = _paths(spark, store, checkpoint, "totals")
    intervals = read_table(spark, path, "target_intervals")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(spark, store, "totals", batch_id):
            return
        bid = f"b{batch_id}"
        changes = merge_samples(spark, store, batch, batch_id).select(*KEY, "x_coord", "y_coord")
        before = st.parts_before(spark, store, "trajectories", bid)
        if not before:
            ordered = spread(changes.withColumn("bucket", bucket(F.col("tick"), width)), "robot_id", "bucket")
            first = interval_segment_totals(segments_of(ordered, width), intervals)
            st.replace_with_marker(spark, store, "totals", first, str(batch_id))
            return
        robots = changes.select("robot_id").distinct()
        logged = st.read_parts(spark, "trajectories", before).where(
            within(batch, "robot_id")).join(
            robots, "robot_id", "left_semi")
        # Old samples are the logged ones; new ones add the batch's changes.
        old_ranges = touched_ranges(logged.select(*KEY), changes, width)
        new_ranges = touched_ranges(logged.select(*KEY).unionByName(changes.select(*KEY)),
                                    changes, width)

        def first_stored(ranges):
            r = _range_rows(logged, ranges, width)
            return r.groupBy(*KEY, "range_bucket").agg(
                F.min_by("x_coord", "trajectory_id").alias("x_coord"),
                F.min_by("y_coord", "trajectory_id").alias("y_coord"))

        old_in = first_stored(old_ranges)
        new_in = (first_stored(new_ranges).join(changes.select(*KEY), KEY, "left_anti")
                  .unionByName(_range_rows(changes, new_ranges, width)
                               .select(*KEY, "range_bucket", "x_coord", "y_coord")))
        old_t = interval_segment_totals(_touching_segments(old_in, changes, width), intervals)
        new_t = interval_segment_totals(_touching_segments(new_in, changes, width), intervals)
        delta = (new_t.join(old_t.select("interval_id", "robot_id", F.col("distance").alias("od"),
                                         F.col("elapsed").alias("oe"), F.col("segments").alias("os")),
                            ["interval_id", "robot_id"], "full")
                 .select("interval_id", "robot_id",
                         (F.coalesce("distance", F.lit(0.0)) - F.coalesce("od", F.lit(0.0))).alias("dd"),
                         (F.coalesce("elapsed", F.lit(0)) - F.coalesce("oe", F.lit(0))).alias("de"),
                         (F.coalesce("segments", F.lit(0)) - F.coalesce("os", F.lit(0))).alias("ds")))
        cur = st.read_any(spark, store, "totals", TOTALS_SCHEMA)
        merged = (cur.join(delta, ["interval_id", "robot_id"], "full")
                  .select("interval_id", "robot_id",
                          (F.coalesce("distance", F.lit(0.0)) + F.coalesce("dd", F.lit(0.0))).alias("distance"),
                          (F.coalesce("elapsed", F.lit(0)) + F.coalesce("de", F.lit(0))).alias("elapsed"),
                          (F.coalesce("segments", F.lit(0)) + F.coalesce("ds", F.lit(0))).alias("segments"))
                  .where(F.col("segments") > 0))
        st.replace_with_marker(spark, store, "totals", merged, str(batch_id))

    run(source(spark, path, "trajectories"), apply, checkpoint)
    return st.read_any(spark, store, "totals", TOTALS_SCHEMA).orderBy("interval_id", "robot_id")


# ------------------------------------------------------ silent robots

SILENCE_SCHEMA = StructType([
    StructField("robot_id", LongType(), False), StructField("silent_since", LongType(), False),
    StructField("resumed_tick", LongType())])
STRETCH_SCHEMA = StructType([StructField(c, LongType(), False) for c in ("robot_id", "first", "last")])


def joined_stretches(stretches: DataFrame, max_silence: int) -> DataFrame:
    """``stretches`` (robot_id, first, last) with those at most ``max_silence`` ticks apart made one."""
    order = Window.partitionBy("robot_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") - reached > F.lit(int(max_silence)), F.lit(True))
    numbered = stretches.withColumn("begins", begins.cast("long")).withColumn(
        "number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("robot_id", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def silences(stretches: DataFrame, max_silence: int) -> DataFrame:
    """The gaps between a robot's stretches; the last one is open if others reported much later."""
    order = Window.partitionBy("robot_id").orderBy("first")
    latest = stretches.agg(F.max("last").alias("latest"))
    return (stretches.withColumn("resumed_tick", F.lead("first").over(order)).join(F.broadcast(latest))
            .where(F.col("resumed_tick").isNotNull() | (F.col("latest") - F.col("last") > F.lit(int(max_silence))))
            .select("robot_id", F.col("last").alias("silent_since"), "resumed_tick"))


def stream_silence_alerts(spark: SparkSession, path: str, max_silence: int = 300, store: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Alert when a robot has sent no report for more than ``max_silence`` ticks, until it reports again.

    All that is kept of the reports are the stretches without such a silence.
    A late report joins, extends or adds a stretch, so it ends, shortens, splits
    or removes a silence alerted before, and reports that arrive twice change
    nothing.  After every micro-batch the store's ``silences`` holds the alerts
    as they then stand; ``resumed_tick`` is null while a robot is silent.
    Reports need no valid position.
    """
    store, checkpoint = _paths(spark, store, checkpoint, "silences")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(spark, store, "silences", batch_id):
            return
        # Reports of one such bucket are never a silence apart, so at most two ticks of each are sorted.
        bucket = F.floor(F.col("tick") / F.lit(max(int(max_silence), 1)))
        arrived = batch.groupBy("robot_id", bucket.alias("b")).agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
        known = st.read_any(spark, store, "stretches", STRETCH_SCHEMA)
        joined = cut(joined_stretches(known.unionByName(arrived.drop("b")), max_silence))
        st.replace_with_marker(spark, store, "stretches", joined, str(batch_id))
        st.replace_with_marker(spark, store, "silences", silences(joined, max_silence), str(batch_id))

    run(source(spark, path, "trajectories"), apply, checkpoint)
    return st.read_any(spark, store, "silences", SILENCE_SCHEMA).orderBy("robot_id", "silent_since")


STREAM_SILENCE_ALERTS_SQL = """
WITH reports AS (SELECT DISTINCT robot_id, tick FROM trajectories),
next AS (SELECT *, lead(tick) OVER (PARTITION BY robot_id ORDER BY tick) AS resumed_tick FROM reports)
SELECT robot_id, tick AS silent_since, resumed_tick FROM next
WHERE coalesce(resumed_tick, (SELECT max(tick) FROM reports)) - tick > 300"""


# ------------------------------------------------------ landed lines

def _new_lines(spark, store, table, batch, bid):
    """Log this batch's (path, line_no) lines not logged before; return the logged part."""
    part = st.published_batch(spark, store, table, bid)
    if part is None:
        parts = st.parts_before(spark, store, table, bid)
        logged = (spark.read.schema(schemas.CSV_LINES).parquet(*parts) if parts
                  else spark.createDataFrame([], schemas.CSV_LINES))
        fresh = (batch.select("path", "line_no", "line").dropDuplicates(["path", "line_no"])
                 .join(logged.select("path", "line_no"), ["path", "line_no"], "left_anti"))
        part = st.append(spark, store, table, fresh, bid)
    return spark.read.schema(schemas.CSV_LINES).parquet(part)


def _settle_lines(batch: DataFrame, held: DataFrame, rejected: DataFrame):
    """Decide a batch of position lines against the samples and rejects stored before it.

    Returns (new samples, rejects, keys of stored samples that a new one
    replaces).  Of all lines for one robot and tick, the first path's counts,
    whenever it arrives; samples stored without a path always stay.
    """
    line = ["path", "line_no"]
    lines = (batch.groupBy(*line).agg(F.min("line").alias("line"))
             .join(rejected.select(*line), line, "left_anti")
             .join(held.select("path", F.col("tick").alias("line_no")), line, "left_anti"))
    valid, rejects = landed.valid_tracks(lines)
    holder = held.groupBy(*KEY).agg(F.min(F.struct("path", "raw")).alias("holder"))
    met = cut(valid.join(holder, KEY, "left").withColumn(
        "stays", F.col("holder").isNotNull() & F.coalesce(F.col("holder.path") < F.col("path"), F.lit(True))))
    replaced = met.where(F.col("holder").isNotNull() & ~F.col("stays"))
    duplicates = met.where("stays").select(*line, "raw").unionByName(
        replaced.select("holder.path", F.col("tick").alias("line_no"), "holder.raw"))
    return (met.where(~F.col("stays")).select(*KEY, "x_coord", "y_coord", "path", "raw"),
            rejects.unionByName(duplicates.withColumn("reason", F.lit("duplicate"))), replaced.select(*KEY))


def stream_ingest_trajectory_files(spark: SparkSession, path: str, store: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Ingest landed position lines as they arrive into the store's samples table.

    After every micro-batch, the store's ``trajectories`` and
    ``trajectory_rejects`` hold what the batch loader makes of the lines that
    have arrived so far; only the ids differ.  A sample keeps its id, which
    holds the number of its micro-batch.  When a file's line arrives after a
    later file's line for the same robot and tick, it replaces that one, and
    only the data folders with replaced samples are written again.
    """
    store, checkpoint = _paths(spark, store, checkpoint, "ingest")

    def apply(batch: DataFrame, batch_id: int) -> None:
        bid = f"lines-{batch_id}"
        if st.published_batch(spark, store, "trajectories", bid) is not None:
            return
        sources = batch.select(landed.track_robot_id(F.col("path")).alias("robot_id"), F.col("line_no").alias("tick"))
        held = st.read_any(spark, store, "trajectories", schemas.TRACK_ADDITIONS).where(within(sources, *KEY))
        rejected = st.read_parts(spark, "trajectory_rejects",
                                 st.parts_before(spark, store, "trajectory_rejects", bid))
        new, rejects, replaced = _settle_lines(batch, held, rejected)
        numbered = dense_number(new, ["robot_id", "path", "tick"], "_n").select(
            (F.lit((batch_id + 1) << 40) + F.col("_n")).alias("trajectory_id"), *new.columns)
        st.append(spark, store, "trajectory_rejects", rejects, bid)
        st.append(spark, store, "trajectories", numbered, bid,
                  st.without_rows(spark, store, "trajectories", replaced, schemas.TRACK_ADDITIONS))

    run(source(spark, path, "trajectory_csv_lines"), apply, checkpoint)
    return st.read(spark, store, "trajectories").orderBy("robot_id", "tick")


def stream_registry_appends(spark: SparkSession, path: str, store: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Apply landed registry lines to the robots table continuously.

    Lines are logged as they arrive; the registry is small, so each batch
    re-decides acceptance over all logged lines in (path, line_no) order
    against the robots stored when the job started.
    """
    store, checkpoint = _paths(spark, store, checkpoint, "registry")
    stored = read_table(spark, path, "robots")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(spark, store, "robots_now", batch_id):
            return
        _new_lines(spark, store, "registry_lines", batch, f"b{batch_id}")
        logged = st.read_any(spark, store, "registry_lines", schemas.CSV_LINES)
        acc, rejects = landed.load_registry(logged, stored)
        st.replace_with_marker(spark, store, "registry_rejects", rejects, str(batch_id))
        st.replace_with_marker(spark, store, "robots_now",
                               stored.unionByName(acc.select("robot_id", "name")), str(batch_id))

    run(source(spark, path, "robot_csv_lines"), apply, checkpoint)
    return st.read_any(spark, store, "robots_now", schemas.ROBOTS).orderBy("robot_id")

