"""Ordered scans over one entity's history that never put it in one task.

A robot (or a robot pair) can hold a large share of all rows, so a window
partitioned by the entity alone would send that share through one task.
Here every scan runs in two levels instead:

1. rows are partitioned by (keys, bucket), where ``bucket = order div width``,
   and the window works inside each bucket;
2. a per-bucket summary (one row per non-empty bucket, at most
   ``clock / width`` rows per entity) carries the state across bucket
   boundaries and is joined back on (keys, bucket).

This is a parallel prefix scan built from ordinary windows, aggregates and
joins, so it keeps Catalyst's planning and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ticks import SCAN_BUCKET, bucket


def _with_bucket(df: DataFrame, order: str, width: int) -> DataFrame:
    if "bucket" in df.columns:
        return df
    return df.withColumn("bucket", bucket(F.col(order), width))


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  width: int = SCAN_BUCKET, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>``: the row just before, per ``keys``.

    Like ``lag`` over ``Window.partitionBy(keys).orderBy(order)``, but
    bucketed.  ``order`` must be unique within ``keys``.  The result keeps a
    ``bucket`` column.
    """
    keys = list(keys)
    d = _with_bucket(df, order, width)
    part = keys + ["bucket"]
    w = Window.partitionBy(*part).orderBy(order)
    d = d.withColumn("_lo", F.lag(order).over(w))
    for c in cols:
        d = d.withColumn(f"_l_{c}", F.lag(c).over(w))
    last = d.groupBy(*part).agg(
        F.max(order).alias("_bo"),
        *[F.max_by(c, order).alias(f"_b_{c}") for c in cols])
    wb = Window.partitionBy(*keys).orderBy("bucket")
    carry = last.select(*part, F.lag("_bo").over(wb).alias("_co"),
                        *[F.lag(f"_b_{c}").over(wb).alias(f"_c_{c}") for c in cols])
    d = d.join(carry, part, "left")
    first = F.col("_lo").isNull()
    out = [F.col(c) for c in df.columns if c != "bucket"] + [F.col("bucket")]
    out.append(F.when(first, F.col("_co")).otherwise(F.col("_lo")).alias(prefix + order))
    for c in cols:
        out.append(F.when(first, F.col(f"_c_{c}")).otherwise(F.col(f"_l_{c}")).alias(prefix + c))
    return d.select(*out)


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: Column | str,
                out: str, width: int = SCAN_BUCKET) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows at or before this one, per ``keys``.

    Nulls are skipped.  With ``value`` = the order column where a run starts
    (null elsewhere), ``out`` is the start of the run each row belongs to:
    the gaps-and-islands label, computed without a window over the whole
    entity.
    """
    keys = list(keys)
    d = _with_bucket(df, order, width)
    part = keys + ["bucket"]
    v = F.col(value) if isinstance(value, str) else value
    d = d.withColumn("_v", v)
    w = (Window.partitionBy(*part).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.max("_v").over(w))
    summary = d.groupBy(*part).agg(F.max("_v").alias("_bmax"))
    wb = (Window.partitionBy(*keys).orderBy("bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*part, F.max("_bmax").over(wb).alias("_carry"))
    d = d.join(carry, part, "left")
    cols = [F.col(c) for c in df.columns if c != "bucket"] + [F.col("bucket")]
    return d.select(*cols, F.greatest(F.col("_local"), F.col("_carry")).alias(out))


def consecutive_runs(df: DataFrame, keys: Sequence[str], order: str,
                     width: int = SCAN_BUCKET, out: str = "run_start") -> DataFrame:
    """Label rows with the start of their run of consecutive ``order`` values.

    A run is a maximal set of rows at t, t+1, ..., t+k; any missing value
    ends it.  One window pass per bucket finds the run starts that the
    bucket can decide alone (a gap to the previous row in the bucket) and
    their running maximum; a per-bucket summary then decides whether each
    bucket's first row starts a run (a gap to the previous bucket's last
    row) and carries the latest start across buckets.
    """
    keys = list(keys)
    d = _with_bucket(df, order, width)
    part = keys + ["bucket"]
    w = Window.partitionBy(*part).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(order).over(w)
    d = d.withColumn("_lp", prev)
    local_start = F.when(F.col("_lp").isNotNull() & (F.col("_lp") != F.col(order) - 1),
                         F.col(order))
    d = d.withColumn("_ls", F.max(local_start).over(upto))
    summary = d.groupBy(*part).agg(F.min(order).alias("_first"), F.max(order).alias("_last"),
                                   F.max("_ls").alias("_lsmax"))
    wb = Window.partitionBy(*keys).orderBy("bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(wb))
    first_starts = F.col("_prev_last").isNull() | (F.col("_prev_last") != F.col("_first") - 1)
    summary = (summary.withColumn("_fs", F.when(first_starts, F.col("_first")))
               .withColumn("_bmax", F.greatest("_lsmax", "_fs")))
    carry = summary.select(*part, "_fs", F.max("_bmax").over(
        wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    d = d.join(carry, part, "left")
    cols = [F.col(c) for c in df.columns if c != "bucket"] + [F.col("bucket")]
    return d.select(*cols, F.greatest("_ls", "_fs", "_carry").alias(out))
