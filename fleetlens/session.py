"""Spark session helpers shared by jobs, tests and tools."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "fleetlens") -> SparkSession:
    """A session tuned for the library's plans.

    AQE stays on so skewed joins are split and small shuffles coalesced at
    run time.  On a cluster, pass the cluster's master and either a
    partition count sized so one shuffle partition stays well under
    executor memory (about input bytes / 128 MB) or None to keep the
    cluster's setting; AQE then coalesces partitions that turn out small.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is.  Only when nothing is set (local runs and tests) a fresh private
    folder is created, once per Spark context.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    in_use = context._jsc.sc().getCheckpointDir()
    if in_use.isDefined():
        return named or in_use.get()
    if not named and not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = named or tempfile.mkdtemp(prefix="fleetlens-ckpt-")
    context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut(df):
    """Materialise ``df`` with a reliable checkpoint, cutting its lineage.

    The data goes to the session's shared checkpoint folder, so a lost
    executor never loses it (unlike a local checkpoint).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps read the written table, so a lost executor costs no
    recomputation and each expensive pass over the rows runs once.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
