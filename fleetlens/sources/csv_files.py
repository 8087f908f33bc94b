"""Text files as landed lines: one row per physical line with its file and number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import cut


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` (below ``folder``), ``line_no`` from 1 and ``line`` of every file in a folder tree.

    Only a line feed ends a line; blank lines count.  Spark reads large files
    in blocks.  A line's number is its place in its block plus the lines of the
    blocks before it, so no file has to pass through one task.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    full = F.regexp_replace(F.col("_metadata.file_path"), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    decoded = F.url_decode(F.regexp_replace(full, r"\+", "%2B"))
    lines = cut(spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder).select(
        F.substring(decoded, len(root.rstrip("/")) + 2, 1 << 20).alias("path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line")))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("path", "block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped")))
    return lines.join(blocks, ["path", "block"]).select(
        "path", (F.col("at") - F.col("first") + F.col("skipped") + 1).alias("line_no"), "line")
