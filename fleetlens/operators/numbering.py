"""Dense 1..n numbering of a large DataFrame in a given order.

A window without partition keys would move every row into one task.
Instead the rows are range-partitioned and sorted, materialised once with a
reliable checkpoint (so re-reading gives the same partitions), counted per
partition, and each row gets its partition's offset plus its position
inside the partition.  The offset table has one row per partition, so
broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.partitions import spread_in_order
from fleetlens.session import cut


def dense_number(df: DataFrame, order: Sequence[Column | str], out: str) -> DataFrame:
    """Add ``out`` = 1..n following ``order`` (which should be a total order)."""
    sorted_df = cut(spread_in_order(df, *order))
    tagged = sorted_df.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    j = tagged.join(F.broadcast(offsets), "_pid")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return j.select(*df.columns, (F.coalesce(F.col("_off"), F.lit(0)) + pos + 1)
                    .cast("bigint").alias(out))
