"""Dealing rows out to a fixed number of tasks.

Adaptive execution merges small shuffle partitions up to a size in compressed
bytes.  Ticks and robot ids take only a few bytes each once compressed, so a
merged partition can hold tens of millions of rows, which a sort or a grouping
then keeps in one task's memory.  Here the number of tasks stays at the
session's ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def _width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows, those with equal ``keys`` in the same task."""
    return df.repartition(_width(df), *keys)


def spread_by_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """The rows sorted by ``order`` across tasks, but not within them."""
    return df.repartitionByRange(_width(df), *order)


def spread_in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """The rows sorted by ``order`` within and across tasks."""
    return spread_by_range(df, *order).sortWithinPartitions(*order)
