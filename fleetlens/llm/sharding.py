"""Shuffling a corpus into shards in two passes, each within bounded memory.

The first pass scatters the rows over buckets that fit in memory.  The second
puts each bucket in random order by a Fisher-Yates shuffle and writes it.  A
shard is a number of buckets one after another, so all its orders are open.

A row's shard depends on its id and the number of shards only.  Each shard
draws a seeded hash for the id and the highest draw wins, so that a further
shard takes rows from all others and moves none between them.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from fleetlens.llm.common import read_table
from fleetlens.session import scratch_path

#: Starts of buckets that are sent to every task; more than these are joined by a shuffle.
SENT = 1_000_000


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of a key, from 0; a null key has one too."""
    draws = [F.struct(F.xxhash64(F.lit(seed), key, F.lit(i)), F.lit(i).alias("shard")) for i in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def row_bytes(docs: DataFrame) -> Column:
    """About how many bytes a row takes: text and binary columns by length, others by their JSON text or as 8."""
    total = F.lit(8)
    for field in docs.schema:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            column = F.to_json(F.struct(column))
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            column = F.lit("8 bytes ")
        total = total + F.coalesce(F.octet_length(column), F.lit(0))
    return total


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0, bucket_bytes: int = 16 << 20,
                 id_column: str = "doc_id") -> DataFrame:
    """Write ``docs`` to ``path`` in shuffled order and return what was written.

    The result has the struct ``row`` with all columns of ``docs``, ``shard``,
    and ``slot``, the row's place in its shard from 0 without gaps.  Buckets
    hold about ``bucket_bytes``, all columns counted, and a task has about one
    bucket to shuffle.  Rows that share an id share a shard, but not a bucket.
    Null and empty texts are rows like any other.  An empty table gives no rows.
    """
    place = F.monotonically_increasing_id()  # tells rows with equal ids apart
    scattered = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.lit(seed), place).alias("draw"),
                            shard_of(F.col(id_column), shards, seed).alias("shard"))
    sizes = (docs.select(shard_of(F.col(id_column), shards, seed).alias("shard"), row_bytes(docs).alias("size"))
             .groupBy("shard").agg(F.sum("size")).collect())  # a row for each shard
    buckets = {shard: ceil(size / bucket_bytes) for shard, size in sizes}
    number = F.create_map(*[F.lit(x) for entry in (buckets or {0: 1}).items() for x in entry])[F.col("shard")]
    filled = (scattered.withColumn("bucket", F.pmod("draw", number))
              .repartition(max(1, sum(buckets.values())), "shard", "bucket").groupBy("shard", "bucket")
              .agg(F.sort_array(F.collect_list(F.struct("draw", "row"))).alias("rows")))
    (filled.select("shard", "bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "entry"))
     .select("bucket", "at", "entry.row", "shard").write.partitionBy("shard").parquet(path))
    written = docs.sparkSession.read.schema(
        f"bucket long, at int, row {scattered.schema['row'].dataType.simpleString()}, shard int").parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (written.groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    starts = F.broadcast(starts) if sum(buckets.values()) <= SENT else starts
    return written.join(starts, ["shard", "bucket"]).select("row", "shard", (F.col("start") + F.col("at")).alias("slot"))


def document_shards(spark: SparkSession, tables_path: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    docs = read_table(spark, tables_path, "documents").select("doc_id", "text")
    written = write_shards(docs, scratch_path(spark, "shards"))
    text = F.coalesce("row.text", F.lit(""))
    return written.select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
                          shard_of(F.col("row.doc_id"), 9).alias("grown_shard"))
