"""How the filters of a corpus interact, in every order in which they could run.

A document's mask tells which filters it fails, and so decides what each step
of each order does with it.  All these outcomes together are one big integer: a
field of 64 bits for every step of every order, which is 1 where the document
is removed.  Adding up the integers of a part's documents counts all steps at
once.  No field can overflow into the next one below 2 ** 64 documents.

Spark counts the documents of each mask first, so a part's sum has at most as
many terms as there are masks, whatever its size.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import materialise, read_table

SPACES = " \t\n\v\f\r"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def packed_outcomes(mask: int, orders: np.ndarray) -> int:
    """The integer of a document that fails the filters whose bits are set in ``mask``."""
    fails = mask >> orders & 1
    removed = fails * (fails.cumsum(axis=1) == 1)  # by the first filter that it fails
    return int.from_bytes(removed.astype("<u8").tobytes(), "little")


def unpacked(total: int, orders: np.ndarray) -> np.ndarray:
    """The fields of a sum of packed outcomes, in the shape of ``orders``."""
    return np.frombuffer(total.to_bytes(8 * orders.size, "little"), "<u8").astype(np.int64).reshape(orders.shape)


def audit_filters(rows: DataFrame, names: str) -> DataFrame:
    """Counts of documents for every part, every order of the filters and every step.

    ``rows`` has ``part``, ``mask`` (bit i is set if the document fails the
    filter ``names[i]``, a letter) and the booleans ``good`` and ``toxic``.  Up
    to six filters are practical: they have 720 orders.  Returns ``part``,
    ``filter_order``, ``step`` (from 1) and

    * ``kept``: left after the step; ``removed``: taken out by it;
    * ``redundant``: failing the step's filter, but removed earlier;
    * ``unique_fails``: failing this filter only;
    * ``good_lost``, ``toxic_lost``: good and toxic ones among the removed;
    * ``shapley``: removed by the step's filter, summed over all orders.

    Repeated rows count as often as given.  An empty table has no parts.
    """
    steps = len(names)
    orders = np.array(list(permutations(range(steps))))
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                        *[(x, pa.int64()) for x in COUNTS]])

    def add_up(part: pa.Table) -> pa.Table:
        documents = good = toxic = everything = 0
        for mask, is_good, is_toxic, n in zip(*[part.column(x).to_pylist() for x in ("mask", "good", "toxic", "n")]):
            packed = n * packed_outcomes(mask, orders)
            documents, everything = documents + n, everything + packed
            good, toxic = good + packed * is_good, toxic + packed * is_toxic
        removed = unpacked(everything, orders)
        by_filter, fails, alone = np.zeros((3, steps), np.int64)
        np.add.at(by_filter, orders, removed)
        fails[orders[:, 0]] = removed[:, 0]    # a first filter removes all that fail it,
        alone[orders[:, -1]] = removed[:, -1]  # a last one those that fail no other
        counts = (documents - removed.cumsum(axis=1), removed, fails[orders] - removed, alone[orders],
                  unpacked(good, orders), unpacked(toxic, orders), by_filter[orders])
        letters = np.array(list(names))[orders]
        return pa.Table.from_arrays(
            [pa.repeat(part.column("part")[0], orders.size), pa.array(np.repeat(["".join(x) for x in letters], steps)),
             pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))), *[pa.array(x.ravel()) for x in counts]],
            schema=schema)

    counted = rows.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    return counted.groupBy("part").applyInArrow(
        add_up, "part string, filter_order string, step int, " + ", ".join(f"{x} long" for x in COUNTS))


def failed_filters(docs: DataFrame, labels: DataFrame, part_column: str = "lang", id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``part``, ``mask``, ``good`` and ``toxic`` of every document, for five common filters.

    * A: fewer than 100 words;
    * B: under 80 percent of the words are distinct;
    * C: over 10 percent of the characters are A-Z;
    * D: the text holds any of ``#$%&*|``;
    * E: a document with a smaller id has the same text.

    A null text is empty and a null part has the empty name.  A null id is
    smaller or larger than none, so E keeps the document.  ``labels``
    (``doc_id``, ``quality``, ``toxic``) may cover some documents, also more
    than once: one label of 1 is enough.
    """
    text = F.coalesce(text_column, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    seen = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       text.alias("text"), words.alias("words"))
    fails = [F.size("words") < 100, 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    bits = sum((x.cast("int") * (1 << i) for i, x in enumerate(fails)), F.lit(0))
    seen = materialise(seen.select("doc_id", "part", bits.alias("bits"), F.sha2("text", 256).alias("digest")), "filter-results")
    first = (seen.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (seen.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .select("part", (F.col("bits") + (1 << len(fails)) * copy.cast("int")).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def document_filter_audit(spark: SparkSession, tables_path: str) -> DataFrame:
    """The interaction of five common filters on the documents of each language."""
    docs = read_table(spark, tables_path, "documents")
    return audit_filters(failed_filters(docs, read_table(spark, tables_path, "labels")), "ABCDE")
