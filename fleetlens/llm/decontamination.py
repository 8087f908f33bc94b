"""Finding benchmark passages in a corpus by winnowing.

Every window of ten words is represented by the smallest hash of the runs of
five words in it.  Equal windows have equal fingerprints, so joining the
fingerprints of corpus and benchmark misses no shared passage of ten words or
more.  Each hit is then extended to its whole window and compared word by word.

Benchmark items of fewer words are one window each, of their own length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import materialise, read_table, words_of

WINDOW, RUN = 10, 5
#: Benchmark windows that are sent to every task; more than these are joined by a shuffle.
SENT = 1_000_000


def _windows(rows: DataFrame, length: int, keep: list[str]) -> DataFrame:
    """``keep``, ``at``, ``window`` and ``print`` for each run of ``length`` words in ``words``.

    Places too near the end for a whole window, and rows without words, have
    a null fingerprint.
    """
    run = min(RUN, length)
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))) for i in range(length)]
    places = rows.select(*keep, F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "w"))
    w = [F.col("w")[x] for x in places.schema["w"].dataType.names]
    hashed = places.select("*", *[F.xxhash64(x).alias(f"h{i}") for i, x in enumerate(w)])
    runs = [reduce(lambda a, b: a.bitwiseXOR(b), [F.shiftleft(f"h{i + j}", j) for j in range(run)])
            for i in range(length - run + 1)]
    smallest = F.least(*runs) if len(runs) > 1 else runs[0]
    return hashed.select(*keep, "at", F.when(w[-1].isNotNull(), smallest).alias("print"),
                         F.concat_ws(" ", *w).alias("window"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How much of every row of ``docs`` stands in the benchmark (``item_id``, ``text``).

    Returns ``id``, ``n_words``, ``n_hit`` (words inside a benchmark window) and
    ``items``, the ids of the items found, as text and in order.  Null texts
    have no words.  Items without words or without an id are never found.  Items with equal
    ids are one item.  Repeated rows are returned as often as given.
    """
    items = materialise(benchmark.select("item_id", words_of(F.col("text")).alias("words"))
                        .where((F.size("words") > 0) & F.col("item_id").isNotNull()), "benchmark-words")
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("n")).distinct().collect()]
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        words_of(F.col(text_column)).alias("words"))
    words = words.select("row", "id", F.size("words").cast("long").alias("n_words"), "words")
    counted, hits = None, None
    for length in sorted({WINDOW, *lengths}, reverse=True):
        own = items.where(F.least(F.size("words"), F.lit(WINDOW)) == length)
        known = materialise(_windows(own, length, ["item_id"]).where(F.col("print").isNotNull())
                            .select("item_id", "print", "window").distinct(), "benchmark-windows")
        prints = known.select("print", F.lit(True).alias("known")).distinct()
        size = known.count()
        small = F.broadcast if size <= SENT else lambda x: x
        met = _windows(words, length, ["row", "id", "n_words"]).join(small(prints), "print", "left")
        first = F.coalesce("at", F.lit(0)) == 0 if length == WINDOW else F.lit(False)
        seen = materialise(met.where(F.col("known") | first), "benchmark-hits")
        counted = seen.where(F.coalesce("at", F.lit(0)) == 0).select("row", "id", "n_words") if counted is None else counted
        found = (seen.where("known").join(small(known.select("item_id", "window")), "window")
                 .select("row", "at", "item_id", F.lit(length).alias("length")))
        hits = found if hits is None else hits.unionByName(found)
    covered = (hits.select("row", "at", "length").distinct()
               .select("row", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word"))
               .distinct().groupBy("row").agg(F.count("*").alias("n_hit")))
    names = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return counted.join(covered.join(names, "row"), "row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_leaks(spark: SparkSession, tables_path: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = find_leaks(read_table(spark, tables_path, "documents"), read_table(spark, tables_path, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
