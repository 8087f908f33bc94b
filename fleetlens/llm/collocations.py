"""Phrases whose words belong together, mined from a corpus by Toivonen's method.

A sample of the texts proposes phrases.  A full pass then counts, exactly, the
proposed phrases and their negative border: all phrases that are not proposed
but whose two parts without the last or the first word are.  A phrase cannot be
frequent unless both parts are, so nothing is missed as long as no phrase of
the border turns out frequent.  If some do, a further pass counts the phrases
that they open up, until no pass finds new ones.

Proposed phrases go to the tasks as a bit table of fixed size.  It may let
through phrases that were never proposed; they are counted in vain and change
no result, so memory stays bounded however many phrases there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import materialise, read_table

#: The bit table's size in 64-bit numbers: 16 MB.
TABLE = 1 << 21
#: The bit table is put together from parts of this size.
PART = 1 << 10
#: Texts are taken in blocks of about this many bytes.
BLOCK = 2 << 20
_STEP = 0x9E3779B97F4A7C15  # odd, so that a phrase's key depends on the order of its words


def _keys_of(words: list[str], group: str) -> np.ndarray:
    """A 64-bit key of each word within its group."""
    seed = xxhash.xxh64_intdigest(group)
    return np.array([xxhash.xxh64_intdigest(x, seed) for x in words], dtype=np.uint64)


def _held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (table[(keys >> np.uint64(6)) % np.uint64(len(table))] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each group (``grp``, ``text``), in blocks of bounded size."""
    groups = batch.column(0).dictionary_encode()
    for number, group in enumerate(groups.dictionary.to_pylist()):
        texts = batch.column(1).filter(pc.equal(groups.indices, number)).cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield group, texts.slice(start, end - start)


def phrases_in(texts: pa.Array, group: str, longest: int, now: np.ndarray | None,
               before: np.ndarray | None) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    """Phrases of the texts, their number of words and how often each stands there.

    A longer phrase counts if the table ``now`` holds both of its parts and
    ``before`` does not; without ``now``, all do.  Single words, and the number
    of all words under the empty phrase, are left out if there is a ``before``.
    """
    clean = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\n\v\f\r]", " . ")
    clean = pc.binary_join_element_wise(clean, pa.scalar(".", pa.large_string()), pa.scalar(" ", pa.large_string()))
    words = pc.list_flatten(pc.ascii_split_whitespace(clean)).dictionary_encode()
    names, codes = words.dictionary, words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    listed = names.to_pylist()
    inside = np.array([x not in (".", "") for x in listed], dtype=bool)[codes]
    if before is None:
        counts = np.bincount(codes[inside], minlength=len(listed))
        yield names.filter(pa.array(counts > 0)), 1, counts[counts > 0]
        yield pa.array([""], pa.large_string()), 0, np.array([inside.sum()])
    word_keys = _keys_of(listed, group)[codes]
    keys, number, at = word_keys, codes, np.flatnonzero(inside)  # keys and numbers by place, places of phrases
    for length in range(2, longest + 1):
        at = at[:-1][np.diff(at) == 1]  # where both parts stand within one piece of text
        counted = np.ones(len(at), dtype=bool)
        if now is not None:
            counted = _held(now, keys[at]) & _held(now, keys[at + 1])
        if before is not None:
            counted &= ~(_held(before, keys[at]) & _held(before, keys[at + 1]))
        longer, same = np.zeros_like(keys), np.zeros_like(number)
        longer[at] = keys[at] * np.uint64(_STEP) + word_keys[at + length - 1]
        _, same[at] = np.unique(number[at] * len(listed) + codes[at + length - 1], return_inverse=True)
        keys, number = longer, same
        _, first, counts = np.unique(number[at[counted]], return_index=True, return_counts=True)
        places = at[counted][first]
        parts = [names.take(pa.array(codes[places + i])) for i in range(length)]
        yield pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), length, counts


def _count(texts: DataFrame, longest: int, now=None, before=None) -> DataFrame:
    """``grp``, ``phrase``, ``words`` and ``n`` of the phrases that the broadcast tables select."""
    schema = pa.schema({"grp": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [x and x.value for x in (now, before)]
        for batch in batches:
            for group, block in _blocks(batch):
                for phrases, length, counts in phrases_in(block, group, longest, *tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(group, len(phrases)).cast(pa.string()), phrases.cast(pa.string()),
                         pa.repeat(length, len(phrases)).cast(pa.int32()), pa.array(counts, pa.int64())], schema=schema)

    found = texts.mapInArrow(scan, "grp string, phrase string, words int, n long")
    return found.groupBy("grp", "phrase", "words").agg(F.sum("n").alias("n"))


def _bits(phrases: DataFrame) -> np.ndarray:
    """The bit table that holds the given phrases."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for group, phrase in zip(*[x.to_pylist() for x in batch.columns]):
                keys.append(reduce(lambda key, x: (key * _STEP + int(x)) % (1 << 64), _keys_of(phrase.split(" "), group), 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, dtype=np.uint64).view(np.int64))], ["key"])

    def set_bits(keys: pa.Table) -> pa.Table:
        found = keys.column("key").to_numpy().view(np.uint64)
        part = np.zeros(PART, dtype=np.uint64)
        np.bitwise_or.at(part, ((found >> np.uint64(6)) % np.uint64(PART)).astype(np.int64), np.uint64(1) << (found & np.uint64(63)))
        return pa.table({"part": keys.column("part")[:1], "bits": pa.array([part.tobytes()], pa.binary())})

    keys = phrases.select("grp", "phrase").mapInArrow(scan, "key long")
    parts = keys.withColumn("part", (F.shiftrightunsigned("key", 6) % TABLE / PART).cast("int")).groupBy("part")
    table = np.zeros((TABLE // PART, PART), dtype=np.uint64)
    for part, bits in parts.applyInArrow(set_bits, "part int, bits binary").toLocalIterator():
        table[part] = np.frombuffer(bits, np.uint64)
    return table.ravel()


def frequent_phrases(texts: DataFrame, least: int = 10, longest: int = 3, share: float = 0.125) -> DataFrame:
    """All phrases of up to ``longest`` words that stand at least ``least`` times in the texts of a group.

    ``texts`` has the columns ``grp`` and ``text``, without nulls.  Returns
    ``grp``, ``phrase``, ``words`` (their number) and the exact count ``n``.
    The empty phrase has the number of all words.  ``share`` is the part of the
    texts that proposes phrases; it changes the number of passes only.
    """
    context = texts.sparkSession.sparkContext
    chosen = F.pmod(F.xxhash64("text", F.lit("proposals")), F.lit(1 << 20)) < int(share * (1 << 20))
    proposed = _count(texts.where(chosen), longest - 1).where((F.col("n") >= max(2, int(least * share))) & (F.col("words") > 0))
    before, now, passes = None, _bits(proposed), []
    while True:
        sent = context.broadcast(now), before
        counted = _count(texts, longest, *sent).where((F.col("n") >= least) | (F.col("words") == 0))
        passes.append(materialise(counted, "phrases"))
        wider = now | _bits(passes[-1].where((F.col("words") > 0) & (F.col("words") < longest)))
        if (wider == now).all():
            return reduce(DataFrame.unionByName, passes)
        if before is not None:
            before.unpersist()
        before, now = sent[0], wider


def best_bound(known: DataFrame, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each group whose words belong together most, from the counts of ``frequent_phrases``.

    A phrase that stands ``a`` times is cut in two where its parts are weakest
    bound: the cut with the smallest ``1000000 * a * a / (l * r)``, rounded
    down, for parts that stand ``l`` and ``r`` times.  That is its ``score``.  A
    phrase is left out if one that contains it stands at least ``covered``
    percent as often.  Returns ``grp``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the group) and ``score``.
    """
    found = known.where("words > 1").select("grp", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    cuts = found.select("grp", "phrase", "words", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("grp", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = (cuts.join(known.select("grp", F.col("phrase").alias("left"), F.col("n").alias("l")), ["grp", "left"])
            .join(known.select("grp", F.col("phrase").alias("right"), F.col("n").alias("r")), ["grp", "right"]))
    exact = lambda x: F.col(x).cast("decimal(15,0)")
    cuts = (cuts.withColumn("over", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"))
            .withColumn("under", exact("l") * exact("r")))
    scored = cuts.groupBy("grp", "phrase").agg(F.first("a").alias("a"), F.min(
        F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start")
    inner = (found.where("words > 2").select("grp", "w", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
             .select("grp", "w", "a", "length", starts)
             .select("grp", part(F.col("start"), F.col("length")).alias("phrase"), "a")
             .groupBy("grp", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["grp", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = known.where("words = 0").select("grp", "n")
    return ranked.join(totals, "grp").select(
        "grp", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered: int = 50,
                 group_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The best-bound phrases, as ``best_bound`` returns them, of 2 to ``longest`` words that stand ``least`` times in a group.

    Letters A-Z count as lower case.  Phrases end at ``.,;:!?`` and line ends.
    Null and empty texts have no words, null groups are called ``und``, and
    repeated rows count as often as given.  Texts are read whole, of any length.
    """
    texts = docs.select(F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("grp"),
                        F.coalesce(text_column, F.lit("")).alias("text"))
    return best_bound(frequent_phrases(texts, least, longest), top, covered)


def document_collocations(spark: SparkSession, tables_path: str) -> DataFrame:
    """The best-bound phrases of each language of the documents."""
    return collocations(read_table(spark, tables_path, "documents")).withColumnRenamed("grp", "lang")
