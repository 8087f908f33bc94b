"""Near-duplicate texts by SimHash, found through a positional byte index.

A fingerprint of 64 bits is eight bytes.  Two fingerprints that differ in at
most ``max_bits`` bits differ in at most that many bytes, so they share at
least ``8 - max_bits`` bytes at the same positions.  The index therefore files
each distinct fingerprint under every choice of that many positional bytes.  A
pair's meetings are counted, which tells how many bytes it shares: with six
guaranteed bytes, one meeting means six and seven mean seven.  Pairs that reach
the guaranteed number are then verified on the bits.

Equal texts share a fingerprint and are indexed once.  A posting list holds at
most 256 ** max_bits distinct fingerprints, however many texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import materialise, read_table, slices, text_bytes
from fleetlens.operators.components import connected_components


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    Words are split at ASCII white space, with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle.  A bit is set if it is set in
    more than half of the shingles' XXH64 values, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(x), 42) for x in parts], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id`` and ``fp``, the signed 64-bit fingerprint, of every row."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            fps = np.array([fingerprint(x, shingle) for x in text_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(scan, "id long, fp long")


def shared_bytes(fps: DataFrame, least: int = 6) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``fp`` with at least ``least`` equal bytes in place, and how many (``n``)."""
    masks = [sum(0xFF << 8 * i for i in places) for places in combinations(range(8), least)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = fps.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("places", "mask"))
    filed = filed.select("fp", "places", F.col("fp").bitwiseAND(F.col("mask")).alias("bytes"))
    # Spark's size estimate leaves out the copies of each fingerprint, so it would broadcast an index too large for that.
    a, b = filed.withColumnRenamed("fp", "a"), filed.withColumnRenamed("fp", "b").hint("merge")
    met = a.join(b, ["places", "bytes"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("meetings"))
    shared = {comb(n, least): n for n in range(least, 8)}
    return met.select("a", "b", F.create_map(*[F.lit(x) for entry in shared.items() for x in entry])[F.col("meetings")].alias("n"))


def linked_fingerprints(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``fp`` that differ in at most ``max_bits`` bits."""
    candidates = shared_bytes(fps, 8 - max_bits).where(F.col("n") >= 8 - max_bits)
    return candidates.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id``, ``fp`` and ``component`` of every row: the smallest id reachable over links.

    Null and empty texts have fingerprint 0 and link like any other.  Rows
    with a null id keep their fingerprint; a group's component is the smallest
    id present in it.  Repeated rows are returned as often as they are given.
    """
    seen = materialise(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    groups = seen.groupBy("fp").agg(F.min("id").alias("first"))
    links = linked_fingerprints(groups, max_bits)
    roots = connected_components(links)
    tied = groups.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    smallest = tied.groupBy("root").agg(F.min("first").alias("component"))
    return seen.join(tied.join(smallest, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def near_duplicate_groups(spark: SparkSession, tables_path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_groups(read_table(spark, tables_path, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
