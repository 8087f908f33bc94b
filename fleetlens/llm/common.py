"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from fleetlens.session import materialise

#: Characters that separate words, once letters are lower case: ASCII without digits and a-z.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, tables_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_path.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; empty for null.

    A word is a run of digits, ASCII letters and non-ASCII characters.
    """
    trimmed = F.btrim(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % modulus


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by a hash of ``key``.

    Classes with fewer rows are kept whole, and there may be any number of
    classes.  Rows without a class are left out.
    """
    share = (rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("size"))
             .select(F.col(label).alias("class_of_sample"), (F.lit(float(per_class)) / F.col("size")).alias("share_of_class")))
    share = materialise(share, "class-sizes")  # Spark then knows its size, and shuffles no texts if it is small
    draw = F.pmod(F.xxhash64(key, F.lit("class sample")), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(share, (F.col(label) == F.col("class_of_sample")) & (draw < F.col("share_of_class")))
            .select(*rows.columns))


def extended(schema: StructType, added: dict[str, DataType]) -> StructType:
    """``schema`` with further columns; its own may have any names."""
    return StructType([*schema.fields, *[StructField(name, kind) for name, kind in added.items()]])


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; empty for null."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of up to ``rows`` rows, so that few texts are held as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def batches_of(columns: dict[str, pa.DataType], entries: Iterator[tuple], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Record batches of up to ``rows`` of the given entries, so that output never piles up."""
    schema = pa.schema(list(columns.items()))
    block: list[tuple] = []
    for entry in entries:
        block.append(entry)
        if len(block) == rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*block), schema.types)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*block), schema.types)], schema=schema)
