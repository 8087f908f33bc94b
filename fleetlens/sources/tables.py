"""Read the stored and landed tables of a table folder with fixed schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Reading with the declared schema keeps
types stable and lets Spark prune columns and push filters into the scan.

A store that the loaders wrote is a table folder too: its stored tables are
read in their current version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.sources import store


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the folder ``base``, which may also be a store."""
    known = schemas.STORED | schemas.ARENA | dict.fromkeys(schemas.LANDED, schemas.CSV_LINES)
    if name not in known:
        raise ValueError(f"unknown table {name!r}")
    if name in schemas.STORED and store.current(spark, base, name):
        return store.read(spark, base, name)
    return spark.read.schema(known[name]).parquet(table_path(base, name))
