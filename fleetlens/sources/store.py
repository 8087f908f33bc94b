"""A folder of stored tables whose replacements become visible all at once.

Each table lives in ``<store>/<table>/`` as data folders plus small commit
files ``_commit-<n>``; commit n lists the data folders that make up
version n of the table.  A writer first writes a new data folder
completely, then publishes a commit file under a temporary name and
renames it into place; readers take the highest commit.  So a reader never
sees a half-written table, a stopped job leaves only an unreferenced
folder, and an append is a new folder added to the list instead of a
rewrite.  File operations go through Hadoop's FileSystem API, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas

_PREFIX = "_commit-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _commits(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p, _ = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def table_dir(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def current(spark: SparkSession, store: str, table: str) -> dict | None:
    """The latest commit of a table: {"version": n, "parts": [...], "batches": [...]}, or None."""
    d = table_dir(store, table)
    cs = _commits(spark, d)
    if not cs:
        return None
    return json.loads(_read_text(spark, f"{d}/{_PREFIX}{cs[-1]}"))


def _publish(spark: SparkSession, store: str, table: str, entry: dict) -> None:
    d = table_dir(store, table)
    tmp = f"{d}/_tmp-{uuid.uuid4().hex}"
    _write_text(spark, tmp, json.dumps(entry))
    fs, src, jvm = _fs(spark, tmp)
    dst = jvm.org.apache.hadoop.fs.Path(f"{d}/{_PREFIX}{entry['version']}")
    if not fs.rename(src, dst):
        raise RuntimeError(f"commit {entry['version']} of {table} was published concurrently")


def read(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The current version of a stored table (empty with its schema if never written)."""
    schema = schemas.STORED.get(table) or schemas.AUDIT[table]
    c = current(spark, store, table)
    if c is None or not c["parts"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*c["parts"])


def replace(spark: SparkSession, store: str, table: str, df: DataFrame,
            sort_within: list[str] | None = None, cluster_by: list[str] | None = None) -> dict:
    """Write ``df`` as the whole new content of ``table`` and publish it."""
    part = f"{table_dir(store, table)}/data-{uuid.uuid4().hex}"
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    out.write.mode("errorifexists").parquet(part)
    prev = current(spark, store, table)
    entry = {"version": (prev["version"] + 1) if prev else 1, "parts": [part], "batches": {}}
    _publish(spark, store, table, entry)
    return entry


def without_rows(spark: SparkSession, store: str, table: str, gone: DataFrame, schema) -> dict[str, str]:
    """Write the data folders of ``table`` that hold a key of ``gone`` anew, without those rows.

    Returns the new folder of each old one, for :func:`append` to publish;
    until then readers see the old rows.  Other folders are left alone.
    """
    keys, parts = gone.columns, (current(spark, store, table) or {"parts": []})["parts"]
    if not parts or gone.isEmpty():
        return {}
    folder = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
    hit = (spark.read.schema(schema).parquet(*parts).select(*keys, folder.alias("_folder"))
           .join(gone, keys, "left_semi").select("_folder").distinct())
    names = {r["_folder"] for r in hit.collect()}
    rewritten = {}
    for part in parts:
        if part.rsplit("/", 1)[-1] in names:
            rewritten[part] = f"{table_dir(store, table)}/data-{uuid.uuid4().hex}"
            (spark.read.schema(schema).parquet(part).join(gone, keys, "left_anti")
             .repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(rewritten[part]))
    return rewritten


def append(spark: SparkSession, store: str, table: str, df: DataFrame, batch_id: str,
           rewritten: dict[str, str] | None = None) -> str:
    """Add ``df`` to ``table`` as batch ``batch_id``; return the batch's data folder.

    Data folders named in ``rewritten`` are exchanged in the same commit.

    If the batch is already published nothing is written.  Each attempt
    writes a fresh folder, so a rerun after a stop never reuses partial
    files; only the attempt that is published becomes part of the table.
    """
    prev = current(spark, store, table)
    done = (prev or {}).get("batches", {})
    if batch_id in done:
        return done[batch_id]
    part = f"{table_dir(store, table)}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(part)
    new = rewritten or {}
    entry = {"version": (prev["version"] + 1) if prev else 1,
             "parts": [new.get(p, p) for p in (prev["parts"] if prev else [])] + [part],
             "batches": {b: new.get(p, p) for b, p in done.items()} | {batch_id: part}}
    _publish(spark, store, table, entry)
    return part


def published_batch(spark: SparkSession, store: str, table: str, batch_id: str) -> str | None:
    """Data folder of a published batch, or None."""
    return ((current(spark, store, table) or {}).get("batches", {})).get(batch_id)


def ensure_tables(spark: SparkSession, store: str) -> None:
    """Create the stored tables, empty with their fixed schemas, where absent."""
    for name, schema in list(schemas.STORED.items()) + list(schemas.AUDIT.items()):
        if current(spark, store, name) is None:
            replace(spark, store, name, spark.createDataFrame([], schema))


def parts_before(spark: SparkSession, store: str, table: str, batch_id: str) -> list[str]:
    """Data folders published before batch ``batch_id`` (all of them if it is not published)."""
    c = current(spark, store, table)
    if c is None:
        return []
    part = c.get("batches", {}).get(batch_id)
    return c["parts"] if part is None else c["parts"][:c["parts"].index(part)]


def read_parts(spark: SparkSession, table: str, parts: list[str]) -> DataFrame:
    schema = schemas.STORED.get(table) or schemas.AUDIT[table]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def replace_with_marker(spark: SparkSession, store: str, table: str, df: DataFrame,
                        marker: str) -> None:
    """Replace a result table and record ``marker`` (the last applied batch) in its commit."""
    part = f"{table_dir(store, table)}/data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(part)
    prev = current(spark, store, table)
    entry = {"version": (prev["version"] + 1) if prev else 1, "parts": [part], "batches": {},
             "applied": marker}
    _publish(spark, store, table, entry)


def applied_marker(spark: SparkSession, store: str, table: str) -> str | None:
    return (current(spark, store, table) or {}).get("applied")


def read_any(spark: SparkSession, store: str, table: str, schema) -> DataFrame:
    """Current version of a table with a caller-given schema (empty if never written)."""
    c = current(spark, store, table)
    if c is None or not c["parts"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*c["parts"])
