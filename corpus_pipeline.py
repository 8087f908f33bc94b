"""The corpus pipeline: from raw documents to piece ids ready for training.

Each stage is a function of (spark, docs, tables folder) and works on all that
the stage before it kept.  ``run`` writes each stage's result as Parquet to the
shared scratch folder and reads it back for the next one.

1. ``toxicity`` drops documents that score 0.5 or more.
2. ``near_duplicates`` keeps one document of each SimHash group.
3. ``decontamination`` drops documents that hold a benchmark passage.
4. ``secrets`` replaces credentials and random strings in the texts.
5. ``pieces`` adds each text's piece ids and whether decoding them restores it.

Every stage keeps all columns, whatever their names, and repeated rows count as
documents of their own.  A null text is neither toxic nor contaminated and stays
null.  Null and empty texts are near-duplicates of each other.  An empty table
passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, pieces, secrets, simhash, toxicity
from fleetlens.llm.common import materialise, read_table


def _struct(names: list[str]) -> Column:
    """Columns as one struct, so that none clashes with an operator's own."""
    return F.struct(*[F.col(f"`{x.replace('`', '``')}`") for x in names]).alias("doc")


def _beside_text(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in the struct ``doc``."""
    return docs.select(_struct([x for x in docs.columns if x != "text"]), "text")


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row as the struct ``doc`` with a number of its own, which tells rows with equal ids apart."""
    return materialise(docs.select(_struct(docs.columns), F.monotonically_increasing_id().alias("row")), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """The documents that score below 0.5 under a model of the folder's labels; all without usable labels."""
    model = toxicity.train_on_documents(spark, docs, read_table(spark, tables_path, "labels"))
    scored = toxicity.score_toxicity(_beside_text(docs), model, keep_text=True)
    own = [F.col("text") if x == "text" else F.col("doc")[x].alias(x) for x in docs.columns]
    return scored.where("score < 0.5").select(*own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    rows = _numbered(docs)
    groups = simhash.simhash_groups(rows, id_column="row", text_column="doc.text")
    first = groups.where("id = component").select(F.col("id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """The documents without a benchmark passage."""
    rows = _numbered(docs)
    leaks = decontamination.find_leaks(rows, read_table(spark, tables_path, "benchmark"), id_column="row",
                                       text_column="doc.text")
    found = leaks.where("n_hit > 0").select(F.col("id").alias("row"))
    return rows.join(found, "row", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """All documents, their secrets replaced and ``n_chars`` brought up to date."""
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    masked = secrets.scan_secrets(_beside_text(docs), mask=True)
    return masked.select(*[changed.get(x, F.col("doc")[x]).alias(x) for x in docs.columns])


def to_pieces(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """All documents with the columns ``pieces`` and ``restored``: whether decoding the pieces gives the text.

    Where a document has a column of that name, the new one's name ends in ``_``.
    """
    model = pieces.default_pieces()
    decoded = pieces.decode(pieces.encode(_beside_text(docs), model), model)
    own = [F.col("text") if x == "text" else F.col("doc")[x].alias(x) for x in docs.columns]
    added = {"pieces": F.col("pieces"), "restored": F.col("decoded").eqNullSafe(F.col("text"))}
    return decoded.select(*own, *[x.alias(f"{name}_" if name in docs.columns else name) for name, x in added.items()])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, tables_path: str) -> DataFrame:
    """The folder's documents after all stages."""
    docs = read_table(spark, tables_path, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_path), f"stage-{name}")
    return docs
