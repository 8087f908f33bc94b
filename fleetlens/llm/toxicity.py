"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models are learned from a bounded sample of labelled texts.  An
expression, a word or a pair of words, counts once for each distinct word that
stands before it in its class, so that a phrase repeated within a text or by
copies of it weighs little.  Counts are discounted, and the
mass set free goes to a shared model of both classes.  The discounts are set
so that both classes give the shared model the same mass: an expression that
is rare in both is then equally likely in either and does not move the score.
Nor does one whose counts differ by no more than chance explains.

The score compares the two log-likelihoods per word.  A logistic curve, fitted
on labelled texts that the counts have not seen, turns the comparison into a
probability.  The same texts choose the discount.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fleetlens.llm.common import extended, id_remainder, materialise, read_table, sample_per_class, slices

_WORD = re.compile(r"[^\W\d_]+")
#: Discounts to choose from: a larger one trusts only expressions that many toxic texts share.
DISCOUNTS = (1, 2, 4, 8)
SURPRISE = 7


class ToxicityModel(NamedTuple):
    words: dict[str, float]              # log of the ratio of the two classes' probabilities
    pairs: dict[tuple[str, str], float]  # the same for a word after another
    slope: float
    middle: float


#: Every text is far below the middle of the curve.
NOTHING_LEARNED = ToxicityModel({}, {}, 1.0, float("inf"))


def equal_mass_discount(counts: np.ndarray, kinds: np.ndarray, mass: float) -> float:
    """The discount that sets free the share ``mass`` of all counts; ``kinds`` expressions have each count."""
    low, high = 0.0, float(counts.max(initial=1))
    total = (counts * kinds).sum()
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (np.minimum(counts, middle) * kinds).sum() < mass * total else (low, middle)
    return high


class Counts(NamedTuple):
    """Expressions that either class has often enough to matter, and how many have each count."""

    keys: list
    toxic: np.ndarray
    plain: np.ndarray
    sizes: dict[str, np.ndarray]  # rows of a count and the number of expressions that have it


def _collected(rows: DataFrame, columns: list[str], toxic: int, plain: int) -> Counts:
    sizes = {x: rows.where(F.col(x) > 0).groupBy(x).count().toPandas().to_numpy(float) for x in ("toxic", "plain")}
    found = rows.where((F.col("toxic") >= toxic) | (F.col("plain") >= plain)).toPandas()
    keys = list(found[columns[0]]) if len(columns) == 1 else list(zip(*[found[x] for x in columns]))
    return Counts(keys, found["toxic"].to_numpy(float), found["plain"].to_numpy(float), sizes)


def ratios(counts: Counts, discount: float, least: float) -> dict:
    """Log ratio of the classes' probabilities by expression.

    Left out are ratios nearer to 0 than ``least``, and toxic counts that chance
    brings about with a probability of more than about ``exp(-SURPRISE)``.
    """
    toxic, plain = counts.sizes["toxic"], counts.sizes["plain"]
    if not len(toxic) or not len(plain):
        return {}
    of_toxic, of_plain = toxic[:, 0] @ toxic[:, 1], plain[:, 0] @ plain[:, 1]
    mass = np.minimum(toxic[:, 0], discount) @ toxic[:, 1] / of_toxic
    shared = mass * (counts.toxic + counts.plain) / (of_toxic + of_plain)
    other = equal_mass_discount(plain[:, 0], plain[:, 1], mass)
    ratio = np.log((np.maximum(counts.toxic - discount, 0) / of_toxic + shared)
                   / (np.maximum(counts.plain - other, 0) / of_plain + shared))
    expected = (counts.toxic + counts.plain) * of_toxic / (of_toxic + of_plain)
    surprise = counts.toxic * np.log(np.maximum(counts.toxic, 1) / expected) - counts.toxic + expected
    kept = (np.abs(ratio) >= least) & (surprise >= SURPRISE)
    return {key: float(x) for key, x, keep in zip(counts.keys, ratio, kept) if keep}


def evidence(text: str | None, model: ToxicityModel) -> float:
    """Log-likelihood under the toxic model less that under the ordinary one, per word; 0 without words."""
    words = _WORD.findall((text or "").lower())
    if not words:
        return 0.0
    single, double = model.words, model.pairs
    total = single.get(words[0], 0.0)
    for pair in zip(words, words[1:]):
        total += double[pair] if pair in double else single.get(pair[1], 0.0)
    return total / len(words)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits labels ``y`` to ``x``, by Newton steps."""
    scale = float(np.abs(x).max(initial=0)) or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), a.T @ (y - p) - 1e-3 * w)
        w += step
    slope = max(w[0] / scale, 1e-6)
    return float(slope), float(-w[1] / slope)


def train(labelled: DataFrame, per_class: int = 10_000, least: float = 0.3) -> ToxicityModel:
    """A model from rows of ``id``, ``text`` and ``toxic`` (0 or 1).

    At most about ``per_class`` rows of each class are used, equal texts once;
    a quarter of them fit the curve and the discount only, or all if a quarter
    lacks a class.  If a class is missing altogether, nothing can be told apart,
    and every text gets the score 0.
    """
    sample = materialise(labelled.select("id", "text", "toxic").dropDuplicates(["text", "toxic"]), "labelled-texts")
    if sample.select("toxic").distinct().count() < 2:
        return NOTHING_LEARNED
    counted = F.pmod(F.xxhash64("text"), F.lit(4)) != 0

    def expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):  # a text's expressions take far more memory than the text
            found: set[tuple] = set()
            for text, toxic in zip(*[x.to_pylist() for x in batch.columns]):
                words = _WORD.findall((text or "").lower())
                found.update((toxic, *x) for x in zip(["", "", *words], ["", *words], words))
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.string(), pa.string(), pa.string()))],
                ["toxic", "u", "v", "w"])

    pairs = materialise(sample.where(counted).select("text", F.col("toxic").cast("int").alias("toxic"))
                        .mapInArrow(expressions, "toxic int, u string, v string, w string").distinct()
                        .groupBy("v", "w").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("plain")),
                        "expressions")
    singles = pairs.groupBy("w").agg(F.sum((F.col("toxic") > 0).cast("long")).alias("toxic"),
                                     F.sum((F.col("plain") > 0).cast("long")).alias("plain"))
    words, double = _collected(singles, ["w"], 2, 20), _collected(pairs, ["v", "w"], 3, 100)
    rest = materialise(sample.where(~counted).select("toxic", "text"), "held-back-texts")
    if rest.select("toxic").distinct().count() < 2:
        rest = sample.select("toxic", "text")
    best, least_loss = ToxicityModel({}, {}, 1.0, 0.0), np.inf
    for discount in DISCOUNTS:
        model = ToxicityModel(ratios(words, discount, least), ratios(double, discount, least), 1.0, 0.0)
        seen = _with_evidence(rest, rest.sparkSession.sparkContext.broadcast(tuple(model))).toPandas()
        x, y = seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float)
        slope, middle = logistic(x, y)
        loss = np.logaddexp(0, -slope * (x - middle) * (2 * y - 1)).sum()
        if loss < least_loss:
            best, least_loss = model._replace(slope=slope, middle=middle), loss
    return best


def _with_evidence(rows: DataFrame, sent, keep_text: bool = False) -> DataFrame:
    """``rows``, whose last column is the text, with ``evidence`` in its place, or after it with ``keep_text``."""
    kept = rows.schema if keep_text else rows.schema[:-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*sent.value)
        for batch in slices(batches, 1000):
            found = pa.array([evidence(x, model) for x in batch.columns[-1].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], found], [*kept.names, "evidence"])

    return rows.mapInArrow(measure, extended(kept, {"evidence": DoubleType()}))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, higher for texts that are likelier toxic, and without the text unless ``keep_text``.

    Null texts and texts without letters get the score of a text without evidence.
    Texts are read whole, of any length, and repeated rows are scored as often as given.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    others = [x for x in docs.columns if x not in (text_column, "score")]
    found = _with_evidence(docs.select(*others, text_column), sent, keep_text)
    kept = [*others, text_column] if keep_text else others
    return found.select(*kept, (1 / (1 + F.exp(-model.slope * (F.col("evidence") - model.middle)))).alias("score"))


def train_on_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the four fifths of the labelled documents that are not held out."""
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
             .where(id_remainder(F.col("id"), 5) != 0))
    chosen = sample_per_class(known, "id", "toxic", 10_000)
    return train(docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id"))


def document_toxicity(spark: SparkSession, tables_path: str) -> DataFrame:
    """Toxicity score of every document and the class it predicts."""
    docs = read_table(spark, tables_path, "documents").select("doc_id", "text")
    model = train_on_documents(spark, docs, read_table(spark, tables_path, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
