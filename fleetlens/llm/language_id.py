"""Language identification of whole and mixed texts.

Every word gets a log-likelihood under each language from its byte trigrams.
The word's script first narrows the languages to those that write in it.  The
best path through the words, with a penalty for each switch, then labels spans
of one language; a text's language is the one that labels most of its words.

Training counts come from about ``per_language`` texts of each language, so the
model's size and the work on it are bounded.  Every text is labelled in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import id_remainder, read_table, sample_per_class

#: Scripts and their ranges of code points.
SCRIPTS = {
    "Latin": (0x41, 0x24F), "Greek": (0x370, 0x3FF), "Cyrillic": (0x400, 0x52F), "Armenian": (0x530, 0x58F),
    "Hebrew": (0x590, 0x5FF), "Arabic": (0x600, 0x6FF), "Devanagari": (0x900, 0x97F), "Bengali": (0x980, 0x9FF),
    "Thai": (0xE00, 0xE7F), "Georgian": (0x10A0, 0x10FF), "Kana": (0x3040, 0x30FF), "Han": (0x4E00, 0x9FFF),
    "Hangul": (0xAC00, 0xD7A3),
}
BUCKETS = 1 << 16
#: Scores, of all languages together, that are computed at once: with more languages, in shorter blocks of text.
BLOCK = 1 << 22
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


class LanguageModel(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # log-likelihood by trigram bucket and language
    writes: np.ndarray    # by script, 0 unknown: whether each language is written in it


def _script_table() -> np.ndarray:
    """Script number, from 1, by the first two UTF-8 bytes of a word; 0 for any other."""
    table = np.zeros(1 << 16, np.int8)
    for number, (low, high) in enumerate(SCRIPTS.values(), 1):
        for point in range(low, high + 1):
            code = chr(point).encode()
            first = code[0] << 8
            table[first:first + 256] = number if len(code) == 1 else table[first:first + 256]
            if len(code) > 1:
                table[first | code[1]] = number
    return table


def _trigrams(text: bytes, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of words: trigram buckets, where each word's begin, and the words' first two bytes."""
    text, at = b" " + text, 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = end if end > 0 else len(text)
        block = np.frombuffer(text[at:end] + b"  ", np.uint8).astype(np.uint32)
        at = end
        a, b, c = block[:-2], block[1:-1], block[2:]
        inside = b != 32
        begins = (a == 32) & inside
        codes = (((a * 0x9E3779B1) ^ (b * 0x85EBCA6B) ^ (c * 0xC2B2AE35)) >> 13) & (BUCKETS - 1)
        kept = np.cumsum(inside) - 1
        yield codes[inside], kept[begins], (b[begins] << 8) | c[begins]


def _letters(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY)


def train(texts: DataFrame, per_language: int = 3000, smoothing: float = 0.5) -> LanguageModel:
    """A model from rows of ``id``, ``text`` and ``lang``; rows without a language are left out."""
    sample = sample_per_class(texts, "id", "lang", per_language).select("lang", "text")
    shift = len(SCRIPTS) + 1
    scripts = _script_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*[x.to_pylist() for x in batch.columns]):
                mine = totals.setdefault(lang, np.zeros(BUCKETS + shift, np.int64))
                for codes, _, firsts in _trigrams(_letters(text)):
                    mine[:BUCKETS] += np.bincount(codes, minlength=BUCKETS)
                    mine[BUCKETS:] += np.bincount(scripts[firsts], minlength=shift)
        for lang, mine in totals.items():
            seen = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(mine[seen])], ["lang", "slot", "n"])

    rows = (sample.mapInArrow(count, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + shift, len(languages)))
    counts[rows["slot"].to_numpy(int), np.searchsorted(np.array(languages, object), rows["lang"].to_numpy())] = rows["n"]
    grams, written = counts[:BUCKETS] + smoothing, counts[BUCKETS:]
    writes = written > 0.01 * written.sum(axis=0)
    writes[~writes.any(axis=1)] = True
    writes[0] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), writes)


def word_scores(text: str | None, model: LanguageModel, scripts: np.ndarray) -> Iterator[np.ndarray]:
    """Log-likelihood of each word under each language, far lower where its script rules the language out.

    Words come in blocks, so that a long text needs no more memory than a short one.
    """
    for codes, begins, firsts in _trigrams(_letters(text), max(BLOCK // len(model.languages), 1)):
        if len(begins):
            scores = np.add.reduceat(model.trigrams[codes], begins, axis=0).astype(float)
            yield np.where(model.writes[scripts[firsts]], scores, scores.min(axis=1, keepdims=True) - 50)


def no_switch_pays(scores: np.ndarray, penalty: float) -> bool:
    """Whether no path gains more over the best single language than its switches cost.

    So it is if no stretch in another language gains more than one switch costs,
    nor a first and a last stretch together, between which a path can do
    without the best language.
    """
    gain = np.cumsum(scores - scores[:, [int(scores.sum(axis=0).argmax())]], axis=0)
    before = np.vstack([np.zeros((1, gain.shape[1])), gain[:-1]])
    low = np.minimum.accumulate(before, axis=0)
    ends = gain.max() + (gain[-1] - low[-1]).max()
    return bool(max((gain - low).max(), ends) <= penalty)


def best_path(blocks: Iterator[np.ndarray], penalty: float) -> np.ndarray:
    """Language of each word on the path with the highest sum of scores less ``penalty`` a switch.

    Only one bit a word and language is kept of each block: whether the best
    path to this language comes from the leading one.
    """
    scores = next(blocks, None)
    if scores is None:
        return np.zeros(0, np.int64)
    following = next(blocks, None)
    if following is None and no_switch_pays(scores, penalty):
        return np.full(len(scores), int(scores.sum(axis=0).argmax()))
    leaders, switches, total = [], [], np.zeros(scores.shape[1])
    while scores is not None:
        leader, switched = np.empty(len(scores), np.int32), np.empty(scores.shape, bool)
        for i, gained in enumerate(scores):
            leader[i] = top = int(total.argmax())
            switched[i] = total[top] - penalty > total
            total = np.where(switched[i], total[top] - penalty, total) + gained
        leaders.append(leader)
        switches.append(np.packbits(switched, axis=1))
        scores, following = following, next(blocks, None)
    path = [int(total.argmax())]
    for leader, switched in zip(reversed(leaders), reversed(switches)):
        for top, bits in zip(leader[::-1].tolist(), switched[::-1]):
            here = path[-1]
            path.append(top if bits[here >> 3] >> (7 - (here & 7)) & 1 else here)
    return np.array(path[-2::-1])


def label_text(text: str | None, model: LanguageModel, scripts: np.ndarray, penalty: float) -> tuple[str, float, str]:
    """Language, its share of the words, and the spans as ``language:first word:end``."""
    if not model.languages or not any(map(str.isalpha, text or "")):
        return "und", 0.0, ""
    path = best_path(word_scores(text, model, scripts), penalty)
    if not len(path):
        return "und", 0.0, ""
    counts = np.bincount(path, minlength=len(model.languages))
    cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
    spans = ",".join(f"{model.languages[path[a]]}:{a}:{b}" for a, b in zip(cuts, cuts[1:]))
    return model.languages[counts.argmax()], float(counts.max() / len(path)), spans


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """``id``, ``lang_pred``, ``score`` and ``spans`` for each row of ``id`` and ``text``.

    A text that is null or has no letter is ``und`` with score 0 and no span, as
    is every text if the model has learned no language.  Equal counts go to the
    language that comes first by name.  Texts are read whole, of any length, and
    repeated rows are labelled as often as given.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kind = docs.schema["id"].dataType.simpleString()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, scripts = LanguageModel(*sent.value), _script_table()
        for batch in batches:
            found = [label_text(x, mine, scripts, penalty) for x in batch.column(1).to_pylist()]
            langs, scores, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.string())],
                ["id", "lang_pred", "score", "spans"])

    return docs.select("id", "text").mapInArrow(label, f"id {kind}, lang_pred string, score double, spans string")


def document_languages(spark: SparkSession, tables_path: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, tables_path, "documents").select(F.col("doc_id").alias("id"), "text", "lang")
    model = train(docs.where(id_remainder(F.col("id"), 5) != 0))
    return identify(docs, model).select(
        F.col("id").alias("doc_id"), (id_remainder(F.col("id"), 5) == 0).alias("held_out"), "lang_pred", "score", "spans")
